import random

import numpy as np

from salesmart.llm.near_duplicates import LOOKS, WORDS, least_agreements, near_duplicates
from tests.llm import conftest
from tests.llm.test_similar import brute_force




def test_components_equal_those_of_all_pairs(documents):
    known = documents.filter("doc_id is not null")
    want = brute_force(known.select("doc_id", "text").collect(), size=3)
    got = near_duplicates(known).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
    assert len({c for _, _, c in want}) < len(want) - 10
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_groups_of_near_copies_and_chains(spark):
    draw = random.Random(3)
    base = draw.choices(conftest.WORDS, k=400)
    texts = []
    for _ in range(150):  # many are similar to the base, fewer to each other
        changed = list(base)
        for k in draw.sample(range(400), draw.choice([1, 4, 8, 12])):
            changed[k] = draw.choice(conftest.WORDS) + "x"
        texts.append(" ".join(changed))
    chain = [f"w{k}" for k in range(103)]
    texts += [" ".join(chain[:100 - k] + [f"x{k}{j}" for j in range(k)]) for k in range(0, 24, 3)]
    rows = spark.createDataFrame([(500 - k, x) for k, x in enumerate(texts)], "doc_id long, text string").repartition(4)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(rows).collect()) == brute_force(rows.collect(), size=3)


def test_rows_without_ids_and_no_documents(documents, no_documents):
    alone = [r for r in near_duplicates(documents).collect() if r.doc_id is None]
    assert len(alone) == 1 and alone[0].kept and alone[0].n_shingles > 0 and alone[0].component_id is None
    assert near_duplicates(no_documents).count() == 0


def test_similar_pairs_survive_the_looks_and_others_leave_early():
    needed, draw = least_agreements(85, 1e-5), np.random.default_rng(6)

    def survive(similarity):
        equal = draw.random((10_000, 64 * WORDS)) < (1 + similarity) / 2
        return [np.all([equal[:, :n].sum(1) >= m for n, m in needed[:k]], axis=0).mean() for k in range(1, len(needed) + 1)]

    assert [n for n, _ in needed] == [64 * n for n in LOOKS]
    assert survive(0.85)[-1] > 0.999
    assert survive(0.6)[0] < 0.05 and survive(0.75)[-1] < 0.01
