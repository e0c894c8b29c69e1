import re

from salesmart.llm.similar import similar_documents


def shingles(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, percent=85, size=4):
    """Ids and set sizes with the least id that links lead to, from all pairs."""
    sets = [shingles(r.text, size) for r in rows]
    least = {r.doc_id: r.doc_id for r in rows}
    links = [(a.doc_id, b.doc_id) for k, a in enumerate(rows) for j, b in enumerate(rows[:k])
             if sets[k] and sets[j] and 100 * len(sets[k] & sets[j]) >= percent * len(sets[k] | sets[j])]
    for _ in rows:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return sorted((r.doc_id, len(s), least[r.doc_id]) for r, s in zip(rows, sets))


def test_groups_equal_those_of_all_pairs(documents):
    known = documents.filter("doc_id is not null")
    want = brute_force(known.select("doc_id", "text").collect())
    got = similar_documents(known).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
    assert len({c for _, _, c in want}) < len(want) - 10


def test_chains_and_limits(spark):
    words = [f"w{k}" for k in range(103)]
    chain = [" ".join(words[:100 - k] + [f"x{k}{j}" for j in range(k)]) for k in range(0, 24, 3)]
    rows = spark.createDataFrame([(100 - k, x) for k, x in enumerate(chain)], "doc_id long, text string")
    assert sorted(map(tuple, similar_documents(rows).collect())) == brute_force(rows.collect())


def test_rows_without_ids_and_no_documents(documents, no_documents):
    alone = [r for r in similar_documents(documents).collect() if r.doc_id is None]
    assert len(alone) == 1 and alone[0].n_shingles > 0 and alone[0].component_id is None
    assert similar_documents(no_documents).count() == 0


def test_long_texts_whose_signatures_differ_in_length(spark):
    words = [f"w{k}" for k in range(560)]
    texts = [words[:n] + [f"x{k}" for k in range(extra)] for n, extra in ((480, 0), (560, 0), (500, 30), (400, 60), (520, 90))]
    rows = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(texts)], "doc_id long, text string")
    assert sorted(map(tuple, similar_documents(rows).collect())) == brute_force(rows.collect())
