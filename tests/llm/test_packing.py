import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesmart.llm.packing import best_fit, pack, packed_documents, sequences, token_pieces


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_every_token_has_one_place(spark, documents, tokenizer, tmp_path):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    got = packed_documents(spark, str(tmp_path)).collect()
    want = []
    for r in documents.select("doc_id", "text").collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
        cuts = [0, *range(len(ids) % 2048 or 2048, len(ids) + 1, 2048)]
        want += [(str(r.doc_id), k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(want)
    filled = defaultdict(list)
    for r in got:
        filled[r.sequence_id].append((r.offset, r.length))
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(filled) <= sum(r.length for r in got) / 2048 + 2


def test_texts_that_spell_out_an_added_token(spark, tokenizer):
    mark = "<|endoftext|>"
    texts = [mark, f"one{mark}two", f"one {mark} two  {mark}\n\n three {mark}", f" {mark}{mark} {mark[:-1]} a{mark}.", f"a b{mark}c d  {mark}c d b{mark}c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).orderBy("doc_id").collect()
    assert [np.frombuffer(r.token_ids, "<u4").tolist() for r in got] == [tokenizer.encode(x, add_special_tokens=False).ids + [0] for x in texts]
    assert 50256 in np.frombuffer(got[1].token_ids, "<u4")


def test_best_fit_equals_a_gap_by_gap_search():
    draw = np.random.default_rng(3)
    for _ in range(40):
        lengths = draw.integers(1, 60, draw.integers(1, 200)).tolist()
        runs = best_fit({n: lengths.count(n) for n in lengths}, 64)
        assert sum(last - first + 1 for _, first, last, _, _ in runs) == len(lengths)
        gaps = []
        for n in sorted(lengths, reverse=True):
            fits = [g for g in gaps if g >= n]
            gaps.remove(min(fits)) if fits else None
            gaps.append((min(fits) if fits else 64) - n)
        assert max(first + last - a for _, a, last, first, _ in runs) + 1 == len(gaps)


def test_sequences_hold_their_pieces_in_order(documents):
    tokens = token_pieces(documents.filter("doc_id < 20"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), size=128)
    packed = pack(tokens, size=128)
    total = tokens.groupBy().sum("length").first()[0]
    assert sum(len(r.token_ids) for r in sequences(packed).collect()) == 4 * total


def test_no_documents(no_documents):
    assert pack(token_pieces(no_documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))).count() == 0
