import os

from pyspark.sql import functions as F

from salesmart.llm.piece_sampling import decode_pieces, sample_pieces


def test_round_trip_and_reproducible_draws(documents):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    known = documents.filter("doc_id is not null").dropDuplicates(["doc_id"])
    encoded = sample_pieces(known, model)
    first = {r.doc_id: r for r in encoded.collect()}
    assert all(r.lossless and r.n_pieces == len(r.piece_ids) for r in first.values())
    texts = {r.doc_id: r.text or "" for r in known.collect()}
    assert {r.doc_id: r.text for r in decode_pieces(encoded, model).collect()} == texts
    again = {r.doc_id: r.piece_ids for r in sample_pieces(known.repartition(3, F.col("n_chars")), model).collect()}
    assert again == {k: r.piece_ids for k, r in first.items()}
    other = {r.doc_id: r.piece_ids for r in sample_pieces(known, model, seed=1).collect()}
    assert sum(other[k] != again[k] for k in again if len(texts[k]) > 100) > 50


def test_no_documents(no_documents):
    assert sample_pieces(no_documents, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).count() == 0
