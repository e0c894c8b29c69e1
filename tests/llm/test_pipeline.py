import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.llm.packing import sequences
from salesmart.session import fresh_dir
from tests.llm.conftest import corpus, rows_of


def test_stages_keep_columns_and_handle_odd_rows(spark, documents, tmp_path):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(k, int(k % 3 > 0)) for k in range(1, 120)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, spark.read.parquet(str(tmp_path / "documents.parquet")), str(tmp_path))
        assert out.columns == documents.columns, name
        assert 0 < out.count() <= len(corpus()), name
    packed = corpus_pipeline.run(spark, str(tmp_path))
    filled = {r.sequence_id: r.n for r in packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()}
    assert filled and {r.sequence_id: len(r.token_ids) // 4 for r in sequences(packed).collect()} == filled


def test_copies_that_share_four_fifths_of_their_sequences_leave(spark, documents, tmp_path):
    words = [f"w{k}" for k in range(100)]
    # 86 of 106 five-word sequences are shared, 0.81; of the four-word ones 89 of 105, under 0.85.
    changed = [*words[:20], "other", *words[21:50], "other", *words[51:]]
    docs = spark.createDataFrame(rows_of([" ".join(words), " ".join(changed), "something else entirely stands here"]), documents.schema)
    assert corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path)).count() == 2


def test_no_documents(spark, no_documents, tmp_path):
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_labels_of_one_class_stop_the_run(spark, documents, tmp_path):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, 1) for k in range(50)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    with pytest.raises(ValueError, match="both classes"):
        corpus_pipeline.run(spark, str(tmp_path))


def test_rows_with_one_id_leave_one(spark, documents, tmp_path):
    rows = rows_of(["some words that stand alone here", "others that are of no concern"])
    docs = spark.createDataFrame(rows + rows[:1] + [(None, *rows[0][1:])] * 2, documents.schema)
    kept = corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path)).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 0, 1, 2]


def test_stages_delete_what_they_stored_on_the_way(spark, documents, tmp_path):
    runs = os.path.dirname(fresh_dir(spark, "none").removeprefix("file:"))
    before = set(os.listdir(runs)) if os.path.exists(runs) else set()
    out = corpus_pipeline.without_repeats(spark, documents, str(tmp_path))
    left = {x.rsplit("-", 1)[0] for x in set(os.listdir(runs)) - before}
    assert left == {"numbered-rows", "repeated-spans"} and out.count() == documents.count()
