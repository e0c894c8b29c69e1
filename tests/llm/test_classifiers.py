"""Held-out accuracy of the two trained operators, on rows whose classes the test sets."""

import random

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import functions as F

from salesmart.llm.language import identify
from salesmart.llm.quality_classifier import classify, train, training_rows
from tests.llm.conftest import rows_of, sentence

#: Common words of two languages, enough to tell made-up sentences apart.
ENGLISH = "the of and to in is was for that with his they this have from".split()
GERMAN = "der die und das ist nicht ein ich mit den von sich auf wird".split()


def test_quality_of_held_out_documents(spark, documents):
    draw = random.Random(2)
    good = [sentence(draw, 80) for _ in range(300)]
    bad = [" ".join(draw.choice(["BUY", "$$$", "click", "!!!", draw.choice(["kar", "lon"])]) for _ in range(80)) for _ in range(300)]
    rows = rows_of(good + bad + [None, ""])
    labels = [(k, int(k <= 300)) for k in range(1, 601)] + [(None, 1), (3, None)]
    docs = spark.createDataFrame(rows, documents.schema)
    got = classify(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    tested = [r for r in got if r.held_out and r.doc_id <= 600]
    assert len(tested) > 100 and sum(r.predicted == (r.doc_id <= 300) for r in tested) >= 0.97 * len(tested)


def test_training_reads_documents_in_all_tasks(spark, documents):
    labels = spark.createDataFrame([(k, k % 2) for k in range(1, 100)], "doc_id long, label int")

    def partitions_read(batches):
        for batch in batches:
            yield batch.append_column("task", pa.array([TaskContext.get().partitionId()] * len(batch), pa.int32()))

    read = documents.select("doc_id", "text").mapInArrow(partitions_read, "doc_id long, text string, task int")
    marked = read.select("doc_id", F.concat_ws(" ", "text", F.lit("task"), "task").alias("text"))
    texts = training_rows(marked, labels, 1000).collect()
    assert len({r.text.rsplit(" ", 1)[1] for r in texts}) == 5
    orders = [train(documents.repartition(n), labels) for n in (2, 7)]
    assert (orders[0] == orders[1]).all()


def test_quality_without_labels_or_documents(spark, documents, no_documents):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in classify(documents, none).collect()} == {0.5}
    assert classify(no_documents, none).count() == 0


def test_language_of_mixed_declarations(spark, documents):
    draw = random.Random(4)
    texts = [" ".join(draw.choices(ENGLISH if k % 2 else GERMAN, k=40)) for k in range(1, 401)]
    rows = spark.createDataFrame(rows_of(texts + [None, "123 456"]), documents.schema)
    wrong = F.col("doc_id") % 10 == 0  # these declare the other language or none
    said = F.when(wrong, F.when(F.col("doc_id") % 20 == 0, "en")).when(F.col("doc_id") % 2 == 1, "en-GB").otherwise("DE")
    got = identify(rows.withColumn("lang", said)).collect()
    assert len(got) == 402
    assert sum(r.language == ("en" if r.doc_id % 2 else "de") and r.kept for r in got if r.doc_id <= 400) >= 396
    assert not any(r.kept for r in got if r.doc_id > 400)


def test_rare_and_unknown_languages(spark, documents):
    draw = random.Random(6)
    rare, strange = "yksi kaksi kolme neljä viisi kuusi hän oli mutta kun niin".split(), "один два три это как что она был".split()
    texts = [" ".join(draw.choices(ENGLISH, k=40)) for _ in range(14_000)] + [" ".join(draw.choices(rare, k=40)) for _ in range(10)]
    texts += [" ".join(draw.choices(strange, k=40)) for _ in range(3)]
    said = F.when(F.col("doc_id") <= 14_000, "en").when(F.col("doc_id") <= 14_010, "fi")
    got = identify(spark.createDataFrame(rows_of(texts), documents.schema).withColumn("lang", said)).filter("doc_id > 13000").collect()
    assert {(r.language, r.kept) for r in got if r.doc_id <= 14_000} == {("en", True)}
    assert {(r.language, r.kept) for r in got if 14_000 < r.doc_id <= 14_010} == {("fi", True)}
    assert {(r.language, r.text_language, r.kept) for r in got if r.doc_id > 14_010} == {("und", "und", False)}


def test_every_declared_language_is_known(spark, documents):
    draw = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = [a + b for a in letters for b in letters[:10]][:250]
    tongues = {x: ["".join(draw.choices(letters, k=draw.choice([4, 5, 6]))) for _ in range(20)] for x in names}
    texts = [" ".join(draw.choices(tongues[names[k % 250]], k=40)) for k in range(1500)]
    said = F.element_at(F.lit(names), (F.col("doc_id") % 250 + 1).cast("int"))
    said = F.when(F.col("doc_id") % 3 == 0, F.concat(said, F.lit("_XX"))).otherwise(said)
    got = identify(spark.createDataFrame(rows_of(texts, 0), documents.schema).withColumn("lang", said)).collect()
    assert sum(r.kept and r.language == names[r.doc_id % 250] for r in got) >= 1490
    assert {r.language for r in got} == set(names)


def test_language_of_odd_documents(documents, no_documents):
    assert identify(documents).count() == documents.count()
    assert identify(no_documents).count() == 0
