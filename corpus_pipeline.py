"""From raw documents to packed training sequences, one written table per stage.

Every stage takes documents (doc_id, text and any other columns).  Null texts
count as empty ones, and a table without rows gives one without rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.language import identify
from salesmart.llm.packing import pack, token_pieces
from salesmart.llm.quality_classifier import both_classes, quality
from salesmart.llm.repeats import remove_repeats
from salesmart.llm.similar import similar_documents
from salesmart.llm.tables import settled, table, written


def _columns(docs: DataFrame, **changed: Column) -> list[Column]:
    return [changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns]


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; repeated rows share their verdict.

    Raises ValueError when the table of labels doesn't have documents of both
    classes, since nothing can be learned then.
    """
    labels = table(spark, folder, "labels")
    if docs.isEmpty():
        return docs
    if not both_classes(docs, labels):
        raise ValueError("the quality classifier needs labelled documents of both classes")
    return docs.filter(quality(docs, labels)(F.col("text")) >= 0.7)


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that could be told, with that language in `lang`; those without letters go."""
    found = identify(docs.select(F.struct("*").alias("doc")), text="doc.text", declared="doc.lang", host="doc.source", key="doc")
    return found.filter("kept").select(*_columns(docs, lang=F.col("language")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones: four fifths of their five-word sequences are shared.

    The smallest doc_id stays; of rows that repeat one doc_id, one with the
    greatest text.  Rows without a doc_id belong to no group and stay.
    """
    groups = settled(lambda: similar_documents(docs, percent=80, shingle=5).filter("doc_id = component_id").select("doc_id").distinct(), "first-of-each-group")
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("rows")).filter("rows > 1 and doc_id is not null").select("doc_id")
    rows = docs.join(groups, "doc_id", "left_semi")
    several = rows.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.max_by(F.struct(*docs.columns), F.coalesce("text", F.lit(""))).alias("doc"))
    return (rows.join(repeated, "doc_id", "left_anti").unionByName(several.select(*_columns(docs)))
            .unionByName(docs.filter("doc_id is null")).select(*docs.columns))


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that stand in others, or elsewhere in the same one, too."""
    names = ["text" if c == "text" else f"c{k}" for k, c in enumerate(docs.columns)]  # none that remove_repeats adds
    left = remove_repeats(docs.toDF(*names))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*[changed.get(c, F.col(name)).alias(c) for c, name in zip(docs.columns, names)])


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents and their places in sequences of 2,048; packing.sequences() joins them up."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(token_pieces(docs, tokenizer))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", good_documents),
    ("language", known_languages),
    ("similar documents", one_of_each_group),
    ("repeated passages", without_repeats),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables; each reads what the one before it wrote."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
