"""Small corpora, made up for these tests, with the odd rows that real ones hold."""

import random

import pytest
from pyspark.sql import types as T

WORDS = [a + b for a in "ka lo mi ne su ta vi zo Ré да".split() for b in "r n st ll m p".split()]

#: Columns beyond doc_id and text bear names that the operators use themselves.
DOCUMENT = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
                         T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()), T.StructField("row", T.StringType()),
                         T.StructField("score", T.StringType()), T.StructField("key", T.StringType()), T.StructField("length", T.StringType())])


def sentence(draw: random.Random, n: int) -> str:
    return "".join(draw.choice(WORDS) + draw.choice([" ", " ", " ", "  ", "\n", "\t", " "]) for _ in range(n))


def rows_of(texts: list[str | None], first: int = 1) -> list[tuple]:
    return [(k, x, "en", f"host{k % 3}", len(x or ""), "r", None, "k", "l") for k, x in enumerate(texts, first)]


def corpus() -> list[tuple]:
    draw = random.Random(5)
    passage, line = sentence(draw, 60), " ".join(draw.choices(WORDS, k=15))
    texts: list[str | None] = [sentence(draw, draw.choice([3, 12, 40, 120, 300])) for _ in range(60)]
    texts += [f"{sentence(draw, 30)}{passage}{sentence(draw, 20)}" for _ in range(6)]
    texts += [f"{line}\n{sentence(draw, 25)}" for _ in range(30)]
    base = sentence(draw, 200).split(" ")
    for _ in range(12):  # near copies, some just beyond the threshold
        changed = list(base)
        for k in draw.sample(range(len(base)), draw.choice([1, 2, 5, 9])):
            changed[k] = draw.choice(WORDS)
        texts.append(" ".join(changed))
    texts += [texts[3]] * 4 + [texts[61].upper()]
    texts += [None, None, "", " \n\t ", "one", "One", "a b c", "a b c", "x" * 5000, sentence(draw, 9000), f"{passage} {passage}", "w " * 200, "  wide　space ", "\0 zero"]
    rows = rows_of(texts)
    return rows + [rows[0], rows[70], (None, texts[5], None, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def documents(spark):
    return spark.createDataFrame(corpus(), DOCUMENT).repartition(5)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENT)
