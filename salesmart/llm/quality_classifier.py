"""Quality classifier: naive Bayes features under a linear support vector machine.

Every document is the set of its hashed n-grams of words and of word shapes.
Each n-gram's indicator is scaled by the log ratio of its smoothed counts in
the two classes; a linear hinge-loss model over the scaled indicators is then
fitted by dual coordinate descent, and its margin is turned into a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import table
from salesmart.llm.words import SpanHash, Words, different, mix, row_groups, text_bytes

#: N-grams are hashed into 2 ** FEATURE_BITS indicators; the last one is always on.
FEATURE_BITS = 18

#: Byte classes of a word's shape: other, a-z, A-Z, 0-9, ASCII punctuation by its own code, letters beyond ASCII.
_CLASS = np.zeros(256, np.uint64)
_CLASS[33:127] = np.arange(33, 127)
_CLASS[48:58], _CLASS[65:91], _CLASS[97:123], _CLASS[128:] = 1, 2, 3, 3


def _shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """A hash of each word's first and last bytes' classes, its length class and whether it repeats the word before."""
    data, last = words.data, words.ends - 1
    size = np.minimum(np.log2(words.ends - words.starts + 1), 5).astype(np.uint64)
    again = np.zeros(len(words), np.uint64)
    again[1:] = hashes[1:] == hashes[:-1]
    again[words.first[:-1][words.counts > 0]] = 0
    out = _CLASS[data[words.starts]]
    for part in (_CLASS[data[np.maximum(last - 1, words.starts)]], _CLASS[data[last]], size, again):
        out = out * np.uint64(131) + part
    return mix(out + np.uint64(1 << 40))


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different indicators of each text, row by row, and their row offsets."""
    words = Words(data, offsets)
    plain = words.hashes()
    rows, found = [], []
    row = words.rows()
    for values, sizes in ((plain, (1, 2)), (_shapes(words, plain), (1, 2, 3))):
        sums = SpanHash(values, 1)
        for n in sizes:
            at = words.windows(n)
            rows.append(row[at])
            found.append(sums.spans(at, at + n) >> np.uint64(64 - FEATURE_BITS))
    n = len(offsets) - 1
    rows.append(np.arange(n))
    found.append(np.full(n, (1 << FEATURE_BITS) - 1, np.uint64))
    keys = different((np.concatenate(rows).astype(np.uint64) << np.uint64(FEATURE_BITS)) | np.concatenate(found))
    ids = (keys & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int32)
    return ids, np.searchsorted(keys, np.arange(n + 1, dtype=np.uint64) << np.uint64(FEATURE_BITS))


def fit(ids: np.ndarray, offsets: np.ndarray, labels: np.ndarray, smoothing: float = 1.0, cost: float = 1.0,
        epochs: int = 20) -> np.ndarray:
    """Weights of all indicators, then the slope and intercept that turn a margin into log-odds.

    A row's indicators are scaled by one over the square root of their number.
    """
    size = 1 << FEATURE_BITS
    y = np.where(labels > 0, 1.0, -1.0)
    per_row = np.diff(offsets)
    positive = np.repeat(y > 0, per_row)
    up = np.bincount(ids[positive], minlength=size) + smoothing
    down = np.bincount(ids[~positive], minlength=size) + smoothing
    ratio = np.log(up / ((y > 0).sum() + 2 * smoothing)) - np.log(down / ((y < 0).sum() + 2 * smoothing))
    ratio[-1] = 1.0
    scale = 1 / np.sqrt(per_row)
    values = ratio[ids] * np.repeat(scale, per_row)
    norms = np.maximum(np.add.reduceat(values * values, offsets[:-1]), 1e-12)
    # Both classes weigh the same in total.
    limit = cost * len(y) / (2 * np.where(y > 0, (y > 0).sum(), (y < 0).sum()))
    weights, dual = np.zeros(size), np.zeros(len(y))
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(y)):
            at = slice(offsets[i], offsets[i + 1])
            slope = y[i] * (weights[ids[at]] @ values[at]) - 1
            new = min(max(dual[i] - slope / norms[i], 0.0), limit[i])
            if new != dual[i]:
                weights[ids[at]] += (new - dual[i]) * y[i] * values[at]
                dual[i] = new
    margins = np.add.reduceat(weights[ids] * values, offsets[:-1])
    a, b = _logistic(margins, y)
    return np.concatenate([weights * ratio, [a, b]])


def _logistic(margins: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve over margins, by Newton's method with softened targets."""
    n_up, n_down = (y > 0).sum(), (y < 0).sum()
    target = np.where(y > 0, (n_up + 1) / (n_up + 2), 1 / (n_down + 2))
    x, beta = np.stack([margins, np.ones_like(margins)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta = beta + np.linalg.solve(hessian, x.T @ (target - p) - 1e-3 * beta)
    return float(max(beta[0], 0.1)), float(beta[1])


def score(model: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    ids, at = features(data, offsets)
    margins = np.add.reduceat(model[ids], at[:-1]) / np.sqrt(np.diff(at))
    return 1 / (1 + np.exp(-np.clip(model[-2] * margins + model[-1], -30, 30)))


def _fitter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, sizes, labels = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [np.zeros(0)]
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for a, b in row_groups(offsets):
            found, at = features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            ids.append(found)
            sizes.append(np.diff(at))
        labels.append(batch.column("label").to_numpy(zero_copy_only=False))
    y = np.concatenate(labels)
    if 0 < (y > 0).sum() < len(y):
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        yield pa.RecordBatch.from_pydict({"model": [fit(np.concatenate(ids), offsets, y).astype(np.float32).tobytes()]})


def training_rows(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """The texts and labels that `train` fits, in one partition and always in the same order."""
    chosen = (labels.select("doc_id", "label").dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    # The chosen ids number `rows` at most, whatever the size of the corpus.
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    # A shuffle, so that all tasks read the corpus and only the chosen rows move.
    return known.repartition(1).sortWithinPartitions("doc_id", "text").select("text", "label")


def both_classes(docs: DataFrame, labels: DataFrame) -> bool:
    """Whether `docs` holds documents that `labels` calls good and others that it calls bad, held-out ones aside."""
    seen = labels.filter(~held_out(F.col("doc_id"))).join(docs.select("doc_id"), "doc_id", "left_semi")
    return {r[0] for r in seen.select(F.col("quality") > 0).dropna().distinct().collect()} == {True, False}


def train(docs: DataFrame, labels: DataFrame, rows: int = 12_000) -> np.ndarray:
    """A model fitted on at most `rows` labelled documents, those with the smallest hashes of their ids.

    `labels` has doc_id and label (0 or 1); rows with nulls are left out.
    Without documents of both classes the model scores everything 0.5.
    """
    found = training_rows(docs, labels, rows).mapInArrow(_fitter, "model binary").collect()
    return np.frombuffer(found[0][0], np.float32) if found else np.zeros((1 << FEATURE_BITS) + 2, np.float32)


def scorer(model: np.ndarray) -> Callable[[Column], Column]:
    """A column function giving each text's probability of the upper class; null texts score as empty ones."""
    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        return pa.array(np.concatenate([np.zeros(0)] + [
            score(model, data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]) for a, b in row_groups(offsets)]))
    return probability


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in four, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality(docs: DataFrame, labels: DataFrame, rows: int = 12_000) -> Callable[[Column], Column]:
    """A column function giving each text's quality from 0 to 1, fitted on `docs` with `labels` (doc_id, quality).

    Labels of held-out documents are never read.
    """
    return scorer(train(docs, labels.select("doc_id", F.col("quality").alias("label")).filter(~held_out(F.col("doc_id"))), rows))


def classify(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, rows: int = 12_000) -> DataFrame:
    """`docs` with added columns held_out, score (0 to 1) and predicted (1 from `threshold` on).

    `labels` has doc_id and quality; labels of held-out documents are never
    read.  Null and empty texts are scored too; repeated rows score alike.
    """
    probability = quality(docs, labels, rows)
    return (docs.withColumn("held_out", held_out(docs["doc_id"])).withColumn("score", probability(docs["text"]))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents of a folder of tables."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return classify(docs, table(spark, folder, "labels")).select("doc_id", "held_out", "score", "predicted")
