"""Language identification by fusing evidence about each document.

Text gives likelihoods under byte-trigram models of the known languages.  The
language its markup declares is weighed by how often such declarations agree
with the text over the whole corpus, and the prior comes from the document's
host: its own text evidence, smoothed towards that of its address suffix, which
is smoothed towards the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import table, written
from salesmart.llm.words import mix, row_groups, text_bytes

#: Byte trigrams are hashed into 2 ** TRIGRAM_BITS counts for each language; with many languages into fewer, so that a model has 2 ** MODEL_BITS numbers at most.
TRIGRAM_BITS, MODEL_BITS = 16, 24

#: The language of texts that fit no model.
UNKNOWN = "und"

#: ASCII letters in lower case and all bytes beyond ASCII; everything else is a gap.
_LETTER = np.zeros(256, np.uint64)
_LETTER[65:91] = _LETTER[97:123] = np.arange(1, 27)
_LETTER[128:] = np.arange(27, 155)


def _language(declared: str) -> Column:
    """The language of a declaration such as "en-GB" or "pt_BR"."""
    return F.lower(F.split(F.trim(declared), "[-_]")[0])


def _trigrams(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hashed code of each trigram with a letter in its middle."""
    codes = np.zeros(len(data) + 2, np.uint64)
    codes[1:-1] = _LETTER[data]
    middle = np.flatnonzero(codes[1:-1])
    key = (codes[middle] << np.uint64(16)) | (codes[middle + 1] << np.uint64(8)) | codes[middle + 2]
    return np.searchsorted(offsets, middle, "right") - 1, (mix(key) & np.uint64(buckets - 1)).astype(np.int64)


def train(docs: DataFrame, text: str, declared: str, rows: int = 2_000) -> tuple[list[str], np.ndarray]:
    """Languages and their trigram log-probabilities, from about `rows` documents of each declared language.

    The rows are those whose hashed text falls into a share of the hash range
    that the language's number of documents sets.  Every declared language is
    modelled, however few documents declare it.
    """
    known = docs.select(F.col(text).alias("text"), _language(declared).alias("label")).dropna().filter("label != ''")
    sizes = known.groupBy("label").count().collect()
    buckets = 1 << min(TRIGRAM_BITS, MODEL_BITS - len(sizes).bit_length())
    if not sizes:
        return [UNKNOWN], np.full((1 << TRIGRAM_BITS, 1), -np.log(1 << TRIGRAM_BITS), np.float32)
    limits = docs.sparkSession.createDataFrame([(r["label"], int(min(1.0, rows / r["count"]) * (1 << 40))) for r in sizes], "label string, below long")
    chosen = known.join(F.broadcast(limits), "label").filter(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) <= F.col("below")).select("text", "label")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = np.array(batch.column("label").to_pylist(), dtype=object)
            data, offsets = text_bytes(batch.column("text"))
            for a, b in row_groups(offsets):
                row, key = _trigrams(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], buckets)
                for label in set(labels[a:b]):
                    counts[label] = counts.get(label, 0) + np.bincount(key[(labels[a:b] == label)[row]], minlength=buckets)
        for label, found in counts.items():
            yield pa.RecordBatch.from_pydict({"label": [label], "counts": [found.astype(np.float32).tobytes()]})

    # All tasks read the corpus; only the sample moves, each language to one task.
    found = sorted(chosen.repartition("label").mapInArrow(count, "label string, counts binary").collect())
    if not found:
        return [UNKNOWN], np.full((1 << TRIGRAM_BITS, 1), -np.log(1 << TRIGRAM_BITS), np.float32)
    table_ = np.stack([np.frombuffer(r["counts"], np.float32) for r in found]) + 0.5
    return [r["label"] for r in found], np.log(table_ / table_.sum(1, keepdims=True)).T.astype(np.float32).copy()


def _fits(model: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each language, the mean log-probability that its texts exceed, and the allowance for a text of one trigram.

    The limit lies halfway between what the model expects of its own language
    and blind guessing; the allowance is three standard deviations.
    """
    logs = model.astype(np.float64)
    # Trigrams that the training texts lack count for nothing here, or small models would fit everything.
    seen = np.exp(logs) - np.exp(logs.min(0)) + 1e-12
    seen /= seen.sum(0)
    mean = (seen * logs).sum(0)
    spread = np.sqrt(np.maximum((seen * logs * logs).sum(0) - mean * mean, 0))
    return (mean - np.log(len(model))) / 2 - 1e-3, 3 * spread


def _text_evidence(model: np.ndarray, temper: float) -> Callable[[Column], Column]:
    """A column function giving each text's posterior under a flat prior, and its number of letters.

    A language whose model doesn't fit the text gets 0.
    """
    limit, allowance = _fits(model)
    kind = pa.struct([("evidence", pa.list_(pa.float64())), ("letters", pa.int64())])

    def run(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        parts = []
        for a, b in row_groups(offsets):
            row, key = _trigrams(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], len(model))
            at = np.searchsorted(row, np.arange(b - a + 1))
            full = at[1:] > at[:-1]
            logs, fits = np.zeros((b - a, model.shape[1])), np.ones((b - a, model.shape[1]), bool)
            if full.any():
                sums, letters = _row_sums(model, row, key, b - a)[full], np.diff(at)[full][:, None]
                logs[full], fits[full] = sums * temper, sums / letters >= limit - allowance / np.sqrt(letters)
            shares = np.exp(np.maximum(logs - logs.max(1, keepdims=True), -30))
            shares = np.where(fits, shares / shares.sum(1, keepdims=True), 0)
            bounds = pa.array(np.arange(b - a + 1, dtype=np.int32) * model.shape[1])
            parts.append(pa.StructArray.from_arrays([pa.ListArray.from_arrays(bounds, pa.array(shares.ravel())), pa.array(np.diff(at))], fields=list(kind)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return F.arrow_udf(run, "evidence array<double>, letters long")


def _row_sums(model: np.ndarray, row: np.ndarray, key: np.ndarray, rows: int, cells: int = 1 << 21) -> np.ndarray:
    """Log-probabilities of each row's trigrams under every language, summed in parts of about `cells` numbers."""
    sums, step = np.zeros((rows, model.shape[1])), max(1, cells // model.shape[1])
    for at in range(0, len(key), step):
        part = row[at:at + step]
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        sums[part[first]] += np.add.reduceat(model[key[at:at + step]], first, axis=0, dtype=np.float64)
    return sums


def _totals(names: int) -> list[Column]:
    return [F.sum(f"t{k}").alias(f"t{k}") for k in range(names)]


def _smoothed(counts: DataFrame, key: str, names: int, parent: list[Column], weight: float, out: str) -> DataFrame:
    """Shares of each language in a group, with `weight` pseudo-documents dealt as in its parent group."""
    total = F.aggregate(F.array(*[f"t{k}" for k in range(names)]), F.lit(float(weight)), lambda a, x: a + x)
    return (counts.withColumn("total", total).withColumn(out, F.array(*[(F.col(f"t{k}") + weight * parent[k]) / F.col("total") for k in range(names)]))
            .drop("total", *[f"t{k}" for k in range(names)]))


def identify(docs: DataFrame, text: str = "text", declared: str = "lang", host: str = "source", suffix: str | None = None,
             key: str = "doc_id", min_confidence: float = 0.5, temper: float = 0.3, weight: float = 20.0) -> DataFrame:
    """One row per document: `key`, language, confidence, text_language, letters and `kept`.

    A document is kept if it has letters and the fused posterior of its best
    language reaches `min_confidence`.  `key` may be any column, a struct of the
    whole document too.  A null or unknown declaration, host or
    suffix adds no evidence of its own; a null text is an empty one.  Ties
    between languages go to the first by name.  A text that fits the model of no
    language is in "und", an unknown one, with confidence 0.
    """
    labels, model = train(docs, text, declared)
    n = len(labels)
    names = F.array(*[F.lit(x) for x in labels])
    evidence = _text_evidence(model, temper)
    slim = docs.select(F.col(key).alias("doc"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                       (F.coalesce(F.col(suffix), F.lit("")) if suffix else F.lit("")).alias("suffix"),
                       _language(declared).alias("declared"), evidence(F.col(text)).alias("seen"))
    # Texts are read twice, here for the sums and below for the verdicts, so that they are never shuffled or stored.
    found = written(slim.groupBy("suffix", "host", "declared").agg(*[F.sum(F.col("seen.evidence")[k]).alias(f"t{k}") for k in range(n)]), "language-evidence")

    # Sums over the corpus: one row, and one for each known declaration.
    total = found.agg(*_totals(n)).first()
    everything = sum(x or 0 for x in total) + 1e-9
    corpus = [((x or 0) + 1 / n) / (everything + 1) for x in total]
    said = {r["declared"]: r for r in found.filter(F.col("declared").isin(labels)).groupBy("declared").agg(*_totals(n)).collect()}
    agrees = docs.sparkSession.createDataFrame(
        [(d, [float(((said[d][f"t{k}"] if d in said else 0) + 0.5) / ((total[k] or 0) + 0.5 * n)) for k in range(n)]) for d in labels], "declared string, declaration array<double>")

    suffixes = _smoothed(found.groupBy("suffix").agg(*_totals(n)), "suffix", n, [F.lit(x) for x in corpus], weight, "suffix_prior")
    hosts = found.groupBy("suffix", "host").agg(*_totals(n)).join(suffixes, "suffix")
    hosts = _smoothed(hosts, "host", n, [F.col("suffix_prior")[k] for k in range(n)], weight, "prior")
    hosts = written(hosts.select("suffix", "host", "prior"), "host-priors")

    fused = F.array(*[F.col("seen.evidence")[k] * F.col("prior")[k] * F.coalesce(F.col("declaration")[k], F.lit(1.0)) for k in range(n)])
    best = F.array_max("fused")

    def first(shares: str) -> Column:
        most = F.array_max(shares)
        return F.when(most > 0, F.element_at(names, F.array_position(shares, most).cast("int"))).otherwise(UNKNOWN)

    # One row for each modelled language.
    return (slim.join(hosts, ["suffix", "host"], "left").join(F.broadcast(agrees), "declared", "left").withColumn("fused", fused)
            .select(F.col("doc").alias(key), first("fused").alias("language"),
                    F.when(best > 0, best / F.aggregate("fused", F.lit(0.0), lambda a, x: a + x)).otherwise(0.0).alias("confidence"),
                    F.when(F.col("seen.letters") > 0, first("seen.evidence")).alias("text_language"),
                    F.col("seen.letters").alias("letters"))
            .withColumn("kept", (F.col("letters") > 0) & (F.col("confidence") >= min_confidence)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, with their declared language and source as further evidence."""
    return identify(table(spark, folder, "documents"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all web pages from their text, `lang` attribute, address suffix and host."""
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1))
    pages = table(spark, folder, "pages").select(
        "page_id", host.alias("host"), F.substring_index(host, ".", -1).alias("suffix"),
        F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([a-zA-Z]+)", 1).alias("lang"),
        F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ").alias("text"))
    return identify(pages, host="host", suffix="suffix", key="page_id")
