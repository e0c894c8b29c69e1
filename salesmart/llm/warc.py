"""WARC archives in which repeated payloads are stored once.

Each capture becomes a record.  Of the captures with one payload, that with the
smallest id is the response; the others become revisit records that refer to it
and carry no payload.  Records are compressed one by one, as the format asks,
and written by Spark, so archives can lie in any store that Spark reaches.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import table, written
from salesmart.session import fresh_dir

_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:salesmart:capture")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _gzip(record: bytes) -> bytes:
    """A gzip member without its last byte, which is always zero.

    The text writer ends every row with a separator, here that zero byte.  It
    is the top byte of the record's length; for records of 16 MiB and more an
    empty member follows, whose length ends in zero.
    """
    def member(data: bytes) -> bytes:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        return packer.compress(data) + packer.flush()
    packed = member(record)
    return packed[:-1] if packed[-1] == 0 else packed + member(b"")[:-1]


def _record(key: int | None, url: str | None, payload: bytes, original: int | None, original_url: str | None, date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    header = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
              f"WARC-Record-ID: <urn:uuid:{uuid.uuid4() if key is None else uuid.uuid5(_NAMESPACE, str(key))}>", f"WARC-Date: {date}",
              f"WARC-Target-URI: {_one_line(url)}", f"WARC-Payload-Digest: sha1:{digest}"]
    if key is not None:
        header.append(f"X-Capture-ID: {key}")
    if original is not None:
        header += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <urn:uuid:{uuid.uuid5(_NAMESPACE, str(original))}>",
                   f"WARC-Refers-To-Target-URI: {_one_line(original_url)}", f"X-Refers-To-Capture-ID: {original}"]
    header += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _one_line(url: str | None) -> str:
    return re.sub(r"\s+", "%20", url or "") or "about:blank"


def _with_originals(captures: DataFrame, revisits: DataFrame, files: int) -> DataFrame:
    """`captures` beside what each revisits, in about `files` partitions; payloads move once.

    Spark joins in no fewer partitions than its setting: captures dealt to fewer
    would move again for the join, so these partitions are put together after it.
    """
    if files > int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        captures = captures.repartition(files, "page_id", "digest")
    return captures.join(revisits, ["page_id", "digest"], "left").coalesce(files)


def write_archives(captures: DataFrame, path: str, file_bytes: int = 64 << 20) -> None:
    """Write `captures` (page_id, url, payload binary) as archives of about `file_bytes` of payload each.

    Only ids, addresses and payload digests are shuffled by digest to find each
    payload's first capture; payloads move once to meet the result.  Null payloads
    are empty.  A capture without a page_id is a response that no other refers
    to.  Rows that repeat a page_id stay separate records; with the payload's
    smallest page_id, all of them are responses.
    """
    captures = captures.select("page_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload")).withColumn("digest", F.sha1("payload"))
    heads = captures.select("page_id", "url", "digest", F.length("payload").alias("bytes"))
    known = heads.filter("page_id is not null")
    # Written, so that Spark can split a payload that very many captures share.
    first = written(known.groupBy("digest").agg(F.min(F.struct("page_id", "url")).alias("first"), F.count("*").alias("copies")).filter("copies > 1"), "first-captures")
    revisits = (known.select("page_id", "digest").join(first, "digest").filter(F.col("page_id") != F.col("first.page_id"))
                .select("page_id", "digest", F.col("first.page_id").alias("original"), F.col("first.url").alias("original_url")).distinct())
    files = max(1, -(-(heads.agg(F.sum("bytes")).first()[0] or 0) // file_bytes))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "url", "payload", "original", "original_url")]
            for row in zip(*columns):  # one at a time: a payload can be large
                yield pa.RecordBatch.from_pydict({"record": pa.array([_gzip(_record(*(x.as_py() for x in row), date))], pa.binary())})

    joined = _with_originals(captures, revisits, files)
    (joined.mapInArrow(records, "record binary").select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", "\0").text(path))


def _members(data: memoryview, step: int = 1 << 16) -> Iterator[bytes]:
    """The contents of a file's gzip members, one after another."""
    at = 0
    while at < len(data):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if at >= len(data):
                raise ValueError("the archive ends inside a record")
            parts.append(unpacker.decompress(data[at:at + step]))
            at = min(at + step, len(data))
        at -= len(unpacker.unused_data)
        if record := b"".join(parts):
            yield record


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} doesn't match its payload digest")
    key, refers = fields.get("X-Capture-ID"), fields.get("X-Refers-To-Capture-ID")
    return {"page_id": int(key) if key else None, "url": fields["WARC-Target-URI"], "record_type": kind,
            "payload_digest": digest, "payload_bytes": int(re.search(rb"(?i)content-length: *(\d+)", http)[1]),
            "refers_to": int(refers) if refers else None, "payload": payload if kind == "response" else None}


_RECORD = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload_digest": pa.string(),
           "payload_bytes": pa.int64(), "refers_to": pa.int64(), "payload": pa.binary()}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in a folder, each checked against its digest.

    Revisit records have a null payload, and the size and digest of the payload
    that they stand for; see `resolve_revisits`.
    """
    names = [x for x in _RECORD if payloads or x != "payload"]
    schema = pa.schema([(x, _RECORD[x]) for x in names])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("content"):
                rows, size = [], 0
                for record in _members(memoryview(file.as_buffer())):
                    row = _parse(record)
                    rows.append({x: row[x] for x in names})
                    size += len(record) * payloads + 500
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    types = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    return (spark.read.format("binaryFile").load(path).select("content")
            .mapInArrow(records, ", ".join(f"{x} {types[_RECORD[x]]}" for x in names)))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """`records` of `read_archives` with the original response's payload in every revisit."""
    originals = records.filter("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("payload").alias("original"))
    return (records.join(originals, "refers_to", "left").withColumn("payload", F.coalesce("payload", "original"))
            .select(*records.columns))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as archives in a new shared folder and list the records read back."""
    path = fresh_dir(spark, "archives")
    pages = table(spark, folder, "pages")
    write_archives(pages.select("page_id", "url", F.col("html").cast("binary").alias("payload")), path)
    return read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
