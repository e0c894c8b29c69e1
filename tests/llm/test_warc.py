import base64
import gzip
import hashlib
import os

from pyspark.sql import functions as F

from salesmart.llm.warc import _with_originals, archived_pages, read_archives, resolve_revisits, write_archives

#: Made-up captures: equal, null, empty, non-ASCII and large payloads.
PAGES = [(7, "http://a.example/1", "<p>same</p>"), (3, "http://a.example/2", "<p>same</p>"), (9, None, "<p>same</p>"), (4, "http://b.example/ x", None),
         (5, "http://b.example/", ""), (6, "http://c.example/", "é\r\n\r\nWARC/1.1\r\n\0"), (1, "http://c.example/2", "big " * 5_000_000), (8, "x", " ")]


def test_records_read_back_with_their_originals(spark, tmp_path):
    spark.createDataFrame(PAGES, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: r for r in archived_pages(spark, str(tmp_path)).collect()}
    payloads = {k: (x or "").encode() for k, _, x in PAGES}
    first = {x: min(k for k in payloads if payloads[k] == x) for x in payloads.values()}
    assert len(got) == len(PAGES)
    for k, x in payloads.items():
        assert (got[k].payload_bytes, got[k].payload_digest) == (len(x), base64.b32encode(hashlib.sha1(x).digest()).decode())
        assert (got[k].record_type, got[k].refers_to) == (("response", None) if first[x] == k else ("revisit", first[x]))


def test_archives_are_plain_gzip_and_resolve(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("digest", F.lit("extra"))
    write_archives(pages.withColumn("payload", F.col("html").cast("binary")), str(tmp_path / "warc"))
    files = [os.path.join(tmp_path, "warc", x) for x in os.listdir(tmp_path / "warc") if x.startswith("part-")]
    whole = b"".join(gzip.open(x).read() for x in files)
    assert whole.count(b"WARC-Record-ID") == len(PAGES)
    resolved = resolve_revisits(read_archives(spark, str(tmp_path / "warc"))).collect()
    assert {r.page_id: bytes(r.payload) for r in resolved} == {k: (x or "").encode() for k, _, x in PAGES}


def test_no_captures(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).count() == 0


def test_missing_and_repeated_ids_stay_records_of_their_own(spark, tmp_path):
    rows = [(None, "a", "x"), (None, "b", "x"), (2, "c", "x"), (2, "d", "x"), (2, "e", "y"), (5, "f", "x"), (5, "f", "x"), (5, "g", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(pages.withColumn("payload", F.col("html").cast("binary")), str(tmp_path / "warc"))
    got = sorted(((r.page_id or 0, r.url, r.refers_to or 0) for r in read_archives(spark, str(tmp_path / "warc")).collect()))
    assert got == [(0, "a", 0), (0, "b", 0), (2, "c", 0), (2, "d", 0), (2, "e", 0), (5, "f", 2), (5, "f", 2), (5, "g", 0)]


def test_payloads_move_once(spark):
    captures = spark.createDataFrame([(1, "d", b"x")], "page_id long, digest string, payload binary")
    revisits = spark.createDataFrame([(1, "d", 0)], "page_id long, digest string, original long").hint("merge")
    for files in (1, 3, 100):
        plan = _with_originals(captures, revisits, files)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange ") == 2, plan  # one for each side of the join
