import numpy as np
import pytest
from pyspark.sql import functions as F

from loyalspark.llm import queries
from loyalspark.llm.exact_dedup import PerfectHash, exact_duplicates
from loyalspark.llm.warc_archive import read_archive, record_bytes, write_archive
from loyalspark.session import new_work_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_queries_equal_their_sql(spark, data_root, against_sql, folder):
    path = f"{data_root}/{folder}"
    against_sql(queries.archived_pages(spark, path), queries.ARCHIVED_PAGES_SQL, path, "pages")
    against_sql(queries.duplicate_texts(spark, path), queries.DUPLICATE_TEXTS_SQL, path, "documents")


def test_perfect_hash_is_minimal():
    digests = np.random.default_rng(0).integers(0, 256, (5000, 32), dtype=np.uint8)
    assert sorted(PerfectHash(digests).slots(digests)) == list(range(5000))
    assert PerfectHash(digests[:0]).slots(digests[:3]).tolist() == [-1, -1, -1]


def test_exact_duplicates_of_odd_rows(spark):
    rows = [(1, "a  b", "x"), (2, "a\tb", None), (None, "a b", "x"), (None, "lone", "x"), (3, None, "x"),
            (4, "", "x"), (5, "a b", "x"), (5, "a b", "x"), (6, " ", "x"), (7, "é" * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    for history in (F.col("doc_id") < 3, F.lit(False), F.lit(True)):
        got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs, history).collect()}
        assert got == {(1, 1, 5, True), (2, 1, 5, False), (None, 1, 5, False), (5, 1, 5, False), (None, None, 1, True),
                       (3, 3, 2, True), (4, 3, 2, False), (6, 6, 1, True), (7, 7, 1, True)}
    assert exact_duplicates(docs.limit(0), F.lit(True)).count() == 0


def test_archive_gives_the_records_back(spark):
    long = "<p>é</p>" * 30
    rows = [(3, "http://a", long), (1, None, long), (2, "http://b", "short"), (4, "http://b", "short"), (5, "u", None),
            (None, "http://c", long)]
    folder = new_work_dir(spark, "warc-test")
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
    records = read_archive(spark, folder).withColumn("record", record_bytes())
    found = {r.page_id: r for r in records.collect()}
    for page, url, html in rows:
        r = found[page]
        assert bytes(r.payload).decode() == (html or "") and r.verified
        assert (f"WARC-Target-URI: {url}\r\n" in r.header) == (url is not None)
        revisit = html == long and page != 1
        body = b"" if revisit else (html or "").encode()
        assert bytes(r.record) == r.header.encode() + body + b"\r\n\r\n"
        assert f"Content-Length: {len(body)}\r\n" in r.header
        assert ("WARC-Refers-To: <urn:page:1>\r\n" in r.header) == revisit
