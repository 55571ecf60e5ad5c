"""A content-addressed web archive.

Payload bytes are stored once under their SHA-256; the exact WARC header of every record is stored
apart and names its payload by that digest.  A join gives the original records back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_FROM = 100  # bytes; smaller payloads are always archived as responses
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``page_id``, ``url`` and ``html`` as WARC records under ``folder``.

    Of pages with equal payloads of at least ``REVISIT_FROM`` bytes, the smallest ``page_id`` becomes
    a response and the others revisit it.  Null html is an empty payload; a null url leaves out the
    target URI; a null ``page_id`` sorts after all others.  Rows that repeat the winning id are all
    responses.  An empty table gives an empty archive.  Other columns are not kept.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select("page_id", "url", F.sha2(payload, 256).alias("digest"),
                           F.octet_length(payload).cast("long").alias("length"))
    firsts = records.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    revisit = (F.col("length") >= REVISIT_FROM) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record_id = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(">"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(F.col("page_id"))),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", record_id(F.col("first_id"))),
                                 line("WARC-Profile", F.lit(_PROFILE)))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("length")).cast("string")),
        F.lit("\r\n"))
    records.join(firsts, "digest").select("page_id", "digest", head.alias("header")).write.parquet(f"{folder}/headers")
    # Equal payloads meet by digest; a partial aggregate keeps one of them per task first.
    (pages.select(payload.alias("payload")).groupBy(F.sha2("payload", 256).alias("digest"))
     .agg(F.any_value("payload").alias("payload")).write.parquet(f"{folder}/payloads"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archived records: ``page_id``, ``header``, ``payload`` and whether its digest was ``verified``."""
    payloads = spark.read.parquet(f"{folder}/payloads")
    checked = payloads.withColumn("verified", F.sha2("payload", 256) == F.col("digest"))
    return spark.read.parquet(f"{folder}/headers").join(checked, "digest", "left")


def header_field(name: str):
    """The value of a WARC header line, or null where the record has none."""
    value = F.regexp_extract("header", rf"\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(value != "", value)


def record_bytes():
    """A record as it stands in a WARC file: header, block and the blank lines that end it."""
    block = F.when(header_field("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return F.concat(F.encode("header", "UTF-8"), block, F.lit(b"\r\n\r\n"))
