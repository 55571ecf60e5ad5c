"""Runnable jobs over the corpus tables of a data folder, one function ``(spark, data_dir)`` each."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalspark.llm import places
from loyalspark.llm.exact_dedup import exact_duplicates
from loyalspark.llm.fill_in_middle import fill_in_middle, restored_text
from loyalspark.llm.license_scan import fit_license_model, license_notices
from loyalspark.llm.manifest import prove_documents, write_manifest
from loyalspark.llm.mixing import mix_sources
from loyalspark.llm.near_dedup import near_duplicates
from loyalspark.llm.packing import pack_documents
from loyalspark.llm.simhash import simhash_groups
from loyalspark.llm.substring_dedup import remove_repeated_passages
from loyalspark.llm.suffix_dedup import remove_repeated_bytes
from loyalspark.llm.toxicity import fit_toxicity
from loyalspark.llm.vector_search import nearest
from loyalspark.llm.warc_archive import header_field, write_archive
from loyalspark.session import new_work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 20 words seen earlier are removed."""
    cleaned = remove_repeated_passages(table(spark, data_dir, "documents"), window=20)
    return cleaned.select(places.doc_id_of().alias("doc_id"), "n_words", "n_removed",
                          F.sha2("kept_text", 256).alias("kept_sha256"))


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for every group of equal texts; the older half of the ids is the archive."""
    return duplicates_by_age(table(spark, data_dir, "documents"))


def duplicates_by_age(docs: DataFrame) -> DataFrame:
    middle = docs.agg(F.expr("min(doc_id) + (max(doc_id) - min(doc_id)) div 2")).first()[0]
    return exact_duplicates(docs, F.col("doc_id") <= F.lit(middle))


DUPLICATE_TEXTS_SQL = r"""
WITH hashed AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM hashed WINDOW same AS (PARTITION BY text_sha256)
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records, read the archive back and describe each record."""
    folder = new_work_dir(spark, "warc")
    write_archive(table(spark, data_dir, "pages"), folder)
    payloads = (spark.read.parquet(f"{folder}/payloads")
                .select("digest", F.octet_length("payload").cast("long").alias("payload_bytes"),
                        F.sha2("payload", 256).alias("payload_digest")))
    refers_to = F.regexp_extract(header_field("WARC-Refers-To"), r"<urn:page:(-?\d+)>", 1)
    return spark.read.parquet(f"{folder}/headers").join(payloads, "digest").select(
        "page_id", "payload_bytes", "payload_digest", header_field("WARC-Type").alias("record_type"),
        F.when(refers_to != "", refers_to.cast("long")).alias("refers_to"))


ARCHIVED_PAGES_SQL = """
WITH p AS (SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
           FROM pages),
     f AS (SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id FROM p)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 100 AND page_id <> first_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN payload_bytes >= 100 AND page_id <> first_id THEN first_id END AS refers_to
FROM f
"""


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once strings of 200 bytes that occur more than once are removed."""
    cleaned = remove_repeated_bytes(table(spark, data_dir, "documents"), window=200)
    return cleaned.select(places.doc_id_of().alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                          F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their 4-word shingles."""
    return near_duplicates(table(spark, data_dir, "documents"), words=4, percent=80)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as sequences of at most 1024 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_path())


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which documents of all sources are read, large sources held back."""
    return mix_sources(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


TOXIC_FROM = 0.3
HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 4 = 2"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned without the held-out quarter of the labels."""
    documents = table(spark, data_dir, "documents")
    model = fit_toxicity(documents, table(spark, data_dir, "labels").where(f"NOT {HELD_OUT}"))
    return model.score(documents).select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score",
                                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def license_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All licence notices in documents, with their family."""
    documents = table(spark, data_dir, "documents")
    return license_notices(documents, fit_license_model(documents))


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a training text, half of them cut so that their middle comes last, and the text rebuilt from it."""
    cut = fill_in_middle(table(spark, data_dir, "documents"), seed=42, percent=50, suffix_first=80)
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored_text(), 256).alias("restored_sha256"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints differ in at most four bits."""
    return simhash_groups(table(spark, data_dir, "documents"), words=4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def proven_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document against the manifest of its table, with a fifth of the texts altered on their way."""
    folder = new_work_dir(spark, "manifest")
    altered = F.when(F.expr("crc32(CAST(doc_id AS STRING)) % 5 = 0"), F.translate("text", ascii_uppercase, ascii_lowercase))
    write_manifest(table(spark, data_dir, "documents"), folder, received=altered.otherwise(F.col("text")))
    return prove_documents(spark, folder).select(
        "doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", "verified")
