"""Steps from raw documents to training sequences, each ``(spark, docs, data_dir)`` to a table.

Extra columns of the documents are kept whatever their names are.  Null and empty texts are
documents like others: not toxic, equal to each other, near to none.  Rows that share an id, or have
none, are told apart by their text.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalspark.llm import queries
from loyalspark.llm.exact_dedup import normalised
from loyalspark.llm.mixing import mix_sources
from loyalspark.llm.near_dedup import document_key, near_groups
from loyalspark.llm.packing import pack_documents
from loyalspark.llm.toxicity import fit_toxicity

BLOCK = 16  # documents of one source that follow each other in the mix
ORDER = "mix_position"


def _held(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns beside the whole row as ``row``, so that no other name can clash."""
    return docs.select(*columns, F.struct(*(docs[c] for c in docs.columns)).alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text alone does not look toxic."""
    model = fit_toxicity(docs, queries.table(spark, data_dir, "labels"))
    return model.keep(docs, below=queries.TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for every group of equal texts."""
    dropped = queries.duplicates_by_age(docs).where("NOT kept").select(F.col("doc_id").alias("id"), "text_sha256").distinct()
    keyed = _held(docs, "doc_id", "text").withColumn("digest", F.sha2(normalised(F.col("text")), 256))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("text_sha256"))
    return keyed.join(dropped, same, "left_anti").dropDuplicates(["doc_id", "digest"]).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for every group that shares at least 80 percent of its 5-word shingles."""
    held = _held(docs, "doc_id", "text")
    repeated = held.groupBy(F.col("doc_id").alias("id")).count().where("count > 1 AND id IS NOT NULL").select("id")
    own = held.join(repeated, F.col("doc_id") == F.col("id"), "left").select(
        F.when(F.col("id").isNull(), F.col("doc_id")).alias("doc_id"), "text", "row")
    dropped = near_groups(own, words=5, percent=80).where("id <> component").select("id").distinct()
    return (own.withColumn("key", document_key()).join(dropped, F.col("key") == F.col("id"), "left_anti")
            .dropDuplicates(["key"]).select("row.*"))


def order_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents in an order that keeps every source to its target weight, numbered as ``mix_position``.

    The numbers of an earlier mix are replaced.
    """
    keyed = _held(docs.drop(ORDER), "doc_id", "text", "source").withColumn("key", F.xxhash64("doc_id", "text"))
    mix = mix_sources(keyed.select(F.col("key").alias("doc_id"), "source"), block=BLOCK).select(
        F.col("doc_id").alias("key"), (F.col("slot") * BLOCK + F.col("place")).alias("position")).dropDuplicates(["key"])
    return keyed.select("key", "row").join(mix, "key").orderBy("position").select("row.*", F.col("position").alias(ORDER))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of at most 1024 tokens made of whole documents, in the order of the mix."""
    return pack_documents(docs, queries.tokenizer_path(), order=ORDER)
