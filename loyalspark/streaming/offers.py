"""Offers consumed from their topic as a stream and stored once each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalspark import schemas
from loyalspark.operators import campaigns as C
from loyalspark.plans.ledger import evaluate_offer_messages
from loyalspark.session import new_work_dir
from loyalspark.sources.tables import read_table, table_path


def consume_offers(source: DataFrame, members: DataFrame, stored: DataFrame, out_dir: str) -> DataFrame:
    """Read all offers waiting in ``source`` and return the stored offers, new ones included.

    Micro-batch N appends the offers not stored yet as ``treatments/batch_id=N`` and writes its
    refused messages with their reason to ``rejects/batch_id=N``.  A batch looks at earlier parts
    only and replaces its own, so running it twice changes nothing.
    """
    spark, table = source.sparkSession, f"{out_dir}/treatments"
    stored.write.mode("overwrite").parquet(f"{table}/batch_id=-1")

    def store(batch: DataFrame, batch_id: int) -> None:
        accepted, rejects = evaluate_offer_messages(batch, members)
        rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects/batch_id={batch_id}")
        earlier = spark.read.parquet(table).where(F.col("batch_id") < batch_id)
        C.new_treatments(earlier, accepted, "published_at").write.mode("overwrite").parquet(
            f"{table}/batch_id={batch_id}")

    (source.writeStream.foreachBatch(store).option("checkpointLocation", f"{out_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.parquet(table).select(*schemas.TREATMENTS.fieldNames())


def treatment_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored offers after consuming the offer topic: each key once, stored offers kept."""
    # As a pattern the path may name a single file; a plain path of a stream must be a folder.
    pattern = table_path(data_dir, "treatment_messages")[:-1] + "[t]"
    source = spark.readStream.schema(schemas.TREATMENT_MESSAGES).parquet(pattern)
    return consume_offers(source, read_table(spark, data_dir, "members"), read_table(spark, data_dir, "treatments"),
                          new_work_dir(spark, "offer-store"))
