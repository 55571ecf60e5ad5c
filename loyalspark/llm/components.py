"""Connected components of a link table, kept distributed throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalspark.session import new_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read again, which cuts its lineage."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id in links ``a``, ``b``.

    Every step takes the smallest label among the neighbours and then the label of that label, so
    the steps grow with the logarithm of a component's diameter.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "labels")
    while True:
        near = (both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("component").alias("near")))
        step = labels.join(near, labels.id == near.a).select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        parent = labels.select(F.col("id").alias("component"), F.col("component").alias("further"))
        step = stored(step.join(parent, "component").select(
            "id", F.least("component", "further").alias("component"), "old"), "labels")
        labels = step.select("id", "component")
        if step.where("component <> old").isEmpty():
            return labels
