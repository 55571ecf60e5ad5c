"""From raw documents to training sequences.

Every stage takes ``(spark, docs, data_dir)``; its result is written and read again as the next
stage's documents.  All but the last keep the columns of ``documents``; source mixing adds the
``mix_position`` by which packing orders its sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loyalspark.llm import queries
from loyalspark.llm.components import stored
from loyalspark.llm.stages import drop_copies, drop_near_copies, drop_toxic, order_by_weight, pack_sequences

STAGES = [("toxicity", drop_toxic), ("exact_dedup", drop_copies), ("near_dedup", drop_near_copies),
          ("source_mix", order_by_weight), ("packing", pack_sequences)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = queries.table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
