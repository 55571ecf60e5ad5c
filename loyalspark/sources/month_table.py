"""Tables in month folders whose versions share the folders that did not change.

Every write goes to a run folder of its own, ``data/run=<id>/year=<y>/month=<m>``, and then adds
one file to the ``manifest``: a row for each month written, saying whether the run joins the month's
earlier folders or replaces them.  That file makes the new version visible, all months at once; a
run that stops before leaves folders that no version names.  Nothing is deleted or overwritten, so
readers finish on the version they started with, and any version can be read again.

The manifest holds calendar months and runs, never data, so the driver may read it.  One writer at
a time may write to a table.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MONTH = ["year", "month"]
MANIFEST_SCHEMA = ("version BIGINT, year INT, month INT, run STRING, replaces BOOLEAN, files BIGINT, "
                   "bytes BIGINT, largest BIGINT, position BIGINT")
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a null
FILE_BYTES = 128 * 1024 * 1024
COMPACTION_PASSES = 2


class MonthTable:
    """A table with the columns ``year`` and ``month`` under ``root``; see the module's text."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    @classmethod
    def create(cls, spark: SparkSession, root: str, schema: StructType) -> MonthTable:
        """A new table without rows; fails if there is one already."""
        table = cls(spark, root, schema)
        spark.createDataFrame([], MANIFEST_SCHEMA).write.mode("errorifexists").parquet(table._manifest_path)
        return table

    @property
    def _manifest_path(self) -> str:
        return f"{self.root}/manifest"

    def _manifest(self) -> DataFrame:
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self._manifest_path)

    def version(self) -> int:
        """The newest version; 0 for a table never written to."""
        return self._manifest().agg(F.max("version")).first()[0] or 0

    def position(self) -> int | None:
        """The greatest position that writers have recorded, None if none has."""
        return self._manifest().agg(F.max("position")).first()[0]

    def folders(self, version: int | None = None) -> DataFrame:
        """The manifest rows that make up a version (the newest by default)."""
        rows = self._manifest()
        if version is not None:
            rows = rows.where(F.col("version") <= version)
        replaced = F.max(F.when(F.col("replaces"), F.col("version"))).over(Window.partitionBy(*MONTH))
        return (rows.withColumn("_replaced", F.coalesce(replaced, F.lit(0)))
                .where(F.col("version") >= F.col("_replaced")).drop("_replaced"))

    def month_files(self, version: int | None = None) -> DataFrame:
        """Data files and bytes of each month of a version."""
        return self.folders(version).groupBy(*MONTH).agg(
            F.sum("files").alias("files"), F.sum("bytes").alias("bytes"), F.max("largest").alias("largest"))

    def read(self, months: DataFrame | None = None, version: int | None = None) -> DataFrame:
        """The rows of a version; with ``months`` (year, month), only those folders are opened."""
        folders = self.folders(version)
        if months is not None:
            wanted = months.select(F.col("year").alias("_year"), F.col("month").alias("_month")).distinct()
            folders = folders.join(wanted, F.col("year").eqNullSafe(F.col("_year"))
                                   & F.col("month").eqNullSafe(F.col("_month")), "left_semi")
        paths = [self._folder(row) for row in folders.select("run", *MONTH).collect()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(self.schema).option("basePath", f"{self.root}/data")
                .parquet(*paths).select(*self.schema.fieldNames()))

    def _folder(self, row: Row) -> str:
        year, month = (NO_VALUE if row[name] is None else row[name] for name in MONTH)
        return f"{self.root}/data/run={row['run']}/year={year}/month={month}"

    def append(self, rows: DataFrame, position: int | None = None) -> str:
        """Add rows to their months; returns the run's id."""
        return self._write(self._clustered(rows), False, position)

    def replace(self, rows: DataFrame, position: int | None = None) -> str:
        """Let rows take the place of all rows of their months; other months stay. Returns the run's id."""
        return self._write(self._clustered(rows), True, position)

    def read_run(self, run: str) -> DataFrame:
        """The rows that one run wrote."""
        return (self.spark.read.schema(self.schema).parquet(f"{self.root}/data/run={run}")
                .select(*self.schema.fieldNames()))

    def _clustered(self, rows: DataFrame) -> DataFrame:
        # few files a month, while adaptive execution still splits a month too big for one task
        return rows.select(*self.schema.fieldNames()).hint("rebalance", *(F.col(name) for name in MONTH))

    def _write(self, rows: DataFrame, replaces: bool, position: int | None) -> str:
        version, run = self.version() + 1, f"r{uuid.uuid4().hex[:16]}"
        folder = f"{self.root}/data/run={run}"
        rows.write.mode("errorifexists").partitionBy(*MONTH).parquet(folder)
        files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .load(folder).select("path", "length"))  # sizes only: the content column is not read
        of_path = [F.regexp_extract("path", f"/{name}=([^/]+)/", 1).try_cast("int").alias(name) for name in MONTH]
        (files.select(*of_path, "length").groupBy(*MONTH)
         .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"), F.max("length").alias("largest"))
         .select(F.lit(version).cast("bigint").alias("version"), *MONTH, F.lit(run).alias("run"),
                 F.lit(replaces).alias("replaces"), "files", "bytes", "largest",
                 F.lit(position).cast("bigint").alias("position"))
         .coalesce(1).write.mode("append").parquet(self._manifest_path))
        return run

    def compact(self, file_bytes: int = FILE_BYTES) -> None:
        """Rewrite months with too many or too large files; all others keep theirs.

        A month of at most ``file_bytes`` gets one file, a larger one a file for each ``file_bytes``
        begun.  A month is due if it has more than one file for each half of that, a file of more
        than twice that, or should have one file and has not (or the reverse).  Packed anew, rows
        may take less room and fewer files, hence a second pass over the months still due.
        """
        for _ in range(COMPACTION_PASSES):
            due = [row for row in self.month_files().collect() if _is_due(row, file_bytes)]
            if not due:
                return
            self._write(self._dealt(due, file_bytes), True, None)

    def _dealt(self, due: list[Row], file_bytes: int) -> DataFrame:
        """The months' rows, dealt so that each task holds exactly one file to be written."""
        slots, first = [], 0
        for row in due:
            count = math.ceil(row["bytes"] / file_bytes)
            slots.append((row["year"], row["month"], first, count))
            first += count
        plan = self.spark.createDataFrame(slots, "_year INT, _month INT, _first INT, _count INT")
        rows = self.read(plan.select(F.col("_year").alias("year"), F.col("_month").alias("month")))
        names = self.schema.fieldNames()
        slot = F.col("_first") + F.pmod(F.xxhash64(*names), F.col("_count")).cast("int")
        return (rows.join(F.broadcast(plan), F.col("year").eqNullSafe(F.col("_year"))  # a row a month
                          & F.col("month").eqNullSafe(F.col("_month")))
                .repartitionById(first, slot).select(*names))


def _is_due(month: Row, file_bytes: int) -> bool:
    if month["bytes"] <= file_bytes:
        return month["files"] > 1
    most = math.ceil(2 * month["bytes"] / file_bytes)
    return month["files"] == 1 or month["files"] > most or month["largest"] > 2 * file_bytes
