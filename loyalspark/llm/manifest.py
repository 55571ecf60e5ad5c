"""A Merkle manifest of a document table, and proofs that documents still belong to it.

Every document is a leaf.  The leaves of a source form a tree of runs of ``RUN`` nodes, and the
roots of all sources form one more tree above them.  Each built run is kept as a row that names its
parent, so a recursive query climbs from the leaves to the root and folds their digests on the way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalspark.llm.components import stored
from loyalspark.llm.numbering import placed

RUN = 16
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"
_NODES = "parent string, node string, place int, at int, subroot string, root string, children string"


def leaf_digest(**replaced: Column) -> Column:
    """SHA-256 of a document's fields, each with its length in bytes before it, or ``-`` for null."""
    fields = []
    for name in COLUMNS:
        value = replaced.get(name, F.col(name)).cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def write_manifest(docs: DataFrame, folder: str, received: Column | None = None) -> None:
    """Write the manifest of ``docs`` as the tables ``leaves`` and ``nodes`` under ``folder``.

    ``received`` is the text as it arrived elsewhere, to be checked against the manifest; without
    it the documents are checked as they are.  Documents stand in the order of their ids within a
    source; rows that share an id are ordered by their digest, and null ids and sources come first.
    Null fields differ from empty ones.  Other columns are not read; an empty table has no nodes.
    """
    spark = docs.sparkSession
    checked = leaf_digest() if received is None else leaf_digest(text=received)
    leaves = placed(docs.select("doc_id", "source", leaf_digest().alias("digest"), checked.alias("received")),
                    "source", ["doc_id", "digest", "received"])
    runs, subroots = _runs(leaves.select("source", "place", "size", "digest"))
    tops = placed(subroots.select("source", "digest", F.lit(0).alias("all")), "all", ["source"])
    top_runs, _ = _runs(tops.select(F.lit(None).cast("string").alias("source"), "place", "size", "digest"))

    up = (F.col("place") / RUN).cast("long")
    within = (F.col("place") % RUN).cast("int")
    nothing = F.lit(None).cast("string")
    inner = runs.select(
        F.when(F.col("size") > 1, _key(F.col("level") + 1, up)).otherwise(_key(F.lit(0), F.lit(0))).alias("parent"),
        _key(F.col("level"), F.col("place")).alias("node"), within.alias("place"),
        nothing.cast("int").alias("at"), nothing.alias("subroot"), nothing.alias("root"), "children")
    above = top_runs.select(
        F.when(F.col("size") > 1, _top(F.col("level") + 1, up)).alias("parent"), _top(F.col("level"), F.col("place")).alias("node"),
        within.alias("place"), nothing.cast("int").alias("at"), nothing.alias("subroot"),
        F.when(F.col("size") == 1, F.col("digest")).alias("root"), "children", "level", F.col("place").alias("number"))
    # One row links each source's root to its place in the first run above.
    first = above.where("level = 1").select("parent", F.col("place").alias("_place"), "root", "children", "number")
    links = tops.join(first, up == F.col("number"), "left").select(
        "parent", _key(F.lit(0), F.lit(0)).alias("node"), F.col("_place").alias("place"), within.alias("at"),
        F.col("digest").alias("subroot"), F.coalesce("root", F.when(F.col("size") == 1, F.col("digest"))).alias("root"), "children")
    inner.union(links).union(above.drop("level", "number")).write.parquet(f"{folder}/nodes")
    leaves.select(
        F.when(F.col("size") > 1, _key(F.lit(1), up)).otherwise(_key(F.lit(0), F.lit(0))).alias("parent"),
        "doc_id", F.col("digest").alias("leaf"), "received", within.alias("place")).write.parquet(f"{folder}/leaves")


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Climb from every leaf of a written manifest to its root.

    Returns ``doc_id``, ``leaf``, ``subroot`` (the source's root), ``root``, ``proof`` (the digests
    beside the way up, from left to right and level by level), ``folded_root`` (what the received
    document and the proof give) and ``verified``.  The leaves of a run climb in one row, as they
    share all digests above it.
    """
    spark.read.schema(_NODES).parquet(f"{folder}/nodes").createOrReplaceTempView("manifest_nodes")
    spark.read.parquet(f"{folder}/leaves").groupBy("parent").agg(F.collect_list(F.struct(
        "doc_id", "leaf", "place", F.col("received").alias("folded"))).alias("leaves")
    ).createOrReplaceTempView("manifest_leaves")
    limit = spark.conf.get(_ROW_LIMIT)
    spark.conf.set(_ROW_LIMIT, "-1")  # the rows of a climb grow with the table
    try:
        climbed = stored(spark.sql(_CLIMB), "proofs")
    finally:
        spark.conf.set(_ROW_LIMIT, limit)
        for view in ("manifest_nodes", "manifest_leaves"):
            spark.catalog.dropTempView(view)
    one = climbed.select("subroot", "root", "own", "above", F.explode("leaves").alias("leaf"))
    return one.select(
        "leaf.doc_id", "leaf.leaf", "subroot", "root",
        F.concat(F.expr(_beside("own", "leaf.place")), "above").alias("proof"),
        F.col("leaf.folded").alias("folded_root"), (F.col("leaf.folded") == F.col("root")).alias("verified"))


def _runs(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All runs above the rows of each source, level by level, and the roots they end in."""
    tallest = rows.agg(F.max("size")).first()[0] or 0
    roots, runs, level = rows.where("size = 1").select("source", "digest"), None, 0
    while tallest > 1 or runs is None:
        level += 1
        members = F.array_sort(F.collect_list(F.struct("place", "digest")))
        rows = stored(rows.where("size > 1").groupBy(
            "source", (F.col("place") / RUN).cast("long").alias("place"), F.ceil(F.col("size") / RUN).alias("size")
        ).agg(F.array_join(F.transform(members, lambda m: m.digest), "").alias("children")).select(
            F.lit(level).alias("level"), "source", "place", "size", "children", F.sha2("children", 256).alias("digest")), "runs")
        runs = rows if runs is None else runs.union(rows)
        roots = roots.union(rows.where("size = 1").select("source", "digest"))
        tallest = -(-tallest // RUN)
    return runs, roots


def _key(level: Column, number: Column) -> Column:
    """The name of a run of a source; level 0 is the link from the source's root to the tree above."""
    return F.concat(level.cast("string"), F.lit("/"), number.cast("string"), F.coalesce(F.concat(F.lit("="), "source"), F.lit("-")))


def _top(level: Column, number: Column) -> Column:
    return F.concat(F.lit("^"), level.cast("string"), F.lit("/"), number.cast("string"))


def _beside(children: str, place: str) -> str:
    return f"overlay({children} PLACING '' FROM 64 * {place} + 1 FOR 64)"


_CLIMB = f"""
WITH RECURSIVE climb(parent, place, subroot, root, leaves, own, above) AS (
  SELECT parent, CAST(NULL AS INT), CAST(NULL AS STRING), CAST(NULL AS STRING), leaves, CAST(NULL AS STRING), ''
  FROM manifest_leaves
  UNION ALL
  SELECT n.parent, n.place, coalesce(n.subroot, c.subroot), n.root,
         transform(c.leaves, x -> named_struct(
           'doc_id', x.doc_id, 'leaf', x.leaf, 'place', x.place,
           'folded', if(n.children IS NULL, x.folded, sha2(
             overlay(n.children PLACING x.folded FROM 64 * coalesce(n.at, c.place, x.place) + 1 FOR 64), 256)))),
         coalesce(c.own, if(n.at IS NULL, n.children, '')),
         if(c.own IS NULL AND n.at IS NULL, '', concat(c.above, coalesce({_beside("n.children", "coalesce(n.at, c.place)")}, '')))
  FROM climb c JOIN manifest_nodes n ON c.parent = n.node)
SELECT subroot, root, leaves, own, above FROM climb WHERE parent IS NULL
"""
