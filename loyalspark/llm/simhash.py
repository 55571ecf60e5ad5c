"""Near duplicates by SimHash fingerprints, found over deletion variants of their segments.

Fingerprints that differ in at most four bits differ in at most one bit in one of three segments.
So every segment is indexed with each of its bits left out in turn: two such fingerprints have one
of these variants in common, meet there by equality and are then compared whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalspark.llm.components import components, stored
from loyalspark.llm.groups import cell_bounds, grouped, whole_cells
from loyalspark.llm.places import partitions

DISTANCE = 4
SEGMENTS = DISTANCE // 2 + 1  # the fewest of which one differs by one bit at most
SIDE = 1 << 19  # fingerprints of one variant that a task compares with as many others
SMALL = 64  # fingerprints up to which all pairs of a cell are compared at once
_CHUNK = 1 << 16  # hashes whose bits are counted at once


def fingerprint(text: str | None, words: int = 4) -> int:
    """The SimHash of a text's ``words``-word shingles, repeats included, as an unsigned number."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    ends = np.cumsum([len(w) + 1 for w in found])
    size = min(words, len(found))
    line = b" ".join(found)
    spans = zip([0, *ends[:-size].tolist()], (ends[size - 1:] - 1).tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], 42) for a, b in spans), ">u8", len(found) - size + 1)
    ones = sum(np.unpackbits(hashes[k:k + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
               for k in range(0, len(hashes), _CHUNK))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def simhash_groups(docs: DataFrame, words: int = 4, side: int = SIDE) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``DISTANCE`` bits, directly or over others.

    Words are runs of bytes other than white space, with A-Z lower-cased; a text with fewer than
    ``words`` words is one shingle.  Returns ``doc_id``, ``fingerprint`` (a long that holds the 64
    bits) and ``component_id``, the smallest id of the group, one row per input row.

    Null texts and those without words have the fingerprint 0 and link like any other.  Rows that
    share an id are judged by their own texts; null ids count as larger than every id, so a group of
    nothing else has a null ``component_id``.  Other columns are not read.
    """
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.array([fingerprint(t.as_py(), words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(own.view(np.int64))], ["doc_id", "fingerprint"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    printed = stored(docs.select("doc_id", "text").mapInArrow(prints, f"doc_id {doc_id}, fingerprint long"), "fingerprints")
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    groups = components(_links(distinct.select("fingerprint"), side))
    named = distinct.join(groups, F.col("fingerprint") == F.col("id"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("group"))
    smallest = named.groupBy("group").agg(F.min("least").alias("component_id"))
    return printed.join(named.join(smallest, "group").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def variants() -> list[int]:
    """For each bit, the mask of its segment without it, as a signed long."""
    masks = []
    for bits in np.array_split(np.arange(64), SEGMENTS):
        whole = sum(1 << int(b) for b in bits)
        masks += [int(np.uint64(whole & ~(1 << int(b))).astype(np.int64)) for b in bits]
    return masks


def _links(prints: DataFrame, side: int) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints close to each other; at most one for each row of a variant.

    A variant with more than ``side`` fingerprints is dealt to several sides, and every two of them
    meet in a cell of their own.
    """
    rows = prints.select("fingerprint", F.posexplode(F.array(*map(F.lit, variants()))).alias("bit", "mask")).select(
        "fingerprint", F.xxhash64("bit", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("variant"))
    hot = rows.groupBy("variant").agg(F.count("*").alias("size")).where(F.col("size") > side).select(
        "variant", F.ceil(F.col("size") / side).alias("sides"))
    dealt = rows.join(hot, "variant", "left").withColumn("own", F.pmod(F.xxhash64("fingerprint"), "sides"))
    meetings = F.transform(F.sequence(F.lit(0).cast("long"), F.col("sides") - 1),
                           lambda other: F.xxhash64("variant", F.least("own", other), F.greatest("own", other)))
    cells = dealt.select(F.explode(F.coalesce(meetings, F.array("variant"))).alias("cell"), "fingerprint")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_cells(batches):
            cell, prints = batch.column("cell").to_numpy(), batch.column("fingerprint").to_numpy().view(np.uint64)
            bounds = cell_bounds(cell)
            sizes, first = np.diff(bounds), np.arange(len(prints))
            close = np.repeat(sizes > SMALL, sizes)  # rows that may have a link
            for step in range(1, min(int(sizes.max()), SMALL)):
                near = np.flatnonzero((cell[step:] == cell[:-step]) & (np.bitwise_count(prints[step:] ^ prints[:-step]) <= DISTANCE))
                close[near] = close[near + step] = True
            for k in np.flatnonzero(np.logical_or.reduceat(close, bounds[:-1])):
                rows = bounds[k] + np.flatnonzero(close[bounds[k]:bounds[k + 1]])
                own = prints[rows]
                labels = grouped(np.arange(len(own)), lambda row, others: np.bitwise_count(own[others] ^ own[row]) <= DISTANCE)
                _, least, group = np.unique(labels, return_index=True, return_inverse=True)
                first[rows] = rows[least[group]]
            some = np.flatnonzero(first != np.arange(len(first)))
            yield pa.RecordBatch.from_arrays([pa.array(prints[first[some]].view(np.int64)), pa.array(prints[some].view(np.int64))], ["a", "b"])

    return (cells.repartition(partitions(prints.sparkSession), "cell").sortWithinPartitions("cell", "fingerprint")
            .mapInArrow(join, "a long, b long").distinct())
