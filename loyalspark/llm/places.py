"""Dealing (row, position, hash) entries between tasks as packed arrays.

An entry names a position in a text.  Entries travel in packed rows -- one per task block and
target partition -- whose binary columns hold arrays, so a shuffle moves a few bytes an entry
instead of a whole row.  A text is named by its ``doc_id`` (nulls share the smallest long) and a
hash of its text, so rows that share an id but not their text stay apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalspark.llm.blocks import binary_column, blocks, joined, mix

PACKED = "part int, ids binary, tags binary, runs binary, places binary, hashes binary"
BY_TEXT = "id long, tag int, places binary"
_NAMES = ["part", "ids", "tags", "runs", "places", "hashes"]


def partitions(spark: SparkSession) -> int:
    """Tasks of a shuffle, as the session sizes them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``id``, ``tag`` and ``text`` of documents: never-null keys of whole texts."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"),
                       F.hash("text").alias("tag"), F.coalesce("text", F.lit("")).alias("text"))


def doc_id_of(key: str = "id"):
    """The document's own id back from its key."""
    return F.when(F.col(key) != -(1 << 63), F.col(key))


def pack(part: np.ndarray, ids: np.ndarray, tags: np.ndarray, places: np.ndarray,
         hashes: np.ndarray | None = None) -> pa.RecordBatch:
    """One packed row for each target partition that gets entries, in their given order."""
    small = part.astype(np.uint16) if len(part) and part.max() < 1 << 16 else part
    order = np.argsort(small, kind="stable")
    part, ids, tags = part[order], ids[order], tags[order]
    new = np.ones(len(part), bool)
    new[1:] = (part[1:] != part[:-1]) | (ids[1:] != ids[:-1]) | (tags[1:] != tags[:-1])
    runs = np.flatnonzero(new)
    targets, first = np.unique(part, return_index=True)
    bounds = np.append(first, len(part))
    by_run = np.searchsorted(runs, bounds)
    none = np.zeros(len(bounds), np.int64)
    return pa.RecordBatch.from_arrays([
        pa.array(targets.astype(np.int32)),
        binary_column(ids[runs], by_run), binary_column(tags[runs], by_run),
        binary_column(np.diff(np.append(runs, len(part))).astype(np.uint32), by_run),
        binary_column(places[order], bounds),
        binary_column(hashes[order], bounds) if hashes is not None else binary_column(none[:0], none)], _NAMES)


def unpack(batches: Iterable[pa.RecordBatch], hash_type: str = "u8",
           place_type: str = "u4") -> tuple[np.ndarray, ...]:
    """All entries of packed rows: ids, tags, places and hashes."""
    table = pa.Table.from_batches(list(batches))
    runs = joined(table["runs"], "u4")
    return (np.repeat(joined(table["ids"], "i8"), runs), np.repeat(joined(table["tags"], "i4"), runs),
            joined(table["places"], place_type), joined(table["hashes"], hash_type))


def meet(packed: DataFrame, count: int, judge: Callable[..., np.ndarray], hash_type: str,
         place_type: str = "u4") -> DataFrame:
    """Bring entries of equal hash together, keep those ``judge`` marks and gather them by text.

    ``judge(ids, tags, places, hashes)`` returns a mask over the entries of one task.  Entries
    packed without hashes were settled before and pass unjudged.
    """
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows, settled = [], []
        for batch in batches:
            hashed = np.array([len(x) > 0 for x in batch.column("hashes").to_pylist()], bool)
            open_rows.append(batch.filter(pa.array(hashed)))
            settled.append(batch.filter(pa.array(~hashed)))
        for rows, known in ((open_rows, False), (settled, True)):
            if sum(x.num_rows for x in rows):
                ids, tags, places, hashes = unpack(rows, hash_type, place_type)
                if not known:
                    kept = np.flatnonzero(judge(ids, tags, places, hashes))
                    ids, tags, places = ids[kept], tags[kept], places[kept]
                if len(ids):
                    order = np.lexsort((tags, ids))
                    yield pack(text_part(ids[order], count), ids[order], tags[order], places[order])

    return by_text(packed.repartitionById(count, F.col("part")).mapInArrow(judged, PACKED), count, place_type)


def by_text(packed: DataFrame, count: int, place_type: str = "u4") -> DataFrame:
    """One row for each text with all its places in order; ``part`` comes from ``text_part``."""
    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if sum(x.num_rows for x in rows):
            ids, tags, places, _ = unpack(rows, place_type=place_type)
            order = np.lexsort((places, tags, ids))
            ids, tags, places = ids[order], tags[order], places[order]
            new = np.ones(len(ids), bool)
            new[1:] = (ids[1:] != ids[:-1]) | (tags[1:] != tags[:-1])
            first = np.flatnonzero(new)
            for lo in range(0, len(first), 5000):
                some = first[lo:lo + 5000]
                bounds = np.append(some, first[lo + 5000] if lo + 5000 < len(first) else len(ids))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[some]), pa.array(tags[some]),
                     binary_column(places[bounds[0]:bounds[-1]], bounds - bounds[0])], ["id", "tag", "places"])

    return packed.repartitionById(count, F.col("part")).mapInArrow(gathered, BY_TEXT)


def text_part(ids: np.ndarray, count: int) -> np.ndarray:
    return (mix(ids.view(np.uint64)) % np.uint64(count)).astype(np.int32)


def with_keys(batches: Iterator[pa.RecordBatch], place_type: str = "u4") -> Iterator[tuple]:
    """Blocks of keyed texts with their ids, tags and, where joined, (row, place) arrays."""
    size = np.dtype(place_type).itemsize
    for batch in batches:
        ids, tags = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "tag"))
        for block in blocks(batch.column("text")):
            rows = slice(block.first, block.first + block.rows)
            found = None
            if "places" in batch.schema.names:
                column = batch.column("places").slice(block.first, block.rows).fill_null(b"")
                sizes = np.array([len(x) // size for x in column.to_pylist()], np.int64)
                found = np.repeat(np.arange(block.rows), sizes), joined(column, place_type).astype(np.int64)
            yield block, ids[rows], tags[rows], found


def occurrence(hashes: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by hash, then ``keys``, and where each group of equal hashes begins in it (per entry)."""
    order = np.lexsort((*reversed(keys), hashes)) if keys else np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    new = np.ones(len(ranked), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    first = np.flatnonzero(new)
    return order, np.repeat(first, np.diff(np.append(first, len(ranked))))


def repeats(ids, tags, places, hashes) -> np.ndarray:
    """Entries whose hash occurs more than once."""
    order, begin = occurrence(hashes)
    sizes = np.bincount(begin, minlength=len(order))
    mask = np.zeros(len(order), bool)
    mask[order] = sizes[begin] > 1
    return mask
