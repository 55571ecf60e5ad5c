"""Exact duplicates against a history, looked up through minimal perfect hashes.

The distinct digests of the history are split into shards; each shard gets a minimal perfect hash
whose slots hold the full digest and the document that won it.  Incoming digests are looked up in
their shard and compared byte by byte with the slot; those that the history lacks are grouped among
themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalspark.llm.blocks import mix
from loyalspark.llm.places import partitions

DIGEST_BYTES = 32
_SEEN = "digest binary, first long, rows long"


def normalised(text: Column) -> Column:
    """The text with every run of white space (space, \\x09-\\x0D) as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


class PerfectHash:
    """A minimal perfect hash over distinct digests: n digests get the slots 0 to n - 1.

    Each level is a bit array in which a digest keeps its bit if no other wants it; the others go on
    to the next level.  A slot is the number of bits set before its own.
    """

    def __init__(self, digests: np.ndarray) -> None:
        lanes = _lanes(digests)
        left, self.levels = np.arange(len(digests)), []
        while len(left):
            size = 2 * len(left) + 8
            wanted = self._bits(lanes[left], len(self.levels), size)
            alone = np.bincount(wanted, minlength=size) == 1
            self.levels.append(alone)
            left = left[~alone[wanted]]
        self.before = np.cumsum([0, *(x.sum() for x in self.levels)])
        self.ranks = [np.cumsum(x) - x for x in self.levels]

    @staticmethod
    def _bits(lanes: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        return (mix(lanes[:, level % 4] ^ mix(lanes[:, (level + 1) % 4] + seed)) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest; -1 or any slot for digests outside the set."""
        lanes = _lanes(digests)
        found, left = np.full(len(digests), -1), np.arange(len(digests))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks, strict=True)):
            wanted = self._bits(lanes[left], level, len(bits))
            hit = bits[wanted]
            found[left[hit]] = self.before[level] + ranks[wanted[hit]]
            left = left[~hit]
        return found


def _lanes(digests: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(digests).view(np.uint64).reshape(len(digests), 4)


def exact_duplicates(docs: DataFrame, is_history: Column) -> DataFrame:
    """Which document stays for each group of equal texts, with history rows seen first.

    ``is_history`` splits ``docs`` into rows archived before and rows that come in; every history id
    should be below every incoming one.  Texts are equal when they agree after ``normalised``.
    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, one row per input
    row.  The smallest ``doc_id`` of a group stays.

    Null texts equal empty ones.  A null ``doc_id`` stays only in a group without any other id.
    Rows that repeat an id within a group are one document given several times: they count in
    ``group_size`` and share the value of ``kept``.  Other columns are not read.
    """
    count = partitions(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("id"),
                       F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest"),
                       F.coalesce(is_history, F.lit(False)).alias("archived"))

    def settle(shard: pa.Table) -> pa.Table:
        history, incoming = (shard.filter(side) for side in (shard["archived"], pc.invert(shard["archived"])))
        old, new = _digests(history), _digests(incoming)
        index = PerfectHash(old)
        slots = index.slots(old)
        held, winner, rows_of = np.empty_like(old), np.empty(len(old), np.int64), np.empty(len(old), np.int64)
        held[slots], winner[slots], rows_of[slots] = old, history["first"].to_numpy(), history["rows"].to_numpy()
        at = index.slots(new)
        member = at >= 0
        member[member] = (held[at[member]] == new[member]).all(axis=1)
        np.add.at(rows_of, at[member], incoming["rows"].to_numpy()[member])
        fresh = incoming.filter(pa.array(~member))
        known = pa.table({"digest": pa.array(list(map(bytes, held)), pa.binary()), "first": winner, "rows": rows_of})
        return pa.concat_tables([known, fresh.select(known.column_names).cast(known.schema)])

    settled = (rows.groupBy("digest", "archived").agg(F.min("id").alias("first"), F.count("*").alias("rows"))
               .groupBy(F.pmod(F.hash("digest"), F.lit(count))).applyInArrow(settle, _SEEN))
    missing = F.lit((1 << 63) - 1)
    return rows.join(settled, "digest").select(
        F.when(F.col("id") != missing, F.col("id")).alias("doc_id"),
        F.when(F.col("first") != missing, F.col("first")).alias("keep_id"),
        F.col("rows").alias("group_size"), (F.col("id") == F.col("first")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def _digests(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["digest"].to_pylist()), np.uint8).reshape(-1, DIGEST_BYTES)
