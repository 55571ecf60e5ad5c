"""Interleaving sources to target weights by Pfair scheduling.

Time runs in slots of one block each.  An ideal reader would take from all sources at once, each at
its weight among those that are not read up.  A block may not start before the slot in which the
ideal reader comes to it and must have run by the slot in which that reader is through with it;
taking the released block with the earliest deadline keeps every source within one block of its
share at any time.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalspark.llm.numbering import numbered

MARGIN = 1e-6  # of a block, by which rounding may not release one early


def block_slots(blocks: Mapping[str | None, int], weights: Mapping[str | None, float]) -> dict[str | None, np.ndarray]:
    """The slots of every source's blocks, in order."""
    names = [k for k, n in blocks.items() if n]
    slots = {k: np.zeros(n, np.int64) for k, n in blocks.items()}
    number, weight = [blocks[k] for k in names], [float(weights[k]) for k in names]

    # The ideal reader's progress after every slot, in blocks read of a source of weight 1.
    ends = np.array(number) / np.array(weight)
    order = np.argsort(ends, kind="stable")
    active = np.cumsum(np.array(weight)[order][::-1])[::-1]
    times = np.cumsum(np.diff(ends[order], prepend=0) * active)
    progress = np.interp(np.arange(1, sum(number) + 1), np.append(0, times), np.append(0, ends[order]))

    waiting, ready, done = [(MARGIN / w, i) for i, w in enumerate(weight)], [], [0] * len(names)
    heapq.heapify(waiting)
    for slot, reached in enumerate(progress.tolist()):
        while waiting and (waiting[0][0] < reached or not ready):
            i = heapq.heappop(waiting)[1]
            heapq.heappush(ready, ((done[i] + 1) / weight[i], i))
        i = heapq.heappop(ready)[1]
        slots[names[i]][done[i]] = slot
        done[i] += 1
        if done[i] < number[i]:
            heapq.heappush(waiting, ((done[i] + MARGIN) / weight[i], i))
    return slots


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, block: int = 16) -> DataFrame:
    """Order documents so that every source keeps to its target weight from the start.

    Documents of a source are shuffled by a hash of their id and cut into blocks of ``block``.
    ``weights`` maps sources to positive numbers; without it a source weighs the square root of its
    documents.  Returns ``doc_id``, ``source``, ``slot`` and ``place`` (within the block), one row
    per input row; reading by slot and place gives the mix.  All documents stay: once a source has
    run out, the others go on with their weights among themselves.

    Null sources form one source.  Sources that ``weights`` lacks get the smallest weight in it.
    The driver plans the slots of all blocks and holds 8 bytes for each.  An empty table gives an empty mix.  Texts are
    not read; rows that repeat an id are placed one by one.
    """
    if weights is not None and min(weights.values(), default=1) <= 0:
        raise ValueError("weights must be positive")
    rows = docs.select("doc_id", F.col("source").cast("string").alias("source"))
    sizes = {r.source: r["count"] for r in rows.groupBy("source").count().collect()}
    least = min(weights.values(), default=1) if weights else None
    target = {k: weights.get(k, least) if weights else n ** 0.5 for k, n in sizes.items()}
    slots = block_slots({k: -(-n // block) for k, n in sizes.items()}, target)

    def place(batches):
        for batch in batches:
            sources, number = batch.column("source").dictionary_encode(), batch.column("number").to_numpy()
            codes = sources.indices.to_numpy(zero_copy_only=False) if not sources.null_count else \
                sources.indices.fill_null(len(sources.dictionary)).to_numpy()
            slot = np.zeros(len(number), np.int64)
            for code, name in enumerate([*sources.dictionary.to_pylist(), None]):
                own = np.flatnonzero(codes == code)
                if not len(own):
                    continue
                slot[own] = slots[name][number[own] // block]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), pa.array(slot),
                                              pa.array((number % block).astype(np.int32))],
                                             ["doc_id", "source", "slot", "place"])

    kind = dict(rows.dtypes)["doc_id"]
    return (numbered(rows, "source", ["doc_id"]).select("doc_id", "source", "number")
            .mapInArrow(place, f"doc_id {kind}, source string, slot long, place int"))
