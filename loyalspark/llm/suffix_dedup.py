"""Removal of repeated byte strings with suffix arrays over content-defined shards.

All windows of ``window`` bytes that share the same smallest k-gram hash go to the same shard, so
equal windows always meet, and a shard holds short segments instead of whole texts.  Segments whose
k-gram occurs once are left out.  In a shard, a suffix array built by induced sorting and its
permuted common prefixes give every window that starts more than once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalspark.llm.blocks import Block, binary_column, joined, mix, ranges
from loyalspark.llm.places import (PACKED, by_text, keyed_texts, meet, occurrence, pack, partitions, repeats,
                                   text_part, unpack, with_keys)
from loyalspark.llm.suffix_array import permuted_common_prefixes, suffix_array

SHARD_BYTES = 1 << 20


def remove_repeated_bytes(docs: DataFrame, window: int = 200, gram: int = 24) -> DataFrame:
    """Drop every byte covered by a ``window``-byte string that also starts anywhere else.

    Texts are read as UTF-8; strings never cross texts, may overlap, and are judged on the input.
    Returns ``id`` (see ``places.doc_id_of``), ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``spans`` (long pairs start, end as little-endian bytes) and ``kept`` (the
    remaining bytes), one row per input row.

    Null and empty texts give zero counts and empty bytes.  Rows that repeat an id and its text are
    copies of each other like any other texts.  Texts under ``window`` bytes stay whole.  Other columns are not read.
    """
    if not 0 < gram <= window:
        raise ValueError("gram must lie between 1 and window")
    count = partitions(docs.sparkSession)
    texts = keyed_texts(docs)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, tags, _ in with_keys(batches):
            starts, sizes, keys, folded = _segments(block, window, gram)
            order, begin = occurrence(keys)
            rank = np.arange(len(order)) - begin
            rank[folded[order]] = 2
            for picked, sent in ((order[(rank < 2) | folded[order]], True), (order[rank >= 2], False)):
                picked = np.sort(picked)
                if len(picked):
                    row = np.searchsorted(block.offsets, starts[picked], side="right") - 1
                    at = (starts[picked] - block.offsets[row]).astype(np.uint64)
                    yield pack((keys[picked] % np.uint64(count)).astype(np.int32), ids[row], tags[row],
                               at << np.uint64(32) | sizes[picked].astype(np.uint64),
                               (keys[picked] >> np.uint64(32)).astype(np.uint32) if sent else None)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, tags, (row, place) in with_keys(batches, "u8"):
            fresh = np.ones(len(row), bool)
            fresh[1:] = (row[1:] != row[:-1]) | (place[1:] != place[:-1])
            row, place = row[fresh], place[fresh]
            if not len(row):
                continue
            at, size = place >> 32, (place & 0xFFFFFFFF) + window - 1
            starts = block.offsets[row] + at
            keys = _least_grams(_gram_hashes(block, gram), starts, window - gram + 1)
            order, begin = occurrence(block.byte_hashes(starts, starts + size))
            rank = np.arange(len(order)) - begin
            for picked, sent in ((order[rank < 2], True), (order[rank >= 2], False)):
                if not len(picked):
                    continue
                part = (keys[picked] % np.uint64(count)).astype(np.int32)
                picked = picked[np.argsort(part, kind="stable")]
                part = np.sort(part)
                packed = pack(part, ids[row[picked]], tags[row[picked]], place[picked], keys[picked] if sent else None)
                bounds = np.append(np.unique(part, return_index=True)[1], len(part))
                ends = np.concatenate(([0], np.cumsum(size[picked]) if sent else np.zeros(len(picked), np.int64)))
                data = block.data[ranges(starts[picked], size[picked])] if sent else block.data[:0]
                yield pa.RecordBatch.from_arrays([*packed.columns, binary_column(data, ends[bounds])],
                                                 [*packed.schema.names, "segments"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows = []
        for batch in batches:
            sent = np.array([len(x) > 0 for x in batch.column("hashes").to_pylist()], bool)
            open_rows.append(batch.filter(pa.array(sent)))
            known = batch.filter(pa.array(~sent))
            if known.num_rows:
                ids, tags, place, _ = unpack([known], place_type="i8")
                yield pack(text_part(ids, count), ids, tags, place)
        if not sum(x.num_rows for x in open_rows):
            return
        ids, tags, place, keys = unpack(open_rows, place_type="i8")
        data = np.concatenate([joined(x.column("segments"), "u1") for x in open_rows])
        size = (place & 0xFFFFFFFF) + window - 1
        starts = np.cumsum(size) - size
        order = np.argsort(keys, kind="stable")
        filled = np.cumsum(size[order])
        while len(order):
            cut = max(int(np.searchsorted(filled, filled[0] + SHARD_BYTES)), 1)
            cut = int(np.searchsorted(keys[order], keys[order[cut - 1]], side="right"))
            shard, order, filled = order[:cut], order[cut:], filled[cut:]
            segment, at, length = _repeated_windows(data, starts[shard], size[shard], window)
            if len(segment):
                s = shard[segment]
                yield pack(text_part(ids[s], count), ids[s], tags[s], ((place[s] >> 32) + at) << 32 | length)

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, _, (row, place) in with_keys(batches, "u8"):
            starts = block.offsets[row] + (place >> 32)
            marks = np.zeros(len(block.data) + 1, np.int32)
            np.add.at(marks, starts, 1)
            np.add.at(marks, starts + (place & 0xFFFFFFFF) + window - 1, -1)
            gone = np.cumsum(marks[:-1]) > 0
            edge = gone.copy()
            edge[1:] &= ~gone[:-1]
            inner = block.offsets[block.offsets < len(gone)]
            edge[inner] = gone[inner]
            begin = np.flatnonzero(edge)
            stop = gone.copy()
            stop[:-1] &= ~gone[1:]
            stop[inner[inner > 0] - 1] = gone[inner[inner > 0] - 1]
            spans = np.stack((begin, np.flatnonzero(stop) + 1), 1)
            owner = np.searchsorted(block.offsets, begin, side="right") - 1
            bounds = np.searchsorted(owner, np.arange(block.rows + 1))
            removed = np.concatenate(([0], np.cumsum(gone)))[block.offsets]
            yield pa.RecordBatch.from_arrays([
                pa.array(ids), pa.array(np.diff(block.offsets)), pa.array(np.diff(removed)), pa.array(np.diff(bounds)),
                binary_column((spans - block.offsets[owner][:, None]).ravel(), 2 * bounds),
                binary_column(block.data[~gone], block.offsets - removed)],
                ["id", "n_bytes", "n_removed", "n_spans", "spans", "kept"])

    shared = meet(texts.mapInArrow(anchors, PACKED), count, repeats, "u4", "u8")
    cut = texts.join(shared.hint("shuffle_hash"), ["id", "tag"]).mapInArrow(segments, PACKED + ", segments binary")
    repeated = by_text(cut.repartitionById(count, F.col("part")).mapInArrow(compared, PACKED), count, "u8")
    return texts.join(repeated.hint("shuffle_hash"), ["id", "tag"], "left").mapInArrow(
        cleaned, "id long, n_bytes long, n_removed long, n_spans long, spans binary, kept binary")


def _gram_hashes(block: Block, gram: int) -> np.ndarray:
    """A hash of the ``gram`` bytes from every place; shorter rests at the end get the largest value."""
    starts = np.arange(max(len(block.data) - gram + 1, 0))
    return np.append(block.byte_hashes(starts, starts + gram), np.full(gram, ~np.uint64(0)))


def _segments(block: Block, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Maximal runs of windows with the same smallest k-gram: first start, windows, key, and whether
    that k-gram stands at more than one place of the run."""
    width = window - gram + 1
    grams = _gram_hashes(block, gram)
    length = -(-(len(grams) + width) // width) * width
    table = np.full(length, ~np.uint64(0))
    # The upper half of a hash orders the k-grams, their place breaks ties the same way in equal windows.
    table[:len(grams)] = grams & ~np.uint64(0xFFFFFFFF) | np.arange(len(grams), dtype=np.uint64)
    table = table.reshape(-1, width)
    forward = np.minimum.accumulate(table, axis=1).ravel()
    backward = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    per_row = np.maximum(np.diff(block.offsets) - window + 1, 0)
    starts = ranges(block.offsets[:-1], per_row)
    least = np.minimum(backward[starts], forward[starts + width - 1])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    least = grams[place]
    new = np.ones(len(starts), bool)
    new[1:] = (least[1:] != least[:-1]) | (np.diff(starts) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1 if len(first) else first
    return starts[first], last - first + 1, mix(least[first]), place[first] != place[last]


def _least_grams(grams: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """The keys that ``_segments`` gives to the windows at ``starts``."""
    ordered = grams & ~np.uint64(0xFFFFFFFF) | np.arange(len(grams), dtype=np.uint64)
    least = np.minimum.reduceat(ordered, np.stack((starts, starts + width), 1).ravel())[::2]
    return mix(grams[(least & np.uint64(0xFFFFFFFF)).astype(np.int64)])


def _repeated_windows(data, starts, size, window) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that start more than once in a shard: segment, first window and run length."""
    text = data[ranges(starts, size)]
    block = Block(0, text, np.concatenate(([0], np.cumsum(size))))
    order, begin = occurrence(block.byte_hashes(block.offsets[:-1], block.offsets[1:]))
    copies = np.bincount(begin, minlength=len(order))
    single = np.sort(order[begin == np.arange(len(order))])
    whole = order[copies[begin] > 1]  # all windows of a segment that has a copy start twice

    lengths = size[single] + 1
    joint = np.append(np.append(text, np.uint8(0))[ranges(block.offsets[single], lengths)] + np.uint8(2), np.uint8(0))
    stops = np.cumsum(lengths)
    joint[stops - 1] = 1
    previous, common = permuted_common_prefixes(joint, suffix_array(joint, window))
    again = common >= window
    again[previous[again]] = True
    owner = np.repeat(np.arange(len(single)), lengths)
    again[:-1] &= np.arange(len(owner)) + window < stops[owner]  # the window lies within its segment
    again[-1] = False
    edge = again[:-1].copy()
    edge[1:] &= ~again[:-2] | (owner[1:] != owner[:-1])
    first = np.flatnonzero(edge)
    stop = np.flatnonzero(again[:-1] & (~again[1:] | np.append(owner[1:] != owner[:-1], True))) + 1
    return (np.concatenate((whole, single[owner[first]])),
            np.concatenate((np.zeros(len(whole), np.int64), first - (stops - lengths)[owner[first]])),
            np.concatenate((size[whole] - window + 1, stop - first)))
