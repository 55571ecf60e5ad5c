"""Removal of repeated word passages by difference-cover anchors.

Two places i and j of a text always have a common offset k below the cover's period at which both
i + k and j + k are cover positions.  So it is enough to hash short windows at cover positions:
any repeated passage shares at least one aligned anchor.  Only passages around shared anchors are
then extended to whole windows and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loyalspark.llm.blocks import Block, binary_column, ranges, span_hashes
from loyalspark.llm.places import PACKED, keyed_texts, meet, occurrence, pack, partitions, repeats, with_keys

COVERS = {3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Drop every word covered by a ``window``-word passage that also starts earlier.

    Earlier means a smaller ``doc_id``, or the same text at an earlier start; passages are judged
    on the input.  Returns ``id`` (see ``places.doc_id_of``), ``n_words``, ``n_removed``,
    ``removed`` (int pairs first word, word after the last, as little-endian bytes) and
    ``kept_text`` (kept words joined by one space), one row per input row.

    Null and empty texts have no words.  Rows that repeat an id and its text count as one
    document and get the same result; other rows of one id are ordered by a hash of their text.
    Texts under ``window`` words keep every word.  Other input columns are not read.
    """
    period = max((p for p in COVERS if 2 * p <= window + 6), default=0)
    if not period:
        raise ValueError("window must be at least 3 words")
    anchor, count = window - period + 1, partitions(docs.sparkSession)
    texts = keyed_texts(docs)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, tags, _ in with_keys(batches):
            starts, ends, first = block.words()
            per_row = np.diff(first)
            row = np.repeat(np.arange(block.rows), per_row)
            at = np.arange(len(starts)) - first[row]
            on_cover = np.zeros(period, bool)
            on_cover[list(COVERS[period])] = True
            chosen = np.flatnonzero(on_cover[at % period] & (at + anchor <= per_row[row]))
            if not len(chosen):
                continue
            hashes = span_hashes(block.byte_hashes(starts, ends), chosen, chosen + anchor)
            # Two occurrences tell the other side that an anchor repeats; the rest is settled here.
            order, begin = occurrence(hashes)
            rank = np.arange(len(order)) - begin
            for picked, sent in ((order[rank < 2], True), (order[rank >= 2], False)):
                picked = np.sort(picked)
                if len(picked):
                    r = row[chosen[picked]]
                    part = (hashes[picked] >> np.uint64(32)) % np.uint64(count)
                    yield pack(part.astype(np.int32), ids[r], tags[r], at[chosen[picked]].astype(np.uint32),
                               hashes[picked].astype(np.uint32) if sent else None)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, tags, places in with_keys(batches):
            starts, ends, first = block.words()
            row, anchored = places
            last = np.diff(first)[row] - window
            lo, hi = np.maximum(anchored - period + 1, 0), np.minimum(anchored, last)
            marks = np.zeros(len(starts) + 1, np.int32)
            some = hi >= lo
            np.add.at(marks, (first[row] + lo)[some], 1)
            np.add.at(marks, (first[row] + hi + 1)[some], -1)
            chosen = np.flatnonzero(np.cumsum(marks[:-1]) > 0)
            if not len(chosen):
                continue
            hashes = span_hashes(block.byte_hashes(starts, ends), chosen, chosen + window)
            r = np.searchsorted(first, chosen, side="right") - 1
            at = chosen - first[r]
            later, order = _later(ids[r], tags[r], at, hashes)
            for picked, sent in ((order[~later], True), (order[later], False)):
                picked = np.sort(picked)
                if len(picked):
                    part = (hashes[picked] >> np.uint64(17)) % np.uint64(count)
                    yield pack(part.astype(np.int32), ids[r[picked]], tags[r[picked]], at[picked].astype(np.uint32),
                               hashes[picked] if sent else None)

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, _, places in with_keys(batches):
            starts, ends, first = block.words()
            row, at = places
            marks = np.zeros(len(starts) + 1, np.int32)
            np.add.at(marks, first[row] + at, 1)
            np.add.at(marks, np.minimum(first[row] + at + window, len(starts)), -1)
            gone = np.cumsum(marks[:-1]) > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), *_kept(block, starts, ends, first, gone)],
                ["id", "n_words", "n_removed", "removed", "kept_text"])

    shared = meet(texts.mapInArrow(anchors, PACKED), count, repeats, "u4")
    candidates = texts.join(shared.hint("shuffle_hash"), ["id", "tag"])
    repeated = meet(candidates.mapInArrow(windows, PACKED), count, _not_first, "u8")
    return texts.join(repeated.hint("shuffle_hash"), ["id", "tag"], "left").mapInArrow(
        cleaned, "id long, n_words long, n_removed long, removed binary, kept_text string")


def _later(ids, tags, places, hashes) -> tuple[np.ndarray, np.ndarray]:
    """In the returned order: does the entry's hash also stand at a smaller (id, tag, place)?"""
    order, begin = occurrence(hashes, ids, tags, places)
    first = order[begin]
    return (ids[order] != ids[first]) | (tags[order] != tags[first]) | (places[order] != places[first]), order


def _not_first(ids, tags, places, hashes) -> np.ndarray:
    later, order = _later(ids, tags, places, hashes)
    mask = np.zeros(len(order), bool)
    mask[order] = later
    return mask


def _kept(block: Block, starts, ends, first, gone) -> list[pa.Array]:
    """Word counts, removed spans and the kept words of each row joined by one space."""
    removed = np.concatenate(([0], np.cumsum(gone)))[first]
    row = np.repeat(np.arange(block.rows), np.diff(first))
    edge = np.ones(len(gone), bool)
    edge[1:] = (gone[1:] != gone[:-1]) | (row[1:] != row[:-1])
    span = np.flatnonzero(edge)
    stop = np.append(span[1:], len(gone))
    span, stop = span[gone[span]], stop[gone[span]]
    pairs = np.stack((span - first[row[span]], stop - first[row[span]]), 1).astype(np.int32).ravel()
    span_bounds = 2 * np.searchsorted(row[span], np.arange(block.rows + 1))

    keep = np.flatnonzero(~gone)
    lengths = ends[keep] - starts[keep] + 1
    data = np.append(block.data, np.uint8(32))[ranges(starts[keep], lengths)]
    stops = np.cumsum(lengths)
    data[stops - 1] = 32
    words = np.searchsorted(row[keep], np.arange(block.rows + 1))
    edges = np.concatenate(([0], stops))[words]
    last = np.zeros(len(data), bool)  # no space after a row's last word
    last[edges[1:][np.diff(edges) > 0] - 1] = True
    edges = edges - np.concatenate(([0], np.cumsum(np.diff(edges) > 0)))
    text = pa.Array.from_buffers(pa.string(), block.rows, [
        None, pa.py_buffer(edges.astype(np.int32).tobytes()), pa.py_buffer(data[~last])])
    return [pa.array(np.diff(first).astype(np.int64)), pa.array(np.diff(removed).astype(np.int64)),
            binary_column(pairs, span_bounds), text]
