"""Joining the rows of shuffled cells into groups inside Arrow-fed tasks.

A *cell* is a set of rows with one key that are compared with each other in one task.  What leaves
the task is at most one link for each row, to the first row of its group, however many pairs match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def whole_cells(batches: Iterator[pa.RecordBatch], key: str = "cell") -> Iterator[pa.RecordBatch]:
    """Batches of a task sorted by ``key``, cut anew so that none ends within a cell."""
    parts: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        begin = int(np.searchsorted(keys, keys[-1]))
        if parts and (begin or parts[-1].column(key)[0] != batch.column(key)[0]):
            parts.append(batch.slice(0, begin))
            yield _one(parts)
            parts = []
        elif begin:
            yield batch.slice(0, begin)
        parts.append(batch.slice(begin))
    if parts:
        yield _one(parts)


def _one(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def cell_bounds(keys: np.ndarray) -> np.ndarray:
    """Where cells begin in sorted keys, and the end."""
    return np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))


def grouped(labels: np.ndarray, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Join groups until no two rows of different groups are linked.

    ``labels`` holds each row's group at the start, as numbers below the count of rows, and
    ``linked(row, others)`` tells which of ``others`` link with ``row``.  Rows of the largest group
    need no look of their own, since all others look at them, so a dense cell takes few steps.
    """
    labels, looked = labels.copy(), np.zeros(len(labels), bool)
    largest = np.bincount(labels).argmax()
    while True:
        rest = (labels != largest) & ~looked
        row = int(rest.argmax())
        if not rest[row]:
            return labels
        looked[row] = True
        others = np.flatnonzero(labels != labels[row])
        found = others[linked(row, others)]
        if len(found):
            joined = np.zeros(len(labels), bool)
            joined[labels[found]] = joined[labels[row]] = True
            labels[joined[labels]] = labels[row]
            largest = np.bincount(labels).argmax()
