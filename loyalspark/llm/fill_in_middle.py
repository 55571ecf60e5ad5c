"""Fill-in-the-middle training texts, cut at exact ranks by an indexable skip list.

A text's units are words with the white space before them.  The list's bottom lane holds every
unit's width in code points; each lane above keeps every ``STEP``-th node with the units and the
code points it spans, so going down the lanes by accumulated widths turns a rank of units into a
position in the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalspark.llm.blocks import Block, blocks

STEP = 16
MARKS = ("<P>", "<S>", "<M>")


class SkipList:
    """Units in order, found by rank."""

    def __init__(self, widths: np.ndarray):
        self.lanes = [(np.ones(len(widths), np.int64), widths.astype(np.int64))]
        while len(self.lanes[-1][0]) > STEP:
            nodes = np.arange(0, len(self.lanes[-1][0]), STEP)
            self.lanes.append(tuple(np.add.reduceat(w, nodes) for w in self.lanes[-1]))

    def positions(self, ranks: np.ndarray) -> np.ndarray:
        """Code points before the unit of each rank; a rank may equal the number of units."""
        node, left, passed = (np.zeros(len(ranks), np.int64) for _ in range(3))
        left += ranks
        for units, points in reversed(self.lanes):
            node *= STEP  # the same node, one lane down
            for _ in range(STEP):
                go = np.flatnonzero(node < len(units))
                go = go[units[node[go]] <= left[go]]
                if not len(go):
                    break
                left[go] -= units[node[go]]
                passed[go] += points[node[go]]
                node[go] += 1
        return passed


def unit_widths(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Code points of every unit of a block, and the first unit's number of each row (rows + 1 entries)."""
    _, ends, first = block.words()
    last = block.offsets[1:][np.diff(block.offsets) > 0]
    ends = np.union1d(ends, last)  # white space at a text's end is a unit of its own
    points = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
    return np.diff(points[np.concatenate(([0], ends))]), np.searchsorted(ends, block.offsets, side="right")


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Rearrange a share of the texts so that a model learns to fill in their middle.

    ``percent`` of the texts are cut at two random units into prefix, middle and suffix, and
    ``suffix_first`` percent of these put the suffix first (``spm``), the others the prefix
    (``psm``).  The choice hangs on ``seed`` and ``doc_id`` alone.  Returns ``doc_id``, ``n`` (units),
    ``form``, ``prefix_chars`` and ``middle_chars`` (code points, null where plain) and ``output``.

    Null and empty texts, and those that hold one of the marks, stay ``plain``.  Rows that share an
    id are cut by the same draws, each on its own text; a null id draws as an empty one.  Other
    columns are not read.
    """
    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring(draws, 8 * k + 1, 8), 16, 10).cast("long")
    chosen = docs.select("doc_id", "text", draw(0).alias("h1"), draw(1).alias("h2"), F.when(draw(2) % 100 >= percent, "plain").when(
        draw(3) % 100 < suffix_first, "spm").otherwise("psm").alias("form"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                rows = batch.slice(block.first, block.rows)
                widths, first = unit_widths(block)
                number = np.diff(first)
                draws = np.stack([rows.column(h).to_numpy() for h in ("h1", "h2")]) % (number + 1)
                listed = SkipList(widths)
                begin, one, two = (listed.positions(first[:-1] + k) for k in (0, draws.min(axis=0), draws.max(axis=0)))
                texts = [t or "" for t in rows.column("text").to_pylist()]
                form = ["plain" if not t or any(m in t for m in MARKS) else f for t, f in zip(texts, rows.column("form").to_pylist(), strict=True)]
                plain = pa.array([f == "plain" for f in form])
                prefix, middle = one - begin, two - one
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), pa.array(number), pa.array(form),
                    *(pc.if_else(plain, None, pa.array(n)) for n in (prefix, middle)),
                    pa.array([_arranged(*row) for row in zip(texts, form, prefix.tolist(), (prefix + middle).tolist(), strict=True)])],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(cut, f"doc_id {doc_id}, n long, form string, prefix_chars long, middle_chars long, output string")


def _arranged(text: str, form: str, one: int, two: int) -> str:
    p, s, m = MARKS
    if form == "plain":
        return text
    if form == "psm":
        return f"{p}{text[:one]}{s}{text[two:]}{m}{text[one:two]}"
    return f"{s}{text[two:]}{p}{text[:one]}{m}{text[one:two]}"


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The text that an output was made of, from its form and marks alone."""
    p, s, m = MARKS
    between = lambda a, b: F.substring_index(F.substring_index(output, a, -1), b, 1)
    middle = F.substring_index(output, m, -1)
    return (F.when(F.col(form) == "psm", F.concat(between(p, s), middle, between(s, m)))
            .when(F.col(form) == "spm", F.concat(between(p, m), middle, between(s, p))).otherwise(F.col(output)))
