"""Packing tokenised documents into sequences of a fixed length by linear grouping.

Only the number of pieces of each length matters for the plan, so the driver sees one count for
each length, however large the corpus.  Large lengths are sorted, cut into groups of equal
cardinality and rounded up to the largest of their group; configurations of these few sizes are
chosen to fill sequences; actual pieces take the places of the rounded ones; and small pieces go
where they leave the least room.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loyalspark.llm.components import stored
from loyalspark.llm.numbering import numbered

GROUPS = 1000
# Where byte-level BPE cuts a text before merging: contractions, words, numbers, other marks, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=4)  # a Python worker serves many tasks
def byte_tokenizer(path: str) -> tiktoken.Encoding:
    """The fastest encoder for a byte-level BPE file (JSON with ``vocab``, ``merges`` and added tokens)."""
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    model, added = settings["model"], settings.get("added_tokens") or []
    if any(t.get(flag) for t in added for flag in ("lstrip", "rstrip", "single_word")):
        raise ValueError(f"{path}: added tokens that depend on the text around them are not supported")
    vocab, merges = model["vocab"], [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
    merged = [vocab[m.replace(" ", "")] for m in merges]
    if merged != sorted(merged):
        raise ValueError(f"{path}: token ids do not follow the order of the merges")
    # Such files write printable bytes as themselves and the others as characters from 256 on.
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}
    single, known = set(byte_of), set(merged)
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocab.items() if token in single or i in known}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={t["content"]: t["id"] for t in added})


@lru_cache(maxsize=4)
def _plain_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def encode(path: str, text: str) -> np.ndarray:
    """The ids of a whole text, added tokens written in it included."""
    try:
        return byte_tokenizer(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # white space too long for its way of splitting a text
        return np.array(_plain_tokenizer(path).encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 1024, end: int = 2, keep_ids: bool = False,
                 order: str | None = None) -> DataFrame:
    """Tokenise whole texts, added tokens written in them included, end each with ``end``, and cut only those longer than ``length``.

    The first piece takes what is over, all others are full.  Returns ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids`` (little-endian 32-bit) and the
    column ``order`` as ``position``.
    """
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.array([end], np.uint32).tobytes()
        for whole in batches:
            for lo in range(0, whole.num_rows, 500):
                batch, out = whole.slice(lo, 500), []
                for row, text in enumerate(batch.column("text").fill_null("").to_pylist()):
                    ids = encode(tokenizer, text).tobytes() + last
                    n, start = len(ids) // 4, 0
                    for piece in range(-(-n // length)):
                        stop = n - (-(-n // length) - 1 - piece) * length
                        part = ids[4 * start:4 * stop]
                        out.append((row, piece, start, stop - start, zlib.crc32(part), part if keep_ids else None))
                        start = stop
                row, *columns, ids = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), pa.array(columns[0], pa.int32()),
                     *(pa.array(c, pa.int64()) for c in columns[1:]), *([pa.array(ids, pa.binary())] if keep_ids else []),
                     *([batch.column("position").take(pa.array(row))] if order else [])],
                    ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids + ["position"] * bool(order))

    kind = dict(docs.dtypes)["doc_id"]
    position = [F.col(order).cast("long").alias("position")] if order else []
    return docs.select("doc_id", "text", *position).mapInArrow(
        tokenise, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
        + ", position long" * bool(order))


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length: (length, first number, first sequence, offset).

    From its first number on, the pieces of an entry go to one sequence after the other at the same
    offset, up to the first number of the next entry of that length.
    """
    large = sorted(x for x in counts if 8 * x > capacity and counts[x])
    small = sorted((x for x in counts if 8 * x <= capacity and counts[x]), reverse=True)
    runs = _large_runs([(x, counts[x]) for x in large], capacity)

    # Best fit: runs of sequences alike, by the room left in them.
    free: list[tuple[int, int]] = sorted((capacity - sum(lengths), i) for i, (_, lengths) in enumerate(runs))
    for length in small:
        todo = counts[length]
        while todo:
            at = bisect_left(free, (length, -1))
            if at == len(free):
                each = min(capacity // length, todo)
                runs.append((todo // each, [length] * each))
                insort(free, (capacity - each * length, len(runs) - 1))
                todo -= todo // each * each
                continue
            room, i = free.pop(at)
            number, lengths = runs[i]
            if todo < number:  # the run splits into sequences with and without one more piece
                runs[i] = (number - todo, lengths)
                insort(free, (room, i))
                runs.append((todo, [*lengths, length]))
                insort(free, (room - length, len(runs) - 1))
                todo = 0
            else:
                each = min(room // length, todo // number)
                runs[i] = (number, [*lengths, *[length] * each])
                insort(free, (room - each * length, i))
                todo -= each * number

    plan, next_number, sequence = [], dict.fromkeys(counts, 0), 0
    for number, lengths in runs:
        offset = 0
        for length in lengths:
            plan.append((length, next_number[length], sequence, offset))
            next_number[length] += number
            offset += length
        sequence += number
    return plan


def _large_runs(large: list[tuple[int, int]], capacity: int) -> list[tuple[int, list[int]]]:
    """Sequences of large pieces: how many are alike, and their lengths."""
    total, groups = sum(n for _, n in large), []
    size = max(-(-total // GROUPS), 1)
    room = 0
    for length, n in large:  # ascending; each group: pieces as [length, count], the last being the largest
        while n:
            if not room:
                groups.append([])
                room = size
            took = min(n, room)
            groups[-1].append([length, took])
            n, room = n - took, room - took
    rounded = [g[-1][0] for g in groups]
    left = [sum(n for _, n in g) for g in groups]
    runs = []
    while any(left):
        biggest = max(g for g, n in enumerate(left) if n)
        chosen = _fullest(rounded, left, biggest, capacity)
        times = min(left[g] // k for g, k in chosen.items())
        takers = [g for g, k in chosen.items() for _ in range(k)]
        for g, k in chosen.items():
            left[g] -= k * times
        # Actual pieces stand in for the rounded sizes, the largest first.
        streams = []
        for g in takers:
            parts, need = [], times
            while need:
                length, n = groups[g][-1]
                took = min(n, need)
                parts.append([length, took])
                need -= took
                groups[g][-1][1] -= took
                if not groups[g][-1][1]:
                    groups[g].pop()
            streams.append(parts[::-1])
        while streams[0]:
            number = min(s[-1][1] for s in streams)
            runs.append((number, [s[-1][0] for s in streams]))
            for s in streams:
                s[-1][1] -= number
                if not s[-1][1]:
                    s.pop()
    return runs


def _fullest(sizes: list[int], left: list[int], first: int, capacity: int) -> dict[int, int]:
    """The configuration with a piece of group ``first`` that fills a sequence best."""
    room = capacity - sizes[first]
    reached: dict[int, tuple[int, ...]] = {0: ()}
    for g in range(len(sizes) - 1, -1, -1):
        spare = left[g] - (g == first)
        if spare <= 0 or sizes[g] > room:
            continue
        for total, used in list(reached.items()):
            for k in range(1, min(spare, (room - total) // sizes[g]) + 1):
                reached.setdefault(total + k * sizes[g], used + (g,) * k)
        if room in reached:
            break
    chosen: dict[int, int] = {first: 1}
    for g in reached[max(reached)]:
        chosen[g] = chosen.get(g, 0) + 1
    return chosen


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, end: int = 2, keep_ids: bool = False,
                   order: str | None = None, stretch: int = 4096) -> DataFrame:
    """Pack whole documents into as few sequences of ``length`` tokens as the plan finds.

    Returns the columns of ``token_pieces`` and each piece's ``sequence_id`` and ``offset``; the
    pieces of a sequence follow each other without gaps from offset 0.  ``tokenizer`` is the path of
    a byte-level BPE file that every task can read.

    Null and empty texts hold the end token only.  Rows that repeat an id are packed one by one.  An
    empty table gives no pieces.  Columns other than ``doc_id`` and ``text`` are not read.

    ``order`` names a column of whole numbers by which documents are to be read.  Every ``stretch``
    numbers are then packed apart, and ``sequence_id`` follows them, so a document moves by less than
    a stretch; the last sequences of each stretch may stay partly empty.
    """
    if order:
        return _packed_in_order(stored(token_pieces(docs, tokenizer, length, end, keep_ids, order), "pieces"), length, stretch)
    pieces = stored(token_pieces(docs, tokenizer, length, end, keep_ids), "pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = np.array(sorted(plan_sequences(counts, length)), np.int64).reshape(-1, 4)
    largest = np.int64(max(counts.values(), default=0) + 1)
    keys = plan[:, 0] * largest + plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("number").to_numpy()
            entry = plan[np.searchsorted(keys, batch.column("length").to_numpy() * largest + number, side="right") - 1]
            names = [n for n in batch.schema.names if n != "number"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(entry[:, 2] + number - entry[:, 1]), pa.array(entry[:, 3])],
                [*names, "sequence_id", "offset"])

    types = ", ".join(f"{n} {t}" for n, t in pieces.dtypes)
    rows = numbered(pieces, "length", ["doc_id", "piece", "start", "ids_crc32"])
    return rows.select(*pieces.columns, F.col("number").cast("long").alias("number")).mapInArrow(
        place, f"{types}, sequence_id long, offset long")


def _packed_in_order(pieces: DataFrame, length: int, stretch: int) -> DataFrame:
    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "ascending"), ("position", "ascending"), ("doc_id", "ascending"),
                             ("ids_crc32", "ascending"), ("piece", "ascending")])
        size, position = rows["length"].to_numpy(), rows["position"].to_numpy()
        lengths, first, counts = np.unique(size, return_index=True, return_counts=True)
        plan = np.array(sorted(plan_sequences(dict(zip(lengths.tolist(), counts.tolist(), strict=True)), length)), np.int64)
        begins = first[np.searchsorted(lengths, plan[:, 0])] + plan[:, 1]
        row = np.arange(len(size))
        entry = np.searchsorted(begins, row, side="right") - 1
        sequence = plan[entry, 2] + row - begins[entry]
        middle = np.bincount(sequence, (position - position.min()) * size) / np.bincount(sequence, size)
        rank = np.argsort(np.argsort(middle, kind="stable"))
        return (rows.drop_columns(["position"]).append_column("own", pa.array(rank[sequence]))
                .append_column("offset", pa.array(plan[entry, 3])))

    types = ", ".join(f"{n} {t}" for n, t in pieces.dtypes if n not in ("position", "stretch"))
    cut = pieces.withColumn("stretch", F.floor(F.col("position") / stretch))
    packed = stored(cut.groupBy("stretch").applyInArrow(
        lambda rows: pack(rows.drop_columns(["stretch"])).append_column("stretch", rows["stretch"]),
        f"{types}, own long, offset long, stretch long"), "packed")
    before = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    shifts = packed.groupBy("stretch").agg((F.max("own") + 1).alias("size")).select(
        "stretch", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shift"))
    columns = [n for n in pieces.columns if n != "position"]
    return packed.join(shifts, "stretch").select(*columns, (F.col("own") + F.col("shift")).alias("sequence_id"), "offset")
