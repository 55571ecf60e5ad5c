"""Near duplicates by a chosen-path set similarity join.

Every independent tree sorts documents into nodes by one minwise token; nodes with many documents
branch on by two further tokens each, small ones are compared exhaustively.  Sketches tell which
documents of a node look alike, and their full shingle sets are then compared in the node's task,
which returns at most one link for each document, however many pairs are similar.

The first trees join most groups.  In the others only documents of different groups are compared,
and nodes that stay large, as those of a large group of near copies do, are dealt to several tasks
so that every document outside the node's largest group meets all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalspark.llm.blocks import Block, binary_column, blocks, joined, mix, ranges, span_hashes
from loyalspark.llm.components import components, stored
from loyalspark.llm.groups import cell_bounds, grouped, whole_cells
from loyalspark.llm.places import partitions

TOKENS = 32  # minwise tokens of a sketch
TREES = 10
FIRST_TREES = 2
LEVELS = 3  # how often a node may branch
NODE_SIZE = 8192  # documents that one task compares with each other
LONG = 1024  # shingles from which a document counts as several
LEAST = TOKENS // 2  # at similarity 0.8, fewer equal tokens come up about 3 times in 100,000
_NO_ID = 1 << 62
# The tokens by which each tree branches, its own number first.
_PATHS = np.array([[t, *np.random.default_rng(t).permutation(np.delete(np.arange(TOKENS), t))] for t in range(TREES)])
_TREE = np.uint64(15)  # the bits of a node's key that hold its tree
_FACTORS = np.random.default_rng(4).integers(0, 1 << 63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def document_key() -> Column:
    """The id of a document, or a larger number made of its text where it has none."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID) + F.pmod(F.xxhash64("text"), F.lit(_NO_ID)))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, node_size: int = NODE_SIZE) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Words are runs of bytes other than white space, with A-Z lower-cased; a set holds the distinct
    ``words``-word shingles, or the whole sequence where a text has fewer words.  Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over links) and
    ``kept`` (``doc_id`` is the ``component_id``), one row per input row.

    Null and empty texts have an empty set, link with nothing and are kept.  Rows that share an id
    are one document: links of any of them hold for all.  Rows with a null id are told apart by
    their text and count as larger than every id; their ``component_id`` is null in a group of
    their own, where the first by a hash of the text is kept.  Other columns are not read.

    A pair of similarity s shares a tree's first node with probability s, so ten trees miss a pair
    at 0.8 about once in ten million where nodes are small.  Each time that a large node branches,
    the pair stays together with probability 1 - (1 - s)², so it is still missed less than once in
    500,000 after two branchings.
    """
    known = lambda c: F.when(F.col(c) < _NO_ID, F.col(c))
    return near_groups(docs, words, percent, node_size).select(
        known("id").alias("doc_id"), "n_shingles", known("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"))


def near_groups(docs: DataFrame, words: int = 5, percent: int = 80, node_size: int = NODE_SIZE) -> DataFrame:
    """``near_duplicates`` by ``document_key``: ``id``, ``n_shingles`` and ``component``, the smallest key of the group."""
    texts = docs.select(document_key().alias("id"), "text")
    sets = stored(texts.mapInArrow(lambda b: _sketches(b, words),
                                   "id long, n_shingles long, left long, right long, sketch binary"), "shingle-sets")
    some, same = sets.where("n_shingles > 0"), ["n_shingles", "left", "right"]
    distinct = some.groupBy(*same).agg(F.min("id").alias("id"), F.any_value("sketch").alias("sketch"))
    nodes = _nodes(distinct, node_size)

    large = nodes.where(F.col("size") > node_size)
    alike = _look_alikes(_dealt(nodes.withColumn("group", F.col("id")), node_size))
    involved = stored(texts.join(alike.select("id").union(large.select("id")).distinct().hint("shuffle_hash"), "id", "left_semi"),
                      "involved-texts")
    links = _linked(alike.where(f"tree < {FIRST_TREES}"), involved, words, percent)
    groups = components(links).select("id", F.col("component").alias("group"))
    known = lambda rows: rows.drop("group").join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    cells = known(alike.where(f"tree >= {FIRST_TREES}"))
    if not large.isEmpty():
        cells = cells.unionByName(_across(stored(known(large), "large-nodes"), node_size))
    more = _linked(_look_alikes(cells), involved, words, percent)

    equal = some.join(distinct.select(*same, F.col("id").alias("a")), same).where("a <> id").select("a", F.col("id").alias("b"))
    whole = components(links.union(more).union(equal))
    return sets.join(whole, "id", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component"))


def shingles(block: Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all rows, repeats included, and where each row's begin."""
    starts, ends, first = block.words()
    hashes = block.byte_hashes(starts, ends, lower=True)
    per_row = np.diff(first)
    number = np.where(per_row >= words, per_row - words + 1, np.minimum(per_row, 1))
    bounds = np.concatenate(([0], np.cumsum(number)))
    begin = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], number)
    return span_hashes(hashes, begin, begin + np.repeat(np.minimum(per_row, words), number)), bounds


def _sketches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("id").to_numpy()
        for block in blocks(batch.column("text")):
            hashes, bounds = shingles(block, words)
            some = np.flatnonzero(np.diff(bounds))
            sizes, sums = np.zeros(block.rows, np.int64), np.zeros((2, block.rows), np.uint64)
            for r in some:
                distinct = np.unique(hashes[bounds[r]:bounds[r + 1]])
                sizes[r], sums[0, r] = len(distinct), distinct.sum()
                sums[1, r] = mix(distinct).sum()
            tokens = np.zeros((block.rows, TOKENS), np.uint32)
            for k, factor in enumerate(_FACTORS if len(some) else ()):
                tokens[some, k] = np.minimum.reduceat(((hashes * factor) >> np.uint64(32)).astype(np.uint32), bounds[some])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[block.first:block.first + block.rows]), pa.array(sizes), *map(pa.array, sums.view(np.int64)),
                 binary_column(tokens.ravel(), np.arange(block.rows + 1) * TOKENS)],
                ["id", "n_shingles", "left", "right", "sketch"])


def _alike(tokens: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Equal tokens of sketches, out of ``TOKENS``."""
    return np.bitwise_count((tokens == own).view(np.uint64)).sum(axis=1)


def _tokens(column: pa.Array) -> np.ndarray:
    return joined(column, "u4").reshape(-1, TOKENS)


def _nodes(sets: DataFrame, node_size: int) -> DataFrame:
    """The nodes of all trees in which documents meet: ``node``, ``id``, ``sketch``, the node's ``size`` and its ``pivot``."""
    def branch(batches: Iterator[pa.RecordBatch], level: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = _tokens(batch.column("sketch")).astype(np.uint64)
            if level:
                node = batch.column("node").to_numpy().view(np.uint64)[:, None]
                tree = node & _TREE
                steps = np.array([2 * level - 1, 2 * level])
                chosen = tokens[np.arange(len(tokens))[:, None], _PATHS[tree.astype(np.int64), steps]]
            else:
                node, steps = np.uint64(0), np.zeros(1, np.int64)
                tree, chosen = np.arange(TREES, dtype=np.uint64), tokens[:, :TREES]
            keys = mix(node ^ mix(chosen + (steps.astype(np.uint64) << np.uint64(40)) + (tree << np.uint64(32)))) & ~_TREE | tree
            rows = pa.array(np.repeat(np.arange(len(tokens)), keys.shape[1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), *(batch.column(c).take(rows) for c in ("id", "n_shingles", "sketch"))],
                ["node", "id", "n_shingles", "sketch"])

    rows, found = sets.select("id", "n_shingles", "sketch"), []
    for level in range(LEVELS):
        rows = rows.mapInArrow(lambda b, level=level: branch(b, level), "node long, id long, n_shingles long, sketch binary")
        sizes = rows.groupBy("node").agg(F.sum(F.greatest(F.lit(1), F.ceil(F.col("n_shingles") / LONG))).alias("size"),
                                         F.count("*").alias("count"), F.min_by("id", F.xxhash64("id")).alias("pivot"))
        rows = stored(rows.join(sizes.where("count > 1"), "node"), "nodes")
        large = rows.where((F.col("size") > node_size) & (F.col("count") > 2))
        last = level == LEVELS - 1 or large.isEmpty()
        found.append(rows if last else rows.where((F.col("size") <= node_size) | (F.col("count") == 2)))
        if last:
            break
        rows = large
    return reduce(DataFrame.union, found).drop("count", "n_shingles")


def _dealt(nodes: DataFrame, node_size: int) -> DataFrame:
    """Each node as one cell, or dealt to several that all hold its pivot."""
    sides = F.ceil(F.col("size") / node_size)
    side = F.when(F.col("id") == F.col("pivot"), F.sequence(F.lit(0).cast("long"), sides - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("id"), sides)))
    return nodes.withColumn("side", F.explode(side)).select(
        F.when(sides == 1, F.col("node")).otherwise(F.xxhash64("node", "side")).alias("cell"),
        F.col("node").bitwiseAND(int(_TREE)).alias("tree"), "id", "group", "sketch")


def _across(nodes: DataFrame, node_size: int) -> DataFrame:
    """Large nodes dealt to cells in which each document outside the largest group meets all others."""
    sizes = (nodes.groupBy("node", "group").agg(F.count("*").alias("count")).groupBy("node").agg(
        F.max_by("group", F.struct("count", "group")).alias("main"), (F.sum("count") - F.max("count")).alias("others"))
        .where("others > 0").withColumn("apart", F.ceil(F.col("others") / node_size)))
    rows = nodes.join(sizes, "node").withColumn("sides", F.ceil(F.col("size") / node_size))
    every = lambda count: F.sequence(F.lit(0).cast("long"), F.col(count) - 1)
    own = lambda count: F.array(F.pmod(F.xxhash64("id"), count))
    met = (rows.withColumn("one", F.explode(every("apart"))).withColumn("two", F.explode(own("sides"))).union(
        rows.where("group <> main").withColumn("one", F.explode(own("apart"))).withColumn("two", F.explode(every("sides")))))
    return met.select(F.xxhash64("node", "one", "two").alias("cell"), F.col("node").bitwiseAND(int(_TREE)).alias("tree"),
                      "id", "group", "sketch")


def _look_alikes(cells: DataFrame) -> DataFrame:
    """The rows of cells whose sketch looks like that of a row of another group there."""
    def look_alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_cells(batches):
            cell, group, tokens = batch.column("cell").to_numpy(), batch.column("group").to_numpy(), _tokens(batch.column("sketch"))
            found, bounds = np.zeros(len(cell), bool), cell_bounds(cell)
            pairs = bounds[:-1][np.diff(bounds) == 2]
            pairs = pairs[(group[pairs] != group[pairs + 1]) & (_alike(tokens[pairs], tokens[pairs + 1]) >= LEAST)]
            found[pairs] = found[pairs + 1] = True
            for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
                if end - begin > 2:
                    found[begin:end] = _with_partner(group[begin:end], tokens[begin:end])
            yield batch.filter(pa.array(found))

    return stored(cells.repartition(partitions(cells.sparkSession), "cell").sortWithinPartitions("cell")
                  .mapInArrow(look_alike, cells.schema), "look-alikes")


def _linked(cells: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join the documents of a cell whose full shingle sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_cells(batches):
            ids, group, bounds = batch.column("id").to_numpy(), batch.column("group").to_numpy(), cell_bounds(batch.column("cell").to_numpy())
            for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
                own = ids[begin:end]
                first = _joined_sets(batch.column("text").slice(begin, end - begin), group[begin:end], words, percent)
                some = np.flatnonzero(own[first] != own)
                yield pa.RecordBatch.from_arrays([pa.array(own[first[some]]), pa.array(own[some])], ["a", "b"])

    return stored(cells.select("cell", "id", "group").join(texts, "id")
                  .repartition(partitions(cells.sparkSession), "cell").sortWithinPartitions("cell")
                  .mapInArrow(compare, "a long, b long").distinct(), "links")


def _with_partner(group: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Which rows of a cell look like one of another group."""
    found = np.zeros(len(group), bool)
    names, inverse, sizes = np.unique(group, return_inverse=True, return_counts=True)
    for row in np.flatnonzero(inverse != sizes.argmax()) if len(names) > 1 else ():
        if found[row]:  # only those without a partner yet gain by it
            others = np.flatnonzero(~found)
            near = others[(_alike(tokens[others], tokens[row]) >= LEAST) & (group[others] != group[row])]
        else:
            near = np.flatnonzero((_alike(tokens, tokens[row]) >= LEAST) & (group != group[row]))
            found[row] = len(near) > 0
        found[near] = True
    return found


def _joined_sets(texts: pa.Array, group: np.ndarray, words: int, percent: int) -> np.ndarray:
    """For each row of a cell, the first row of the group it is in once all similar sets are joined."""
    sets = [np.unique(hashes[bounds[r]:bounds[r + 1]]) for block in blocks(texts)
            for hashes, bounds in [shingles(block, words)] for r in range(block.rows)]
    sizes = np.array([len(s) for s in sets])
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    names, codes = np.unique(np.concatenate(sets), return_inverse=True)
    inside = np.zeros(len(names), bool)

    def similar(row: int, others: np.ndarray) -> np.ndarray:
        small, large = np.minimum(sizes[others], sizes[row]), np.maximum(sizes[others], sizes[row])
        near = np.flatnonzero((100 * small >= percent * large) & (small > 0))
        result = np.zeros(len(others), bool)
        if len(near):
            chosen = others[near]
            own = codes[bounds[row]:bounds[row + 1]]
            inside[own] = True
            met = inside[codes[ranges(bounds[chosen], sizes[chosen])]]
            both = np.add.reduceat(met, np.cumsum(sizes[chosen]) - sizes[chosen], dtype=np.int64)
            inside[own] = False
            result[near] = 100 * both >= percent * (sizes[chosen] + sizes[row] - both)
        return result

    labels = grouped(np.unique(group, return_inverse=True)[1], similar)
    _, first, inverse = np.unique(labels, return_index=True, return_inverse=True)
    return first[inverse]
