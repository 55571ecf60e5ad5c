"""Nearest neighbours by inner product from randomly rotated one-bit codes.

A vector is rotated and only the signs of its components are kept.  With two correction scalars (its
length, and how far the signs are from the rotated direction) a packed code gives an unbiased
estimate of an inner product and a bound of its error.  Vectors whose upper bound reaches the k-th
largest lower bound are multiplied in single precision, all of a block at once.  The few that may
still be among the k nearest get their exact product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096
_FOUND = "query_id long, vec_id long, score double"


def rotation(size: int, seed: int = 0) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, their lengths, and the cosine between signs and direction."""
    turned = vectors.astype(np.float32) @ turn
    norms = np.sqrt((turned.astype(np.float64) ** 2).sum(axis=1))
    fit = np.abs(turned).sum(axis=1, dtype=np.float64) / np.maximum(norms, 1e-300) / np.sqrt(turned.shape[1])
    return np.packbits(turned > 0, axis=1), norms, np.clip(fit, 1e-6, 1)


def estimate(codes, norms, fit, queries, turn, sigmas: float) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products (queries by vectors) and how far off they may be."""
    size = turn.shape[0]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    turned = queries.astype(np.float32) @ turn
    value = turned @ signs.T * (norms / fit / np.sqrt(size)).astype(np.float32)
    spread = norms * np.sqrt((1 - fit ** 2) / max(size - 1, 1)) / fit * sigmas
    return value, np.linalg.norm(turned, axis=1)[:, None] * spread.astype(np.float32) + 1e-5 * norms.astype(np.float32)


def within_reach(value: np.ndarray, off: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """Which vectors may be among the ``k`` nearest of each query, given their products to within ``off``.

    ``ids`` ascend; rows of one id count once, and those with the query's ``own`` id not at all.
    """
    others = ids != own[:, None]
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))  # of the rows of each id
    if len(starts) <= k:
        return others
    low = np.where(others, value - off, -np.inf)
    if len(starts) < len(ids):
        low = np.maximum.reduceat(low, starts, axis=1)
    return others & (value + off >= np.partition(low, -k, axis=1)[:, -k, None])


def candidates(queries, own, vectors, ids, coded: tuple, turn, k: int, sigmas: float) -> np.ndarray:
    """Which vectors (queries by vectors) need an exact product to find the ``k`` nearest; ``coded`` is from ``encode``."""
    left = within_reach(*estimate(*coded, queries, turn, sigmas), ids, own, k)
    some = np.flatnonzero(left.any(axis=0))
    queries, norms = queries.astype(np.float32), coded[1][some].astype(np.float32)
    value = queries @ vectors[some].astype(np.float32).T
    left[:, some] &= within_reach(value, 1e-5 * np.linalg.norm(queries, axis=1)[:, None] * norms, ids[some], own, k)
    return left


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, sigmas: float = 3.0) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row that ``is_query`` marks.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the exact product in double
    precision), ties to the smaller ``vec_id``; a row is never its own neighbour.  Rows are cut into
    blocks of queries and of vectors, and every pair of blocks is a task of bounded size.
    ``sigmas`` widens the error bounds: more exact products, higher recall.

    Vectors that are null, zero, of another than the most common length, or that hold null or
    non-finite components take no part; nor do rows without ``vec_id``.  Rows that repeat an id are
    one candidate with the best of their scores.  Other columns are not read.
    """
    part = F.col("embedding")
    kind = "array<float>" if vectors.schema["embedding"].dataType == ArrayType(FloatType(), True) else "array<double>"
    good = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), part.cast(kind).alias("embedding"),
                           F.coalesce(is_query, F.lit(False)).alias("asks"))
            .where(F.col("vec_id").isNotNull() & F.exists(part, lambda x: x != 0)
                   & F.forall(part, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))))
    shape = good.agg(F.mode(F.size("embedding"), True), F.count("*"), F.count_if("asks")).first()
    size, total, asking = shape[0] or 1, shape[1], shape[2]
    good = good.where(F.size("embedding") == size)
    across, down = max(-(-total // BLOCK_VECTORS), 1), max(-(-asking // BLOCK_QUERIES), 1)
    turn = rotation(size)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, norms, fit = encode(_matrix(batch.column("embedding"), size), turn)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("embedding"), pa.array(list(map(bytes, codes)), pa.binary()),
                 pa.array(norms), pa.array(fit)], ["vec_id", "embedding", "code", "norm", "fit"])

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if asked.num_rows and held.num_rows:
            held = held.sort_by("vec_id")
            queries, exact = _matrix(asked["embedding"], size), _matrix(held["embedding"], size)
            ids, own = held["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
            codes = np.frombuffer(b"".join(held["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
            coded = codes, held["norm"].to_numpy(), held["fit"].to_numpy()
            for lo in range(0, len(own), 128):
                some = queries[lo:lo + 128]
                for q, row in enumerate(candidates(some, own[lo:lo + 128], exact, ids, coded, turn, k, sigmas)):
                    near = np.flatnonzero(row)
                    score = (exact[near].astype(np.float64) * some[q]).sum(axis=1)
                    best = np.lexsort((ids[near], -score))
                    best = best[np.sort(np.unique(ids[near][best], return_index=True)[1])][:k]
                    found.append((np.full(len(best), own[lo + q]), ids[near][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    block = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    held = (good.mapInArrow(coded, f"vec_id long, embedding {kind}, code binary, norm double, fit double")
            .withColumn("x", block(across, 1)).withColumn("y", F.explode(F.sequence(F.lit(0), F.lit(down - 1)))))
    asked = (good.where("asks").select("vec_id", "embedding").withColumn("y", block(down, 2))
             .withColumn("x", F.explode(F.sequence(F.lit(0), F.lit(across - 1)))))
    local = asked.groupBy("x", "y").cogroup(held.groupBy("x", "y")).applyInArrow(search, _FOUND)
    best = local.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
