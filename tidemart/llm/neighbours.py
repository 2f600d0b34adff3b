"""Nearest neighbours by inner product, searched through randomly rotated one-bit codes.

Every vector is rotated and kept as the signs of its coordinates, packed into bits, with two
numbers that correct the estimates made from them: its length, and how well the signs point
its way. A query is compared with all codes; a bound on the estimate's error then says
which vectors could be among the nearest, and only those are compared exactly.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that one task holds; larger tables are searched block by block.
BLOCK = 25_000
#: Half-width of the error bound in standard deviations.
SURE = 3.0
#: Bits to which a query's coordinates are rounded.
QUERY_BITS = 6


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """The same random rotation on every machine."""
    square, upper = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return square * np.sign(np.diag(upper))


def _packed(bits: np.ndarray) -> np.ndarray:
    words = -(-bits.shape[1] // 64)
    full = np.zeros((len(bits), words * 64), dtype=bool)
    full[:, : bits.shape[1]] = bits
    return np.packbits(full, axis=1, bitorder="little").view(np.uint64)


class Codes:
    """One-bit codes of the rows of a matrix, none of them zero."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.size = vectors.shape[1]
        self.lengths = np.linalg.norm(vectors, axis=1)
        turned = (vectors / self.lengths[:, None]) @ rotation(self.size)
        self.bits = _packed(turned > 0)
        self.ones = np.bitwise_count(self.bits).sum(axis=1, dtype=np.int64)
        self.aligned = np.abs(turned).sum(axis=1) / np.sqrt(self.size)
        self.spread = np.sqrt(np.maximum(1 - self.aligned**2, 0)) / self.aligned / np.sqrt(max(self.size - 1, 1))

    def estimate(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products with all rows, and bounds on their errors."""
        length = np.linalg.norm(query)
        turned = (query / length) @ rotation(self.size)
        low, step = turned.min(), max(np.ptp(turned) / (2**QUERY_BITS - 1), 1e-12)
        rounded = np.rint((turned - low) / step).astype(np.int64)
        planes = _packed((rounded[None, :] >> np.arange(QUERY_BITS)[:, None]) & 1 == 1)
        chosen = sum(np.bitwise_count(self.bits & plane).sum(axis=1, dtype=np.int64) << i for i, plane in enumerate(planes))
        # Sum over coordinates of sign times value, from the sum over the positive ones.
        signed = 2 * (low * self.ones + step * chosen) - (low * self.size + step * rounded.sum())
        scale = self.lengths * length
        error = SURE * self.spread + step / 2 / self.aligned
        return signed / np.sqrt(self.size) / self.aligned * scale, error * scale


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, id, inner product) of each query's `count` nearest rows other than itself, ties to the smaller id."""
    codes = Codes(vectors)
    found = []
    exact = lambda rows, query: (vectors[rows] * query).sum(axis=1)
    for name, query in zip(query_ids, queries):
        guess, error = codes.estimate(query)
        own = ids == name
        guess[own] = -np.inf
        rows = np.arange(len(ids))
        if len(ids) > 4 * count:
            # The exact scores of the likeliest rows set the mark that others must be able to reach.
            likely = np.argpartition(-guess, 4 * count)[: 4 * count]
            likely = likely[~own[likely]]
            mark = np.partition(exact(likely, query), -count)[-count] if len(likely) >= count else -np.inf
            rows = np.flatnonzero(guess + error >= mark)
        rows = rows[~own[rows]]
        score = exact(rows, query)
        best = np.lexsort((ids[rows], -score))[:count]
        found.append((np.full(len(best), name), ids[rows[best]], score[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest(vectors: DataFrame, asking: Column, count: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """`query_id`, `rank` (from 1), `id` and `score` of the nearest rows to each row that meets `asking`, itself excluded.

    Scores are inner products in double precision. Rows without an id and vectors that are null, empty, zero, or hold null or
    non-finite components take no part. Of rows that share an id the smallest vector counts. Only vectors of one length compare.
    """
    values = vectors[vector_col].cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), values.alias("vector"), F.coalesce(asking, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).groupBy("id").agg(F.min(F.struct("vector", "asks")).alias("row"))
    rows = rows.select("id", "row.*", F.size("row.vector").alias("width")).checkpoint()
    total, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks = lambda n: max(1, -(-n // BLOCK))
    number = lambda n: F.pmod(F.xxhash64("id"), F.lit(blocks(n))).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(blocks(n) - 1)))
    held = rows.select("id", "vector", "width", F.lit(False).alias("query"), number(total).alias("block"), every(asked).alias("turn"))
    sought = rows.where("asks").select("id", "vector", "width", F.lit(True).alias("query"), every(total).alias("block"), number(asked).alias("turn"))

    def run(group: pa.Table) -> pa.Table:
        query = group["query"].to_numpy()
        ids = group["id"].to_numpy()
        matrix = group["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        if query.all() or not query.any():
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return pa.table(dict(zip(("query_id", "id", "score"), search(ids[~query], matrix[~query], ids[query], matrix[query], count))))

    found = held.unionAll(sought).groupBy("width", "block", "turn").applyInArrow(run, "query_id long, id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= count).select("query_id", "rank", "id", "score")
