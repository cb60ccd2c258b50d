"""Exact search for the vectors with the largest inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS, BLOCK_QUERIES, LEAF_ROWS = 16_384, 8_192, 64
#: Below this size every sum of products is exact in double precision.
EXACT = 2**53


class BallTree:
    """Vectors in nested balls, halved across their widest direction down to ``LEAF_ROWS``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        center = vectors.mean(axis=0)
        from_center = np.linalg.norm(vectors - center, axis=1)
        self.center, self.radius = center, float(from_center.max())
        self.ids, self.vectors, self.halves = ids, vectors, []
        if len(ids) > LEAF_ROWS and self.radius > 0:
            far = vectors[from_center.argmax()]
            other = vectors[np.linalg.norm(vectors - far, axis=1).argmax()]
            order = np.argsort(vectors @ (far - other), kind="stable")
            self.halves = [BallTree(ids[part], vectors[part]) for part in np.array_split(order, 2)]


class Best:
    """The ``k`` best candidates so far of each query: higher scores first, then smaller ids."""

    def __init__(self, queries: np.ndarray, k: int, least: np.ndarray):
        self.queries, self.k, self.least = queries, k, least.copy()
        self.norms = np.linalg.norm(queries, axis=1)
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def bounds(self, ball: BallTree, rows: np.ndarray) -> np.ndarray:
        """No vector in the ball has a larger inner product; a little is added for rounding."""
        reach = self.norms[rows] * ball.radius
        slack = 1e-9 * (reach + self.norms[rows] * np.linalg.norm(ball.center) + 1)
        return self.queries[rows] @ ball.center + reach + slack

    def search(self, ball: BallTree, rows: np.ndarray, bounds: np.ndarray) -> None:
        """Visit the ball for those queries whose k-th score it could still beat or equal, the half
        with the higher bounds first."""
        rows = rows[bounds >= self.least[rows]]
        if not len(rows):
            return
        if ball.halves:
            halves = [(self.bounds(half, rows), half) for half in ball.halves]
            for found, half in sorted(halves, key=lambda h: -h[0].sum()):
                self.search(half, rows, found)
            return
        scores = self.queries[rows] @ ball.vectors.T
        better = scores.max(axis=1) >= self.least[rows]
        rows, scores = rows[better], scores[better]
        scores = np.concatenate([self.scores[rows], scores], axis=1)
        ids = np.concatenate([self.ids[rows], np.broadcast_to(ball.ids, (len(rows), len(ball.ids)))], axis=1)
        order = np.lexsort((ids, -scores), axis=-1)[:, :self.k]
        self.scores[rows] = np.take_along_axis(scores, order, axis=1)
        self.ids[rows] = np.take_along_axis(ids, order, axis=1)
        self.least[rows] = np.maximum(self.least[rows], self.scores[rows, -1])


def _matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(table), -1).astype(np.float64)


def _search_shard(shard: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The best ``k`` candidates of one shard for a block of queries, at most."""
    empty = {"query": pa.array([], pa.int64()), "id": pa.array([], pa.int64()),
             "score": pa.array([], pa.int64())}
    if not len(shard) or not len(queries):
        return pa.table(empty)
    vectors, wanted = _matrix(shard), _matrix(queries)
    if np.abs(vectors).max(initial=0) * np.abs(wanted).max(initial=0) * vectors.shape[1] >= EXACT:
        raise ValueError("the components are too large for exact inner products")
    best = Best(wanted, k, queries["least"].to_numpy().astype(np.float64))
    ball, rows = BallTree(shard["id"].to_numpy(), vectors), np.arange(len(queries))
    best.search(ball, rows, best.bounds(ball, rows))
    row, place = np.nonzero(best.scores > -np.inf)
    return pa.table({"query": queries["query"].to_numpy()[row], "id": best.ids[row, place],
                     "score": best.scores[row, place].astype(np.int64)})


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                     vector_col: str = "vector") -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` other rows with the largest inner products.

    ``vector_col`` holds arrays of whole numbers; rows with a null id, a null array or a null
    component take no part, and vectors are only compared with others of their length. Ties go to
    the smaller id. A query row is not its own candidate, but further rows equal to it are; repeated
    query rows give one result. Columns: query_id, rank (from 1), ``id_col``, score.

    Vectors lie in shards with a ball tree each, queries in blocks; each pair of the two is a task.
    Queries search one shard first, and the k-th score found there lets them skip most balls of the
    others. ``k`` + 1 candidates a shard leave it.
    """
    whole = F.coalesce(~F.exists(vector_col, lambda x: x.isNull()) & F.col(id_col).isNotNull(), F.lit(False))
    rows = vectors.filter(whole).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.withColumns({"size": F.size("vector"), "query": F.xxhash64("id", "vector")})
    n, asked = rows.agg(F.count("*"), F.count_if("asks")).head()
    shards, blocks = max(1, -(-n // SHARD_ROWS)), max(1, -(-asked // BLOCK_QUERIES))
    spread = lambda key, count: F.pmod(F.xxhash64(F.lit(1), key), F.lit(count)).cast("int")
    held = (rows.select("id", "vector", "size", spread("id", shards).alias("shard"),
                        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")))
    queries = (rows.filter("asks").dropDuplicates(["id", "query"])
               .select("query", "vector", "size", "id", spread("query", blocks).alias("block"),
                       spread("query", shards).alias("home")))

    def search(asking: DataFrame) -> DataFrame:
        key = ["shard", "block", "size"]
        # Aliases tell the queries' columns from those of the rows they come from.
        asking = asking.select(*[F.col(c).alias(c) for c in (*key, "query", "vector", "least")])
        return (held.groupBy(*key).cogroup(asking.groupBy(*key))
                .applyInArrow(lambda shard, block: _search_shard(shard, block, k + 1),
                              "query long, id long, score long"))

    lowest = F.lit(-2**62)
    first = search(queries.withColumns({"shard": F.col("home"), "least": lowest}))
    reached = first.groupBy("query").agg(F.count("*").alias("found"), F.min("score").alias("score"))
    least = F.when(F.col("found") > k, F.col("score")).otherwise(lowest)
    others = (queries.join(reached, "query", "left").withColumn("least", F.coalesce(least, lowest))
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
              .filter("shard != home"))
    own = F.aggregate("vector", F.lit(0).cast("long"), lambda s, x: s + x * x)
    found = first.unionByName(search(others)).join(
        queries.select("query", F.col("id").alias("query_id"), own.alias("own")), "query")
    same = (F.col("id") == F.col("query_id")) & (F.col("score") == F.col("own"))
    order = [F.col("score").desc(), F.col("id")]
    return (found.withColumn("copy", F.row_number().over(Window.partitionBy("query", same).orderBy(*order)))
            .filter(~same | (F.col("copy") > 1))
            .withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
            .filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
