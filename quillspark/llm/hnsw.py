"""Approximate search for the nearest vectors with hierarchical navigable small-world graphs.

(Malkov and Yashunin, Efficient and robust approximate nearest neighbor search using HNSW graphs.)
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillspark.llm.storage import stored

#: Vectors of one graph; links of a node, twice as many on the ground layer; nodes that a search keeps
#: while the graph is built, and later; nodes added at once; queries searched at once.
SHARD_ROWS, LINKS, BUILD_WIDTH, SEARCH_WIDTH, ADD, QUERIES = 8_192, 16, 48, 96, 512, 1_024

INDEX = "size int, shard int, ids array<array<long>>, vectors array<double>, layers array<int>, links array<int>"


def _units(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors divided by powers of two, so that their squares neither overflow nor vanish."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])


class Graph:
    """Layers of links between unit vectors. Layer i holds the first ``len(layers[i])`` nodes, each with
    the numbers of its neighbours, filled up with -1; the ground layer comes first."""

    def __init__(self, units: np.ndarray, layers: list[np.ndarray]):
        self.units, self.layers = units, layers

    @classmethod
    def build(cls, units: np.ndarray) -> Graph:
        """Link all vectors, a block at a time. Their order must be random: it decides the layers."""
        n, sizes = len(units), [len(units)]
        while sizes[-1] > 4 * LINKS:
            sizes.append(sizes[-1] // LINKS)
        graph = cls(units, [np.full((size, LINKS * (1 if i else 2)), -1, np.int32) for i, size in enumerate(sizes)])
        start = 0
        while start < n:
            end = min(n, start + min(ADD, max(LINKS, start)))
            graph._add(start, end)
            start = end
        return graph

    def _add(self, start: int, end: int) -> None:
        added = np.arange(start, end)
        within = self.units[start:end] @ self.units[start:end].T
        np.fill_diagonal(within, -np.inf)
        entry = np.zeros((end - start, 1), np.int32)
        for layer in reversed(self.layers):
            joins = min(end, len(layer)) - start
            if start:
                entry, near = self._search(layer, self.units[start:end], entry, BUILD_WIDTH if joins > 0 else 4)
            if joins <= 0:
                continue
            # Nodes added together don't find each other in the graph, so they are compared directly.
            joint = within[:joins, :joins]
            close = np.argsort(-joint, axis=1)[:, :LINKS]
            found, scores = close + start, np.take_along_axis(joint, close, axis=1)
            found = np.where(np.isfinite(scores), found, -1)
            if start:
                found = np.concatenate([entry[:joins], found], axis=1)
                scores = np.concatenate([near[:joins], scores], axis=1)
            layer[start:start + joins] = self._choose(found, scores, layer.shape[1] // 2, layer.shape[1])
            self._link_back(layer, added[:joins])

    def _link_back(self, layer: np.ndarray, added: np.ndarray) -> None:
        """Link the neighbours of ``added`` to them; a node with too many links keeps the best."""
        width = layer.shape[1]
        source = np.repeat(added, width)
        target = layer[added].ravel()
        source, target = source[target >= 0], target[target >= 0]
        scores = np.einsum("ij,ij->i", self.units[source], self.units[target])
        order = np.lexsort((-scores, target))
        source, target = source[order], target[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        new = np.full((len(nodes), width), -1, np.int32)
        kept = place < width
        new[np.repeat(np.arange(len(nodes)), count)[kept], place[kept]] = source[kept]
        old = layer[nodes]
        new[(new[:, :, None] == old[:, None, :]).any(axis=2)] = -1
        found = np.concatenate([old, new], axis=1)
        for part in np.array_split(np.arange(len(nodes)), len(nodes) // ADD + 1):
            near = found[part]
            scores = np.einsum("ijk,ik->ij", self.units[near], self.units[nodes[part]])
            layer[nodes[part]] = self._choose(near, np.where(near >= 0, scores, -np.inf), width, width)

    def _choose(self, found: np.ndarray, scores: np.ndarray, links: int, width: int) -> np.ndarray:
        """Up to ``links`` neighbours of each node, filled up to ``width``: first those that are nearer to it
        than to any chosen before, so that links lead in all directions, then the nearest others."""
        order = np.argsort(-scores, axis=1, kind="stable")
        found, scores = np.take_along_axis(found, order, axis=1), np.take_along_axis(scores, order, axis=1)
        found = np.where(np.isfinite(scores), found, -1)
        vectors = self.units[found]
        between = vectors @ vectors.transpose(0, 2, 1)
        chosen = np.zeros(found.shape, bool)
        for i in range(found.shape[1]):
            hidden = (chosen[:, :i] & (between[:, i, :i] > scores[:, i, None])).any(axis=1)
            chosen[:, i] = (found[:, i] >= 0) & ~hidden
        rank = np.argsort(np.where(found < 0, 2, ~chosen), axis=1, kind="stable")[:, :links]
        best = np.full((len(found), width), -1, np.int32)
        best[:, :rank.shape[1]] = np.take_along_axis(found, rank, axis=1)
        return best

    def _search(self, layer: np.ndarray, queries: np.ndarray, entry: np.ndarray,
                width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nodes of a layer nearest to each query that a walk from ``entry`` finds, nearest
        first, and their scores. All queries take a step at a time."""
        n, all_rows = len(queries), np.arange(len(queries))
        seen = np.zeros((n, len(layer) + 1), bool)
        seen[:, -1] = True  # number -1 stands for no neighbour
        seen[all_rows[:, None], entry] = True
        ids = np.full((n, width), -1, np.int32)
        scores = np.full((n, width), -np.inf, np.float32)
        entry = entry[:, :width]
        ids[:, :entry.shape[1]] = entry
        found = np.einsum("ijk,ik->ij", self.units[entry], queries)
        scores[:, :entry.shape[1]] = np.where(entry >= 0, found, -np.inf)
        visited = ids < 0
        rows = all_rows
        while len(rows):
            open_scores = np.where(visited[rows], -np.inf, scores[rows])
            best = open_scores.argmax(axis=1)
            going = open_scores[np.arange(len(rows)), best] > -np.inf
            rows, best = rows[going], best[going]
            visited[rows, best] = True
            near = layer[ids[rows, best]]
            fresh = ~seen[rows[:, None], near]
            seen[rows[:, None], near] = True
            found = np.where(fresh, np.einsum("ijk,ik->ij", self.units[near], queries[rows]), -np.inf)
            every = np.concatenate([scores[rows], found], axis=1)
            keep = np.argpartition(-every, width - 1, axis=1)[:, :width]
            scores[rows] = np.take_along_axis(every, keep, axis=1)
            ids[rows] = np.take_along_axis(np.concatenate([ids[rows], near], axis=1), keep, axis=1)
            visited[rows] = np.take_along_axis(np.concatenate([visited[rows], ~fresh], axis=1), keep, axis=1)
        order = np.argsort(-scores, axis=1, kind="stable")
        ids, scores = np.take_along_axis(ids, order, axis=1), np.take_along_axis(scores, order, axis=1)
        return np.where(np.isfinite(scores), ids, -1), scores

    def nearest(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Numbers of up to ``k`` near nodes of each query, -1 where there are no more."""
        entry = np.zeros((len(queries), 1), np.int32)
        for layer in reversed(self.layers[1:]):
            entry, _ = self._search(layer, queries, entry, 4)
        return self._search(self.layers[0], queries, entry, max(SEARCH_WIDTH, k))[0][:, :k]


def _matrix(components: pa.Array, size: int) -> np.ndarray:
    return components.to_numpy(zero_copy_only=False).reshape(-1, size)


def _build_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """The graph of one shard as a row of flat arrays."""
    size, shard = (k.as_py() for k in key)
    rows = rows.combine_chunks()
    order = np.argsort(rows["place"].to_numpy(), kind="stable")
    rows = rows.take(pa.array(order))
    vectors = _matrix(rows["vector"].combine_chunks().flatten(), size)
    graph = Graph.build(_units(scaled(vectors)))
    links = np.concatenate([layer.ravel() for layer in graph.layers])
    return pa.table({"size": pa.array([size], pa.int32()), "shard": pa.array([shard], pa.int32()),
                     "ids": pa.array([rows["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
                     "vectors": pa.array([vectors.ravel()], pa.list_(pa.float64())),
                     "layers": pa.array([[len(layer) for layer in graph.layers]], pa.list_(pa.int32())),
                     "links": pa.array([links], pa.list_(pa.int32()))})


def build_index(vectors: DataFrame) -> DataFrame:
    """One row per shard of ``vectors`` (ids, vector): its vectors, and its graph as one flat array.

    ``layers`` has the number of nodes of each layer, ground first; ``links`` the neighbours of each node
    of each layer, ``2 * LINKS`` on the ground and ``LINKS`` above. Vectors of different lengths lie in
    different shards.
    """
    shards = vectors.count() // SHARD_ROWS + 1
    place = F.xxhash64("vector")
    rows = vectors.select("ids", "vector", F.size("vector").alias("size"), place.alias("place"),
                          F.pmod(place, F.lit(shards)).cast("int").alias("shard"))
    # More partitions than shards, so that few tasks build two graphs.
    return rows.repartition(4 * shards, "shard").groupBy("size", "shard").applyInArrow(_build_shard, INDEX)


def _search_shards(k: int):
    """Function of a task: each shard's row comes before its queries, which pass in blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = None
        for batch in batches:
            held = np.append(np.flatnonzero(batch["query"].is_null()), len(batch))
            start = 0
            while start < len(batch):
                stop = held[np.searchsorted(held, start)]
                if start == stop:
                    size, index = batch["size"][start].as_py(), batch["index"].slice(start, 1).flatten()
                    ids, components, sizes, links = (column.flatten() for column in index)
                    vectors = scaled(_matrix(components, size))
                    lengths = np.sqrt((vectors * vectors).sum(axis=1))
                    widths = [2 * LINKS] + [LINKS] * (len(sizes) - 1)
                    ends = np.cumsum(sizes.to_numpy() * widths)
                    parts = np.split(links.to_numpy(), ends[:-1])
                    graph = Graph(_units(vectors), [part.reshape(-1, width) for part, width in zip(parts, widths)])
                    start += 1
                    continue
                block = batch.slice(start, min(stop - start, QUERIES))
                start += len(block)
                queries = scaled(_matrix(block["vector"].flatten(), size))
                found = graph.nearest(_units(queries), k)
                row, place = np.nonzero(found >= 0)
                node = found[row, place]
                # Sums row by row are the same wherever a pair is compared, so equal vectors tie.
                score = (queries[row] * vectors[node]).sum(axis=1) / (
                    np.sqrt((queries * queries).sum(axis=1))[row] * lengths[node])
                yield pa.RecordBatch.from_pydict({"query": block["query"].take(pa.array(row)),
                                                  "ids": ids.take(pa.array(node)), "score": pa.array(score)})
    return run


def nearest_by_angle(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """For each row where ``is_query`` holds, up to ``k`` other rows with the largest cosines.

    The search is approximate: near neighbours can be missed, but every score is exact, from the original
    vectors in double precision. Rows with a null id, and vectors that are null, zero or hold a null or
    non-finite component, take no part; vectors are compared with others of their length. Ties go to the
    smaller id. Rows with a query's id are not its candidates, and repeated rows count once. Columns:
    query_id, rank (from 1), ``id_col``, score.

    Equal vectors are one node of a graph with their ``k`` + 1 smallest ids, which is all that a result
    can hold. The nodes are spread over shards by hash, and every shard answers every query, so the work
    grows with the number of queries times the number of shards.
    """
    usable = (F.col(id_col).isNotNull() & F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(vector_col, lambda x: x != 0))
    rows = vectors.filter(F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    first = Window.partitionBy("vector").orderBy("id")
    nodes = stored(rows.select("id", "vector").withColumn("copy", F.dense_rank().over(first)).filter(F.col("copy") <= k + 1)
                   .groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids")), "distinct-vectors")
    index = stored(build_index(nodes), "vector-graphs")
    queries = (rows.filter("asks").select("id", "vector").distinct()
               .select(F.struct("id", F.xxhash64("vector").alias("of")).alias("query"), "vector",
                       F.size("vector").alias("size")))
    shards = index.select("size", "shard")
    graph = F.struct("ids", "vectors", "layers", "links")
    asked = (queries.join(shards, "size").select("size", "shard", "query", "vector", F.lit(None).cast(
        index.select(graph.alias("index")).schema["index"].dataType).alias("index")))
    held = index.select("size", "shard", F.lit(None).cast(queries.schema["query"].dataType).alias("query"),
                        F.lit(None).cast("array<double>").alias("vector"), graph.alias("index"))
    found = (held.unionByName(asked).repartition(4 * max(1, shards.count()), "size", "shard")
             .sortWithinPartitions("size", "shard", F.col("query").isNotNull())
             .mapInArrow(_search_shards(k + 1), "query struct<id: long, of: long>, ids array<long>, score double"))
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")
    return (found.select("query", "score", F.explode("ids").alias("id")).filter(F.col("id") != F.col("query.id"))
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select(F.col("query.id").alias("query_id"), "rank", F.col("id").alias(id_col), "score"))
