import numpy as np
from pyspark.sql import functions as F

from quillspark.llm import hnsw

SCHEMA = "vec_id long, embedding array<double>, label int, size int, score string"


def exact(rows, k):
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    found = {}
    for i in np.flatnonzero(ids % 10 == 0):
        scores = np.round(vectors @ vectors[i], 12)
        best = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[i]][:k]
        found[int(ids[i])] = [(int(ids[j]), scores[j]) for j in best]
    return found


def results(df):
    found = {}
    for r in df.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 12)))
        assert r.rank == len(found[r.query_id])
    return found


def test_recall_on_clusters_in_several_shards(spark, monkeypatch):
    monkeypatch.setattr(hnsw, "SHARD_ROWS", 700)
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(12, 24)) * 3
    rows = [(i, (centers[i % 12] + rng.normal(size=24)).tolist(), 0, 0, "x") for i in range(3000)]
    got = results(hnsw.nearest_by_angle(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0))
    want = exact(rows, 5)
    assert got.keys() == want.keys()
    assert np.mean([len(set(got[q]) & set(want[q])) / 5 for q in want]) > 0.95


def test_copies_ties_and_odd_vectors(spark):
    """A third of all vectors are equal; results are whole and ties go to the smaller id."""
    rng = np.random.default_rng(2)
    rows = [(i, [1.0, 2.0, 3.0] if i % 3 == 0 else rng.normal(size=3).tolist(), 0, 0, "x") for i in range(300)]
    rows += [(1000, [1e200, 2e200, 3e200], 0, 0, "x"), (1001, [1e-200, 0.0, 0.0], 0, 0, "x")]
    odd = [(1010, None), (1020, [0.0, 0.0, 0.0]), (1030, [1.0, None, 1.0]), (1040, [1.0, float("nan"), 1.0]),
           (1050, [1.0, float("inf"), 1.0]), (None, [1.0, 1.0, 1.0]), (1060, [1.0, 1.0]), (1061, [2.0, 2.0]), (1070, [])]
    table = spark.createDataFrame(rows + [(*r, 0, 0, "x") for r in odd] + rows[:2], SCHEMA)
    got = results(hnsw.nearest_by_angle(table, F.col("vec_id") % 10 == 0))
    assert got.pop(1060) == [(1061, 1.0)]
    scaled = [(i, (np.array(v) / np.abs(v).max()).tolist()) for i, v, *_ in rows]
    assert got == exact(scaled, 5)


def test_empty(spark):
    assert hnsw.nearest_by_angle(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
