import numpy as np
from pyspark.sql import functions as F

from quillspark.llm import topk

SCHEMA = "vec_id long, vector array<long>, score string"


def nearest(rows, k):
    """Every query against every other row."""
    out = set()
    for q, (i, v) in enumerate(rows):
        if i % 5 == 0:
            others = sorted((-int(np.dot(v, w)), j) for c, (j, w) in enumerate(rows) if c != q)
            out |= {(i, r + 1, j, -s) for r, (s, j) in enumerate(others[:k])}
    return out


def test_equals_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 70)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 20)
    monkeypatch.setattr(topk, "LEAF_ROWS", 4)
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-3, 4, 6).tolist()) for i in range(250)]
    rows += [rows[5], rows[5], rows[11]]  # repeated rows and many ties
    odd = [(300, None, "x"), (305, [1, None, 1, 1, 1, 1], "x"), (None, [9] * 6, "x")]
    table = spark.createDataFrame([(*r, "x") for r in rows] + odd, SCHEMA)
    got = topk.largest_products(table, F.col("vec_id") % 5 == 0, 4).collect()
    assert {tuple(r) for r in got} == nearest(rows, 4)
    assert len(got) == 4 * 50


def test_fewer_rows_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1, 1], "x"), (1, [2, 0], "x"), (2, [1, 2, 3], "x")], SCHEMA)
    got = topk.largest_products(table, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2)]
    assert topk.largest_products(table.limit(0), F.col("vec_id") == 0).count() == 0
