"""Each query with reference SQL gives the same rows as DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from quillspark.plans import jobs, queries
from quillspark.plans.oracles import reference_sql

TABLES = ["declarations", "stop_words", "boilerplate", "place_names", "topic_names", "lexicon"]


def _function(name):
    return getattr(queries, name, None) or getattr(jobs, name)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()[:19]
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(small_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_query_matches_reference_sql(spark, small_dir, duck, name):
    df = _function(name)(spark, small_dir)
    expected = duck.execute(reference_sql()[name])
    cols = [d[0] for d in expected.description]
    assert df.columns == cols
    got = _rows(tuple(r) for r in df.collect())
    want = _rows(expected.fetchall())
    assert len(got) == len(want)
    assert got == want
