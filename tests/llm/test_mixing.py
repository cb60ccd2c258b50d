import numpy as np
import pytest

from quillspark.llm import mixing

SCHEMA = "doc_id long, text string, source string, size int, target string"


def words(n):
    return " ".join(["w"] * n)


def test_target_sizes_share_the_excess():
    got = mixing.target_sizes(np.array([10.0, 100.0, 890.0]), np.array([5.0, 2.0, 1.0]), 1000, 3)
    assert got == pytest.approx([30, 300, 670])
    assert mixing.target_sizes(np.array([0.0, 4.0]), np.ones(2), 4, 3) == pytest.approx([0, 4])


def test_sources_come_near_their_targets(spark):
    rng = np.random.default_rng(3)
    rows = [(i, words(int(n)), "abc"[i % 3] if i % 7 else None, 0, "x")
            for i, n in enumerate(rng.integers(0, 60, 900))]
    docs = spark.createDataFrame(rows + rows[:5] + [(None, None, "a", 0, "x")], SCHEMA)
    first = mixing.mix_sources(docs, keep=["doc_id", "source"]).toPandas()
    assert len(first) == 906
    assert (first.taken == first.copies * first["size"]).all() and first.copies.max() <= 3
    by = first.groupby("source", dropna=False).agg(
        size=("size", "sum"), source_size=("source_size", "first"), taken=("taken", "sum"),
        target=("target", "first"))
    assert (by["size"] == by.source_size).all()
    assert by.taken.to_numpy() == pytest.approx(by.target.to_numpy(), rel=0.02)
    again = mixing.mix_sources(docs.repartition(5), keep=["doc_id", "source"]).toPandas()
    key = ["doc_id", "source", "copies"]
    assert first[key].sort_values(key).to_numpy().tolist()[:900] == \
        again[key].sort_values(key).to_numpy().tolist()[:900]


def test_texts_without_words_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, "a", 0, "x"), (2, " ", None, 0, "x")], SCHEMA)
    assert [r.taken for r in mixing.mix_sources(docs).collect()] == [0, 0]
    assert mixing.mix_sources(docs.limit(0)).count() == 0
