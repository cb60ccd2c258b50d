import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillspark.llm import scoring
from quillspark.llm.elias_fano import EliasFano, Trie
from quillspark.llm.words import WORD


@pytest.mark.parametrize("span", [1, 50, 10**6, 2**40, 2**63])
def test_coded_numbers_and_successors(span):
    rng = np.random.default_rng(span % 1000)
    values = np.sort(rng.integers(0, span, 3000, dtype=np.uint64))
    coded = EliasFano(values)
    assert (coded[np.arange(3000)] == values).all()
    asked = np.concatenate((values, values + np.uint64(1), rng.integers(0, span, 500, dtype=np.uint64),
                            np.array([0, 2**64 - 1], np.uint64)))
    place, found = coded.successor(asked)
    assert (found == np.isin(asked, values)).all()
    assert (place[found] == np.searchsorted(values, asked[found])).all()
    assert not EliasFano(values[:0]).successor(asked)[1].any()


def test_trie_finds_its_pairs_only():
    trie = Trie(np.array([3, 9, 2**60], np.uint64), np.array([2, 0, 1]), np.array([5, 7, 1], np.uint32),
                np.array([1.0, 2.0, 0.5]))
    words = np.array([3, 3, 3, 9, 2**60, 4, 2**61], np.uint64)
    value, place, found = trie.find(words, np.array([5, 7, 6, 1, 1, 5, 1], np.uint32))
    assert found.tolist() == [True, True, False, False, True, False, False]
    assert value[found] == pytest.approx([1, 2, 0.5]) and place[found].tolist() == [0, 1, 2]


def expected(rows, prior, share):
    """The same formulas with dictionaries."""
    tokens = [[w.lower() for w in re.findall(WORD, t or "")] + [None] for _, t, _ in rows]
    trained = [t for t, (_, _, held) in zip(tokens, rows) if not held]
    single = Counter(w for t in trained for w in t)
    pairs = Counter(p for t in trained for p in zip([0, *t[:-1]], t))
    triples = Counter(p for t in trained for p in zip([0, 0, *t[:-2]], [0, *t[:-1]], t))
    before = Counter(v for t in trained for v in [0, *t[:-1]])
    before_two = Counter(p for t in trained for p in zip([0, 0, *t[:-2]], [0, *t[:-1]]))
    n, once, twice = sum(single.values()), *(sum(c == k for c in single.values()) for k in (1, 2))
    cut = once / (once + 2 * twice) if once else 0.5
    chance = lambda w: (single[w] - cut if single[w] else cut * len(single) + 1) / (n + 1)
    for t in tokens:
        score = sum(math.log10((triples[u, v, w] + share * (pairs[v, w] + prior * chance(w)))
                               / (before_two[u, v] + share * (before[v] + prior)))
                    for u, v, w in zip([0, 0, *t[:-2]], [0, *t[:-1]], t))
        base = sum(math.log10((single[w] + 1) / (n + len(single) + 1)) for w in t)
        yield len(t), sum(single[w] > 0 for w in t), n, base, score


@pytest.mark.parametrize("share", [0.001, 0.05])
def test_scores_equal_plain_counting(spark, monkeypatch, share):
    monkeypatch.setattr(scoring, "HOT_SHARE", share)
    monkeypatch.setattr(scoring, "SHARD_BYTES", 2000)
    monkeypatch.setattr(scoring, "CHUNK_TOKENS", 300)
    rng = np.random.default_rng(8)
    lexicon = [f"W{i}" for i in range(60)]
    rows = [(i, " ".join(lexicon[int(60 * u**3)] for u in rng.random(rng.integers(0, 60))), i % 5 == 0)
            for i in range(120)]
    rows += [(200, None, False), (201, "never seen", True), rows[7], (None, "w1 w2", False)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_tokens boolean").repartition(2)
    got = {r[0]: r for r in scoring.score_texts(table, F.col("n_tokens"), prior=20, share=0.1).collect()}
    for (i, _, held), want in zip(rows, expected(rows, 20, 0.1)):
        assert tuple(got[i])[1:5] == (held, *want[:3])
        assert tuple(got[i])[5:] == pytest.approx(want[3:], abs=0.01)


def test_two_words_of_context_count(spark):
    texts = ["a b c"] * 20 + ["d b e"] * 20 + ["a b c", "a b e"]  # the last two have equally frequent pairs
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = {r.doc_id: r.score for r in scoring.score_texts(table, F.col("doc_id") >= 40).collect()}
    assert score[40] > score[41] + 0.1


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = scoring.score_texts(table, F.lit(True)).head()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0)
    assert scoring.score_texts(table.limit(0), F.lit(True)).count() == 0
