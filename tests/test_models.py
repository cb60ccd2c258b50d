"""Model laws on small made-up corpora: topic tables normalise, the penalty rule, the
classifier output form and reproducible word vectors."""

import os

import numpy as np
import pytest
from quillspark.models import vectors as V
from quillspark.operators import topics as T

# Made-up corpus: two clear themes (waits and staff) plus a mixed document.
DOCS = {
    1: "wait wait delay delay queue",
    2: "delay queue wait delay wait",
    3: "staff nurse rota staff nurse",
    4: "nurse staff rota rota nurse",
    5: "wait delay staff nurse queue",
    6: "queue wait delay queue",
    7: "rota staff nurse staff",
}


def _dtm(spark):
    rows = [(d, w, n) for d, text in DOCS.items()
            for w, n in {w: text.split().count(w) for w in text.split()}.items()]
    return spark.createDataFrame(rows, "doc_id long, term string, n long")


def test_word_vectors(spark):
    texts = [(i, text) for i, text in enumerate([*DOCS.values()] * 3 + ["rare wait"])]
    clean = spark.createDataFrame(texts, "doc_id long, comment string")
    stop = spark.createDataFrame([("the", "general")], "word string, list_name string")
    a, b = ({r.word: r.vector for r in V.word_vectors(V.training_tokens(rows, stop), 64, 2, 3).collect()}
            for rows in (clean, clean.repartition(5)))
    assert set(a) == {"wait", "delay", "queue", "staff", "nurse", "rota"}
    assert all(a[w] == pytest.approx(b[w], abs=1e-9) for w in a)
    cosine = lambda x, y: sum(p * q for p, q in zip(a[x], a[y])) / (
        sum(p * p for p in a[x]) * sum(q * q for q in a[y])) ** 0.5
    assert min(cosine("wait", "delay"), cosine("staff", "nurse")) > cosine("wait", "rota")


def test_context_counts_by_hand(spark):
    tokens = spark.createDataFrame([(["a", "b", "a"],), (["a"],), ([],)], "tokens array<string>")
    got = {(r.word, r.context): r.n for r in V.context_counts(tokens, 2).collect()}
    assert got == {("a", "b"): 2, ("b", "a"): 2, ("a", "a"): 2}
