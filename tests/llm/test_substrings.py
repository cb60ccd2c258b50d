import re
from collections import Counter

import numpy as np
import pytest

from quillspark.llm import substrings
from quillspark.llm.words import WORD


def without_repeats(texts, size):
    texts = [re.findall(WORD, t or "") for t in texts]
    seen = Counter(tuple(t[i:i + size]) for t in texts for i in range(len(t) - size + 1))
    out = []
    for t in texts:
        gone = {i + k for i in range(len(t) - size + 1) if seen[tuple(t[i:i + size])] > 1 for k in range(size)}
        out.append((len(t), len(gone), " ".join(w for i, w in enumerate(t) if i not in gone)))
    return out


@pytest.mark.parametrize("chunk", [50, 1_000_000])
def test_equals_looking_up_every_window(spark, monkeypatch, chunk):
    monkeypatch.setattr(substrings, "CHUNK_WORDS", chunk)
    rng = np.random.default_rng(chunk)
    texts = []
    for vocabulary in (2, 3, 10, 1000):
        source = [f"w{i}" for i in rng.integers(0, vocabulary, 400)]
        for _ in range(12):
            parts = []
            for _ in range(rng.integers(1, 4)):
                a, n = rng.integers(0, 360), rng.integers(1, 60)
                parts += source[a:a + n] + [f"own{rng.integers(0, 10**6)}"] * rng.integers(0, 3)
            texts.append("  ".join(parts))
    texts += ["run " * n for n in (27, 28, 29, 90)] + [None, "", " \n", "é\n\x0bE", texts[5], texts[5]]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(5, texts[6], "x"), (None, texts[7], "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(3)
    got = substrings.remove_repeated(table, 28, keep=["doc_id", "text"]).collect()
    want = without_repeats([r[1] for r in rows], 28)
    assert sorted((r.doc_id or -1, r.text or "", r.n_words, r.n_removed, r.kept_text) for r in got) == \
        sorted((i or -1, t or "", *w) for (i, t, _), w in zip(rows, want))
    assert sum(w[1] for w in want) > 500


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert substrings.remove_repeated(table).count() == 0
