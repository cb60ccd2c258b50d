import re

import numpy as np

from quillspark.llm import near_duplicates as nd
from quillspark.llm.graph import components
from quillspark.llm.words import WORD


def shingles(text, size):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups(rows, size, percent):
    """Smallest reachable id of each row, comparing all pairs."""
    sets = [shingles(t, size) for _, t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return [min(r[0] for r, y in zip(rows, label) if y == x) for x in label]


def test_components(spark):
    links = [(1, 2), (2, 3), (9, 8), (8, 7), (7, 6), (6, 20), (5, 5), (30, 31), (31, 30)]
    links += [(i, i + 1) for i in range(100, 140)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 6: 6, 7: 6, 8: 6, 9: 6, 20: 6, 30: 30, 31: 30} | \
        {i: 100 for i in range(100, 141)}


def test_groups_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_ROWS", 7)
    rng = np.random.default_rng(7)
    rows = []
    for base in range(12):
        words = [f"W{w}" for w in rng.integers(0, 500, 120)]
        for copy in range(12):
            changed = list(words)
            for place in rng.integers(0, 120, copy // 2):
                changed[place] = f"x{rng.integers(0, 99)}"
            rows.append((base + 100 * copy, " ".join(changed)))
    rows += [rows[3], (7000, None), (7001, ""), (7002, " \n"), (7003, "one Two"), (7004, "one two"),
             (7005, "one"), (7006, "two one")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_shingles string")
    got = {r.doc_id: r for r in nd.near_duplicates(table, 3, 85).collect()}
    for (i, text), want in zip(rows, groups(rows, 3, 85)):
        assert got[i].component_id == want and got[i].kept == (i == want)
        assert got[i].n_shingles == len(shingles(text, 3))
    assert nd.near_duplicates(table.limit(0)).count() == 0
