import hashlib
import random

import pytest

from quillspark.llm import prefixes

# Short made-up turns, so that many conversations begin alike.
ROLES, TEXTS = ["user", "assistant", None, ""], ["yes", "no", "", None, "why?"]
SCHEMA = "conv_id long, turn long, role string, text string, depth string, one string"


def trie(rows, others):
    """Every node with its members, by walking all conversations."""
    said = {i: [] for i in others if i is not None}
    for i, turn, role, text, *_ in rows:
        if i is not None:
            said.setdefault(i, []).append((turn is not None, turn or 0, role or "", text or ""))
    said = {i: [t[2:] for t in sorted(turns)] for i, turns in said.items()}
    nodes = {}
    for i, turns in said.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(i)
    found = set()
    for node, members in nodes.items():
        below = [n for n in nodes if n[:len(node)] == node]
        ends = ",".join(str(i) for i in sorted(members) if len(said[i]) == len(node))
        children = lambda n: sum(len(m) == len(n) + 1 and m[:len(n)] == n for m in nodes)
        found.add((min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), children(node),
                   sum(not children(n) for n in below), sum((len(nodes[n]) - 1) * len(n[-1][1]) for n in below if n),
                   hashlib.sha256(ends.encode()).hexdigest()))
    return found


def random_rows(seed, conversations):
    rng = random.Random(seed)
    rows = [(i, turn, rng.choice(ROLES), rng.choice(TEXTS[:rng.randint(1, 5)]), "x", "x")
            for i in range(conversations) for turn in range(rng.randint(1, 6))]
    return rows + [(3, None, "user", "first", "x", "x"), (None, 0, "user", "lost", "x", "x")]


@pytest.mark.parametrize("cells", [2**26, 2**16])
def test_equals_walking_all_conversations(spark, monkeypatch, cells):
    monkeypatch.setattr(prefixes, "MAX_CELLS", cells)
    monkeypatch.setattr(prefixes, "HOT", 20)
    rows = random_rows(1, 150)
    rows += [(1000 + i, t, "user", "copied", "x", "x") for i in range(60) for t in range(3)]
    rows += [(2000, t, "user", f"very long {t}" * 50, "x", "x") for t in range(300)]
    others = [5, 7000, 7001, None]
    got = prefixes.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5),
                               spark.createDataFrame([(i,) for i in others], "conv_id long")).collect()
    assert {tuple(r) for r in got} == trie(rows, others)
    assert len(got) == len(set(got))


def test_a_full_sketch_changes_nothing(spark, monkeypatch):
    """With every cell used more than once, all prefixes are grouped exactly."""
    monkeypatch.setattr(prefixes, "_merge_cells", lambda key, parts: prefixes.pd.DataFrame(
        {"row": [key[0]], "block": [key[1]], "bits": [b"\xff" * (prefixes.BLOCK // 8)]}))
    rows = random_rows(2, 60)
    got = prefixes.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in got} == trie(rows, [])


def test_empty(spark):
    assert prefixes.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
