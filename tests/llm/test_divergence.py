import random
import re
from collections import Counter, defaultdict

import pytest

from quillspark.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, p string"


def audit(rows, min_docs, top):
    uses, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        uses[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
        groups[lang or ""].add(source or "")
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}

        far = lambda p, q: (p - q) ** 2 // (p + q)
        p = {s: shares(uses[lang, s]) for s in sources}
        q = shares(sum((uses[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(far(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-far(p[s][t], q[t]), t.encode()) for t in kept if uses[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("pairs", [500_000, 7])
def test_equals_comparing_all_terms(spark, monkeypatch, pairs):
    monkeypatch.setattr(divergence, "PAIRS", pairs)
    monkeypatch.setattr(divergence, "SLICE", 40)
    monkeypatch.setattr(divergence, "GATHER", 50)
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("Über", "straße", "a", "XY", "ключ", "q") for b in "abcdefgh"]
    rows = []
    for i in range(400):
        lang, source = rng.choice(["en", "en", "de", None, ""]), rng.choice(["hot"] * 5 + ["b", "c", "d", None, "é"])
        pick = rng.sample(words, 12) if source != "hot" else words[:20]
        rows.append((i, " ".join(rng.choices(pick, k=rng.randint(0, 30))) + "-1_x", lang, source, "x", "x"))
    rows += rows[:5] + [(900, None, "en", "silent", "x", "x"), (901, "only here", "fr", "one", "x", "x"),
                        (902, "word " * 3000, "fr", "two", "x", "x")]
    got = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(6), 10, 4).collect()
    assert {tuple(r) for r in got} == audit(rows, 10, 4)
    assert len(got) == len(set(got))


def test_empty(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
