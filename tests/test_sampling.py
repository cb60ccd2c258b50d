import itertools
import math

import numpy as np

from quillspark.models import jobs
from quillspark.plans.queries import Tables

PHI = {1: {"delay": 0.6, "staff": 0.3, "scan": 0.1}, 2: {"delay": 0.1, "staff": 0.3, "scan": 0.6}}
PRIOR = [0.4, 0.8]


def exact_shares(words):
    """Expected topic shares, from all ways to give the words topics."""
    total, weight = np.zeros(2), 0.0
    for topics in itertools.product((1, 2), repeat=len(words)):
        held = np.array([topics.count(1), topics.count(2)]) + PRIOR
        w = math.prod(PHI[t][x] for t, x in zip(topics, words)) * math.prod(math.gamma(h) for h in held)
        total, weight = total + w * held / held.sum(), weight + w
    return total / weight


def tables(spark, documents):
    cells = [(i, w, ws.count(w)) for i, ws in documents for w in sorted(set(ws))]
    return (spark.createDataFrame(cells, "doc_id long, term string, n long"),
            spark.createDataFrame([(t, w, p) for t, row in PHI.items() for w, p in row.items()],
                                  "topic int, term string, probability double"))


def test_shares_under_a_fitted_model(spark, small_dir, monkeypatch):
    monkeypatch.setattr(jobs, "BATCH_ITERATIONS", 15)
    rows = jobs.lda_transform(spark, small_dir, k=4).collect()
    shares = {}
    for r in rows:
        shares.setdefault(r.doc_id, {})[r.topic] = r.probability
    assert len(shares) == Tables(spark, small_dir).dtm.select("doc_id").distinct().count()
    assert all(set(s) == {1, 2, 3, 4} and abs(sum(s.values()) - 1) < 1e-9 for s in shares.values())
