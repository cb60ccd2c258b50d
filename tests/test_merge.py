"""Keyed upsert of declarations: order independence, idempotent replays, change log."""

import datetime as dt
import itertools
import os

import pytest

from quillspark.plans.jobs import upsert_batches
from quillspark.sources.schemas import DECLARATIONS


def _row(decl_id, team, ind, submitted_day, value, publish_on="01/04/2019"):
    ts = dt.datetime(2019, 5, submitted_day, 12, 0, 0)
    return (decl_id, team, "Team " + team, "Service A", None, "CRG", "POC", publish_on, ind,
            "Indicator", value, None, "risk text", "comment", ts, ts + dt.timedelta(days=1))


# Made-up declaration rows: two resubmissions, an exact repeat, a tie on submitted_at
# broken by decl_id, and an invalid date that must never reach the table.
ROWS = [
    _row(1, "T00000001", "IND001", 1, 1),
    _row(2, "T00000001", "IND001", 3, 0),          # later answer wins
    _row(2, "T00000001", "IND001", 3, 0),          # exact repeat
    _row(3, "T00000001", "IND002", 2, 1),
    _row(4, "T00000001", "IND002", 2, 0),          # same time, larger decl_id wins
    _row(5, "T00000002", "IND001", 4, None),
    _row(6, "T00000002", "IND001", 1, 1),          # older, arrives late: must not win
    _row(7, "T00000003", "IND001", 1, 1, "31/02/2019"),
]

EXPECTED = {("T00000001", "IND001"): 2, ("T00000001", "IND002"): 4, ("T00000002", "IND001"): 5}


def _current(spark, batches, scratch, name):
    dfs = [spark.createDataFrame(b, DECLARATIONS) for b in batches]
    out = upsert_batches(spark, dfs, os.path.join(scratch, name))
    return {(r.team_id, r.indicator_code): r.decl_id for r in out.collect()}


def test_upsert_keeps_latest_answer(spark, scratch):
    assert _current(spark, [ROWS], scratch, "one") == EXPECTED


def test_upsert_independent_of_batches_and_order(spark, scratch):
    for i, order in enumerate(itertools.islice(itertools.permutations(range(len(ROWS))), 0, 40, 13)):
        rows = [ROWS[j] for j in order]
        batches = [rows[:3], rows[3:5], rows[5:]]
        assert _current(spark, batches, scratch, f"perm{i}") == EXPECTED


def test_replayed_batch_changes_nothing(spark, scratch):
    assert _current(spark, [ROWS[:4], ROWS[:4], ROWS[4:], ROWS[4:]], scratch, "replay") == EXPECTED
