"""Emerging terms and revised compliance rates against results worked out by hand or by brute force."""

import datetime as dt
import math
import random

import pytest

from quillspark.operators import trends
from quillspark.operators.compliance import latest_answers


def test_emerging_terms_by_hand(spark):
    dates = {1: "01/04/2016", 2: "01/04/2018", 3: "1/4/2018", 4: "01/04/2019", 5: "31/02/2018"}
    clean = spark.createDataFrame(list(dates.items()), "doc_id long, publish_on string")
    cells = [(1, "wait", 6), (1, "staff", 2), (2, "wait", 1), (2, "virus", 2), (3, "virus", 1), (4, "wait", 1), (5, "virus", 50)]
    dtm = spark.createDataFrame(cells, "doc_id long, term string, n long")
    got = {(r.year, r.term): tuple(r)[2:] for r in trends.emerging_terms(dtm, clean).collect()}

    def odds(y, yw, ni, n):
        d = math.log((y + yw) / (ni + n - y - yw)) - math.log(2 * yw / (2 * n - 2 * yw))
        return d / math.sqrt(1 / (y + yw) + 1 / (2 * yw))

    # 2018 has 4 words after 8; 2019 one word after 12.
    assert got == {(2018, "virus"): (3, 0, 2, 2018, pytest.approx(odds(3, 3, 4, 12)), 1),
                   (2019, "wait"): (1, 7, 1, 2016, pytest.approx(odds(1, 8, 1, 13)), 1)}


def test_emerging_terms_count_documents_without_gathering_them(spark, capsys):
    clean = spark.createDataFrame([(1, "01/04/2016"), (2, "01/04/2018"), (2, "01/04/2018")], "doc_id long, publish_on string")
    dtm = spark.createDataFrame([(1, "wait", 6), (2, "wait", 1), (2, "virus", 2)], "doc_id long, term string, n long")
    found = trends.emerging_terms(dtm, clean)
    assert [tuple(r)[:6] for r in found.collect()] == [(2018, "virus", 4, 0, 1, 2018)]
    found.explain("extended")
    assert "count(distinct" not in capsys.readouterr().out.lower()


def test_revisions_equal_rebuilding_every_state(spark):
    rng = random.Random(8)
    rows = []
    for i in range(400):
        submitted = dt.datetime(2019, rng.randint(1, 6), rng.randint(1, 28))
        ingested = submitted + dt.timedelta(days=rng.choice([0, 1, 40, 100]))
        rows.append((i, f"T{rng.randint(0, 12)}", dt.date(rng.choice([2018, 2019]), 4, 1), f"I{rng.randint(0, 3)}",
                     rng.choice([0, 1, 1, None]), submitted, ingested, None, None, None))
    schema = ("decl_id long, team_id string, publish_date date, indicator_code string, value int, submitted_at timestamp, "
              "ingested_at timestamp, service_name string, crg string, poc string")
    valid = spark.createDataFrame(rows, schema)
    want = {}
    for year in (2018, 2019):
        own, before = [r for r in rows if r[2].year == year], {}
        for month in sorted({r[6].date().replace(day=1) for r in own}):
            state = {}
            for r in sorted((r for r in own if r[6].date().replace(day=1) <= month), key=lambda r: (r[5], r[0])):
                state[r[1:4]] = r[4]
            answers = [v for v in state.values() if v is not None]
            changed = sum(None not in (v, before.get(k)) and v != before[k] for k, v in state.items())
            want[year, month] = (len(answers), sum(answers), pytest.approx(100 * sum(answers) / len(answers)), changed)
            before = state
    got = {(r.year, r.month): tuple(r)[2:] for r in trends.compliance_revisions(valid).collect()}
    assert got == want and sum(w[3] for w in want.values()) > 20
    latest = latest_answers(valid).filter("value = 1 AND year(publish_date) = 2019").count()
    assert got[max(k for k in got if k[0] == 2019)][1] == latest
