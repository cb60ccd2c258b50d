"""Topic reports from sums per partition against reports made from all documents at once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quillspark.operators import comments as C
from quillspark.operators import matrix as M
from quillspark.operators import reports as R
from quillspark.operators import topics as T
from quillspark.plans import queries as q
from quillspark.sources.schemas import DECLARATIONS
from quillspark.streaming.reports import TopicReports


@pytest.fixture()
def side(spark, small_dir):
    t = q.Tables(spark, small_dir)
    return {"boilerplate": t.boilerplate, "stop_words": t.stop_words, "place_names": t.place_names}


GAMMA = [(1, "delay", 1.0), (2, "staff", 0.5), (3, "staff", 0.5), (3, "scan", 1.0)]


def rebuilt(declarations, side, gamma):
    """Documents by topic, made from all declarations."""
    clean = C.risk_comments(C.distinct_comments(declarations), side["boilerplate"])
    dtm = M.build_dtm(clean, side["stop_words"], side["place_names"], min_count=-1)
    return R.document_topics(T.doc_topic_rank(T.predict_dot(dtm, gamma, 3)), clean, declarations)


def rows_of(df):
    return {tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect()}


def declaration(decl_id, team, year, comment, crg="C1", poc="P1", service="S"):
    at = dt.datetime(2020, 1, 1)
    return (decl_id, team, "Team", service, None, crg, poc, f"01/04/{year}", "IND001", None, 1, None, comment, "", at, at)


def test_equals_a_full_rebuild_after_every_batch(spark, side, scratch):
    gamma = spark.createDataFrame(GAMMA, "topic int, term string, probability double")
    reports = TopicReports(spark, f"{scratch}/reports", side, gamma, 3)
    first = [declaration(i, f"T{i}", 2016 + i % 3, text) for i, text in enumerate(
        ["delay delay staff again", "the scan was in delay", "staff staff scan scan", "no known words here"])]
    late = [declaration(9, "T9", 2016, "a late scan of staff", service="U"), declaration(10, "T10", "x", "scan without a year")]
    # The same document filed again, with a smaller id, another group, and under another service.
    corrected = [declaration(-1, "T0", 2016, "delay delay staff again", crg="C7", poc=None),
                 declaration(12, "T1", 2017, "the scan was in delay", poc="P9", service="V")]
    merged, touched = [], []
    for i, batch in enumerate([first, late, corrected, corrected, []]):
        merged += batch
        touched.append(reports.merge(spark.createDataFrame(batch, DECLARATIONS), i))
        facts, sums = rebuilt(spark.createDataFrame(merged, DECLARATIONS), side, gamma), reports.sums()
        assert rows_of(R.topics_by_dimension(sums)) == rows_of(R.topics_by_dimension(facts))
    for report in (R.prevalence_heatmap, R.prevalence_by_service_year):
        assert rows_of(report(sums)) == rows_of(report(facts))
    assert len(touched[0]) == 3 and len(touched[1]) == 2 and len(touched[2]) <= 2 and not touched[4]
    again = TopicReports(spark, f"{scratch}/reports", side, gamma, 3)
    assert again.partial.refresh() == set() and rows_of(again.sums()) == rows_of(reports.sums())


def test_topics_of_programmes_without_comments(spark):
    """The last programme has no comments; it is a topic all the same."""
    phi = spark.createDataFrame([(1, "a_b", 1.0)], "topic int, term string, probability double")
    theta = spark.createDataFrame([(1, 5, 1.0)], "topic int, doc_id long, probability double")
    coherence = spark.createDataFrame([(1, 0.5)], "topic int, coherence double")
    got = {r.topic: (r.label, r.prevalence) for r in q.Q.topic_summary(theta, phi, phi, coherence, 3).collect()}
    assert got == {1: ("a_b", 100.0), 2: (None, None), 3: (None, None)}
    dtm = spark.createDataFrame([(5, "a_b", 1)], "doc_id long, term string, n long")
    assert {r.topic for r in T.predict_dot(dtm, phi, 3).filter(F.col("probability") >= 0).collect()} == {1, 2, 3}
