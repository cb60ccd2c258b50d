"""Matrix, review and report queries on made-up rows with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quillspark.operators import comments as C
from quillspark.operators import compliance as P
from quillspark.operators import matrix as M
from quillspark.operators import quality as Q
from quillspark.operators import reports as R
from quillspark.operators import topics as T
from quillspark.sources import ingest as I


def _clean(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, comment string")


STOP = [("the", "general")]


def test_place_names_never_enter_the_matrix(spark):
    clean = _clean(spark, "Upper Fenwick ward ward", "the Upper Fenwick ward in Selby")
    stop = spark.createDataFrame(STOP, "word string, list_name string")
    places = spark.createDataFrame([("Upper Fenwick",), ("Selby",)], "name string")
    terms = {(r.doc_id, r.term): r.n for r in M.build_dtm(clean, stop, places, min_count=0).collect()}
    assert terms == {(0, "upper"): 1, (0, "fenwick"): 1, (0, "ward"): 2, (0, "fenwick_ward"): 1,
                     (0, "ward_ward"): 1, (1, "upper"): 1, (1, "fenwick"): 1, (1, "ward"): 1,
                     (1, "in"): 1, (1, "fenwick_ward"): 1, (1, "ward_in"): 1}


def test_extra_stop_words_are_gone_before_pairs_are_made(spark):
    stop = spark.createDataFrame(STOP, "word string, list_name string")
    extra = spark.createDataFrame([("b",)], "word string")
    got = M.build_dtm(_clean(spark, "a b c"), stop, None, min_count=0, extra_stop=extra).collect()
    assert {r.term for r in got} == {"a", "c", "a_c"}


def test_seven_programmes_are_seven_topics(spark):
    rows = [("T", "01/04/2019", f"text {i}", f"P{i}") for i in range(7)]
    declarations = spark.createDataFrame(rows, "team_id string, publish_on string, pr_risk_comments string, poc string")
    clean = declarations.select(F.substring("poc", 2, 1).cast("long").alias("doc_id"), "team_id", "publish_on",
                                F.col("pr_risk_comments").alias("comment"))
    dtm = clean.select("doc_id", F.concat(F.lit("w"), "doc_id").alias("term"), F.lit(1).cast("long").alias("n"))
    model = T.seed_topic_model(dtm, clean, declarations)
    assert T.n_topics(model) == 7
    best = {r.doc_id: r.topic for r in T.predict_dot(dtm, T.gamma(model), 7).filter("probability > 0.99").collect()}
    assert best == {i: i + 1 for i in range(7)}


def test_topic_shares_by_hand(spark):
    dtm = spark.createDataFrame([(1, "a", 3), (1, "b", 1), (1, "new", 9), (2, "new", 1)], "doc_id long, term string, n long")
    gamma = spark.createDataFrame([(1, "a", 0.5), (2, "a", 0.5), (3, "b", 1.0)], "topic int, term string, probability double")
    got = {(r.doc_id, r.topic): r.probability for r in T.predict_dot(dtm, gamma, 3).collect()}
    assert got == {(1, 1): 0.375, (1, 2): 0.375, (1, 3): 0.25}


def test_boilerplate_review(spark):
    docs = spark.createDataFrame([(t,) for t in ("nil to report now", "nil to report now", "we report all of it",
                                                 "nil report", "a b c d")], "pr_risk_comments string")
    patterns = [(1, "short", "nil"), (2, "short", "report"), (3, "long", "report"), (4, "long", "NIL")]
    table = spark.createDataFrame(patterns, "pattern_id int, list_name string, pattern string")
    got = {r.pattern_id: (r.n_documents, r.n_only, r.n_comments) for r in C.boilerplate_review(docs, table).collect()}
    assert got == {1: (2, 0, 1), 2: (3, 1, 2), 3: (3, 3, 2), 4: (0, 0, 0)}


def test_compliance_report_counts_latest_answers_once(spark):
    day = dt.date(2019, 4, 1)
    at = lambda d: dt.datetime(2019, 5, d)
    rows = [("A", day, "I1", 1, "S", None, "P", 0, at(1)), ("A", day, "I1", 2, "S", None, "P", 1, at(2)),
            ("A", day, "I2", 3, "S", None, "P", 0, at(1)), ("B", day, "I1", 4, "S", "C", None, 1, at(1)),
            ("B", day, "I2", 5, "S", "C", None, None, at(1))]
    valid = spark.createDataFrame(rows, "team_id string, publish_date date, indicator_code string, decl_id long, "
                                  "service_name string, crg string, poc string, value int, submitted_at timestamp")
    got = {(r.level, r.name): (r.year, r.n_answers, r.n_compliant, r.n_teams) for r in P.compliance_report(valid).collect()}
    assert got == {("all", "all"): (2019, 3, 2, 2), ("service", "S"): (2019, 3, 2, 2), ("poc", "P"): (2019, 2, 1, 1),
                   ("crg", "C"): (2019, 1, 1, 1), ("indicator", "I1"): (2019, 2, 2, 2), ("indicator", "I2"): (2019, 1, 0, 1)}


def test_csv_exports_tell_missing_from_empty(spark):
    header = ",".join(f'"{c}"' for c in I.DECLARATIONS.names)
    quoted = ('7,"T1","Team, one","S ""x""",NA,"NA","","01/04/2019","IND1","a\nb",1,NA,"é","","2019-03-14T09:26:53.5Z",'
              '"2019-03-15T00:00:00Z"')
    plain = '8,T1,Team é,S,NA,,P,01/04/2019,IND1,,,2.5, x ,NA,2019-03-14T09:26:53.5Z,2019-03-15T00:00:00Z'
    files = [(1, "UTF-8", f"{header}\n{quoted}\n".encode()), (2, "latin1", f"{header}\r\n{plain}\r\n".encode("latin-1"))]
    table = spark.createDataFrame(files, "file_id long, encoding string, content binary")
    a, b = I.read_exports(table).orderBy("decl_id").collect()
    assert (a.team_name, a.service_name, a.subservice_name, a.crg, a.poc) == ("Team, one", 'S "x"', None, None, "")
    assert (a.indicator_name, a.value, a.score, a.pr_risk_comments, a.user_comments) == ("a\nb", 1, None, "é", "")
    assert (b.team_name, b.crg, b.indicator_name, b.value, b.score) == ("Team é", "", "", None, 2.5)
    assert (b.pr_risk_comments, b.user_comments, b.submitted_at) == (" x ", None, a.submitted_at)


def test_topic_distance_and_fit_by_hand(spark):
    phi = spark.createDataFrame([(1, "a", 0.5), (1, "b", 0.5), (2, "b", 0.5), (2, "c", 0.5), (4, "d", 1.0)],
                                "topic int, term string, probability double")
    got = {(r.topic_a, r.topic_b): r.distance for r in Q.topic_hellinger(phi).collect()}
    assert got == {(1, 2): pytest.approx(0.5 ** 0.5), (1, 4): 1.0, (2, 4): 1.0}
    dtm = spark.createDataFrame([(1, "a", 2), (1, "b", 2), (2, "b", 1), (2, "c", 3)], "doc_id long, term string, n long")
    theta = spark.createDataFrame([(1, 1, 1.0), (2, 2, 1.0)], "topic int, doc_id long, probability double")
    # Fitted counts are 2, 2, 0 and 0, 2, 2; the column means 1, 1.5, 1.5.
    assert Q.topic_r2(dtm, theta, phi.filter("topic < 3"), 2).first().r2 == pytest.approx(1 - 2 / 7)


def test_team_risk_continuity(spark):
    days = {1: ("A", "01/04/2016"), 2: ("A", "1/4/2016"), 3: ("A", "01/04/2018"), 4: ("A", "01/04/2019"),
            5: ("A", "31/02/2019"), 6: ("B", "01/04/2019")}
    clean = spark.createDataFrame([(d, *v) for d, v in days.items()], "doc_id long, team_id string, publish_on string")
    themes = [(1, 1, 0.9, 1), (1, 2, 0.1, 2), (1, 3, 0.0, 3), (2, 1, 1.0, 1), (3, 2, 0.5, 1), (3, 4, 0.3, 2),
              (3, 5, 0.1, 3), (3, 1, 0.1, 4), (4, 1, 1.0, 1), (5, 9, 1.0, 1), (6, 1, 1.0, 1)]
    ranked = spark.createDataFrame(themes, "doc_id long, topic int, probability double, topic_n int")
    got = {(r.team_id, r.year, r.topic): (r.previous_year, r.status, r.n_documents)
           for r in R.team_risk_continuity(ranked, clean).collect()}
    assert got == {("A", 2016, 1): (None, "first", 2), ("A", 2016, 2): (None, "first", 1),
                   ("A", 2018, 1): (2016, "ended", 0), ("A", 2018, 2): (2016, "continuing", 1),
                   ("A", 2018, 4): (2016, "new", 1), ("A", 2018, 5): (2016, "new", 1),
                   ("A", 2019, 1): (2018, "new", 1), ("A", 2019, 2): (2018, "ended", 0),
                   ("A", 2019, 4): (2018, "ended", 0), ("A", 2019, 5): (2018, "ended", 0),
                   ("B", 2019, 1): (None, "first", 1)}


def test_theme_compliance(spark):
    filed = [(1, "S", "A", "d", "x"), (1, "S", "A", "d", "x"), (2, "S", "A", "d", "x"), (3, "S", "B", "d", "y"),
             (4, "S", "B", "d", None), (5, "S", "C", "d", "z")]
    declarations = spark.createDataFrame(
        filed, "decl_id long, service_name string, team_id string, publish_on string, pr_risk_comments string")
    clean = spark.createDataFrame([(1, "S", "A", "d", "x"), (3, "S", "B", "d", "y")],
                                  "doc_id long, service_name string, team_id string, publish_on string, comment string")
    answers = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (4, 0), (5, 0)], "decl_id long, value int")
    shares = spark.createDataFrame([(1, 1, 0.75), (1, 2, 0.25), (1, 3, 0.0), (3, 1, 0.0), (3, 2, 1.0), (3, 3, 0.0)],
                                   "doc_id long, topic int, probability double")
    got = {r.topic: tuple(r)[1:] for r in R.theme_compliance(shares, clean, answers, declarations).collect()}
    overall = 200 / 3
    assert got == {1: (2, 1.5, 50.0, pytest.approx(50 - overall)),
                   2: (3, 1.5, pytest.approx(125 / 1.5), pytest.approx(125 / 1.5 - overall)), 3: (0, 0.0, None, None)}


def test_theme_prevalence(spark):
    facts = spark.createDataFrame([("S", 2019, 1, 0.25), ("S", 2019, 1, 0.75), ("S", None, 1, 1.0)],
                                  "service_name string, year int, topic int, probability double")
    phi = spark.createDataFrame([(1, t, p) for t, p in zip("gfedcba", (0.3, 0.2, 0.1, 0.1, 0.1, 0.1, 0.1))],
                                "topic int, term string, probability double")
    got = {r.year: tuple(r)[2:] for r in R.theme_prevalence(facts, phi).collect()}
    assert got == {2019: (1, 2, 50.0, "g, f, a, b, c"), None: (1, 1, 100.0, "g, f, a, b, c")}


def test_topic_coherence_by_hand(spark):
    """Made-up documents: a in 4 of 5, b in 2 of them, c alone in one, d nowhere with a."""
    held = {1: "ab", 2: "ab", 3: "a", 4: "ad", 5: "c"}
    dtm = spark.createDataFrame([(d, t, 2) for d, terms in held.items() for t in terms], "doc_id long, term string, n long")
    phi = spark.createDataFrame([(1, "b", 0.3), (1, "a", 0.3), (1, "c", 0.2), (1, "d", 0.1), (2, "c", 1.0), (3, "d", 0.5),
                                 (3, "a", 0.5)], "topic int, term string, probability double")
    got = {r.topic: r.coherence for r in Q.topic_coherence(dtm, phi, 3).collect()}
    # Topic 1 has a, b, c in this order: 2/4 - 2/5, 0/4 - 1/5, 0/2 - 1/5. Topic 3 has a, d: 1/4 - 1/5.
    assert got == {1: pytest.approx((0.1 - 0.2 - 0.2) / 3), 3: pytest.approx(0.05)}
