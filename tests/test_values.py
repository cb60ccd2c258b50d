"""Topic, term, report and feature tables on made-up rows, with values worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from quillspark.operators import compliance as P
from quillspark.operators import features as X
from quillspark.operators import matrix as M
from quillspark.operators import quality as Q
from quillspark.operators import reports as R
from quillspark.operators import tokens as K
from quillspark.operators import topics as T

near = pytest.approx
PROBABILITIES = "topic int, term string, probability double"
FACTS = "service_name string, crg string, poc string, year int, topic int, probability double"


@pytest.fixture(scope="module")
def dtm(spark):
    return spark.createDataFrame([(1, "a", 3), (1, "b", 1), (2, "a", 2), (2, "c", 2), (3, "a", 1), (4, "c", 6)],
                                 "doc_id long, term string, n long")


@pytest.fixture(scope="module")
def facts(spark):
    return spark.createDataFrame([
        ("S", "C", "P", 2019, 1, 0.75), ("S", "C", "P", 2019, 2, 0.25), ("S", "C", "P", 2019, 1, 0.25),
        ("S", "C", "P", 2019, 2, 0.75), ("S", None, "P", 2020, 1, 0.5), ("R", "C", None, 2019, 1, 1.0)], FACTS)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_term_statistics(dtm):
    assert rows(M.term_doc_freq(dtm), "term") == [
        ("a", 6, 3, near(math.log(4 / 3))), ("b", 1, 1, near(math.log(4))), ("c", 8, 2, near(math.log(2)))]
    assert rows(M.doc_lengths(dtm), "doc_id") == [(1, 4, 2), (2, 4, 2), (3, 1, 1), (4, 6, 1)]


def test_tfidf_takes_the_best_terms_of_each_document(dtm):
    assert rows(M.tfidf_top_terms(dtm, 1), "doc_id") == [
        (1, "b", near(math.log(4) / 4), 1), (2, "c", near(math.log(2) / 2), 1), (3, "a", near(math.log(4 / 3)), 1),
        (4, "c", near(math.log(2)), 1)]


def test_topic_terms_keep_ties(spark):
    phi = spark.createDataFrame([(1, "x_y_z", 0.5), (1, "b", 0.2), (1, "c", 0.2), (1, "d", 0.1)], PROBABILITIES)
    assert rows(T.topic_terms(phi, phi, 2, 1), "type", "rank", "term") == [
        (1, "gamma", "x_y_z", "x y_z", 0.5, 1), (1, "phi", "x_y_z", "x y_z", 0.5, 1), (1, "phi", "b", "b", 0.2, 2),
        (1, "phi", "c", "c", 0.2, 2)]


def test_ranks_and_explaining_words(spark, dtm):
    shares = spark.createDataFrame([(1, 1, 0.5), (1, 2, 0.5), (2, 1, 0.2), (2, 2, 0.8)],
                                   "doc_id long, topic int, probability double")
    ranked = T.doc_topic_rank(shares)
    assert rows(ranked, "doc_id", "topic_n") == [(1, 1, 0.5, 1), (1, 2, 0.5, 2), (2, 2, 0.8, 1), (2, 1, 0.2, 2)]
    phi = spark.createDataFrame([(1, "a", 0.2), (1, "b", 0.7), (2, "c", 0.5), (2, "a", 0.5), (2, "b", 0.0)], PROBABILITIES)
    # In document 1, topic 1 gives a 3 * 0.2 and b 0.7; in document 2, topic 2 gives a and c 1.0 each.
    assert rows(T.topic_words_per_doc(dtm, ranked, phi, 2), "doc_id", "topic_n") == [
        (1, 1, 1, "b, a"), (1, 2, 2, "a"), (2, 1, 2, "a, c"), (2, 2, 1, "a")]


def test_typical_comments_are_distinct_and_keep_ties(spark):
    shares = spark.createDataFrame([(1, 1, 0.9), (2, 1, 0.8), (3, 1, 0.8), (4, 1, 0.7)],
                                   "doc_id long, topic int, probability double")
    clean = spark.createDataFrame([(1, "x"), (2, "x"), (3, "y"), (4, "z")], "doc_id long, comment string")
    assert rows(T.typical_comments(shares, clean, 2), "comment") == [(1, "x", 0.9), (1, "y", 0.8)]


def test_likelihood_and_relevance(spark, dtm):
    theta = spark.createDataFrame([(1, 1, 0.5), (2, 1, 0.5)], "topic int, doc_id long, probability double")
    phi = spark.createDataFrame([(1, "a", 0.5), (1, "b", 0.5), (2, "a", 1.0)], PROBABILITIES)
    # Document 1 has a three times with 0.5 * 0.5 + 0.5 and b once with 0.25.
    found = Q.topic_loglik(dtm, theta, phi, 2).first()
    expected = 3 * math.log(0.75) + math.log(0.25)
    assert tuple(found) == (near(expected), 4, near(math.exp(-expected / 4)))
    # a is 6 and b 1 of 15 words.
    score = lambda p, lift: near(0.6 * math.log(p) + 0.4 * math.log(lift))
    assert rows(Q.term_relevance(phi, dtm), "topic", "rank") == [
        (1, "b", 0.5, near(7.5), score(0.5, 7.5), 1), (1, "a", 0.5, near(1.25), score(0.5, 1.25), 2),
        (2, "a", 1.0, near(2.5), score(1, 2.5), 1)]


def test_summary_has_every_topic(spark):
    theta = spark.createDataFrame([(1, 1, 0.75), (1, 2, 0.75), (2, 1, 0.25), (2, 2, 0.25)],
                                  "topic int, doc_id long, probability double")
    phi = spark.createDataFrame([(1, "a", 0.6), (1, "b_c", 0.4), (2, "d", 1.0)], PROBABILITIES)
    gamma = spark.createDataFrame([(1, "b_c", 0.3), (1, "a_b", 0.3), (1, "a", 0.9)], PROBABILITIES)
    coherence = spark.createDataFrame([(1, 0.1)], "topic int, coherence double")
    summary = Q.topic_summary(theta, phi, gamma, coherence, 3)
    assert rows(summary, "topic") == [(1, "a_b", 75.0, 0.1, "a, b_c", "a, a_b, b_c"), (2, None, 25.0, None, "d", None),
                                      (3, None, None, None, None, None)]
    names = spark.createDataFrame([(3, 1, "One", "first", "G"), (3, 2, "Two", "second", "G"), (4, 3, "No", "other", "H")],
                                  "model_k int, topic int, topic_name string, topic_description string, topic_group string")
    named = R.named_topics(summary, names, 3)
    assert rows(named, "topic") == [(1, 75.0, "One", "first", "G"), (2, 25.0, "Two", "second", "G"), (3, *[None] * 4)]
    assert rows(R.topic_group_rollup(named), "topic_group") == [(None, 1, None), ("G", 2, 100.0)]


def test_topic_mass_by_dimension(facts):
    assert set(rows(R.topics_by_dimension(facts), "level")) == {
        ("service", "S", 2019, 1, 1.0, 2), ("service", "S", 2019, 2, 1.0, 2), ("service", "S", 2020, 1, 0.5, 1),
        ("service", "R", 2019, 1, 1.0, 1), ("crg", "C", 2019, 1, 2.0, 3), ("crg", "C", 2019, 2, 1.0, 2),
        ("poc", "P", 2019, 1, 1.0, 2), ("poc", "P", 2019, 2, 1.0, 2), ("poc", "P", 2020, 1, 0.5, 1)}


def test_top_topics_of_a_programme_a_group_and_a_service(spark, facts):
    summary = spark.createDataFrame([(1, "one", "a, b")], "topic int, label string, top_terms_phi string")
    assert rows(R.poc_heatmap(facts, "P", 1), "topic") == [("S", 1, 1.5, 1)]
    assert rows(R.crg_top_topics(facts, summary, "C", 1), "topic") == [(2019, 1, 2.0, 1, "one", "a, b")]
    assert rows(R.service_top_topics(facts, summary, "S", 1), "year", "topic") == [
        (2019, 1, 1.0, 1, "one", "a, b"), (2019, 2, 1.0, 1, None, None), (2020, 1, 0.5, 1, "one", "a, b")]


def test_prevalence_in_percent(spark, facts):
    summary = spark.createDataFrame([(1, "one"), (2, None)], "topic int, label string")
    assert rows(R.topics_per_year(facts, summary), "year", "topic") == [
        (2019, 1, near(200 / 3), "topic 1: one"), (2019, 2, 50.0, "topic 2"), (2020, 1, 50.0, "topic 1: one")]
    assert rows(R.prevalence_heatmap(facts), "crg", "service_name", "topic") == [
        (None, "S", 1, 50.0, 1), ("C", "R", 1, 100.0, 1), ("C", "S", 1, 50.0, 2), ("C", "S", 2, 50.0, 2)]
    assert rows(R.prevalence_by_service_year(facts), "service_name", "year", "topic") == [
        ("R", 2019, 1, 100.0, 1), ("S", 2019, 1, 50.0, 2), ("S", 2019, 2, 50.0, 2), ("S", 2020, 1, 50.0, 1)]


def test_log_odds_by_hand(spark):
    labelled = spark.createDataFrame([(1, P.COMPLIANT, "a a the b"), (2, P.NOT_COMPLIANT, "a c")],
                                     "doc_id long, compliance string, text string")
    stop = spark.createDataFrame([("the", "general"), ("a", "domain")], "word string, list_name string")
    odds = P.log_odds(labelled, stop)
    # 5 words in all: a 3, b 1, c 1. Compliant: a 2 and b 1 of 3.
    z = lambda y, yw, ni: near((math.log((y + yw) / (ni + 5 - y - yw)) - math.log(2 * yw / (10 - 2 * yw)))
                               / math.sqrt(1 / (y + yw) + 1 / (2 * yw)))
    got = {(r.compliance, r.word): (r.n, r.log_odds) for r in odds.collect()}
    assert got == {(P.COMPLIANT, "a"): (2, z(2, 3, 3)), (P.COMPLIANT, "b"): (1, z(1, 1, 3)),
                   (P.NOT_COMPLIANT, "a"): (1, z(1, 3, 2)), (P.NOT_COMPLIANT, "c"): (1, z(1, 1, 2))}
    assert got[P.COMPLIANT, "b"][1] == near(0.287682 / 1, abs=1e-5)  # ln(2/6) - ln(2/8), over a deviation of 1
    assert {(r.compliance, r.word) for r in P.log_odds_top(odds, 1).collect()} == {(P.COMPLIANT, "b"), (P.NOT_COMPLIANT, "c")}


def test_strongest_coefficients_on_both_sides(spark):
    table = [(P.INTERCEPT, 9.0), ("a", 2.0), ("b", 1.0), ("c", 1.0), ("d", 0.5), ("e", 0.0), ("f", -3.0)]
    found = P.top_coefficients(spark.createDataFrame(table, "term string, estimate double"), 2)
    assert rows(found, "sign", "rank", "term") == [("f", -3.0, "negative", 1), ("a", 2.0, "positive", 1),
                                                   ("b", 1.0, "positive", 2), ("c", 1.0, "positive", 2)]


def test_threshold_itself_is_not_compliant(spark):
    scores = spark.createDataFrame([(1, 0.6), (2, 0.61)], "doc_id long, probability double")
    truth = spark.createDataFrame([(1, P.COMPLIANT), (2, P.COMPLIANT)], "doc_id long, compliance string")
    assert [r.prediction for r in P.classify_threshold(scores, truth).orderBy("doc_id").collect()] == [
        P.NOT_COMPLIANT, P.COMPLIANT]


def test_features_of_a_comment(spark):
    labelled = spark.createDataFrame([(1, "x", "We, we  can't. Été 12!"), (2, "x", "")],
                                     "doc_id long, compliance string, text string")
    text = X.text_features(labelled).orderBy("doc_id").collect()
    assert text[0].asDict() == {"doc_id": 1, "n_chars": 22, "n_words": 5, "n_uq_words": 4, "n_commas": 1, "n_periods": 1,
                                "n_exclaims": 1, "n_digits": 2, "n_caps": 2, "n_lowers": 9, "n_nonascii": 2,
                                "n_extraspaces": text[0].n_extraspaces}
    assert text[0].n_extraspaces > 0 and set(text[1][1:]) == {0}
    lexicon = spark.createDataFrame([("we", "first_person", 0), ("can", "positive", 2), ("can", "tobe", 1)],
                                    "word string, word_class string, polarity int")
    lexical = X.lexicon_features(labelled, lexicon)
    first, second = lexical.orderBy("doc_id").collect()
    assert (first.n_first_person, first.n_positive, first.n_tobe, first.n_negative, first.sent_score) == (2, 1, 1, 0, 3)
    assert set(second[1:]) == {0}
    few = lexical.select("doc_id", "n_first_person", "sent_score")
    totals = X.feature_totals(few, 2)
    assert rows(totals, "feature") == [("n_first_person", 2, False), ("sent_score", 3, True)]
    assert rows(X.feature_means_by_class(few, totals, labelled), "feature") == [("x", "sent_score", 1.5)]


def test_word_lists(spark):
    counts = spark.createDataFrame([("few", 10), ("some", 11), ("many", 1500), ("most", 1501)], "word string, n long")
    assert rows(K.vocab_band(counts), "n") == [("few", 10, "rare"), ("most", 1501, "common")]
    services = spark.createDataFrame([("Some Fews",), (None,)], "service_name string")
    assert {r.word for r in K.dimension_stop_words(counts, services).collect()} == {"few", "some"}
    docs = spark.createDataFrame([(1, "a a a b the the the the"), (2, "a b b")], "doc_id long, text string")
    stop = spark.createDataFrame([("the", "general")], "word string, list_name string")
    assert rows(K.min_count_tokens(docs, stop).select("doc_id", "word", "n"), "doc_id") == [(1, "a", 3), (2, "a", 1)]


def test_frequent_words_go_with_ties_but_for_kept_ones(spark):
    counts = spark.createDataFrame([(1, "a", 5), (1, "b", 4), (1, "c", 4), (2, "d", 3)], "doc_id long, word string, n long")
    keep = spark.createDataFrame([("a ", "keep")], "word string, list_name string")
    assert rows(K.frequent_words(counts, keep, 2), "word") == [("b", 4, 2), ("c", 4, 2)]


def test_tasks_that_count_terms_follow_the_number_of_documents(spark, monkeypatch):
    monkeypatch.setattr(K, "TASK_DOCS", 100)
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.array(F.lit("a"), F.lit("b"), F.lit("a")).alias("tokens"))
    counts = K.count_terms(docs, "tokens")
    assert counts.rdd.getNumPartitions() == 21
    assert {(r.word, r.n): r["count"] for r in counts.groupBy("word", "n").count().collect()} == {("a", 2): 2000, ("b", 1): 2000}
