"""Approximate profiles against exact counts over the smallest tables."""

from pyspark.sql import functions as F

from quillspark.functions.text import publish_year, word_count
from quillspark.plans import queries


def test_approx_distinct_teams_within_five_percent(spark, small_dir):
    got = {(r.service_name, r.year): r.n_teams
           for r in queries.approx_distinct_teams(spark, small_dir).collect()}
    decl = queries.Tables(spark, small_dir).declarations
    exact = {(r.service_name, r.year): r.n
             for r in decl.groupBy("service_name", publish_year("publish_on").alias("year"))
             .agg(F.countDistinct("team_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n <= 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_approx_quantiles_rank_within_one_percent(spark, small_dir):
    got = {r.service_name: r for r in queries.approx_word_count_quantiles(spark, small_dir).collect()}
    docs = queries.Tables(spark, small_dir).docs
    counts = {}
    for r in docs.select("service_name", word_count("pr_risk_comments").alias("w")).collect():
        counts.setdefault(r.service_name, []).append(r.w)
    assert set(got) == set(counts)
    for service, values in counts.items():
        values.sort()
        n = len(values)
        assert got[service].n_documents == n
        for q, value in ((0.5, got[service].p50), (0.9, got[service].p90)):
            target = q * n
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
