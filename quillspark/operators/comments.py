"""Comment documents: keys, distinct documents, the length and boilerplate filters, profiles.

A comment document is one distinct (service, team, publication, risk comment). Every later
table is keyed by its ``doc_id``, the smallest declaration id carrying it, so joins by the
team and publication text key (which is not unique) are never needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillspark.functions.text import md5_order_key, publish_year, word_count

DOC_COLUMNS = ["service_name", "team_id", "publish_on", "pr_risk_comments"]

# Patterns combined into one regular expression per chunk, to keep each literal moderate.
PATTERNS_PER_REGEX = 500


def service_key(declarations: DataFrame) -> DataFrame:
    """Service label per distinct (service, subservice): the two names joined by a space,
    the service alone when the subservice is null. No text is removed from the names."""
    return (declarations.select("service_name", "subservice_name").distinct()
            .withColumn("service", F.concat_ws(" ", "service_name", "subservice_name")))


def doc_key_dups(declarations: DataFrame) -> DataFrame:
    """Team + publication keys carrying more than one distinct (service, comment) pair."""
    rows = (declarations
            .filter(F.col("team_id").isNotNull() & F.col("publish_on").isNotNull()
                    & F.col("pr_risk_comments").isNotNull())
            .withColumn("doc_key", F.concat_ws(" ", "team_id", "publish_on"))
            .groupBy("doc_key", "service_name", "pr_risk_comments")
            .agg(F.count(F.lit(1)).alias("n")))
    return (rows.groupBy("doc_key")
            .agg(F.countDistinct("pr_risk_comments").alias("n_comments"),
                 F.countDistinct("service_name").alias("n_services"),
                 F.sum("n").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_pairs"))
            .filter(F.col("n_pairs") > 1)
            .select("doc_key", "n_comments", "n_services", "n_rows"))


def _documents(declarations: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Distinct (team_id, publish_on, comment) with all three non-null."""
    cols = ["team_id", "publish_on", "pr_risk_comments"] + (extra or [])
    return (declarations.select(*cols)
            .filter(F.col("team_id").isNotNull() & F.col("publish_on").isNotNull()
                    & F.col("pr_risk_comments").isNotNull())
            .distinct())


def comments_per_year(declarations: DataFrame) -> DataFrame:
    """Distinct risk-comment documents and their teams per publication year."""
    return (_documents(declarations)
            .withColumn("year", publish_year("publish_on"))
            .groupBy("year")
            .agg(F.count(F.lit(1)).alias("n_documents"),
                 F.countDistinct("team_id").alias("n_teams")))


def poc_profile(declarations: DataFrame, poc: str) -> DataFrame:
    """Documents, teams and services of one programme of care per year."""
    docs = _documents(declarations.filter(F.col("poc") == F.lit(poc)), ["service_name"])
    return (docs.withColumn("year", publish_year("publish_on"))
            .groupBy("year")
            .agg(F.countDistinct("team_id", "publish_on", "pr_risk_comments").alias("n_documents"),
                 F.countDistinct("team_id").alias("n_teams"),
                 F.countDistinct("service_name").alias("n_services")))


def distinct_comments(declarations: DataFrame) -> DataFrame:
    """Distinct comment documents; rows with a null in any of the four fields are dropped.

    Empty and blank comments are not null and stay. ``doc_id`` is the smallest decl_id.
    """
    return (declarations.select("decl_id", *DOC_COLUMNS)
            .dropna(how="any", subset=DOC_COLUMNS)
            .groupBy(*DOC_COLUMNS)
            .agg(F.min("decl_id").alias("doc_id"))
            .select("doc_id", *DOC_COLUMNS))


def word_count_buckets(docs: DataFrame) -> DataFrame:
    """Number of documents per word count (the count used by the length filter)."""
    return (docs.select(word_count("pr_risk_comments").alias("word_count"))
            .groupBy("word_count").agg(F.count(F.lit(1)).alias("n_documents")))


def boilerplate_regexes(boilerplate: DataFrame, list_name: str) -> list[str]:
    """The patterns of one list, combined into as few alternations as the chunk size allows.

    Patterns are unanchored and case-sensitive as written; each is wrapped in a group so
    its own alternatives and anchors keep their meaning inside the combined expression.
    """
    patterns = [r["pattern"] for r in
                boilerplate.filter(F.col("list_name") == F.lit(list_name))
                .select("pattern_id", "pattern").orderBy("pattern_id").collect()]
    chunks = [patterns[i:i + PATTERNS_PER_REGEX]
              for i in range(0, len(patterns), PATTERNS_PER_REGEX)]
    return ["|".join(f"(?:{p})" for p in chunk) for chunk in chunks]


def boilerplate_review(docs: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Per pattern the documents over three words that it matches, those that no other pattern of its
    list matches, and the distinct texts among them.

    Each document is tested once, against all patterns; only its matches become rows.
    """
    patterns = boilerplate.select("pattern_id", "list_name", "pattern").collect()
    hits = F.array_compact(F.array(*[
        F.when(F.col("pr_risk_comments").rlike(p["pattern"]),
               F.struct(F.lit(p["pattern_id"]).alias("pattern_id"), F.lit(p["list_name"]).alias("list_name")))
        for p in patterns]))
    found = (docs.filter(word_count("pr_risk_comments") > 3)
             .select(F.xxhash64("pr_risk_comments").alias("_text"), hits.alias("_hits"))
             .select("_text", "_hits", F.explode("_hits").alias("_hit"))
             .select("_text", F.col("_hit.pattern_id").alias("pattern_id"),
                     F.size(F.filter("_hits", lambda h: h["list_name"] == F.col("_hit.list_name"))).alias("_n"))
             .groupBy("pattern_id", "_text").agg(F.count("*").alias("n"), F.count_if(F.col("_n") == 1).alias("only"))
             .groupBy("pattern_id").agg(F.sum("n").alias("n"), F.sum("only").alias("only"), F.count("*").alias("texts")))
    number = lambda c, name: F.coalesce(c, F.lit(0)).cast("long").alias(name)
    return boilerplate.join(found, "pattern_id", "left").select(
        "pattern_id", "list_name", "pattern", number("n", "n_documents"), number("only", "n_only"),
        number("texts", "n_comments"))


def risk_comments(docs: DataFrame, boilerplate: DataFrame, list_name: str = "short") -> DataFrame:
    """Clean documents: more than three words and no boilerplate pattern of the list.

    The regex filter runs on the document rows, before any tokenising.
    """
    keep = F.col("word_count") > 3
    for regex in boilerplate_regexes(boilerplate, list_name):
        keep = keep & ~F.col("pr_risk_comments").rlike(regex)
    # A comment repeats on every indicator row of its publication. Tying the condition to
    # the document id keeps the optimizer from pushing it below the de-duplication, so the
    # regexes run once per distinct document instead of once per declaration row.
    once_per_doc = F.when(F.col("doc_id").isNotNull(), keep).otherwise(F.lit(False))
    return (docs.withColumn("word_count", word_count("pr_risk_comments"))
            .filter(once_per_doc)
            .select("doc_id", "service_name", "team_id", "publish_on",
                    F.col("pr_risk_comments").alias("comment"), "word_count"))


def comment_sample(clean: DataFrame, n: int = 20, seed: int = 1234) -> DataFrame:
    """A reproducible sample of ``n`` documents: the smallest MD5 of ``seed:doc_id``.

    The order key depends only on the document, so any partitioning gives the same rows;
    Spark evaluates the ordered limit as a per-partition top-n and a small merge.
    """
    return (clean.withColumn("_h", md5_order_key(seed, "doc_id"))
            .orderBy("_h", "doc_id").limit(n)
            .select("doc_id", "team_id", "publish_on", "comment"))


def team_names(declarations: DataFrame) -> DataFrame:
    """One name per team: its most frequent team_name, ties by the smallest name."""
    counts = (declarations.filter(F.col("team_name").isNotNull())
              .groupBy("team_id", "team_name").agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy("team_id").orderBy(F.col("_n").desc(), F.col("team_name"))
    return (counts.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
            .select("team_id", "team_name"))


def dimension_hierarchy(declarations: DataFrame) -> DataFrame:
    """The programme > group > service tree with the number of teams under each leaf."""
    return (declarations.select("poc", "crg", "service_name", "team_id")
            .dropna(how="any", subset=["poc", "crg", "service_name"])
            .groupBy("poc", "crg", "service_name")
            .agg(F.countDistinct("team_id").alias("n_teams")))


def service_comments(clean: DataFrame, declarations: DataFrame, service_name: str) -> DataFrame:
    """Distinct (team name, year, comment) of one service's clean documents."""
    docs = clean.filter(F.col("service_name") == F.lit(service_name))
    return (docs.join(team_names(declarations), "team_id", "left")
            .select("team_name", publish_year("publish_on").alias("year"), "comment")
            .distinct())


def approx_distinct_teams(declarations: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct teams per (service, year) from mergeable HLL sketches.

    Each task builds partial sketches, so only sketches (not team ids) cross the shuffle;
    at small cardinalities the sketch keeps exact coupons.
    """
    return (declarations.select("service_name", "team_id",
                                publish_year("publish_on").alias("year"))
            .groupBy("service_name", "year")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("team_id", lg_config_k))
                 .cast("long").alias("n_teams")))


def approx_word_count_quantiles(docs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of word counts per service (rank error at most
    1/accuracy of the service's documents), with the exact document count."""
    q = F.percentile_approx(word_count("pr_risk_comments"), [0.5, 0.9], accuracy)
    return (docs.groupBy("service_name")
            .agg(F.count(F.lit(1)).alias("n_documents"), q.alias("_q"))
            .select("service_name", "n_documents", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))
