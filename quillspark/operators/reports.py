"""Dashboard tables: named topics, the modelled-comments fact table and its roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillspark.functions.text import publish_year
from quillspark.operators.comments import team_names
from quillspark.operators.common import top_k


def named_topics(summary: DataFrame, topic_names: DataFrame, k: int) -> DataFrame:
    """Topics of a K-topic model with their hand-written name, description and group."""
    names = (topic_names.filter(F.col("model_k") == F.lit(k))
             .select("topic", "topic_name", "topic_description", "topic_group")
             .dropDuplicates(["topic"]))
    return (summary.select("topic", "prevalence").join(F.broadcast(names), "topic", "left")
            .select("topic", "prevalence", "topic_name", "topic_description", "topic_group"))


def topic_group_rollup(named: DataFrame) -> DataFrame:
    """Prevalence summed per topic group (unnamed topics form the null group)."""
    return (named.groupBy("topic_group")
            .agg(F.count(F.lit(1)).alias("n_topics"), F.sum("prevalence").alias("prevalence")))


def document_topics(ranked: DataFrame, clean: DataFrame, declarations: DataFrame) -> DataFrame:
    """One row per (document, topic) with team, service, crg, programme, year and comment.

    Every right side is first reduced to one row per join key (greatest crg and poc per
    document key, most frequent name per team), so the joins cannot fan out.
    """
    docs = clean.select("doc_id", "team_id", "service_name", "publish_on", "comment")
    dims = (declarations.groupBy("team_id", "publish_on", F.col("pr_risk_comments").alias("comment"))
            .agg(F.max("crg").alias("crg"), F.max("poc").alias("poc")))
    return (ranked.join(docs, "doc_id")
            .join(dims, ["team_id", "publish_on", "comment"], "left")
            .join(team_names(declarations), "team_id", "left")
            .select("doc_id", "topic", "topic_n", "probability", "team_id", "team_name",
                    "service_name", "crg", "poc", publish_year("publish_on").alias("year"),
                    "comment"))


def modelled_comments(ranked: DataFrame, clean: DataFrame, named: DataFrame,
                      declarations: DataFrame) -> DataFrame:
    """The fact table: ``document_topics`` with the name of each topic."""
    facts = document_topics(ranked, clean, declarations)
    return (facts.join(F.broadcast(named.select("topic", "topic_name")), "topic", "left")
            .select(*facts.columns, "topic_name"))


def dashboard_facts(modelled: DataFrame, words: DataFrame, clean: DataFrame,
                    declarations: DataFrame) -> DataFrame:
    """``modelled`` with each topic's explaining words and the service label: the service's name and,
    where there is one, the greatest subservice among the declarations of the document."""
    key = ["service_name", "team_id", "publish_on", "comment"]
    subservices = (declarations.filter(F.col("subservice_name").isNotNull())
                   .groupBy("service_name", "team_id", "publish_on", F.col("pr_risk_comments").alias("comment"))
                   .agg(F.max("subservice_name").alias("_sub")))
    labels = (clean.select("doc_id", *key).join(subservices, key, "left")
              .select("doc_id", F.concat_ws(" ", "service_name", "_sub").alias("service")))
    return (modelled.join(labels, "doc_id")
            .join(words.select("doc_id", "topic_n", "words"), ["doc_id", "topic_n"], "left")
            .select("doc_id", "topic", "topic_n", "probability", "words", "team_id", "team_name", "service",
                    "crg", "poc", "year", "comment", "topic_name"))


def _counted(rows: DataFrame) -> DataFrame:
    """Rows with ``n``, the number of documents that each stands for: reports take documents by topic, or
    sums of their shares and numbers."""
    return rows if "n" in rows.columns else rows.withColumn("n", F.lit(1).cast("long"))


LEVELS = (("service", "service_name"), ("crg", "crg"), ("poc", "poc"))


def topics_by_dimension(modelled: DataFrame) -> DataFrame:
    """Topic mass per (level, value, year, topic) for service, crg and programme in one pass.

    One grouping-sets aggregation scans the fact table once; a level's null values are left
    out of that level.
    """
    sets = [[col, "year", "topic"] for _, col in LEVELS]
    agg = (_counted(modelled).groupingSets(sets, "service_name", "crg", "poc", "year", "topic")
           .agg(F.sum("probability").alias("mass"), F.sum("n").alias("n_documents"),
                F.grouping("service_name").alias("_gs"), F.grouping("crg").alias("_gc")))
    level = (F.when(F.col("_gs") == 0, F.lit("service"))
             .when(F.col("_gc") == 0, F.lit("crg")).otherwise(F.lit("poc")))
    value = (F.when(F.col("_gs") == 0, F.col("service_name"))
             .when(F.col("_gc") == 0, F.col("crg")).otherwise(F.col("poc")))
    return (agg.select(level.alias("level"), value.alias("value"), "year", "topic", "mass",
                       "n_documents")
            .filter(F.col("value").isNotNull()))


def poc_heatmap(modelled: DataFrame, poc: str, k: int = 10) -> DataFrame:
    """For one programme, each service's top ``k`` topics by summed probability, ties kept."""
    mass = (modelled.filter(F.col("poc") == F.lit(poc))
            .groupBy("service_name", "topic").agg(F.sum("probability").alias("mass")))
    return (top_k(mass, ["service_name"], [F.col("mass").desc()], k, ties=True)
            .select("service_name", "topic", "mass", F.col("rank").cast("int")))


def _top_topics_by_year(rows: DataFrame, summary: DataFrame, k: int) -> DataFrame:
    mass = rows.groupBy("year", "topic").agg(F.sum("probability").alias("mass"))
    labels = summary.select("topic", "label", "top_terms_phi")
    return (top_k(mass, ["year"], [F.col("mass").desc()], k, ties=True)
            .join(F.broadcast(labels), "topic", "left")
            .select("year", "topic", "mass", F.col("rank").cast("int"), "label", "top_terms_phi"))


def crg_top_topics(modelled: DataFrame, summary: DataFrame, crg: str, k: int = 5) -> DataFrame:
    """For one clinical reference group, the ``k`` heaviest topics per year, ties kept."""
    return _top_topics_by_year(modelled.filter(F.col("crg") == F.lit(crg)), summary, k)


def service_top_topics(modelled: DataFrame, summary: DataFrame, service_name: str,
                       k: int = 5) -> DataFrame:
    """For one service, the ``k`` heaviest topics per year, ties kept."""
    return _top_topics_by_year(modelled.filter(F.col("service_name") == F.lit(service_name)),
                               summary, k)


def topic_term_weights(terms: DataFrame, topic: int) -> DataFrame:
    """Terms of one topic with their weight, for a word cloud."""
    return (terms.filter(F.col("topic") == F.lit(topic))
            .select("type", "term", "label", F.col("probability").alias("weight")))


def _prevalence(modelled: DataFrame, keys: list[str]) -> DataFrame:
    return (_counted(modelled).groupBy(*keys)
            .agg((100 * F.sum("probability") / F.sum("n")).alias("prevalence"), F.sum("n").alias("n_documents")))


def prevalence_heatmap(modelled: DataFrame) -> DataFrame:
    """Mean topic probability in percent per (crg, service, topic)."""
    return _prevalence(modelled, ["crg", "service_name", "topic"])


def prevalence_by_service_year(modelled: DataFrame) -> DataFrame:
    """Mean topic probability in percent per (service, year, topic)."""
    return _prevalence(modelled, ["service_name", "year", "topic"])


def topics_per_year(modelled: DataFrame, summary: DataFrame) -> DataFrame:
    """Mean topic probability in percent per (year, topic) with a 'topic N: label' caption."""
    labels = summary.select("topic", "label")
    caption = F.when(F.col("label").isNull(), F.concat(F.lit("topic "), F.col("topic").cast("string"))) \
        .otherwise(F.concat(F.lit("topic "), F.col("topic").cast("string"), F.lit(": "), F.col("label")))
    return (_prevalence(modelled, ["year", "topic"])
            .join(F.broadcast(labels), "topic", "left")
            .select("year", "topic", "prevalence", caption.alias("topic_label")))


def theme_prevalence(facts: DataFrame, phi_df: DataFrame) -> DataFrame:
    """Mean topic probability in percent per (service, year, topic), with the topic's five best terms."""
    best = (top_k(phi_df, ["topic"], [F.col("probability").desc(), F.col("term")], 5, ties=False)
            .groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("_t"))
            .select("topic", F.array_join("_t.term", ", ").alias("top_terms")))
    return (prevalence_by_service_year(facts).join(F.broadcast(best), "topic")
            .select("service_name", "year", "topic", "n_documents", "prevalence", "top_terms"))


def team_risk_continuity(ranked: DataFrame, clean: DataFrame, n_themes: int = 3) -> DataFrame:
    """Each team's themes of a year against those of its previous year with documents.

    A document's themes are its ``n_themes`` best topics. A theme is 'first' in a team's first year,
    then 'continuing', 'new' or 'ended'; one that pauses for a year is 'new' when it comes back.
    Documents without a valid date are left out. A team and year is one row that holds at most one
    entry per topic, so the comparison of years moves no documents.
    """
    years = clean.select("doc_id", "team_id", publish_year("publish_on").alias("year")).filter("year IS NOT NULL")
    yearly = (ranked.filter((F.col("topic_n") <= n_themes) & (F.col("probability") > 0))
              .join(years, "doc_id")
              .groupBy("team_id", "year", "topic").agg(F.count("*").alias("n"))
              .groupBy("team_id", "year")
              .agg(F.map_from_entries(F.collect_list(F.struct("topic", "n"))).alias("_now")))
    w = Window.partitionBy("team_id").orderBy("year")
    themes = F.map_keys("_now")
    both = (yearly.withColumn("previous_year", F.lag("year").over(w))
            .withColumn("_before", F.coalesce(F.lag(themes).over(w), F.array().cast("array<int>")))
            .withColumn("topic", F.explode(F.array_union(themes, "_before"))))
    now, before = F.map_contains_key("_now", F.col("topic")), F.array_contains("_before", F.col("topic"))
    status = (F.when(F.col("previous_year").isNull(), "first").when(now & before, "continuing")
              .when(now, "new").otherwise("ended"))
    count = F.coalesce(F.try_element_at("_now", F.col("topic")), F.lit(0)).cast("long")
    return both.select("team_id", "year", "topic", "previous_year", status.alias("status"),
                       count.alias("n_documents"))


def theme_compliance(predictions: DataFrame, clean: DataFrame, answers: DataFrame,
                     declarations: DataFrame) -> DataFrame:
    """Share of compliant answers per topic, each answer weighed by its document's topic shares.

    ``answers`` (decl_id, value) belong to the document with the service, team, publication and comment
    of their declaration. They are counted per document before they meet its topics. ``difference`` is
    against the share among all answers that have a document.
    """
    key = ["service_name", "team_id", "publish_on", "comment"]
    filed = (declarations.select("decl_id", *key[:3], F.col("pr_risk_comments").alias("comment"))
             .dropDuplicates(["decl_id"]))
    counts = (answers.filter("value IS NOT NULL").select("decl_id", "value").join(filed, "decl_id")
              .groupBy(*key).agg(F.count("*").alias("n"), F.count_if(F.col("value") == 1).alias("yes")))
    per_doc = clean.select("doc_id", *key).join(counts, key).select("doc_id", "n", "yes")
    p, n, yes = F.col("probability"), F.coalesce("n", F.lit(0)), F.coalesce("yes", F.lit(0))
    # Every document has a row for every topic, so each topic sees all answers.
    totals = (predictions.join(per_doc, "doc_id", "left").groupBy("topic")
              .agg(F.sum(F.when(p > 0, n).otherwise(0)).alias("n_answers"), F.sum(p * n).alias("mass"),
                   F.sum(p * yes).alias("_yes"), (100 * F.try_divide(F.sum(yes), F.sum(n))).alias("_all"))
              .withColumn("percent_compliant", 100 * F.try_divide("_yes", "mass")))
    return totals.select("topic", "n_answers", "mass", "percent_compliant",
                         (F.col("percent_compliant") - F.col("_all")).alias("difference"))


def topic_prevalence_change(per_year: DataFrame) -> DataFrame:
    """Change of each topic's prevalence against its previous year with data."""
    w = Window.partitionBy("topic").orderBy("year")
    return (per_year.filter(F.col("year").isNotNull())
            .withColumn("previous_year", F.lag("year").over(w))
            .withColumn("_prev", F.lag("prevalence").over(w))
            .select("year", "topic", "prevalence", "previous_year",
                    (F.col("prevalence") - F.col("_prev")).alias("change")))
