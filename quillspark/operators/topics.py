"""Topic model tables and predictions.

A topic model is held as one long table ``(matrix, topic, term, doc_id, probability)``:
``phi`` rows give P(term | topic), ``gamma`` rows P(topic | term) and ``theta`` rows
P(topic | document). Fitted models and the deterministic programme-of-care model share this
form, so every reporting operator works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillspark.operators.common import top_k

MODEL_SCHEMA = T.StructType([
    T.StructField("matrix", T.StringType()),
    T.StructField("topic", T.IntegerType()),
    T.StructField("term", T.StringType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("probability", T.DoubleType()),
])


def phi(model: DataFrame) -> DataFrame:
    """(topic, term, probability) rows of P(term | topic)."""
    return model.filter(F.col("matrix") == "phi").select("topic", "term", "probability")


def gamma(model: DataFrame) -> DataFrame:
    """(topic, term, probability) rows of P(topic | term)."""
    return model.filter(F.col("matrix") == "gamma").select("topic", "term", "probability")


def theta(model: DataFrame) -> DataFrame:
    """(topic, doc_id, probability) rows of P(topic | document)."""
    return model.filter(F.col("matrix") == "theta").select("topic", "doc_id", "probability")


def model_rows(phi_df: DataFrame | None = None, gamma_df: DataFrame | None = None,
               theta_df: DataFrame | None = None) -> DataFrame:
    """Union the three matrices into the long model form."""
    parts = []
    if phi_df is not None:
        parts.append(phi_df.select(F.lit("phi").alias("matrix"), F.col("topic").cast("int"),
                                   "term", F.lit(None).cast("long").alias("doc_id"),
                                   F.col("probability").cast("double")))
    if gamma_df is not None:
        parts.append(gamma_df.select(F.lit("gamma").alias("matrix"), F.col("topic").cast("int"),
                                     "term", F.lit(None).cast("long").alias("doc_id"),
                                     F.col("probability").cast("double")))
    if theta_df is not None:
        parts.append(theta_df.select(F.lit("theta").alias("matrix"), F.col("topic").cast("int"),
                                     F.lit(None).cast("string").alias("term"),
                                     F.col("doc_id").cast("long"),
                                     F.col("probability").cast("double")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gamma_from_phi(phi_df: DataFrame, prior: DataFrame) -> DataFrame:
    """P(topic | term) by Bayes: phi(t,w) P(t) / sum over t of phi P. ``prior`` is (topic, p_topic).

    The per-term normalisation is a window over the K rows of one term.
    """
    joint = (phi_df.join(F.broadcast(prior), "topic")
             .withColumn("_j", F.col("probability") * F.col("p_topic")))
    w = Window.partitionBy("term")
    return (joint.withColumn("probability", F.col("_j") / F.sum("_j").over(w))
            .filter(F.col("probability") > 0)
            .select("topic", "term", "probability"))


def seed_topic_model(dtm: DataFrame, clean: DataFrame, declarations: DataFrame) -> DataFrame:
    """A deterministic topic model whose topics are the programmes of care.

    Programmes are numbered 1..K alphabetically. A document's topic is its greatest non-null
    programme among the declaration rows with its team, publication and comment; documents
    without one are left out. phi is the term share within each topic's documents, P(t) the
    topic's share of documents, gamma follows by Bayes and theta is one-hot.
    """
    programmes = (declarations.select("poc").filter(F.col("poc").isNotNull()).distinct()
                  .withColumn("topic", F.row_number().over(Window.orderBy("poc")).cast("int")))
    doc_poc = (declarations.filter(F.col("poc").isNotNull())
               .groupBy("team_id", "publish_on", "pr_risk_comments")
               .agg(F.max("poc").alias("poc")))
    docs = (clean.select("doc_id", "team_id", "publish_on", F.col("comment").alias("pr_risk_comments"))
            .join(dtm.select("doc_id").distinct(), "doc_id", "left_semi")
            .join(doc_poc, ["team_id", "publish_on", "pr_risk_comments"])
            .join(F.broadcast(programmes), "poc")
            .select("doc_id", "topic"))
    counts = (dtm.join(docs, "doc_id")
              .groupBy("topic", "term").agg(F.sum("n").alias("_n")))
    totals = counts.groupBy("topic").agg(F.sum("_n").alias("_total"))
    phi_df = (counts.join(F.broadcast(totals), "topic")
              .select("topic", "term", (F.col("_n") / F.col("_total")).alias("probability")))
    n_docs = docs.groupBy("topic").agg(F.count(F.lit(1)).alias("_d"))
    prior = n_docs.select("topic", (F.col("_d") / F.sum("_d").over(Window.partitionBy())).alias("p_topic"))
    theta_df = docs.select("topic", "doc_id", F.lit(1.0).alias("probability"))
    return model_rows(phi_df, gamma_from_phi(phi_df, prior), theta_df)


def dense_by_term(rows: DataFrame, k: int, key: str = "term") -> DataFrame:
    """(key, vec) with vec the K probabilities of the key in topic order, zeros filled."""
    packed = rows.groupBy(key).agg(F.map_from_entries(
        F.collect_list(F.struct("topic", "probability"))).alias("_m"))
    return packed.select(key, F.transform(
        F.sequence(F.lit(1), F.lit(k)),
        lambda t: F.coalesce(F.element_at("_m", t), F.lit(0.0))).alias("vec"))


def n_topics(model: DataFrame) -> int:
    """Number of topics of a model (its largest topic number)."""
    return int(model.agg(F.max("topic")).first()[0])


def predict_dot(dtm: DataFrame, gamma_df: DataFrame, k: int) -> DataFrame:
    """Topic shares by the dot method: term shares of the document times gamma, renormalised.

    gamma is packed per term into K numbers, which are summed per document before the shuffle. The
    document's length cancels in the renormalisation. Documents without a known term have no rows.
    """
    sums = (dtm.join(dense_by_term(gamma_df, k), "term").groupBy("doc_id")
            .agg(*[F.sum(F.col("n") * F.get("vec", F.lit(i))).alias(f"_{i}") for i in range(k)]))
    scores = F.array(*[F.col(f"_{i}") for i in range(k)])
    total = F.aggregate("_scores", F.lit(0.0), lambda x, y: x + y)
    return (sums.select("doc_id", scores.alias("_scores")).withColumn("_total", total)
            .filter(F.col("_total") > 0)
            .select("doc_id", "_total", F.posexplode("_scores").alias("_pos", "_s"))
            .select("doc_id", (F.col("_pos") + 1).cast("int").alias("topic"),
                    (F.col("_s") / F.col("_total")).alias("probability")))


def doc_topic_rank(predictions: DataFrame) -> DataFrame:
    """Position 1..K of each topic within its document (probability desc, topic asc)."""
    w = Window.partitionBy("doc_id").orderBy(F.col("probability").desc(), F.col("topic"))
    return predictions.withColumn("topic_n", F.row_number().over(w).cast("int")).select(
        "doc_id", "topic", "probability", "topic_n")


def topic_terms(phi_df: DataFrame, gamma_df: DataFrame, n_phi: int = 10,
                n_gamma: int = 5) -> DataFrame:
    """Display terms per topic: top ``n_phi`` by phi and ``n_gamma`` by gamma, ties kept."""
    parts = []
    for kind, rows, n in (("phi", phi_df, n_phi), ("gamma", gamma_df, n_gamma)):
        ranked = top_k(rows, ["topic"], [F.col("probability").desc()], n, ties=True)
        parts.append(ranked.select(
            "topic", F.lit(kind).alias("type"), "term",
            F.regexp_replace("term", "^([^_]*)_", "$1 ").alias("label"),
            "probability", F.col("rank").cast("int")))
    return parts[0].unionByName(parts[1])


def topic_words_per_doc(dtm: DataFrame, ranked: DataFrame, phi_df: DataFrame,
                        n_topics: int = 3, n_words: int = 5) -> DataFrame:
    """Explaining words: per document and each of its top topics, the document's terms of
    largest phi * count (positive only), joined by ', ' in that order."""
    top = ranked.filter(F.col("topic_n") <= n_topics).select("doc_id", "topic", "topic_n")
    weights = (dtm.join(top, "doc_id")
               .join(phi_df.select("topic", "term", F.col("probability").alias("_phi")),
                     ["topic", "term"])
               .withColumn("_w", F.col("_phi") * F.col("n"))
               .filter(F.col("_w") > 0))
    best = top_k(weights, ["doc_id", "topic_n"], [F.col("_w").desc(), F.col("term")], n_words,
                 ties=False, rank_col="_r")
    return (best.groupBy("doc_id", "topic_n", "topic")
            .agg(F.array_sort(F.collect_list(F.struct("_r", "term"))).alias("_t"))
            .select("doc_id", F.col("topic_n").cast("int"), "topic",
                    F.array_join(F.col("_t.term"), ", ").alias("words")))


def typical_comments(predictions: DataFrame, clean: DataFrame, n: int = 60) -> DataFrame:
    """Per topic the distinct comments of the documents ranked in the top ``n``, ties kept."""
    best = top_k(predictions, ["topic"], [F.col("probability").desc()], n, ties=True)
    return (best.join(clean.select("doc_id", "comment"), "doc_id")
            .groupBy("topic", "comment").agg(F.max("probability").alias("probability")))
