"""Quality of a topic model: coherence, r-squared, likelihood, topic distances, relevance and
the per-topic summary."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillspark.operators.common import top_k
from quillspark.operators.topics import dense_by_term


def top_terms(rows: DataFrame, m: int) -> DataFrame:
    """First ``m`` terms per topic by probability desc then term asc, with position ``_pos``."""
    return top_k(rows, ["topic"], [F.col("probability").desc(), F.col("term")], m,
                 ties=False, rank_col="_pos")


def topic_coherence(dtm: DataFrame, phi_df: DataFrame, m: int = 5) -> DataFrame:
    """Probabilistic coherence per topic over its top ``m`` terms (at most 60).

    For each pair i before j: P(j | i) - P(j) from document co-occurrence; the mean over pairs. Each
    document gets a number per topic whose bits say which top terms it has. Documents are counted by that
    number, and the few counts give those of all pairs.
    """
    top = top_terms(phi_df, m).select("topic", "term", (F.col("_pos") - 1).alias("_pos"))
    n_docs = dtm.select(F.countDistinct("doc_id")).first()[0]
    bit = F.expr("shiftleft(1L, _pos)")
    held = (dtm.select("doc_id", "term").join(F.broadcast(top), "term")
            .groupBy("doc_id", "topic").agg(F.bit_or(bit).alias("held"))
            .groupBy("topic", "held").agg(F.count("*").alias("docs")))
    pairs = (top.select("topic", F.col("_pos").alias("i")).join(top.select("topic", F.col("_pos").alias("j")), "topic")
             .filter("i < j"))
    counted = lambda *bits: F.sum(F.when(F.expr(" and ".join(f"getbit(held, {b}) = 1" for b in bits)), F.col("docs"))
                                  .otherwise(0))
    return (pairs.join(held, "topic", "left").groupBy("topic", "i", "j")
            .agg(F.try_divide(counted("i", "j"), counted("i")).alias("given"), counted("j").alias("n"))
            .groupBy("topic").agg(F.avg(F.col("given") - F.col("n") / F.lit(float(n_docs))).alias("coherence")))


def _restricted(dtm: DataFrame, theta_df: DataFrame, phi_df: DataFrame) -> DataFrame:
    """Matrix cells of documents having theta rows and terms of phi."""
    return (dtm.join(theta_df.select("doc_id").distinct(), "doc_id", "left_semi")
            .join(phi_df.select("term").distinct(), "term", "left_semi"))


def _fitted_cells(cells: DataFrame, theta_df: DataFrame, phi_df: DataFrame, k: int) -> DataFrame:
    """Cells with the model's P(term | doc) = sum over t of theta(d,t) phi(t,w)."""
    theta_vec = dense_by_term(theta_df, k, key="doc_id").withColumnRenamed("vec", "_th")
    phi_vec = dense_by_term(phi_df, k).withColumnRenamed("vec", "_ph")
    return (cells.join(theta_vec, "doc_id").join(phi_vec, "term")
            .withColumn("_p", F.aggregate(F.zip_with("_th", "_ph", lambda x, y: x * y),
                                          F.lit(0.0), lambda acc, v: acc + v)))


def topic_products(rows: DataFrame, k: int) -> DataFrame:
    """(topic_a, topic_b, product): inner product of every two topics' probabilities over the terms.

    Each task adds up one K x K matrix over its terms, and only those matrices are shuffled.
    """
    def partial(batches):
        total = np.zeros((k, k))
        for batch in batches:
            terms = np.vstack(batch["vec"].to_numpy())
            total += terms.T @ terms
        a, b = np.indices((k, k)).reshape(2, -1) + 1
        yield pd.DataFrame({"topic_a": a, "topic_b": b, "product": total.ravel()})

    return (dense_by_term(rows, k).select("vec")
            .mapInPandas(partial, "topic_a int, topic_b int, product double")
            .groupBy("topic_a", "topic_b").agg(F.sum("product").alias("product")))


def topic_r2(dtm: DataFrame, theta_df: DataFrame, phi_df: DataFrame, k: int) -> DataFrame:
    """r2 = 1 - SSE/SST over all (document, term) cells, absent counts being zero.

    Expanded so that only non-zero cells are visited:
    SSE = sum x^2 - 2 sum x*yhat + sum_d n_d^2 theta_d (Phi Phi^T) theta_d^T and
    SST = sum x^2 - sum_w (column sum_w)^2 / D, with the K x K Gram matrix Phi Phi^T computed
    from ``topic_products``.
    """
    cells = _restricted(dtm, theta_df, phi_df)
    lengths = cells.groupBy("doc_id").agg(F.sum("n").alias("_len"))
    fitted = _fitted_cells(cells, theta_df, phi_df, k).join(lengths, "doc_id")
    cross = fitted.agg(F.sum(F.col("n") * F.col("n")).alias("xx"),
                       F.sum(F.col("n") * F.col("_len") * F.col("_p")).alias("xy")).first()
    col_sq = (cells.groupBy("term").agg(F.sum("n").alias("_c"))
              .agg(F.sum(F.col("_c") * F.col("_c")).alias("cc"), F.count(F.lit(1)).alias("v")))
    g = [[0.0] * k for _ in range(k)]
    for r in topic_products(phi_df, k).collect():
        g[r["topic_a"] - 1][r["topic_b"] - 1] = float(r["product"])
    theta_vec = dense_by_term(theta_df, k, key="doc_id").join(lengths, "doc_id")
    gram_lit = F.array(*[F.array(*[F.lit(v) for v in row]) for row in g])
    quad = theta_vec.select(
        (F.col("_len") * F.col("_len") * F.aggregate(
            F.sequence(F.lit(0), F.lit(k - 1)), F.lit(0.0),
            lambda acc, s: acc + F.col("vec")[s] * F.aggregate(
                F.sequence(F.lit(0), F.lit(k - 1)), F.lit(0.0),
                lambda a2, t: a2 + gram_lit[s][t] * F.col("vec")[t]))).alias("_q"))
    yy = quad.agg(F.sum("_q"), F.count(F.lit(1))).first()
    cs = col_sq.first()
    n_docs = int(yy[1])
    xx, xy = float(cross["xx"] or 0.0), float(cross["xy"] or 0.0)
    sse = xx - 2.0 * xy + float(yy[0] or 0.0)
    sst = xx - float(cs["cc"] or 0.0) / n_docs if n_docs else 0.0
    n_terms = phi_df.select("term").distinct().count()
    spark = dtm.sparkSession
    r2 = 1.0 - sse / sst if sst else None
    return spark.createDataFrame([(r2, n_docs, n_terms)], "r2 double, n_documents bigint, n_terms bigint")


def topic_loglik(dtm: DataFrame, theta_df: DataFrame, phi_df: DataFrame, k: int) -> DataFrame:
    """Sum over non-zero cells of n * ln P(term | doc), token count and perplexity."""
    cells = dtm.join(theta_df.select("doc_id").distinct(), "doc_id", "left_semi")
    fitted = _fitted_cells(cells, theta_df, phi_df, k)
    return (fitted.agg(F.sum(F.col("n") * F.log(F.col("_p"))).alias("log_likelihood"),
                       F.sum("n").alias("n_tokens"))
            .withColumn("perplexity", F.exp(-F.col("log_likelihood") / F.col("n_tokens"))))


def topic_hellinger(phi_df: DataFrame) -> DataFrame:
    """Hellinger distance for every topic pair a < b; pairs sharing no term are at distance 1."""
    topics = sorted(r[0] for r in phi_df.select("topic").distinct().collect())
    roots = phi_df.select("topic", "term", F.sqrt("probability").alias("probability"))
    return (topic_products(roots, max(topics, default=1))
            .filter((F.col("topic_a") < F.col("topic_b")) & F.col("topic_a").isin(topics) & F.col("topic_b").isin(topics))
            .select("topic_a", "topic_b", F.sqrt(F.greatest(F.lit(0.0), 1 - F.col("product"))).alias("distance")))


def term_relevance(phi_df: DataFrame, dtm: DataFrame, lam: float = 0.6, n: int = 30) -> DataFrame:
    """The ``n`` most relevant terms per topic: lam ln phi + (1 - lam) ln(phi / p(w))."""
    counts = dtm.groupBy("term").agg(F.sum("n").alias("_c"))
    total = counts.agg(F.sum("_c")).first()[0]
    scored = (phi_df.filter(F.col("probability") > 0).join(counts, "term")
              .withColumn("phi", F.col("probability"))
              .withColumn("lift", F.col("phi") / (F.col("_c") / F.lit(float(total))))
              .withColumn("relevance", F.lit(lam) * F.log("phi") + F.lit(1 - lam) * F.log("lift")))
    ranked = top_k(scored, ["topic"], [F.col("relevance").desc(), F.col("term")], n, ties=False)
    return ranked.select("topic", "term", "phi", "lift", "relevance", F.col("rank").cast("int"))


def topic_summary(theta_df: DataFrame, phi_df: DataFrame, gamma_df: DataFrame,
                  coherence: DataFrame, k: int, n_terms: int = 5) -> DataFrame:
    """One row per topic 1..k: bigram label, prevalence %, coherence, top phi and gamma terms."""
    prevalence = (theta_df.groupBy("topic").agg(F.sum("probability").alias("_s"))
                  .withColumn("prevalence", 100 * F.col("_s") / F.sum("_s").over(Window.partitionBy()))
                  .select("topic", "prevalence"))

    def joined(rows: DataFrame, name: str) -> DataFrame:
        best = top_terms(rows, n_terms)
        return (best.groupBy("topic")
                .agg(F.array_join(F.array_sort(F.collect_list(F.struct("_pos", "term"))).getField("term"),
                                  ", ").alias(name)))

    label = (top_k(gamma_df.filter(F.col("term").contains("_")), ["topic"],
                   [F.col("probability").desc(), F.col("term")], 1, ties=False)
             .select("topic", F.col("term").alias("label")))
    topics = phi_df.sparkSession.range(1, k + 1).select(F.col("id").cast("int").alias("topic"))
    return (topics.join(label, "topic", "left").join(prevalence, "topic", "left")
            .join(coherence, "topic", "left")
            .join(joined(phi_df, "top_terms_phi"), "topic", "left")
            .join(joined(gamma_df, "top_terms_gamma"), "topic", "left")
            .select("topic", "label", "prevalence", "coherence", "top_terms_phi", "top_terms_gamma"))
