"""Model jobs over a tables folder: topic model fits and sweeps, compliance classifiers and word
vectors. Each takes ``(spark, tables_dir)`` and returns a DataFrame; fitted models and their
tables are saved under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.functions.text import publish_year
from quillspark.models import classifiers as L
from quillspark.models import lda
from quillspark.models import vectors as V
from quillspark.models.features import count_vectors, number_terms
from quillspark.models.sampling import sampled_shares
from quillspark.operators import comments as C
from quillspark.operators import compliance as P
from quillspark.operators import features as X
from quillspark.operators import matrix as M
from quillspark.operators import quality as Q
from quillspark.operators import reports as R
from quillspark.operators import similarity as S
from quillspark.operators import tokens as K
from quillspark.operators import topics as T
from quillspark.plans.queries import DEFAULT_POC, Tables, strict_comments, theme_matrix_of
from quillspark.session import shared_dir
from quillspark.sources.versions import current, new_version, written_once

# Batch topic model: 40 topics on uni- and bigrams, as published by the dashboards.
BATCH_K = 40
BATCH_DOC_PRIOR = 0.1
BATCH_WORD_PRIOR = 0.05
BATCH_SEED = 12345
BATCH_ITERATIONS = 500

# Topic shares of documents under a fitted model.
SAMPLER_ITERATIONS = 200
SAMPLER_BURN_IN = 100

# Model-choice sweep: unigrams, terms used more than five times, k from 5 to 10.
SWEEP_KS = list(range(5, 11))
SWEEP_MIN_COUNT = 5
SWEEP_DOC_PRIOR = 0.06
SWEEP_WORD_PRIOR = 0.05
SWEEP_SEED = 1234
SWEEP_ITERATIONS = 600

# Per-programme models: 10 topics, topic-word prior swept from 0.01 to 0.97 by 0.04.
PROGRAMME_K = 10
PROGRAMME_MIN_COUNT = 10
PROGRAMME_DOC_PRIOR = 0.06
PROGRAMME_WORD_PRIORS = [round(0.01 + 0.04 * i, 2) for i in range(25)]
PROGRAMME_ITERATIONS = 600
PROGRAMME_SEED = 1234

# Theme report: 10 topics on single words without those of service names.
THEME_K = 10
THEME_DOC_PRIOR = 0.06
THEME_WORD_PRIOR = 0.05
THEME_ITERATIONS = 600
THEME_SEED = 1234

# Compliance models.
LASSO_FOLDS = 10
LASSO_SEED = 42
FOREST_TREES = 100
FOREST_SEED = 547

# Word vectors.
VECTOR_DIM = 50
VECTOR_WINDOW = 5
VECTOR_MIN_COUNT = 5
VECTOR_SEED = 42
DEFAULT_WORD = "delays"


def models_dir(t: Tables, *parts: str) -> str:
    """Folder of a model of the tables' present content; changed tables have other folders."""
    return os.path.join(shared_dir(t.spark), "models", t.content, *parts)


def _table(spark, folder: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table in ``folder``; ``build`` makes it if no run has finished it yet."""
    return spark.read.parquet(written_once(spark, folder, lambda path: build().write.parquet(path)))


def _save_fit(dtm: DataFrame, docs: DataFrame, numbers: DataFrame, model, info: dict, path: str) -> None:
    """Save a fitted model with its tables, and its likelihood, coherence and r2 as ``quality``."""
    spark, k = dtm.sparkSession, info["k"]
    lda.save(model, numbers, lda.model_tables(model, numbers, docs), path, info)
    tables = lda.load(spark, path)[2]
    phi, theta = T.phi(tables), T.theta(tables)
    coherence = Q.topic_coherence(dtm, phi).agg(F.avg("coherence").alias("mean_coherence"))
    (Q.topic_loglik(dtm, theta, phi, k).crossJoin(F.broadcast(coherence))
     .crossJoin(F.broadcast(Q.topic_r2(dtm, theta, phi, k))).withColumn("k", F.lit(k))
     .write.parquet(os.path.join(path, "quality")))


def _fits(dtm: DataFrame, settings: dict[str, dict], iterations: int) -> None:
    """Fit and save the models of ``settings`` (folder: k, doc_prior, word_prior, seed) that are not
    there yet. They are fitted in the same sweeps over one cached set of count vectors."""
    spark = dtm.sparkSession
    missing = {folder: info for folder, info in settings.items() if current(spark, folder) is None}
    if not missing:
        return
    numbers = number_terms(dtm)
    docs = count_vectors(dtm, numbers).cache()

    def save(item: tuple[str, dict], model: lda.TopicModel) -> None:
        folder, info = item
        written_once(spark, folder, lambda path: _save_fit(dtm, docs, numbers, model, info, path))

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(save, missing.items(), lda.fit_all(docs, list(missing.values()), iterations)))
    docs.unpersist()


def _batch_model(t: Tables, ks: list[int]) -> dict[int, str]:
    """Paths of the published topic models with ``ks`` topics."""
    folders = {k: models_dir(t, "topic_model", f"k={k}") for k in ks}
    _fits(t.dtm, {folder: {"k": k, "doc_prior": BATCH_DOC_PRIOR, "word_prior": BATCH_WORD_PRIOR,
                           "seed": BATCH_SEED} for k, folder in folders.items()}, BATCH_ITERATIONS)
    return {k: current(t.spark, folder) for k, folder in folders.items()}


# --- topic models ---------------------------------------------------------------------------

def fit_topic_model(spark, tables_dir, k: int = BATCH_K):
    """Fit k topics on the document-term matrix; save model, tables and quality under k."""
    return lda.load(spark, _batch_model(Tables(spark, tables_dir), [k])[k])[2]


def topic_model_quality(spark, tables_dir):
    """Likelihood, coherence and r2 of a topic model for every number of topics that has names."""
    t = Tables(spark, tables_dir)
    ks = sorted(r[0] for r in t.topic_names.select("model_k").distinct().collect())
    rows = [spark.read.parquet(os.path.join(path, "quality")) for path in _batch_model(t, ks).values()]
    return reduce(DataFrame.unionByName, rows).select(
        "k", "log_likelihood", "perplexity", "mean_coherence", "r2", "n_documents", "n_terms", "n_tokens")


def topic_k_sweep(spark, tables_dir):
    """Fit k = 5..10 on one cached unigram matrix; pick the k of largest mean coherence."""
    t = Tables(spark, tables_dir)
    dtm = M.build_dtm(t.clean, t.stop_words, t.place_names, min_count=SWEEP_MIN_COUNT,
                      ngrams=1).cache()
    folders = {k: models_dir(t, "k_sweep", f"k={k}") for k in SWEEP_KS}
    _fits(dtm, {folder: {"k": k, "doc_prior": SWEEP_DOC_PRIOR, "word_prior": SWEEP_WORD_PRIOR,
                         "seed": SWEEP_SEED} for k, folder in folders.items()}, SWEEP_ITERATIONS)
    rows = [spark.read.parquet(os.path.join(current(spark, folder), "quality"))
            .select("k", "mean_coherence", "r2").head() for folder in folders.values()]
    dtm.unpersist()
    best = max(rows, key=lambda r: (r.mean_coherence, -r.k)).k
    return spark.createDataFrame([(*r, r.k == best) for r in rows],
                                 "k int, mean_coherence double, r2 double, chosen boolean")


def programme_topic_models(spark, tables_dir, poc: str = DEFAULT_POC):
    """Per programme: sweep the topic-word prior, keep the most coherent fit, report yearly
    topic prevalence of the kept model.

    All models are fitted in the same sweeps over one set of count vectors, and are compared by their topics'
    five best terms; full tables are made for the kept one alone.
    """
    t = Tables(spark, tables_dir)
    clean = C.risk_comments(C.distinct_comments(t.declarations.filter(F.col("poc") == F.lit(poc))),
                            t.boilerplate).cache()
    band = K.vocab_band(K.token_counts(clean)).select("word")
    dtm = M.build_dtm(clean, t.stop_words, t.place_names, min_count=PROGRAMME_MIN_COUNT,
                      extra_stop=band).cache()
    numbers = number_terms(dtm)
    docs = count_vectors(dtm, numbers).cache()

    models = lda.fit_all(docs, [{"k": PROGRAMME_K, "doc_prior": PROGRAMME_DOC_PRIOR, "word_prior": beta,
                                 "seed": PROGRAMME_SEED} for beta in PROGRAMME_WORD_PRIORS], PROGRAMME_ITERATIONS)

    def one(beta: float, model: lda.TopicModel):
        coherence = Q.topic_coherence(dtm, lda.best_terms(model, numbers)).agg(F.avg("coherence")).first()[0]
        return beta, coherence or 0.0, model

    with ThreadPoolExecutor(max_workers=8) as pool:
        fits = list(pool.map(one, PROGRAMME_WORD_PRIORS, models))
    beta, _, model = max(fits, key=lambda f: (f[1], -f[0]))
    stamp = datetime.date.today().isoformat()
    path = new_version(models_dir(t, "programme", f"{stamp}_{poc.replace('/', '_')}_k={PROGRAMME_K}"))
    spark.createDataFrame([(b, c) for b, c, _ in fits], "beta double, mean_coherence double") \
        .write.parquet(os.path.join(path, "coherence"))
    lda.save(model, numbers, lda.model_tables(model, numbers, docs), path)
    tables = lda.load(spark, path)[2]
    theta, phi, gamma = T.theta(tables), T.phi(tables), T.gamma(tables)
    summary = Q.topic_summary(theta, phi, gamma, Q.topic_coherence(dtm, phi), PROGRAMME_K)
    years = clean.select("doc_id", publish_year("publish_on").alias("year"))
    ranked = T.predict_dot(dtm, gamma, PROGRAMME_K).join(years, "doc_id")
    return R.topics_per_year(ranked, summary).withColumn("beta", F.lit(float(beta)))


def lda_transform(spark, tables_dir, k: int = BATCH_K):
    """Topic shares of every matrix document under the fitted k-topic model, inferred by sampling."""
    t = Tables(spark, tables_dir)
    model, _, tables = lda.load(spark, _batch_model(t, [k])[k])
    return sampled_shares(t.dtm, T.phi(tables), model.estimatedDocConcentration().toArray().tolist(),
                          SAMPLER_ITERATIONS, SAMPLER_BURN_IN, BATCH_SEED)


def batch_outputs(t: Tables, k: int) -> tuple[DataFrame, DataFrame]:
    """Matrix and model tables that the batch topic job wrote for k topics; it runs if it has not."""
    folder = models_dir(t, "batch", f"k={k}", "dtm")
    if current(t.spark, folder) is None:
        batch_topic_job(t.spark, t.dir, k)
    return t.spark.read.parquet(current(t.spark, folder)), lda.load(t.spark, _batch_model(t, [k])[k])[2]


def batch_topic_job(spark, tables_dir, k: int = BATCH_K):
    """Clean, build the matrix, fit k topics, predict by the dot method and explain.

    Every table is written under the content of the source tables and k; a rerun over the same tables
    takes what an earlier run finished and makes the rest.
    """
    t = Tables(spark, tables_dir)
    stage = lambda name, build: _table(spark, models_dir(t, "batch", f"k={k}", name), build)
    tokens = stage("tokens", lambda: K.tidy_comments(t.clean, t.stop_words))
    stage("comments", lambda: t.clean.join(tokens.select("doc_id").distinct(), "doc_id", "left_semi"))
    dtm = stage("dtm", lambda: t.dtm)
    stage("vocabulary", lambda: M.vocabulary(dtm))
    tables = lda.load(spark, _batch_model(t, [k])[k])[2]
    ranked = stage("predictions", lambda: T.doc_topic_rank(T.predict_dot(dtm, T.gamma(tables), k)))
    words = stage("explaining_words", lambda: T.topic_words_per_doc(dtm, ranked, T.phi(tables)))
    return (ranked.join(words.select("doc_id", "topic", "words"), ["doc_id", "topic"], "left")
            .select("doc_id", "topic", "topic_n", "probability", "words"))


def theme_report_job(spark, tables_dir):
    """From declarations to a ten-topic model of themes, and how prevalent each theme is per service
    and year.

    The model, the table of documents by topic, the prevalence per clinical reference group and the
    typical comments are written under the content of the source tables.
    """
    t = Tables(spark, tables_dir)
    stage = lambda name, build: _table(spark, models_dir(t, "themes", name), build)
    clean = stage("comments", lambda: strict_comments(t))
    dtm = stage("matrix", lambda: theme_matrix_of(t, clean))
    folder = models_dir(t, "themes", "model")
    _fits(dtm, {folder: {"k": THEME_K, "doc_prior": THEME_DOC_PRIOR, "word_prior": THEME_WORD_PRIOR,
                         "seed": THEME_SEED}}, THEME_ITERATIONS)
    tables = lda.load(spark, current(spark, folder))[2]
    ranked = stage("predictions", lambda: T.doc_topic_rank(T.predict_dot(dtm, T.gamma(tables), THEME_K)))
    facts = stage("documents", lambda: R.document_topics(ranked, clean, t.declarations))
    stage("prevalence_by_crg", lambda: R.prevalence_heatmap(facts))
    stage("typical_comments", lambda: T.typical_comments(ranked, clean))
    return stage("prevalence", lambda: R.theme_prevalence(facts, T.phi(tables)))


# --- compliance classifiers -----------------------------------------------------------------

def _lasso(t: Tables):
    labelled = t.labelled
    split = P.hash_split(labelled)
    words = P.train_words(labelled, split, t.stop_words).withColumnRenamed("word", "term").cache()
    numbers = number_terms(words)
    train = L.with_label(count_vectors(words, numbers), labelled)
    model, penalty = L.fit_lasso(train, folds=LASSO_FOLDS, seed=LASSO_SEED)
    return model, numbers, penalty, labelled, split


def lasso_compliance_model(spark, tables_dir):
    """Cross-validated lasso on training-split comment words; saves model and coefficients."""
    t = Tables(spark, tables_dir)
    model, numbers, _, _, _ = _lasso(t)
    coefs = L.coefficient_table(model, numbers)
    path = new_version(models_dir(t, "lasso"))
    model.write().overwrite().save(os.path.join(path, "model"))
    coefs.write.mode("overwrite").parquet(os.path.join(path, "coefficients"))
    return spark.read.parquet(os.path.join(path, "coefficients"))


def compliance_review_job(spark, tables_dir):
    """Label, split, fit the lasso, score test comments, threshold, review list; returns the
    confusion matrix of the test documents."""
    t = Tables(spark, tables_dir)
    model, numbers, _, labelled, split = _lasso(t)
    path = new_version(models_dir(t, "compliance_review"))
    coefs = L.coefficient_table(model, numbers)
    coefs.write.mode("overwrite").parquet(os.path.join(path, "coefficients"))
    coefs = spark.read.parquet(os.path.join(path, "coefficients"))
    P.top_coefficients(coefs).write.mode("overwrite").parquet(os.path.join(path, "top_coefficients"))
    scores = P.score_by_join(P.test_words(labelled, split, t.stop_words), coefs)
    classified = P.classify_threshold(scores, labelled)
    classified.write.mode("overwrite").parquet(os.path.join(path, "scored"))
    classified = spark.read.parquet(os.path.join(path, "scored"))
    P.suspected_noncompliance(classified, labelled, t.declarations) \
        .write.mode("overwrite").parquet(os.path.join(path, "review"))
    return P.confusion_matrix(classified)


def forest_compliance_model(spark, tables_dir):
    """Random forest on the kept text features, trained on the stratified 75 % split."""
    t = Tables(spark, tables_dir)
    labelled = t.labelled
    features = X.all_features(X.text_features(labelled), X.lexicon_features(labelled, t.lexicon))
    kept = [r["feature"] for r in X.feature_totals(features).filter("kept").collect()]
    split = P.stratified_split(labelled)
    rows = L.with_label(features.select("doc_id", *[F.col(c).cast("double") for c in kept]),
                        labelled).join(split.select("doc_id", "split"), "doc_id").cache()
    model = L.fit_forest(rows.filter(F.col("split") == "train"), kept, FOREST_TREES, FOREST_SEED)
    path = new_version(models_dir(t, "forest"))
    model.write().overwrite().save(os.path.join(path, "model"))
    predictions = L.forest_predictions(model, rows.filter(F.col("split") == "test"), kept)
    predictions.write.mode("overwrite").parquet(os.path.join(path, "predictions"))
    predictions = spark.read.parquet(os.path.join(path, "predictions"))
    P.confusion_matrix(predictions).write.mode("overwrite").parquet(
        os.path.join(path, "confusion_matrix"))
    return predictions


# --- word vectors ---------------------------------------------------------------------------

def _word_vectors(t: Tables) -> DataFrame:
    return _table(t.spark, models_dir(t, "word_vectors"), lambda: V.word_vectors(
        V.training_tokens(t.clean, t.stop_words), VECTOR_DIM, VECTOR_WINDOW, VECTOR_MIN_COUNT, VECTOR_SEED))


def word_vectors(spark, tables_dir):
    """Context vectors of the clean risk comments' words (stop words removed)."""
    return _word_vectors(Tables(spark, tables_dir))


def nearest_words(spark, tables_dir, word: str = DEFAULT_WORD, n: int = 10):
    """The n words nearest to ``word`` by cosine of the learned vectors."""
    return S.nearest_words(_word_vectors(Tables(spark, tables_dir)), word, n)


def document_vectors(spark, tables_dir):
    """Mean word vector of each clean risk comment."""
    t = Tables(spark, tables_dir)
    return S.document_vectors(t.clean, _word_vectors(t))


def most_similar_comments(spark, tables_dir, doc_id: int | None = None, n: int = 5):
    """The n comments most similar to ``doc_id`` (default: the smallest clean doc_id)."""
    t = Tables(spark, tables_dir)
    doc_vectors = S.document_vectors(t.clean, _word_vectors(t)).cache()
    if doc_id is None:
        doc_id = doc_vectors.agg(F.min("doc_id")).first()[0]
    return S.most_similar_comments(doc_vectors, t.clean, int(doc_id), n)
