"""Named queries over a tables folder. Each takes ``(spark, tables_dir)`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls: they read the project tables from
``tables_dir`` (one Parquet file per table) and chain the operators with the documented
default parameters. The reporting queries use the deterministic programme-of-care topic model
(topic = programme), so their results depend only on the data.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.operators import comments as C
from quillspark.operators import compliance as P
from quillspark.operators import features as X
from quillspark.operators import matrix as M
from quillspark.operators import places as L
from quillspark.operators import quality as Q
from quillspark.operators import reports as R
from quillspark.operators import tokens as K
from quillspark.operators import topics as T
from quillspark.operators import trends as E
from quillspark.sources import ingest as I
from quillspark.session import job_dir, shared_dir
from quillspark.sources.tables import read_table

# Parameters of the dashboard queries that filter one member of a dimension.
DEFAULT_POC = "Cancer"
DEFAULT_CRG = "Radiotherapy"
DEFAULT_SERVICE = "Haemodialysis Satellite Units"
DEFAULT_TOPIC = 1


class Tables:
    """Lazy access to the project tables of one folder, and the shared derived tables."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        df = read_table(self.spark, self.dir, name)
        setattr(self, name, df)
        return df

    @cached_property
    def content(self) -> str:
        """A name for what the tables hold now: a digest of each table's row count and sum of row
        hashes, which do not depend on row order."""
        sums = []
        for name in ("declarations", "boilerplate", "stop_words", "place_names", "lexicon"):
            table = getattr(self, name)
            row = F.xxhash64(*table.columns).cast("decimal(38,0)")
            sums.append(tuple(table.agg(F.count("*"), F.sum(row)).head()))
        return hashlib.md5(str(sums).encode()).hexdigest()[:16]

    @cached_property
    def docs(self) -> DataFrame:
        return C.distinct_comments(self.declarations)

    # The clean documents, the matrix and the labelled comments feed several branches of
    # most queries (and their scalar statistics); they are persisted (memory, spilling to
    # disk) so each is computed once. Spark's cache manager matches equal plans, so queries
    # over the same folder share one copy.
    @cached_property
    def clean(self) -> DataFrame:
        return C.risk_comments(self.docs, self.boilerplate).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def dtm(self) -> DataFrame:
        return M.build_dtm(self.clean, self.stop_words, self.place_names).persist(
            StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def n_programmes(self) -> int:
        """Number of topics of the programme-of-care model, those without comments included."""
        return self.declarations.select(F.count_distinct("poc")).head()[0]

    @cached_property
    def labelled(self) -> DataFrame:
        return P.labelled_comments(self.declarations).persist(StorageLevel.MEMORY_AND_DISK)


def _materialised(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and continue from the written copy, so
    downstream plans start from a short lineage instead of re-planning the whole pipeline."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _written(df: DataFrame, folder: str, name: str, k: int | None = None) -> DataFrame:
    """``df`` written as table ``name`` of a job, by number of topics if given, and read back."""
    path = f"{folder}/{name}"
    if k is None:
        df.write.parquet(path)
    else:
        df.withColumn("model_k", F.lit(k)).write.partitionBy("model_k").parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def _seed(t: Tables) -> tuple[DataFrame, DataFrame]:
    """The matrix and the programme-of-care topic model over it (persisted: every reporting
    query reads phi, gamma and theta several times)."""
    dtm = t.dtm
    model = T.seed_topic_model(dtm, t.clean, t.declarations)
    return dtm, _materialised(model)


def _summary(dtm: DataFrame, model: DataFrame, k: int) -> DataFrame:
    phi = T.phi(model)
    return Q.topic_summary(T.theta(model), phi, T.gamma(model), Q.topic_coherence(dtm, phi), k)


def _modelled(t: Tables) -> tuple[DataFrame, DataFrame]:
    return _modelled_of(t, *_seed(t), t.n_programmes)


def _modelled_of(t: Tables, dtm: DataFrame, model: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """The fact table and the topic summary of a model with ``k`` topics."""
    ranked = T.doc_topic_rank(T.predict_dot(dtm, T.gamma(model), k))
    summary = _summary(dtm, model, k)
    named = R.named_topics(summary, t.topic_names, k)
    facts = _written(R.modelled_comments(ranked, t.clean, named, t.declarations),
                     job_dir(t.spark, "modelled_comments"), "facts", k)
    if not facts.groupBy("doc_id", "topic").count().filter("count > 1").isEmpty():
        raise ValueError("a join has repeated documents in the fact table")
    return facts, summary


# --- ingest -------------------------------------------------------------------------------

def ingest_declarations(spark, tables_dir):
    """The ingest job: valid declaration rows, exact repeats dropped, with the parsed
    publication date, written partitioned by publication year (the quarantine beside it),
    then read back as published."""
    paths = I.run_ingest(spark, Tables(spark, tables_dir).declarations,
                         job_dir(spark, "ingest_declarations"))
    return spark.read.parquet(paths["clean"]).select(*I.OUTPUT_COLUMNS)


def ingest_declarations_csv(spark, tables_dir):
    """The ingest job over raw CSV files, in UTF-8 or latin1."""
    paths = I.run_ingest(spark, I.read_exports(Tables(spark, tables_dir).declaration_exports),
                         job_dir(spark, "ingest_declarations_csv"))
    return spark.read.parquet(paths["clean"]).select(*I.OUTPUT_COLUMNS)


def invalid_declarations(spark, tables_dir):
    """Quarantine: declaration rows failing validation with the first failing reason."""
    return I.invalid_declarations(Tables(spark, tables_dir).declarations)


# --- comment documents ----------------------------------------------------------------------

def service_key(spark, tables_dir):
    """Service label (service and subservice names joined) per distinct service pair."""
    return C.service_key(Tables(spark, tables_dir).declarations)


def doc_key_dups(spark, tables_dir):
    """Team and publication keys that carry several comments or services (join fan-out check)."""
    return C.doc_key_dups(Tables(spark, tables_dir).declarations)


def comments_per_year(spark, tables_dir):
    """Distinct risk-comment documents and their teams per publication year."""
    return C.comments_per_year(Tables(spark, tables_dir).declarations)


def distinct_comments(spark, tables_dir):
    """Distinct comment documents with team and service; rows missing any field are dropped."""
    return Tables(spark, tables_dir).docs


def word_count_buckets(spark, tables_dir):
    """How many documents have each word count (the count the length filter uses)."""
    return C.word_count_buckets(Tables(spark, tables_dir).docs)


def poc_profile(spark, tables_dir, poc: str = DEFAULT_POC):
    """Documents, teams and services of one programme of care per year."""
    return C.poc_profile(Tables(spark, tables_dir).declarations, poc)


def risk_comments(spark, tables_dir):
    """Clean risk comments: more than three words and no boilerplate pattern of the short list."""
    return Tables(spark, tables_dir).clean


def boilerplate_review(spark, tables_dir):
    """What each boilerplate pattern removes, and what no other pattern of its list would."""
    t = Tables(spark, tables_dir)
    return C.boilerplate_review(t.docs, t.boilerplate)


def comment_sample(spark, tables_dir):
    """A reproducible sample of clean risk comments for reading."""
    return C.comment_sample(Tables(spark, tables_dir).clean)


def dimension_hierarchy(spark, tables_dir):
    """Programme, group and service tree with team counts, for cascading filters."""
    return C.dimension_hierarchy(Tables(spark, tables_dir).declarations)


def service_comments(spark, tables_dir, service_name: str = DEFAULT_SERVICE):
    """Comments of one service with team name and year."""
    t = Tables(spark, tables_dir)
    return C.service_comments(t.clean, t.declarations, service_name)


# --- tokens and vocabulary ----------------------------------------------------------------

def tidy_comments(spark, tables_dir):
    """Token rows of clean comments after stop words, fixed exclusions and corpus-frequent words."""
    t = Tables(spark, tables_dir)
    folder = job_dir(spark, "tidy_comments")
    tokens = _written(K.tidy_comments(t.clean, t.stop_words), folder, "tokens")
    _written(t.clean.join(tokens.select("doc_id").distinct(), "doc_id", "left_semi"), folder, "comments")
    return tokens


def token_counts(spark, tables_dir):
    """Corpus and document frequency of every word of the clean comments."""
    return K.token_counts(Tables(spark, tables_dir).clean)


def tokens_no_stop(spark, tables_dir):
    """Word counts per document with the stop lists removed."""
    t = Tables(spark, tables_dir)
    return K.tokens_no_stop(t.clean, t.stop_words)


def frequent_word_stop(spark, tables_dir):
    """The corpus's ten most frequent words (ties kept) that become stop words, keep list
    excepted."""
    t = Tables(spark, tables_dir)
    return K.frequent_words(K.tokens_no_stop(t.clean, t.stop_words), t.stop_words)


def stem_groups(spark, tables_dir):
    """Vocabulary grouped by plural-stripping stem."""
    return K.stem_groups(K.token_counts(Tables(spark, tables_dir).clean))


def dimension_stop_words(spark, tables_dir):
    """Comment words whose stem occurs in a service name (extra stop words)."""
    t = Tables(spark, tables_dir)
    return K.dimension_stop_words(K.token_counts(t.clean), t.declarations)


def vocab_band(spark, tables_dir):
    """Rare and very common words that programme models treat as stop words."""
    return K.vocab_band(K.token_counts(Tables(spark, tables_dir).clean))


def min_count_tokens(spark, tables_dir):
    """Token rows of labelled comments, restricted to words used more than three times."""
    t = Tables(spark, tables_dir)
    return K.min_count_tokens(t.labelled, t.stop_words)


def bigram_counts(spark, tables_dir):
    """Corpus counts of adjacent word pairs after stop-word removal."""
    t = Tables(spark, tables_dir)
    return K.bigram_counts(t.clean, t.stop_words)


# --- document-term matrix -----------------------------------------------------------------

def build_dtm(spark, tables_dir):
    """Long document-term matrix of uni- and bigrams; stop words and place names removed, rare
    terms pruned."""
    folder = job_dir(spark, "build_dtm")
    dtm = _written(Tables(spark, tables_dir).dtm, folder, "matrix")
    _written(M.vocabulary(dtm), folder, "vocabulary")
    return dtm


def strict_comments(t: Tables) -> DataFrame:
    """Comments that match no boilerplate pattern of the long list."""
    return C.risk_comments(t.docs, t.boilerplate, "long")


def theme_matrix_of(t: Tables, clean: DataFrame) -> DataFrame:
    service_words = K.dimension_stop_words(K.token_counts(clean), t.declarations)
    return M.theme_matrix(clean, t.stop_words, t.place_names, service_words)


def emerging_terms(spark, tables_dir):
    """New risks that fixed topics miss: terms that set a year's comments apart from all earlier ones."""
    t = Tables(spark, tables_dir)
    return E.emerging_terms(t.dtm, t.clean)


def theme_matrix(spark, tables_dir):
    """Single-word matrix of the strictly cleaned comments, without words of service names."""
    t = Tables(spark, tables_dir)
    return theme_matrix_of(t, strict_comments(t))


def term_doc_freq(spark, tables_dir):
    """Per term: corpus count, document frequency and idf."""
    return M.term_doc_freq(Tables(spark, tables_dir).dtm)


def doc_lengths(spark, tables_dir):
    """Term count and distinct terms of each matrix document."""
    return M.doc_lengths(Tables(spark, tables_dir).dtm)


def tfidf_top_terms(spark, tables_dir):
    """The five most distinctive terms of each document by tf-idf."""
    return M.tfidf_top_terms(Tables(spark, tables_dir).dtm)


# --- topic model tables and quality -------------------------------------------------------

def seed_topic_model(spark, tables_dir):
    """Deterministic topic model whose topics are the programmes of care, in the long phi,
    gamma and theta form."""
    return _seed(Tables(spark, tables_dir))[1]


def topic_terms(spark, tables_dir):
    """Display terms per topic: top ten by phi and five by gamma, ties kept."""
    _, model = _seed(Tables(spark, tables_dir))
    return T.topic_terms(T.phi(model), T.gamma(model))


def predict_dot(spark, tables_dir):
    """Topic shares of each document by the dot method with the model's gamma."""
    t = Tables(spark, tables_dir)
    dtm, model = _seed(t)
    k = t.n_programmes
    return _written(T.predict_dot(dtm, T.gamma(model), k), job_dir(spark, "predict_dot"), "predictions", k)


def doc_topic_rank(spark, tables_dir):
    """Topics ranked within each document by predicted share."""
    return T.doc_topic_rank(predict_dot(spark, tables_dir))


def topic_words_per_doc(spark, tables_dir):
    """Explaining words of each document's top three topics."""
    t = Tables(spark, tables_dir)
    dtm, model = _seed(t)
    k = t.n_programmes
    words = T.topic_words_per_doc(dtm, T.doc_topic_rank(T.predict_dot(dtm, T.gamma(model), k)), T.phi(model))
    return _written(words, job_dir(spark, "topic_words_per_doc"), "explaining_words", k)


def topic_coherence(spark, tables_dir):
    """Probabilistic coherence of each topic from co-occurrence of its top five terms."""
    dtm, model = _seed(Tables(spark, tables_dir))
    return Q.topic_coherence(dtm, T.phi(model))


def topic_r2(spark, tables_dir):
    """Share of the document-term counts explained by the topic model."""
    t = Tables(spark, tables_dir)
    dtm, model = _seed(t)
    return Q.topic_r2(dtm, T.theta(model), T.phi(model), t.n_programmes)


def topic_loglik(spark, tables_dir):
    """Log-likelihood and perplexity of the counts under the topic model."""
    t = Tables(spark, tables_dir)
    dtm, model = _seed(t)
    return Q.topic_loglik(dtm, T.theta(model), T.phi(model), t.n_programmes)


def topic_hellinger(spark, tables_dir):
    """Hellinger distance between the term distributions of every pair of topics."""
    _, model = _seed(Tables(spark, tables_dir))
    return Q.topic_hellinger(T.phi(model))


def term_relevance(spark, tables_dir):
    """Thirty most relevant terms per topic, blending probability with lift."""
    dtm, model = _seed(Tables(spark, tables_dir))
    return Q.term_relevance(T.phi(model), dtm)


def topic_summary(spark, tables_dir):
    """One row per topic: label, prevalence, coherence and top terms."""
    t = Tables(spark, tables_dir)
    dtm, model = _seed(t)
    return _summary(dtm, model, t.n_programmes)


def typical_comments(spark, tables_dir):
    """The comments most typical of each topic (top sixty by share, ties kept)."""
    t = Tables(spark, tables_dir)
    dtm, model = _seed(t)
    return T.typical_comments(T.predict_dot(dtm, T.gamma(model), t.n_programmes), t.clean)


# --- dashboard tables ---------------------------------------------------------------------

def named_topics(spark, tables_dir):
    """Topics with their hand-written names, descriptions and groups."""
    t = Tables(spark, tables_dir)
    dtm, model = _seed(t)
    return R.named_topics(_summary(dtm, model, t.n_programmes), t.topic_names, t.n_programmes)


def topic_group_rollup(spark, tables_dir):
    """Topic prevalence rolled up to topic groups."""
    return R.topic_group_rollup(named_topics(spark, tables_dir))


def modelled_comments(spark, tables_dir):
    """Fact table of documents by topic with rank, team, service, year, comment and topic name."""
    return _modelled(Tables(spark, tables_dir))[0]


def dashboard_facts(spark, tables_dir):
    """The dashboard's table: documents by topic with the words that explain each topic and the full
    service label. Written by number of topics."""
    t = Tables(spark, tables_dir)
    dtm, model = _seed(t)
    modelled, _ = _modelled_of(t, dtm, model, t.n_programmes)
    ranked = modelled.select("doc_id", "topic", "probability", "topic_n")
    words = T.topic_words_per_doc(dtm, ranked, T.phi(model))
    facts = R.dashboard_facts(modelled, words, t.clean, t.declarations)
    return _written(facts, job_dir(spark, "dashboard_facts"), "facts", t.n_programmes)


def topics_by_dimension(spark, tables_dir):
    """Topic mass per year for every service, clinical reference group and programme."""
    return R.topics_by_dimension(modelled_comments(spark, tables_dir))


def poc_heatmap(spark, tables_dir, poc: str = DEFAULT_POC):
    """For one programme, each service's ten heaviest topics, ties kept."""
    return R.poc_heatmap(modelled_comments(spark, tables_dir), poc)


def crg_top_topics(spark, tables_dir, crg: str = DEFAULT_CRG):
    """For one clinical reference group, the five heaviest topics per year with labels."""
    modelled, summary = _modelled(Tables(spark, tables_dir))
    return R.crg_top_topics(modelled, summary, crg)


def service_top_topics(spark, tables_dir, service_name: str = DEFAULT_SERVICE):
    """For one service, the five heaviest topics per year with labels."""
    modelled, summary = _modelled(Tables(spark, tables_dir))
    return R.service_top_topics(modelled, summary, service_name)


def topic_term_weights(spark, tables_dir, topic: int = DEFAULT_TOPIC):
    """Terms of one topic with their weights, for a word cloud."""
    return R.topic_term_weights(topic_terms(spark, tables_dir), topic)


def prevalence_heatmap(spark, tables_dir):
    """Mean topic share in percent per clinical reference group, service and topic."""
    return R.prevalence_heatmap(modelled_comments(spark, tables_dir))


def prevalence_by_service_year(spark, tables_dir):
    """Mean topic share in percent per service, year and topic."""
    return R.prevalence_by_service_year(modelled_comments(spark, tables_dir))


def topics_per_year(spark, tables_dir):
    """Mean topic share in percent per year with each topic's label."""
    modelled, summary = _modelled(Tables(spark, tables_dir))
    return R.topics_per_year(modelled, summary)


def topic_prevalence_change(spark, tables_dir):
    """Change of each topic's yearly prevalence against its previous year with data."""
    return R.topic_prevalence_change(topics_per_year(spark, tables_dir))


def team_risk_continuity(spark, tables_dir):
    """Which of a team's risk themes continue from its previous year, which are new, which have ended."""
    return R.team_risk_continuity(doc_topic_rank(spark, tables_dir), Tables(spark, tables_dir).clean)


# --- compliance -----------------------------------------------------------------------------

def labelled_comments(spark, tables_dir):
    """Distinct answered indicator comments with their compliance label."""
    return Tables(spark, tables_dir).labelled


def hash_split(spark, tables_dir):
    """Partition-independent three-to-one train/test split of the labelled comments."""
    return P.hash_split(Tables(spark, tables_dir).labelled)


def stratified_split(spark, tables_dir):
    """Train/test split keeping 75 % of each compliance class in train."""
    return P.stratified_split(Tables(spark, tables_dir).labelled)


def log_odds(spark, tables_dir):
    """Weighted log odds of every word between the compliance classes."""
    t = Tables(spark, tables_dir)
    return P.log_odds(t.labelled, t.stop_words)


def log_odds_top(spark, tables_dir):
    """The thirty words most characteristic of each compliance class."""
    return P.log_odds_top(log_odds(spark, tables_dir))


def _seed_coefficients(t: Tables) -> DataFrame:
    return P.seed_coefficients(t.labelled, P.hash_split(t.labelled), t.stop_words)


def seed_coefficients(spark, tables_dir):
    """Deterministic coefficient table from training-split log odds."""
    return _seed_coefficients(Tables(spark, tables_dir))


def top_coefficients(spark, tables_dir):
    """Ten strongest positive and negative word coefficients, ties kept."""
    return P.top_coefficients(seed_coefficients(spark, tables_dir))


def _scores(t: Tables) -> DataFrame:
    words = P.test_words(t.labelled, P.hash_split(t.labelled), t.stop_words)
    return P.score_by_join(words, _seed_coefficients(t))


def score_by_join(spark, tables_dir):
    """Compliance probability of test comments from summed word coefficients."""
    return _scores(Tables(spark, tables_dir))


def _classified(t: Tables) -> DataFrame:
    return P.classify_threshold(_scores(t), t.labelled)


def classify_threshold(spark, tables_dir):
    """Predicted class at threshold 0.6 beside the true class."""
    return _classified(Tables(spark, tables_dir))


def confusion_matrix(spark, tables_dir):
    """Counts of true against predicted class, all four cells present."""
    return P.confusion_matrix(classify_threshold(spark, tables_dir))


def suspected_noncompliance(spark, tables_dir):
    """Review list: declared compliant, predicted not, short comments only."""
    t = Tables(spark, tables_dir)
    return _written(P.suspected_noncompliance(_classified(t), t.labelled, t.declarations),
                    job_dir(spark, "suspected_noncompliance"), "review")


def compliance_report(spark, tables_dir):
    """Yearly compliance rates of the latest answers: overall, by programme, clinical reference group,
    service and indicator."""
    return P.compliance_report(I.valid_declarations(Tables(spark, tables_dir).declarations))


def compliance_revisions(spark, tables_dir):
    """How each year's compliance rate moved as late and corrected declarations came in."""
    return E.compliance_revisions(I.valid_declarations(Tables(spark, tables_dir).declarations))


# --- text features ----------------------------------------------------------------------------

def text_features(spark, tables_dir):
    """Character and word count features of each labelled comment."""
    return X.text_features(Tables(spark, tables_dir).labelled)


def lexicon_features(spark, tables_dir):
    """Word-class and sentiment features of each labelled comment."""
    t = Tables(spark, tables_dir)
    return X.lexicon_features(t.labelled, t.lexicon)


def _features(t: Tables) -> DataFrame:
    return X.all_features(X.text_features(t.labelled), X.lexicon_features(t.labelled, t.lexicon))


def feature_totals(spark, tables_dir):
    """Total of every text feature and whether it passes the keep rule."""
    return X.feature_totals(_features(Tables(spark, tables_dir)))


def feature_means_by_class(spark, tables_dir):
    """Mean of each kept text feature per compliance class."""
    t = Tables(spark, tables_dir)
    features = _features(t)
    return X.feature_means_by_class(features, X.feature_totals(features), t.labelled)


# --- similarity on given vectors and comments ---------------------------------------------------


# --- approximate profiles -------------------------------------------------------------------

def approx_distinct_teams(spark, tables_dir):
    """Approximate distinct declaring teams per service and year."""
    return C.approx_distinct_teams(Tables(spark, tables_dir).declarations)


def approx_word_count_quantiles(spark, tables_dir):
    """Approximate median and 90th percentile of comment word counts per service."""
    return C.approx_word_count_quantiles(Tables(spark, tables_dir).docs)


def place_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the clean risk comments mention each listed place, and in how many documents."""
    t = Tables(spark, tables_dir)
    return L.place_mentions(t.clean, t.place_names)
