"""Compliance prediction from comments: labels, splits, word statistics, scoring, review."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillspark.functions.text import md5_order_key, word_count
from quillspark.operators.comments import team_names
from quillspark.operators.common import top_k
from quillspark.operators.tokens import min_count_tokens, remove_words, stop_set, with_tokens

COMPLIANT = "compliant"
NOT_COMPLIANT = "not compliant"
INTERCEPT = "(Intercept)"
LABEL_KEYS = ["team_id", "publish_on", "indicator_code", "indicator_name", "user_comments", "value"]

# Hex digits of the MD5 prefix used to bucket documents for the stratified split.
SPLIT_BUCKET_CHARS = 4


def labelled_comments(declarations: DataFrame) -> DataFrame:
    """Distinct answered indicator comments with the compliance label."""
    return (declarations.select("decl_id", *LABEL_KEYS)
            .filter(F.col("user_comments").isNotNull() & F.col("value").isNotNull())
            .groupBy(*LABEL_KEYS).agg(F.min("decl_id").alias("doc_id"))
            .select("doc_id", "team_id", "publish_on", "indicator_code", "indicator_name",
                    F.col("user_comments").alias("text"), "value",
                    F.when(F.col("value") == 1, F.lit(COMPLIANT))
                    .otherwise(F.lit(NOT_COMPLIANT)).alias("compliance")))


def hash_split(labelled: DataFrame, seed: int = 42) -> DataFrame:
    """Train when the MD5 of ``seed:doc_id`` starts below 'c0' (192 of 256 prefixes)."""
    h = md5_order_key(seed, "doc_id")
    return labelled.select("doc_id", F.when(F.substring(h, 1, 2) < F.lit("c0"), F.lit("train"))
                           .otherwise(F.lit("test")).alias("split"))


def stratified_split(labelled: DataFrame, seed: int = 547, share: float = 0.75) -> DataFrame:
    """The first ceil(share * class size) documents of each class by MD5 order are train.

    The position of a document within its class is found without ranking a whole class in
    one task: documents are bucketed by the first hex digits of their MD5, bucket sizes give
    each bucket's offset (a bounded table), and only rows of one bucket are ordered together.
    """
    keyed = labelled.select("doc_id", "compliance", md5_order_key(seed, "doc_id").alias("_h"))
    keyed = keyed.withColumn("_b", F.substring("_h", 1, SPLIT_BUCKET_CHARS))
    sizes = keyed.groupBy("compliance", "_b").agg(F.count(F.lit(1)).alias("_nb"))
    cw = Window.partitionBy("compliance")
    offsets = (sizes.withColumn("_off", F.coalesce(F.sum("_nb").over(
        cw.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_cut", F.ceil(F.lit(share) * F.sum("_nb").over(cw)))
        .select("compliance", "_b", "_off", "_cut"))
    bw = Window.partitionBy("compliance", "_b").orderBy("_h", "doc_id")
    return (keyed.withColumn("_r", F.row_number().over(bw))
            .join(offsets, ["compliance", "_b"])
            .select("doc_id", "compliance",
                    F.when(F.col("_off") + F.col("_r") <= F.col("_cut"), F.lit("train"))
                    .otherwise(F.lit("test")).alias("split")))


def class_word_counts(labelled: DataFrame, stop_words: DataFrame) -> DataFrame:
    """(compliance, word, y): word counts per class, 'general' stop words removed."""
    docs = remove_words(with_tokens(labelled, "text"), "tokens",
                        stop_set(stop_words, ["general"]))
    return (docs.select("compliance", F.explode("tokens").alias("word"))
            .groupBy("compliance", "word").agg(F.count(F.lit(1)).alias("y")))


def weighted_log_odds(y: Column, yw: Column, ni: Column, n: Column) -> Column:
    """Log odds of a word with the informative prior a = yw, A = N, in units of their deviation:
    d = ln((y+a)/(ni+A-y-a)) - ln((yw+a)/(N+A-yw-a)); z = d / sqrt(1/(y+a) + 1/(yw+a)). Null if there is no
    other word. ``y`` and ``yw`` are a word's uses in the class and in all, ``ni`` and ``n`` those of all words.
    """
    d = F.log((y + yw) / (ni + n - y - yw)) - F.log((yw + yw) / (n + n - yw - yw))
    return F.when(yw < n, d / F.sqrt(1 / (y + yw) + 1 / (yw + yw)))


def log_odds(labelled: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Weighted log odds of each word per class.

    Class totals are a bounded table (one row per class); word totals a window over the
    classes of one word.
    """
    y = class_word_counts(labelled, stop_words)
    classes = y.groupBy("compliance").agg(F.sum("y").alias("ni"))
    total = classes.agg(F.sum("ni")).first()[0] or 0
    n_all = F.lit(float(total))
    rows = (y.withColumn("yw", F.sum("y").over(Window.partitionBy("word")))
            .join(F.broadcast(classes), "compliance"))
    z = weighted_log_odds(F.col("y"), F.col("yw"), F.col("ni"), n_all)
    return rows.select("compliance", "word", F.col("y").alias("n"), z.alias("log_odds"))


def log_odds_top(odds: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` words of largest log odds per class, ties kept."""
    return (top_k(odds.filter(F.col("log_odds").isNotNull()), ["compliance"],
                  [F.col("log_odds").desc()], k, ties=True)
            .select("compliance", "word", "n", "log_odds", F.col("rank").cast("int")))


def seed_coefficients(labelled: DataFrame, split: DataFrame, stop_words: DataFrame) -> DataFrame:
    """A deterministic coefficient table from the training split.

    Terms are the training documents' words used more than three times; the estimate is the
    word's log odds for 'compliant' over the training documents (0 when absent there); the
    intercept is the logit of the compliant share of training documents.
    """
    train = labelled.join(split.filter(F.col("split") == "train"), "doc_id", "left_semi")
    vocab = min_count_tokens(train, stop_words).select("word").distinct()
    odds = (log_odds(train, stop_words).filter(F.col("compliance") == F.lit(COMPLIANT))
            .select("word", "log_odds"))
    words = (vocab.join(odds, "word", "left")
             .select(F.col("word").alias("term"),
                     F.coalesce("log_odds", F.lit(0.0)).alias("estimate")))
    share = train.agg(F.avg(F.when(F.col("compliance") == COMPLIANT, 1.0).otherwise(0.0))).first()[0]
    intercept = words.sparkSession.createDataFrame(
        [(INTERCEPT, _logit(share))], "term string, estimate double")
    return words.unionByName(intercept)


def _logit(p: float | None) -> float | None:
    if p is None or p <= 0.0 or p >= 1.0:
        return None
    return math.log(p / (1.0 - p))


def top_coefficients(coefficients: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` strongest positive and negative word coefficients, ties kept."""
    words = (coefficients.filter((F.col("term") != F.lit(INTERCEPT)) & (F.col("estimate") != 0))
             .withColumn("sign", F.when(F.col("estimate") > 0, F.lit("positive"))
                         .otherwise(F.lit("negative")))
             .withColumn("_abs", F.abs("estimate")))
    return (top_k(words, ["sign"], [F.col("_abs").desc()], k, ties=True)
            .select("term", "estimate", "sign", F.col("rank").cast("int")))


def score_by_join(doc_words: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Score = sum of n * estimate over a document's words in the table; probability is the
    logistic of intercept + score. Documents without a known word get no row."""
    intercept = (coefficients.filter(F.col("term") == F.lit(INTERCEPT))
                 .agg(F.first("estimate")).first()[0]) or 0.0
    words = coefficients.filter(F.col("term") != F.lit(INTERCEPT)).select(
        F.col("term").alias("word"), "estimate")
    return (doc_words.join(words, "word")
            .groupBy("doc_id").agg(F.sum(F.col("n") * F.col("estimate")).alias("score"))
            .withColumn("probability", 1 / (1 + F.exp(-(F.lit(float(intercept)) + F.col("score"))))))


def test_words(labelled: DataFrame, split: DataFrame, stop_words: DataFrame) -> DataFrame:
    """min_count_tokens rows of the test documents."""
    test = split.filter(F.col("split") == "test").select("doc_id")
    return min_count_tokens(labelled, stop_words).join(test, "doc_id", "left_semi")


def classify_threshold(scores: DataFrame, labelled: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Predicted class (compliant when probability > threshold) beside the true class."""
    return (scores.join(labelled.select("doc_id", F.col("compliance").alias("truth")), "doc_id")
            .select("doc_id", "probability", "truth",
                    F.when(F.col("probability") > F.lit(threshold), F.lit(COMPLIANT))
                    .otherwise(F.lit(NOT_COMPLIANT)).alias("prediction")))


def confusion_matrix(classified: DataFrame, truth: str = "truth",
                     prediction: str = "prediction") -> DataFrame:
    """Counts for all four (truth, prediction) cells, zero cells included.

    One aggregate row of four conditional counts is unpivoted, so no cell can go missing.
    """
    cells = [(t, p) for t in (COMPLIANT, NOT_COMPLIANT) for p in (COMPLIANT, NOT_COMPLIANT)]
    counts = classified.agg(*[
        F.sum(F.when((F.col(truth) == t) & (F.col(prediction) == p), 1).otherwise(0))
        .cast("long").alias(f"c{i}") for i, (t, p) in enumerate(cells)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(t).alias("truth"), F.lit(p).alias("prediction"),
                 F.coalesce(F.col(f"c{i}"), F.lit(0)).cast("long").alias("n"))
        for i, (t, p) in enumerate(cells)]))
    return counts.select(stacked.alias("_c")).select("_c.*")


def suspected_noncompliance(classified: DataFrame, labelled: DataFrame,
                            declarations: DataFrame, max_words: int = 100) -> DataFrame:
    """Declared compliant, predicted not, comment shorter than ``max_words`` words."""
    suspects = classified.filter((F.col("truth") == COMPLIANT)
                                 & (F.col("prediction") == NOT_COMPLIANT))
    services = declarations.groupBy("team_id").agg(F.max("service_name").alias("service_name"))
    return (suspects.join(labelled.select("doc_id", "team_id", "indicator_code",
                                          "indicator_name", "text"), "doc_id")
            .filter(word_count("text") < max_words)
            .join(team_names(declarations), "team_id", "left")
            .join(services, "team_id", "left")
            .select("doc_id", "team_id", "team_name", "service_name", "indicator_code",
                    "indicator_name", "text", "probability"))


def train_words(labelled: DataFrame, split: DataFrame, stop_words: DataFrame) -> DataFrame:
    """min_count_tokens built from training documents only (the classifier vocabulary)."""
    train = labelled.join(split.filter(F.col("split") == "train"), "doc_id", "left_semi")
    return min_count_tokens(train, stop_words)



def latest_answers(valid: DataFrame) -> DataFrame:
    """The last submitted answer per team, publication date and indicator; ties go to the larger id."""
    answer = F.struct("submitted_at", "decl_id", "service_name", "crg", "poc", "value")
    return (valid.groupBy("team_id", "publish_date", "indicator_code").agg(F.max(answer).alias("_a"))
            .select("team_id", "publish_date", "indicator_code", "_a.*"))


REPORT_LEVELS = {"all": None, "poc": "poc", "crg": "crg", "service": "service_name",
                 "indicator": "indicator_code"}


def compliance_report(valid: DataFrame) -> DataFrame:
    """Answers, compliant answers and teams per year, for all rows and for each member of a dimension.

    Answers are counted per team first, so a member with very many answers is spread over its teams.
    """
    levels = F.array(*[F.struct(F.lit(level).alias("level"),
                                (F.col(column) if column else F.lit(level)).alias("name"))
                       for level, column in REPORT_LEVELS.items()])
    return (latest_answers(valid).filter(F.col("value").isNotNull())
            .select(F.year("publish_date").alias("year"), "team_id", "value", F.explode(levels).alias("_l"))
            .filter(F.col("_l.name").isNotNull())
            .groupBy(F.col("_l.level").alias("level"), F.col("_l.name").alias("name"), "year", "team_id")
            .agg(F.count("*").alias("_n"), F.count_if(F.col("value") == 1).alias("_c"))
            .groupBy("level", "name", "year")
            .agg(F.sum("_n").alias("n_answers"), F.sum("_c").alias("n_compliant"), F.count("*").alias("n_teams"))
            .select("level", "name", "year", "n_answers", "n_compliant",
                    (100 * F.col("n_compliant") / F.col("n_answers")).alias("percent_compliant"), "n_teams"))
