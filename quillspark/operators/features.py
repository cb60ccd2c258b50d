"""Text features of comments: character and word counts, word classes and sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.functions.text import (
    LETTER_RUN, count_char, count_extra_whitespace, count_matching, letter_tokens,
)

TEXT_FEATURES = ["n_chars", "n_words", "n_uq_words", "n_commas", "n_periods", "n_exclaims",
                 "n_digits", "n_caps", "n_lowers", "n_nonascii", "n_extraspaces"]
WORD_CLASSES = ["first_person", "second_person", "third_person", "tobe", "preposition",
                "positive", "negative"]
LEXICON_FEATURES = [f"n_{c}" for c in WORD_CLASSES] + ["sent_score"]


def text_features(labelled: DataFrame) -> DataFrame:
    """Unnormalised character and word counts per document, on the text as stored."""
    t = F.col("text")
    return labelled.select(
        "doc_id",
        F.length(t).cast("long").alias("n_chars"),
        F.size(F.regexp_extract_all(t, F.lit(LETTER_RUN), 0)).cast("long").alias("n_words"),
        F.size(F.array_distinct(letter_tokens(t))).cast("long").alias("n_uq_words"),
        count_char(t, ",").alias("n_commas"),
        count_char(t, ".").alias("n_periods"),
        count_char(t, "!").alias("n_exclaims"),
        count_matching(t, "[0-9]").alias("n_digits"),
        count_matching(t, r"[\p{Lu}]").alias("n_caps"),
        count_matching(t, r"[\p{Ll}]").alias("n_lowers"),
        count_matching(t, r"[^\x00-\x7F]").alias("n_nonascii"),
        count_extra_whitespace(t).alias("n_extraspaces"),
    )


def lexicon_features(labelled: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Tokens per word class and the summed polarity of every lexicon row of each token.

    Tokens are first counted per (document, word), then joined with the lexicon, so a
    document's repeated words are joined once.
    """
    words = (labelled.select("doc_id", F.explode(letter_tokens("text")).alias("word"))
             .groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("n")))
    lex = lexicon.select("word", "word_class", "polarity")
    classes = lex.select("word", "word_class").distinct()
    polarity = lex.groupBy("word").agg(F.sum("polarity").alias("_pol"))
    per_class = (words.join(classes, "word")
                 .groupBy("doc_id")
                 .agg(*[F.sum(F.when(F.col("word_class") == c, F.col("n")).otherwise(0))
                        .alias(f"n_{c}") for c in WORD_CLASSES]))
    sentiment = (words.join(polarity, "word").groupBy("doc_id")
                 .agg(F.sum(F.col("n") * F.col("_pol")).alias("sent_score")))
    return (labelled.select("doc_id").join(per_class, "doc_id", "left")
            .join(sentiment, "doc_id", "left")
            .select("doc_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                for c in LEXICON_FEATURES]))


def all_features(text: DataFrame, lexical: DataFrame) -> DataFrame:
    """Text and lexicon features side by side, one row per document."""
    return text.join(lexical, "doc_id")


def feature_totals(features: DataFrame, min_total: int = 10) -> DataFrame:
    """Total of each feature over all documents and whether it exceeds ``min_total``."""
    names = [c for c in features.columns if c != "doc_id"]
    sums = features.agg(*[F.sum(c).cast("long").alias(c) for c in names])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"),
                                           F.coalesce(F.col(c), F.lit(0)).cast("long").alias("total"))
                                  for c in names]))
    return (sums.select(stacked.alias("_f")).select("_f.*")
            .withColumn("kept", F.col("total") > F.lit(min_total)))


def feature_means_by_class(features: DataFrame, totals: DataFrame,
                           labelled: DataFrame) -> DataFrame:
    """Mean of each kept feature per compliance class, in long form."""
    kept = [r["feature"] for r in totals.filter("kept").select("feature").collect()]
    rows = features.join(labelled.select("doc_id", "compliance"), "doc_id")
    means = rows.groupBy("compliance").agg(*[F.avg(c).alias(c) for c in kept])
    if not kept:
        return means.select("compliance", F.lit(None).cast("string").alias("feature"),
                            F.lit(None).cast("double").alias("mean")).limit(0)
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"),
                                           F.col(c).cast("double").alias("mean")) for c in kept]))
    return means.select("compliance", stacked.alias("_m")).select("compliance", "_m.*")
