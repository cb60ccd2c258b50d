"""The long document-term matrix (doc_id, term, n) and its statistics.

The matrix never becomes a dense or per-row structure: terms are exploded from the token
array of each document, counted per (document, term), and pruned by a semi join against the
vocabulary of terms whose corpus count passes the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.operators.common import top_k
from quillspark.operators.tokens import (STOP_LISTS, bigrams, count_terms, remove_vocabulary, remove_words,
                                        stop_set, with_tokens)


def place_words(place_names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One-word place names as tokens and two-word names as '_' bigrams, lower-cased."""
    names = place_names.select(F.lower("name").alias("name")).filter(F.col("name").isNotNull())
    one = names.filter(~F.col("name").contains(" ")).select(F.col("name").alias("word"))
    two = (names.filter(F.size(F.split("name", " ")) == 2)
           .select(F.replace("name", F.lit(" "), F.lit("_")).alias("word")))
    return one.distinct(), two.distinct()


def document_tokens(clean: DataFrame, stop_words: DataFrame, place_names: DataFrame | None,
                    lists: Sequence[str] = STOP_LISTS, extra_stop: DataFrame | None = None) -> DataFrame:
    """(doc_id, tokens) without the stop words of ``lists``, one-word place names and ``extra_stop``
    words; the last may be any part of the vocabulary."""
    removal = stop_set(stop_words, lists)
    if place_names is not None:
        removal = removal.unionByName(place_words(place_names)[0])
    docs = remove_words(with_tokens(clean), "tokens", removal)
    if extra_stop is not None:
        docs = remove_vocabulary(docs, "tokens", extra_stop, "doc_id")
    return docs.select("doc_id", "tokens")


def build_dtm(clean: DataFrame, stop_words: DataFrame, place_names: DataFrame | None,
              min_count: int = 2, lists: Sequence[str] = STOP_LISTS, ngrams: int = 2,
              extra_stop: DataFrame | None = None) -> DataFrame:
    """Long matrix (doc_id, term, n) of single words and, with ``ngrams`` 2, adjacent pairs.

    Pairs equal to a two-word place name are dropped, then terms whose corpus count is not above
    ``min_count``.
    """
    docs = document_tokens(clean, stop_words, place_names, lists, extra_stop)
    terms = F.col("tokens") if ngrams < 2 else F.concat("tokens", bigrams("tokens"))
    counts = count_terms(docs, terms, name="term")
    if ngrams > 1 and place_names is not None:
        places = place_words(place_names)[1].withColumnRenamed("word", "term")
        counts = counts.join(places, "term", "left_anti")
    vocab = (counts.groupBy("term").agg(F.sum("n").alias("_total"))
             .filter(F.col("_total") > min_count).select("term"))
    return counts.join(vocab, "term", "left_semi").select("doc_id", "term", "n")


def theme_matrix(clean: DataFrame, stop_words: DataFrame, place_names: DataFrame,
                 service_words: DataFrame, min_count: int = 5) -> DataFrame:
    """Single-word matrix without words that share a stem with a service name (``service_words``), so
    that topics show themes rather than services."""
    return build_dtm(clean, stop_words, place_names, min_count, ngrams=1, extra_stop=service_words)


def vocabulary(dtm: DataFrame) -> DataFrame:
    """Terms of the matrix with their corpus counts (term, n)."""
    return dtm.groupBy("term").agg(F.sum("n").alias("n"))


def term_doc_freq(dtm: DataFrame) -> DataFrame:
    """Per term: corpus count, document frequency and idf = ln(D / df).

    D is a single number, computed once and joined as a literal.
    """
    n_docs = dtm.select(F.countDistinct("doc_id")).first()[0]
    return (dtm.groupBy("term")
            .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("df"))
            .withColumn("idf", F.log(F.lit(float(n_docs)) / F.col("df"))))


def doc_lengths(dtm: DataFrame) -> DataFrame:
    """Per document: total term count and number of distinct terms."""
    return (dtm.groupBy("doc_id")
            .agg(F.sum("n").alias("n_terms"), F.count(F.lit(1)).alias("n_distinct")))


def tfidf_top_terms(dtm: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` terms of largest tf-idf in each document (ties broken by term)."""
    stats = term_doc_freq(dtm).select("term", "idf")
    lengths = doc_lengths(dtm).select("doc_id", "n_terms")
    scored = (dtm.join(stats, "term").join(lengths, "doc_id")
              .withColumn("tf_idf", F.col("n") / F.col("n_terms") * F.col("idf")))
    ranked = top_k(scored, ["doc_id"], [F.col("tf_idf").desc(), F.col("term")], k, ties=False)
    return ranked.select("doc_id", "term", "tf_idf", F.col("rank").cast("int"))
