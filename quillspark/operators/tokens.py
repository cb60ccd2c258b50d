"""Tokens and vocabulary: stop lists, token rows, frequent words, stems, n-grams.

Tokens are lower-cased maximal runs of Unicode letters. Token lists are filtered while still
an array on the document row (no shuffle); rows per (document, word) are made once, by
exploding and counting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillspark.functions.text import letter_tokens, plural_stem
from quillspark.operators.common import lookup_values, top_k

STOP_LISTS = ("general", "extended", "domain")
KEEP_LIST = "keep"

# Documents whose terms one task counts.
TASK_DOCS = 20_000


def stop_set(stop_words: DataFrame, lists: Sequence[str] | None = None) -> DataFrame:
    """Distinct stop words (trimmed, lower-cased) of the given lists, default all but 'keep'."""
    cond = (F.col("list_name").isin(list(lists)) if lists is not None
            else F.col("list_name") != F.lit(KEEP_LIST))
    return (stop_words.filter(cond)
            .select(F.lower(F.trim("word")).alias("word")).distinct())


def keep_words(stop_words: DataFrame) -> DataFrame:
    """Words listed to keep even when frequent (trimmed, lower-cased)."""
    return stop_set(stop_words, [KEEP_LIST])


def remove_words(df: DataFrame, tokens_col: str, words: DataFrame) -> DataFrame:
    """Drop from the token array every token of a hand-kept list (column ``word``), keeping the order
    of the others. The list becomes part of the expression, so no join and no shuffle happen."""
    values = lookup_values(words, "word")
    return df.withColumn(tokens_col, F.filter(tokens_col, lambda t: ~t.isin(values))) if values else df


def remove_vocabulary(df: DataFrame, tokens_col: str, words: DataFrame, key_col: str) -> DataFrame:
    """Drop every token found in ``words``, a part of the vocabulary that grows with the data.

    Token positions are anti-joined with the words; each document's tokens are then put back in order.
    """
    kept = (df.select(key_col, F.posexplode(tokens_col).alias("_pos", "word"))
            .join(words.select("word"), "word", "left_anti")
            .groupBy(key_col).agg(F.array_sort(F.collect_list(F.struct("_pos", "word"))).alias("_t")))
    return (df.drop(tokens_col).join(kept, key_col, "left")
            .withColumn(tokens_col, F.coalesce(F.col("_t.word"), F.array().cast("array<string>")))
            .drop("_t"))


def bigrams(tokens: Column | str) -> Column:
    """Adjacent pairs of an ordered token array joined by '_'; empty for fewer than 2 tokens."""
    a = F.col(tokens) if isinstance(tokens, str) else tokens
    # The array is referenced only outside the lambda: each token pairs with its successor
    # by zipping the array without its last and without its first element.
    n = F.size(a)
    pairs = F.zip_with(F.slice(a, 1, n - 1), F.slice(a, 2, n - 1),
                       lambda x, y: F.concat(x, F.lit("_"), y))
    return F.when(n > 1, pairs).otherwise(F.array().cast("array<string>"))


def with_tokens(docs: DataFrame, text_col: str = "comment", out: str = "tokens") -> DataFrame:
    """Add the ordered lower-cased letter tokens of a text column."""
    return docs.withColumn(out, letter_tokens(text_col))


def count_terms(df: DataFrame, terms: Column | str, key_col: str = "doc_id",
                name: str = "word") -> DataFrame:
    """Rows (key, term, n) from an array of terms.

    A task holds a count for every term of each of its documents, so the number of tasks follows the
    number of documents. Each document is counted where it is sent, and only its tokens are shuffled.
    """
    tasks = max(df.count() // TASK_DOCS + 1, df.sparkSession.sparkContext.defaultParallelism)
    return (df.repartition(tasks, key_col).select(key_col, F.explode(terms).alias(name))
            .groupBy(key_col, name).agg(F.count(F.lit(1)).alias("n")))


def corpus_counts(doc_terms: DataFrame, name: str = "word") -> DataFrame:
    """Per term: total occurrences ``n`` and documents ``n_docs`` from (doc, term, n) rows."""
    return (doc_terms.groupBy(name)
            .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_docs")))


def token_counts(clean: DataFrame) -> DataFrame:
    """Corpus frequency and document frequency of every word of the clean comments."""
    return corpus_counts(count_terms(with_tokens(clean), "tokens"))


def tokens_no_stop(clean: DataFrame, stop_words: DataFrame,
                   lists: Sequence[str] | None = None) -> DataFrame:
    """(doc_id, word, n) after removing the stop words of ``lists`` (default all but 'keep')."""
    docs = remove_words(with_tokens(clean), "tokens", stop_set(stop_words, lists))
    return count_terms(docs, "tokens")


def frequent_words(doc_words: DataFrame, stop_words: DataFrame, k: int = 10) -> DataFrame:
    """Words of the ``k`` highest corpus counts, ties kept, minus the keep list: (word, n, rank).

    The global rank runs after a partial per-partition limit, so only the local top rows of
    each partition reach the final single ranking task.
    """
    totals = doc_words.groupBy("word").agg(F.sum("n").alias("n"))
    ranked = top_k(totals, [], [F.col("n").desc()], k, ties=True)
    return (ranked.join(keep_words(stop_words), "word", "left_anti")
            .select("word", "n", F.col("rank").cast("int")))


def tidy_comments(clean: DataFrame, stop_words: DataFrame, prefix_service: bool = True) -> DataFrame:
    """The cleaning job's token table (doc_id, word, n).

    Text is the service name, a space and the comment (or the comment alone). Stop words of
    every list but 'keep' go first; then the words of the ten highest corpus counts (ties
    kept), except keep-listed ones, are removed as well.
    """
    text = (F.concat_ws(" ", "service_name", "comment") if prefix_service else F.col("comment"))
    docs = remove_words(clean.select("doc_id", letter_tokens(text).alias("tokens")),
                        "tokens", stop_set(stop_words))
    words = count_terms(docs, "tokens")
    frequent = frequent_words(words, stop_words).select("word")
    return words.join(frequent, "word", "left_anti").select("doc_id", "word", "n")


def stem_groups(counts: DataFrame) -> DataFrame:
    """Vocabulary grouped by plural-stripping stem, with the sorted words of each stem."""
    return (counts.withColumn("stem", plural_stem("word"))
            .groupBy("stem")
            .agg(F.count(F.lit(1)).alias("n_words"), F.sum("n").alias("n"),
                 F.array_sort(F.collect_list("word")).alias("words")))


def dimension_stop_words(counts: DataFrame, declarations: DataFrame) -> DataFrame:
    """Comment words whose stem equals the stem of a token of some service name."""
    service_stems = (declarations.select("service_name").filter(F.col("service_name").isNotNull())
                     .distinct()
                     .select(F.explode(letter_tokens("service_name")).alias("w"))
                     .select(plural_stem("w").alias("stem")).distinct())
    return (counts.select("word").distinct()
            .withColumn("stem", plural_stem("word"))
            .join(service_stems, "stem", "left_semi")
            .select("word", "stem"))


def vocab_band(counts: DataFrame, low: int = 11, high: int = 1500) -> DataFrame:
    """Words with count below ``low`` ('rare') or above ``high`` ('common')."""
    band = (F.when(F.col("n") < low, F.lit("rare"))
            .when(F.col("n") > high, F.lit("common")))
    return (counts.select("word", "n", band.alias("band"))
            .filter(F.col("band").isNotNull()))


def bigram_counts(clean: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Corpus counts of adjacent word pairs after stop-word removal (all lists but 'keep')."""
    docs = remove_words(with_tokens(clean), "tokens", stop_set(stop_words))
    pairs = count_terms(docs.withColumn("pairs", bigrams("tokens")), "pairs", name="bigram")
    return corpus_counts(pairs, "bigram")


def min_count_tokens(labelled: DataFrame, stop_words: DataFrame, min_total: int = 3) -> DataFrame:
    """(doc_id, word, n) of labelled comments, 'general' stop words removed, keeping words
    used more than ``min_total`` times over all these documents."""
    docs = remove_words(with_tokens(labelled, "text"), "tokens",
                        stop_set(stop_words, ["general"]))
    rows = count_terms(docs, "tokens")
    frequent = (rows.groupBy("word").agg(F.sum("n").alias("_total"))
                .filter(F.col("_total") > min_total).select("word"))
    return rows.join(frequent, "word", "left_semi")
