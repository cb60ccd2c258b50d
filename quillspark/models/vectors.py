"""Word vectors from the words that stand near each other, computed with joins and sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.operators.tokens import remove_words, stop_set, with_tokens


def training_tokens(clean: DataFrame, stop_words: DataFrame) -> DataFrame:
    """(doc_id, tokens): lower-cased letter runs of each comment, stop words of every list
    except 'keep' removed, order kept."""
    docs = with_tokens(clean.select("doc_id", "comment"), "comment")
    return remove_words(docs, "tokens", stop_set(stop_words)).select("doc_id", "tokens")


def context_counts(tokens: DataFrame, window: int) -> DataFrame:
    """(word, context, n): how often two words stand at most ``window`` places apart."""
    size = F.size("tokens")
    pairs = F.flatten(F.array(*[
        F.when(size > d, F.arrays_zip(F.slice("tokens", 1, size - d).alias("a"),
                                      F.slice("tokens", F.lit(d + 1), size - d).alias("b")))
        .otherwise(F.array().cast("array<struct<a:string,b:string>>")) for d in range(1, window + 1)]))
    near = (tokens.select(F.explode(pairs).alias("p")).groupBy("p.a", "p.b").agg(F.count("*").alias("n")))
    both = near.unionByName(near.select(F.col("b").alias("a"), F.col("a").alias("b"), "n"))
    return both.groupBy(F.col("a").alias("word"), F.col("b").alias("context")).agg(F.sum("n").alias("n"))


def word_vectors(tokens: DataFrame, dim: int = 50, window: int = 5, min_count: int = 5,
                 seed: int = 42) -> DataFrame:
    """(word, vector) of every word used at least ``min_count`` times.

    A word's contexts are weighted by their positive pointwise mutual information with it and projected
    to ``dim`` numbers: each context adds its weight to or takes it from each number, by bits of its
    hash. Words with the same contexts so get similar vectors. The result depends on the counts and
    the seed alone. A word without such contexts has zeros.
    """
    words = (tokens.select(F.explode("tokens").alias("word")).groupBy("word").agg(F.count("*").alias("_uses"))
             .filter(F.col("_uses") >= min_count).select("word"))
    counts = (context_counts(tokens, window).join(words, "word", "left_semi")
              .join(words.withColumnRenamed("word", "context"), "context", "left_semi"))
    totals = counts.groupBy("word").agg(F.sum("n").alias("_n"))
    total = float(totals.agg(F.sum("_n")).first()[0] or 1)
    weight = F.log(F.col("n") * F.lit(total) / (F.col("_n") * F.col("_m")))
    weighted = (counts.join(totals, "word")
                .join(totals.select(F.col("word").alias("context"), F.col("_n").alias("_m")), "context")
                .withColumn("_w", F.greatest(weight, F.lit(0.0))))
    signs = [F.when(F.getbit(F.xxhash64(F.lit(seed + i // 64), "context"), F.lit(i % 64)) == 1, F.col("_w"))
             .otherwise(-F.col("_w")) for i in range(dim)]
    sums = weighted.groupBy("word").agg(*[F.sum(s).alias(f"_{i}") for i, s in enumerate(signs)])
    return words.join(sums, "word", "left").select("word", F.array(*[
        F.coalesce(F.col(f"_{i}"), F.lit(0.0)) / F.lit(dim**0.5) for i in range(dim)]).alias("vector"))
