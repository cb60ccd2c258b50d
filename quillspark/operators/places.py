"""Mentions of places in comments, for names of any number of words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.functions.text import letter_tokens
from quillspark.operators.common import lookup_values
from quillspark.operators.tokens import with_tokens


def place_mentions(clean: DataFrame, place_names: DataFrame) -> DataFrame:
    """How often comments mention each place, and in how many documents.

    Names and comments are compared as lower-cased words, so spelling with other signs or spaces counts too.
    Mentions don't overlap: they are read from left to right, and the longest name at a word wins, so
    'Upper Fenwick Green' is no mention of 'Fenwick'. Null names and names without letters are left out.

    The phrases of a comment, of the lengths that names have, meet the names in one join. Only those found
    go on to be sorted by document.
    """
    names = (place_names.select(letter_tokens("name").alias("_w")).filter(F.size("_w") > 0)
             .select(F.array_join("_w", " ").alias("place"), F.size("_w").alias("n_words")).distinct())
    sizes = F.array(*[F.lit(n) for n in lookup_values(names, "n_words")]).cast("array<int>")
    words = with_tokens(clean).select("doc_id", "tokens").filter(F.size("tokens") > 0)
    phrase = F.array_join(F.slice("tokens", F.col("_at"), F.col("n_words")), " ")
    found = (words.withColumn("_at", F.explode(F.sequence(F.lit(1), F.size("tokens"))))
             .withColumn("n_words", F.explode(sizes))
             .select("doc_id", "_at", "n_words", phrase.alias("place"))
             .join(names, ["place", "n_words"]))
    in_order = F.array_sort(F.collect_list(F.struct("_at", (-F.col("n_words")).alias("_longest"), "place")))
    none = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("places"))
    read = F.aggregate("_found", none, lambda done, m: F.when(
        m["_at"] > done["end"], F.struct((m["_at"] - m["_longest"] - 1).alias("end"),
                                         F.concat(done["places"], F.array(m["place"])).alias("places"))).otherwise(done))
    return (found.groupBy("doc_id").agg(in_order.alias("_found"))
            .select("doc_id", F.explode(read["places"]).alias("place"))
            .groupBy("doc_id", "place").agg(F.count("*").alias("n"))
            .groupBy("place").agg(F.sum("n").alias("n_mentions"), F.count("*").alias("n_documents")))
