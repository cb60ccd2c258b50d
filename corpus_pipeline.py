"""From raw documents to packed training sequences.

``run(spark, tables_dir)`` applies the stages to the table ``documents``, each to all that the one
before it kept. Every stage but the last returns the columns of ``documents``; further columns go through
unchanged, whatever their names. Null texts count as empty, and the quality rules drop empty texts. Of
repeated rows one stays.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm.mixing import mix_sources
from quillspark.llm.near_duplicates import near_duplicates
from quillspark.llm.packing import pack_documents
from quillspark.llm.quality import judge
from quillspark.llm.queries import vocabulary
from quillspark.llm.storage import stored
from quillspark.llm.substrings import remove_repeated
from quillspark.sources.tables import read_table


COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_further_columns(stage: Stage) -> Stage:
    """``stage`` with columns other than ``COLUMNS`` under neutral names, so that none meets one of an
    operator's own."""
    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        names = {c: f"further{i}" for i, c in enumerate(c for c in docs.columns if c not in COLUMNS)}
        result = stage(spark, docs.withColumnsRenamed(names), tables_dir)
        return result.withColumnsRenamed({neutral: c for c, neutral in names.items()})
    return run


@keeps_further_columns
def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep: long enough, not repetitive, of usual perplexity."""
    return judge(docs).filter("kept").select(*docs.columns)


@keeps_further_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its 5-word shingles: that with the smallest id.
    Of repeated rows one stays."""
    kept = near_duplicates(docs).filter("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return (docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
            .withColumn("_text_key", F.xxhash64("text")).dropDuplicates(["doc_id", "_text_key"])
            .select(*docs.columns))


@keeps_further_columns
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of 50 or more words that occur elsewhere too. Texts without
    such passages stay as they are; n_chars follows the text."""
    cut = remove_repeated(docs)
    return (cut.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


@keeps_further_columns
def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, or up to three times."""
    mixed = mix_sources(docs, keep=docs.columns)
    return (mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, as 16-bit numbers, placed in sequences of 1024 tokens."""
    return pack_documents(docs, vocabulary(), id_bytes=2)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
