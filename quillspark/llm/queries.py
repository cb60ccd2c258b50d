"""Queries over a tables folder, each applying one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm.divergence import source_divergence
from quillspark.llm.hnsw import nearest_by_angle
from quillspark.llm.mixing import mix_sources
from quillspark.llm.near_duplicates import near_duplicates
from quillspark.llm.packing import pack_documents
from quillspark.llm.scoring import score_texts
from quillspark.llm.substrings import remove_repeated
from quillspark.llm.tokens import count_tokens
from quillspark.llm.topk import largest_products
from quillspark.llm.warc import read_archives, write_archives
from quillspark.sources.tables import read_table

CONTEXT_TOKENS = 512
CRAWL_DATE = "2024-01-01T00:00:00Z"


def vocabulary() -> str:
    """The byte-level BPE vocabulary that the queries count and pack with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes from each document."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the model's context."""
    docs = read_table(spark, tables_dir, "documents")
    return (count_tokens(docs.select("doc_id", "text"), vocabulary(), keep=["doc_id"])
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of each piece of a document in sequences of 1024 tokens, with a digest of its ids."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), vocabulary(), digest=F.crc32)
    return packed.select("doc_id", "piece", "start", "length",
                         F.col("token_ids").alias("ids_crc32"), "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector, in steps of 1/256."""
    vectors = read_table(spark, tables_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return largest_products(vectors.filter(finite).select("vec_id", steps.alias("vector")),
                            F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What web archives of all pages hold, read back from them."""
    records = read_archives(write_archives(read_table(spark, tables_dir, "pages"), CRAWL_DATE),
                            with_payload=False)
    number = lambda c: F.regexp_extract(c, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", number("refers_to").alias("refers_to"), "verified")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their 3-word shingles, linked through each other."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document and how many lie in 35-word runs that occur elsewhere as well."""
    found = remove_repeated(read_table(spark, tables_dir, "documents"), window_words=35, keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document under a model that a seventh of them is held out from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(read_table(spark, tables_dir, "documents"), held_out)


def nearby_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors by angle of every fiftieth vector, found in navigable graphs."""
    return nearest_by_angle(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each apart."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
