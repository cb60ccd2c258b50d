"""Topic reports that stay current: documents by partition, and sums that are only made anew where a
partition has changed.

Every report adds up topic shares of documents. Sums can be merged, so each partition of the documents
keeps its own, and a report adds those. What a batch costs depends on the partitions that it touches,
not on how many documents there are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.sources.versions import commit, current, new_version
from quillspark.streaming.jobs import DOC_KEYS, doc_topic_shares
from quillspark.streaming.merge import KeyedTable, key_partition

# A document's clinical reference group and programme are those of all rows with this key.
FILED = ["team_id", "publish_on", "pr_risk_comments"]


class PartitionSums:
    """Sums over the rows of a keyed table, kept for each of its partitions.

    ``summarise`` maps rows to their sums and keeps the column ``part``. A partition's sums belong to the
    version of it that they were made from, so a stopped refresh is continued by the next one.
    """

    def __init__(self, table: KeyedTable, path: str, summarise: Callable[[DataFrame], DataFrame]):
        self.table, self.path, self.summarise = table, path, summarise
        self.state = current(table.spark, path) or {}

    def refresh(self) -> set[str]:
        """Sum up the partitions that have changed; returns them."""
        parts = self.table.state["parts"]
        changed = {part for part, source in parts.items() if self.state.get(part, [None])[0] != source}
        if changed:
            version = new_version(self.path)
            sums = self.summarise(self.table.read(changed.__contains__))
            sums.withColumn("_part", F.col("part")).write.partitionBy("_part").parquet(version)
            filled = {r[0] for r in self.table.spark.read.schema(sums.schema).parquet(version)
                      .select("part").distinct().collect()}
            self.state = self.state | {part: [parts[part], f"{version}/_part={part}" if part in filled else None]
                                       for part in changed}
            commit(self.table.spark, self.path, self.state)
        return changed

    def read(self) -> DataFrame:
        paths = [path for _, path in self.state.values() if path]
        if not paths:
            return self.summarise(self.table.read(lambda part: False))
        return self.table.spark.read.parquet(*paths)


def topic_sums(documents: DataFrame) -> DataFrame:
    """Summed topic shares (probability) and documents (n) by service, clinical reference group, programme,
    year and topic: all that the topic reports add up."""
    filed = Window.partitionBy("part", *FILED)
    return (documents.withColumns({c: F.max(c).over(filed) for c in ("crg", "poc")})
            .select("part", "service_name", "crg", "poc", "year", F.posexplode("shares").alias("_t", "_p"))
            .groupBy("part", "service_name", "crg", "poc", "year", (F.col("_t") + 1).cast("int").alias("topic"))
            .agg(F.sum("_p").alias("probability"), F.count("*").alias("n")))


def _merge_documents(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per document: its smallest doc_id, its greatest group and programme."""
    return (rows.groupBy(*keys).agg(
        F.min("doc_id").alias("doc_id"), F.max("crg").alias("crg"), F.max("poc").alias("poc"),
        F.min_by(F.struct("year", "shares", "part"), "doc_id").alias("_d"))
        .select(*keys, "doc_id", "crg", "poc", "_d.*").select(*rows.columns))


class TopicReports:
    """The topic reports of all declarations merged so far, under a fixed topic model.

    ``side`` holds the tables boilerplate, stop_words and place_names; ``gamma`` P(topic | term) of a model
    with ``k`` topics. The rows of ``sums`` can be given to every function of
    ``quillspark.operators.reports`` that adds up topic shares.
    """

    def __init__(self, spark: SparkSession, path: str, side: dict[str, DataFrame], gamma: DataFrame, k: int):
        self.documents = KeyedTable(spark, f"{path}/documents")
        self.partial = PartitionSums(self.documents, f"{path}/sums", topic_sums)
        self.side, self.gamma, self.k = side, gamma, k

    def merge(self, declarations: DataFrame, batch_id: int = 0) -> set[str]:
        """Merge a batch of declarations; returns the partitions that were summed up again. Late rows and
        repeated batches are fine."""
        shares = doc_topic_shares(declarations, self.side["boilerplate"], self.side["stop_words"],
                                  self.side["place_names"], self.gamma, self.k)
        dims = declarations.groupBy(*DOC_KEYS).agg(F.max("crg").alias("crg"), F.max("poc").alias("poc"))
        rows = shares.join(dims, DOC_KEYS).withColumn("part", key_partition(F.col("year"), FILED))
        self.documents.merge(rows, DOC_KEYS, _merge_documents, batch_id=batch_id)
        return self.partial.refresh()

    def sums(self) -> DataFrame:
        return self.partial.read()

