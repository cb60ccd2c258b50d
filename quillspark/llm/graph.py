"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (a, b: whole numbers), named by its smallest node.

    Each round maps every node to its smallest neighbour, or itself, and keeps the links between
    different results, until none is left; then the rounds' maps are applied one after the other.
    Nodes with very many links only ever meet their minimum, which is taken before the shuffle.
    """
    rounds = []
    while True:
        links = stored(links.filter("a != b").select(F.least("a", "b").alias("a"),
                                                     F.greatest("a", "b").alias("b")).distinct(), "links")
        if links.isEmpty():
            break
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = stored(ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                         .select("node", F.least("node", "least").alias("component")), "nearest")
        rounds.append(nearest)
        for end in ("a", "b"):
            links = (links.join(nearest.withColumnRenamed("node", end), end)
                     .drop(end).withColumnRenamed("component", end))
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("node").alias("component"), F.col("component").alias("_last"))
        found = (rounds.pop().join(later, "component", "left")
                 .select("node", F.coalesce("_last", "component").alias("component")))
    return stored(found, "components")
