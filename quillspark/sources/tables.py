"""Readers and writers of the project tables.

Tables live as one Parquet file or folder per name under a tables folder. CSV exports are read
with the same fixed schema, in UTF-8 or latin1.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quillspark.sources import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its fixed schema (column-pruned lazily)."""
    reader = spark.read
    if name in schemas.BY_NAME:
        reader = reader.schema(schemas.BY_NAME[name])
    return reader.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def read_declarations_csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read a header CSV export of declarations.

    ``encoding`` is ``UTF-8`` or ``ISO-8859-1`` (latin1). A blank field between two commas is
    read as null; a quoted empty string stays an empty string, so that empty comments are kept
    apart from missing ones.
    """
    return (spark.read.schema(schemas.DECLARATIONS)
            .option("header", True)
            .option("encoding", encoding)
            .option("multiLine", True)
            .option("escape", '"')
            .option("emptyValue", "")
            # An unquoted empty field is reported as this marker and read as null; a quoted
            # empty field stays "" because it never equals the marker.
            .option("nullValue", "\u0000")
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS][XXX]")
            .option("mode", "PERMISSIVE")
            .csv(path))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite", only_present_partitions: bool = False) -> None:
    """Write ``df`` as Parquet.

    With ``only_present_partitions`` an overwrite replaces just the partitions that ``df``
    holds (other keys' partitions stay); otherwise the whole output is replaced.
    """
    writer = (df.write.mode(mode)
              .option("partitionOverwriteMode", "dynamic" if only_present_partitions else "static"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
