"""Intermediate tables that outlive the executors that made them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quillspark.session import job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps start from the files: they neither repeat the work nor need the executors that did
    it. The files lie under jobs/ in the shared folder and can go once the results that were built
    on them are written.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
