"""Outputs that are replaced as a whole: written under a new name, then switched to.

A folder holds any number of versions and a list of them, ``_current/<number>.json``. A writer first
finishes its version and then adds a list with the next number, in one rename. Readers take the list
with the highest number, so they see the old output or the new one, whatever stops in between, and
what they have opened stays where it is.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

LISTS = "_current"


def _files(spark: SparkSession, path: str):
    """The path's file system and the path, as Hadoop has them."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop


def _newest(spark: SparkSession, folder: str) -> int:
    """Number of the newest list, 0 if there is none."""
    files, path = _files(spark, f"{folder}/{LISTS}")
    if not files.exists(path):
        return 0
    names = [status.getPath().getName() for status in files.listStatus(path)]
    return max((int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()), default=0)


def current(spark: SparkSession, folder: str) -> Any:
    """What was committed to ``folder`` last, or None."""
    number = _newest(spark, folder)
    if not number:
        return None
    files, path = _files(spark, f"{folder}/{LISTS}/{number}.json")
    stream = files.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()).decode())
    finally:
        stream.close()


def commit(spark: SparkSession, folder: str, value: Any) -> None:
    """Make ``value`` (as JSON) what ``current`` returns. A folder has one writer at a time; if another
    one commits meanwhile, this one fails."""
    target = f"{folder}/{LISTS}/{_newest(spark, folder) + 1}.json"
    files, written = _files(spark, f"{folder}/{LISTS}/{uuid.uuid4().hex}.tmp")
    stream = files.create(written)
    stream.write(bytearray(json.dumps(value).encode()))
    stream.close()
    _, path = _files(spark, target)
    if files.exists(path) or not files.rename(written, path):
        raise RuntimeError(f"{target} was written by another job")


def new_version(folder: str) -> str:
    """Path of a version that nothing else writes to."""
    return f"{folder}/{uuid.uuid4().hex}"


def written_once(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Path of the finished version in ``folder``; ``write(path)`` makes one if there is none yet."""
    path = current(spark, folder)
    if path is None:
        path = new_version(folder)
        write(path)
        commit(spark, folder, path)
    return path
