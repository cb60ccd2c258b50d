"""Loading a folder of raw CSV exports, with an account of every file.

Files are named ``<file_id>_<encoding>.csv``. A load reads the files that no earlier one has read, and
writes three tables: the clean declarations, the refused records with reason and file, and the log of
files. A load counts once all three are written; one that stops before is repeated whole by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from quillspark.functions.text import publish_date
from quillspark.sources.ingest import OUTPUT_COLUMNS, invalid_reason, read_exports
from quillspark.sources.schemas import DECLARATIONS
from quillspark.sources.versions import commit, current, new_version

LOG = "file_id long, encoding string, n_records long, n_invalid long, n_repeats long, n_loaded long"
NAME = r"([0-9]+)_([^/_]+)\.csv$"


CLEAN = StructType([StructField(c, DateType()) if c == "publish_date" else DECLARATIONS[c] for c in OUTPUT_COLUMNS])


def _log(spark: SparkSession, loads: list[str]) -> DataFrame:
    return (spark.read.schema(LOG).parquet(*[f"{load}/log" for load in loads]) if loads
            else spark.createDataFrame([], LOG))


def _clean(out_dir: str, load: str) -> str:
    """Folder of a load's clean rows: a partition of one table."""
    return f"{out_dir}/clean/load={load.rpartition('/')[2]}"


def loaded_declarations(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean declarations of all loads into ``out_dir``, partitioned by load and publish_year."""
    loads = [_clean(out_dir, load) for load in current(spark, out_dir) or []]
    return (spark.read.schema(CLEAN).option("basePath", f"{out_dir}/clean").parquet(*loads) if loads
            else spark.createDataFrame([], CLEAN)).select(*OUTPUT_COLUMNS)


def refused_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """(file_id, decl_id, team_id, publish_on, reason) of the records that failed validation."""
    return spark.read.parquet(*[f"{load}/quarantine" for load in current(spark, out_dir)])


def load_folder(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load the new files of ``folder`` into ``out_dir``; returns one row per file loaded so far.

    Columns: file_id, encoding, n_records (empty lines don't count), n_invalid, n_repeats (valid records
    whose decl_id was loaded before or stands in a file of smaller id or earlier in the same one) and
    n_loaded (the other valid records).
    """
    loads = current(spark, out_dir) or []
    log = _log(spark, loads)
    # Spark lists a folder's files on the driver as well; only the new ones are opened.
    names = spark.read.format("binaryFile").load(folder).select(
        "path", F.regexp_extract("path", NAME, 1).try_cast("long").alias("file_id"))
    new = [r.path for r in names.filter("file_id IS NOT NULL").join(log, "file_id", "left_anti").collect()]
    if not new:
        return log
    load = new_version(out_dir)
    files = spark.read.format("binaryFile").load(new).select(
        F.regexp_extract("path", NAME, 1).cast("long").alias("file_id"), F.regexp_extract("path", NAME, 2).alias("encoding"),
        "content")
    records = read_exports(files, ["file_id", "encoding"])
    first = Window.partitionBy("decl_id", F.col("reason").isNull()).orderBy("file_id", "line")
    known = loaded_declarations(spark, out_dir).select("decl_id", F.lit(True).alias("known"))
    judged = (records.withColumn("reason", invalid_reason(records)).withColumn("copy", F.row_number().over(first))
              .join(known, "decl_id", "left")
              .withColumn("fate", F.when(F.col("reason").isNotNull(), "invalid")
                          .when((F.col("copy") > 1) | F.col("known"), "repeat").otherwise("loaded")))
    judged.write.partitionBy("fate").parquet(f"{load}/records")
    judged = spark.read.schema(judged.schema).parquet(f"{load}/records")
    (judged.filter("fate = 'loaded'").withColumn("publish_date", publish_date("publish_on"))
     .select(*OUTPUT_COLUMNS, F.year("publish_date").alias("publish_year"))
     .write.partitionBy("publish_year").parquet(_clean(out_dir, load)))
    (judged.filter("fate = 'invalid'").select("file_id", "decl_id", "team_id", "publish_on", "reason")
     .write.parquet(f"{load}/quarantine"))
    fates = judged.groupBy("file_id").agg(F.count("*").alias("n_records"), *[
        F.count_if(F.col("fate") == fate).alias(name)
        for fate, name in (("invalid", "n_invalid"), ("repeat", "n_repeats"), ("loaded", "n_loaded"))])
    (files.select("file_id", "encoding").join(fates, "file_id", "left").fillna(0)
     .write.parquet(f"{load}/log"))
    commit(spark, out_dir, [*loads, load])
    return _log(spark, [*loads, load])
