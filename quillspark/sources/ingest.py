"""Ingest of raw declaration exports: validate, quarantine, de-duplicate, publish.

A row is valid when its keys are present and its publication date is a real calendar date
written day/month/year. Valid rows become the clean declarations table (partitioned by
publication year); invalid rows go to a quarantine table with the first failing reason.
Both are written with overwrite of whole outputs, so a rerun on the same input leaves them
unchanged.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from quillspark.functions.text import publish_date
from quillspark.sources.schemas import DECLARATIONS
from quillspark.sources.tables import write_table

OUTPUT_COLUMNS = ["decl_id", "team_id", "team_name", "service_name", "subservice_name", "crg",
                  "poc", "publish_date", "indicator_code", "indicator_name", "value", "score",
                  "pr_risk_comments", "user_comments", "submitted_at", "ingested_at"]


def invalid_reason(df: DataFrame) -> F.Column:
    """The first failing check of a declaration row, or null when the row is valid."""
    missing_key = (F.col("decl_id").isNull() | F.col("team_id").isNull()
                   | F.col("service_name").isNull() | F.col("indicator_code").isNull())
    return (F.when(missing_key, F.lit("missing_key"))
            .when(F.col("publish_on").isNull(), F.lit("missing_date"))
            .when(publish_date("publish_on").isNull(), F.lit("bad_date")))


def valid_declarations(declarations: DataFrame) -> DataFrame:
    """Valid rows, one per decl_id (a re-exported row is an exact copy), with publish_date."""
    checked = declarations.withColumn("_reason", invalid_reason(declarations))
    return (checked.filter(F.col("_reason").isNull())
            .dropDuplicates(["decl_id"])
            .withColumn("publish_date", publish_date("publish_on"))
            .select(*OUTPUT_COLUMNS))


def invalid_declarations(declarations: DataFrame) -> DataFrame:
    """Quarantine rows (decl_id, team_id, raw publish_on, reason), one per decl_id."""
    checked = declarations.withColumn("reason", invalid_reason(declarations))
    return (checked.filter(F.col("reason").isNotNull())
            .select("decl_id", "team_id", "publish_on", "reason")
            .dropDuplicates(["decl_id"]))


# A record ends at a line break outside quotes; a field is quoted, with inner quotes doubled, or plain.
RECORD = r'(?:[^"\n]++|"[^"]*+")++'
FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def read_exports(exports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Declarations in a table of CSV files (encoding, content), with the fixed schema. ``keep`` names
    columns of the files to add, with each record's place in its file as ``line``.

    The first record of a file is its header. A field that is NA, quoted or not, is null. An empty one
    is null in columns of numbers and times and an empty text elsewhere. A value that does not fit
    its column's type is null.
    """
    text = F.when(F.col("encoding") == "latin1", F.decode("content", "ISO-8859-1")).otherwise(
        F.decode("content", "UTF-8"))
    records = exports.select(*keep, F.posexplode(F.regexp_extract_all(text, F.lit(RECORD), F.lit(0)))
                             .alias("line", "_record")).filter("line > 0 AND _record != '\r'")
    line = F.concat(F.lit(","), F.regexp_replace("_record", r"\r$", ""))
    kept = [*keep, "line"] if keep else []
    fields = records.select(*kept, F.regexp_extract_all(line, F.lit(FIELD), F.lit(1)).alias("_f"))

    def value(i: int, field: StructField) -> Column:
        raw = F.get("_f", F.lit(i))
        plain = F.when(raw.startswith('"'), F.replace(raw.substr(F.lit(2), F.length(raw) - 2),
                                                      F.lit('""'), F.lit('"'))).otherwise(raw)
        return F.when(plain != "NA", plain).try_cast(field.dataType).alias(field.name)

    return fields.select(*kept, *[value(i, f) for i, f in enumerate(DECLARATIONS)])


def run_ingest(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Write ``clean`` (partitioned by publish_year) and ``quarantine`` under ``out_dir``."""
    clean_path = os.path.join(out_dir, "clean")
    quarantine_path = os.path.join(out_dir, "quarantine")
    clean = valid_declarations(raw).withColumn("publish_year", F.year("publish_date"))
    write_table(clean, clean_path, partition_by=["publish_year"])
    write_table(invalid_declarations(raw), quarantine_path)
    return {"clean": clean_path, "quarantine": quarantine_path}
