"""Table-writing jobs over a tables folder: the keyed upsert of declarations and the dashboard
refresh. Outputs go under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.models.jobs import batch_outputs, models_dir
from quillspark.operators import comments as C
from quillspark.operators import reports as R
from quillspark.operators import topics as T
from quillspark.plans import queries as q
from quillspark.session import job_dir
from quillspark.sources import ingest as I
from quillspark.sources.versions import commit, new_version
from quillspark.streaming.jobs import CURRENT_KEYS, LATEST, current_rows
from quillspark.streaming.merge import KeyedTable
from quillspark.streaming.reports import TopicReports


def upsert_batches(spark: SparkSession, batches: list[DataFrame], out_dir: str) -> DataFrame:
    """Merge raw declaration batches, in the given order, into ``out_dir``/current.

    Invalid rows are skipped (the ingest job quarantines them); replaced decl_ids are kept as the
    table's changes. Returns the current table.
    """
    table = KeyedTable(spark, os.path.join(out_dir, "current"))
    for i, batch in enumerate(batches):
        table.merge(current_rows(I.valid_declarations(batch)), CURRENT_KEYS, LATEST, ["decl_id"], i)
    return table.read().select(
        "team_id", "publish_date", "indicator_code", "decl_id", "service_name",
        "subservice_name", "crg", "poc", "team_name", "indicator_name", "value", "score",
        "pr_risk_comments", "user_comments", "submitted_at")


def arrival_batches(declarations: DataFrame) -> list[DataFrame]:
    """The declarations as they arrived, one batch per calendar year of ingestion."""
    years = sorted(r[0] for r in declarations.select(F.year("ingested_at")).distinct().collect())
    return [declarations.filter(F.year("ingested_at") == F.lit(y)) for y in years]


def upsert_declarations(spark, tables_dir):
    """Latest answer per (team, publication date, indicator), built by merging the
    declarations in arrival batches."""
    batches = arrival_batches(q.Tables(spark, tables_dir).declarations)
    return upsert_batches(spark, batches, job_dir(spark, "upsert_declarations"))


def current_topic_reports(spark, tables_dir):
    """Topic mass per year for every service, clinical reference group and programme, kept current while
    declarations arrive. Each batch only sums up the partitions that it changes."""
    t = q.Tables(spark, tables_dir)
    model = q._seed(t)[1]
    side = {"boilerplate": t.boilerplate, "stop_words": t.stop_words, "place_names": t.place_names}
    reports = TopicReports(spark, job_dir(spark, "topic_reports"), side, T.gamma(model), t.n_programmes)
    for i, batch in enumerate(arrival_batches(t.declarations)):
        reports.merge(batch, i)
    return R.topics_by_dimension(reports.sums())


def theme_compliance(spark, tables_dir):
    """Do teams whose comments are about one theme meet fewer indicators? Compliance of the current
    answers per topic."""
    t = q.Tables(spark, tables_dir)
    return R.theme_compliance(q.predict_dot(spark, tables_dir), t.clean, upsert_declarations(spark, tables_dir),
                              t.declarations)


def dashboard_refresh(spark, tables_dir, k: int | None = None):
    """Rebuild the dashboard tables of one topic model; only the tables of its k change.

    ``k`` names the batch topic job whose written outputs are used; without it the topics are the
    programmes of care.
    """
    t = q.Tables(spark, tables_dir)
    if k is None:
        dtm, model = q._seed(t)
        k = t.n_programmes
    else:
        dtm, model = batch_outputs(t, k)
    fact, summary = q._modelled_of(t, dtm, model, k)
    tables = {"modelled_comments": fact, "topic_summary": summary,
              "topic_terms": T.topic_terms(T.phi(model), T.gamma(model)),
              "dimension_hierarchy": C.dimension_hierarchy(t.declarations)}
    folder = os.path.join(models_dir(t, "dashboards"), f"k={k}")
    path = new_version(folder)
    for name, table in tables.items():
        table.write.parquet(os.path.join(path, name))
    commit(spark, folder, path)
    return R.topics_by_dimension(spark.read.parquet(os.path.join(path, "modelled_comments")))
