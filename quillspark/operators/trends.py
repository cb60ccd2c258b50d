"""What changes over time: terms that are new in a year's comments, and rates that later answers revise."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillspark.functions.text import publish_year
from quillspark.operators.common import top_k
from quillspark.operators.compliance import weighted_log_odds


def emerging_terms(dtm: DataFrame, clean: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` terms of each year that most set it apart from all earlier years, ties kept.

    Terms are compared by weighted log odds between the year and the years before it; only those more usual
    than before are returned, with their uses this year (n) and earlier, this year's documents and the first
    year with the term. The first year has no rows, documents without a valid date take no part, and
    later years don't change earlier rows. A term's years are few rows, which one window compares. The matrix
    has one row per document and term, so its rows are the documents of a term.
    """
    years = (clean.groupBy("doc_id", publish_year("publish_on").alias("year")).agg(F.count("*").alias("_rows"))
             .filter("year IS NOT NULL"))
    uses = (dtm.join(years, "doc_id").groupBy("year", "term")
            .agg(F.sum(F.col("n") * F.col("_rows")).alias("n"), F.count("*").alias("n_documents")))
    by_year = Window.orderBy("year")  # one row per year
    totals = (uses.groupBy("year").agg(F.sum("n").alias("_words"))
              .select("year", "_words", F.sum("_words").over(by_year).alias("_all"), F.row_number().over(by_year).alias("_i")))
    so_far = Window.partitionBy("term").orderBy("year")
    odds = weighted_log_odds(F.col("n"), F.col("n") + F.col("n_earlier"), F.col("_words"), F.col("_all"))
    rows = (uses.withColumns({"n_earlier": F.sum("n").over(so_far) - F.col("n"), "first_year": F.min("year").over(so_far)})
            .join(F.broadcast(totals), "year").filter("_i > 1").withColumn("log_odds", odds).filter("log_odds > 0"))
    return (top_k(rows, ["year"], [F.col("log_odds").desc()], k, ties=True)
            .select("year", "term", "n", "n_earlier", "n_documents", "first_year", "log_odds", F.col("rank").cast("int")))


def compliance_revisions(valid: DataFrame) -> DataFrame:
    """Answers and compliance of each publication year as they stood after each month that brought rows.

    In every state an answer (team, publication date, indicator) has its last submitted row among those
    ingested so far, ties by larger decl_id. n_corrected counts the answers whose value changed in a month.
    Each answer's own history gives what a month adds; these changes are summed up from month to month, so no
    state is ever built as a whole.
    """
    answer = ["team_id", "publish_date", "indicator_code"]
    month = F.trunc(F.to_utc_timestamp("ingested_at", F.current_timezone()), "month")
    history = Window.partitionBy(*answer).orderBy("month")
    states = (valid.groupBy(*answer, month.alias("month"))
              .agg(F.max(F.struct("submitted_at", "decl_id", "value")).alias("_last"))
              .select(F.year("publish_date").alias("year"), "month", F.max("_last").over(history)["value"].alias("now"),
                      F.max("_last").over(history.rowsBetween(Window.unboundedPreceding, -1))["value"].alias("before")))
    more = lambda test: F.count_if(F.expr(test.format("now"))) - F.count_if(F.expr(test.format("before")))
    changes = states.groupBy("year", "month").agg(
        more("{} IS NOT NULL").alias("_answers"), more("{} = 1").alias("_compliant"),
        F.count_if(F.col("now") != F.col("before")).alias("n_corrected"))
    so_far = Window.partitionBy("year").orderBy("month")
    return (changes.withColumns({"n_answers": F.sum("_answers").over(so_far), "n_compliant": F.sum("_compliant").over(so_far)})
            .select("year", "month", "n_answers", "n_compliant",
                    (100 * F.try_divide("n_compliant", "n_answers")).alias("percent_compliant"), "n_corrected"))
