"""Plan helpers shared by the operators: inlined lookup lists and per-group top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def lookup_values(df: DataFrame, column: str) -> list:
    """Distinct values of a hand-kept lookup list, to inline them into an expression.

    Only for lists that people maintain; vocabularies grow with the data and are joined instead.
    """
    return [r[0] for r in df.select(column).distinct().collect()]


def top_k(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
          ties: bool = True, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank within their group is at most ``k``.

    ``ties=True`` uses ``rank`` (1 + rows strictly before, so ties are all kept);
    ``ties=False`` uses ``row_number`` and ``order`` must be a total order. The filter on the
    rank lets Spark insert a partial group limit before the shuffle, so a hot group sends only
    its local top rows across the network.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order) if group_cols else Window.orderBy(*order)
    fn = F.rank() if ties else F.row_number()
    return df.withColumn(rank_col, fn.over(w)).filter(F.col(rank_col) <= k)
