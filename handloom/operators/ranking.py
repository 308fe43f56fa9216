"""Top items per group.

``top_n`` filters a ``row_number`` window to the first n rows; Spark plans that as a per-task
group limit before the shuffle, so each group sends at most n rows per task instead of all of
them. The single most frequent value per group is best taken with ``F.mode(col, True)`` inside the
group's own aggregation, which keeps value counts per group and needs no extra shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order`` (a total order), numbered 1..n."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("int"))


def all_top(df: DataFrame, group_cols: Sequence[str], value_col: str, score_col: str) -> DataFrame:
    """Every ``value_col`` whose ``score_col`` equals the group's maximum (ties all kept).

    ``df`` holds one row per group and value (already aggregated); the maximum is itself an
    aggregation joined back on the group, so no group is sorted in one task.
    """
    best = df.groupBy(*group_cols).agg(F.max(score_col).alias("_best"))
    return (df.join(best, list(group_cols))
            .filter(F.col(score_col) == F.col("_best"))
            .select(*group_cols, value_col))
