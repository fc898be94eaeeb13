"""Exact order statistics per group without sorting whole groups in one task.

Sorting a group inside one window partition puts every row of the group on
one task, which breaks down when one town holds a large share of all sales.
These helpers first count rows per (group, value) with a partial aggregation,
which collapses repeated values map-side; the window then runs over distinct
values only, whose number is bounded by the value domain rather than by the
row count. Results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatekit.sources.tables import staged


def value_counts(df: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """Per (group, value): ``_n`` rows, ``_below`` rows with a smaller value in
    the group, ``_above`` rows with a larger one, and ``_total`` group rows."""
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_n")))
    by_group = Window.partitionBy(*group_cols)
    ordered = by_group.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (counts
            .withColumn("_total", F.sum("_n").over(by_group))
            .withColumn("_below", F.coalesce(F.sum("_n").over(ordered), F.lit(0)))
            .withColumn("_above", F.col("_total") - F.col("_below") - F.col("_n")))


def exact_median(df: DataFrame, group_cols: Sequence[str], value: str,
                 out: str = "median") -> DataFrame:
    """Per group: ``_total`` non-NULL rows and the exact median of ``value``
    (middle value, or the mean of the two middle values), as a double."""
    vc = value_counts(df, group_cols, value)
    lo_pos = F.floor((F.col("_total") + 1) / 2)
    hi_pos = F.floor(F.col("_total") / 2) + 1
    reach = F.col("_below") + F.col("_n")
    return (vc.groupBy(*group_cols)
            .agg(F.first("_total").alias("_total"),
                 F.min(F.when(reach >= lo_pos, F.col(value))).cast("double").alias("_lo"),
                 F.min(F.when(reach >= hi_pos, F.col(value))).cast("double").alias("_hi"))
            .select(*group_cols, "_total", ((F.col("_lo") + F.col("_hi")) / 2).alias(out)))


def rank_desc(df: DataFrame, group_cols: Sequence[str], value: str,
              max_rank: int | None = None, out: str = "rank", counted: DataFrame | None = None) -> DataFrame:
    """Rows of ``df`` with ``out`` = 1 + rows of the group with a strictly
    larger ``value``; with ``max_rank`` only rows ranked at most that.

    Here and below, ``counted`` may hold the same groups and values at less
    cost than ``df``, for example without keys. They are counted there.
    """
    vc = value_counts(df if counted is None else counted, group_cols, value).select(
        *group_cols, value, (F.col("_above") + 1).alias(out))
    if max_rank is not None:
        vc = vc.where(F.col(out) <= max_rank)
    return df.join(staged(vc), [*group_cols, value], "inner")


def percent_rank_asc(df: DataFrame, group_cols: Sequence[str], value: str,
                     out: str = "pct_rank", counted: DataFrame | None = None) -> DataFrame:
    """Rows of ``df`` (non-NULL ``value``) with (r - 1) / (n - 1), where r is 1
    + rows of the group with a strictly smaller value; 0 for one-row groups."""
    vc = value_counts(df if counted is None else counted, group_cols, value).select(
        *group_cols, value,
        F.when(F.col("_total") > 1, F.col("_below") / (F.col("_total") - 1))
        .otherwise(F.lit(0.0)).alias(out))
    return df.join(staged(vc), [*group_cols, value], "inner")
