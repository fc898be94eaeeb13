"""Average-price reports with the dashboard's year and flat-type slicers.

Every report averages the sales themselves (exact decimal sums divided by
counts), so a region's value is never a mean of town means. Year filters are
written as date ranges so that they reach a Parquet scan of a stored fact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatekit.functions.columns import mean_as_double
from estatekit.sources.tables import staged

# Grouping columns of each report a dashboard request can ask for.
REPORT_GROUPS = {
    "by_flat_type": ["flat_type"],
    "by_remaining_lease": ["flat_type", "lease_value_category"],
    "by_region": ["region"],
    "by_location_and_type": ["region", "town", "flat_type"],
}

ANSWER_COLUMNS = ["request_id", "region", "town", "flat_type", "lease_value_category",
                  "avg_resale_price"]


def year_predicate(years: Sequence[int], date_col: str = "date") -> Column:
    """True for dates inside any of ``years`` (one half-open range per year)."""
    d = F.col(date_col)
    cond = F.lit(False)
    for y in sorted(set(int(v) for v in years)):
        cond = cond | ((d >= F.lit(dt.date(y, 1, 1))) & (d < F.lit(dt.date(y + 1, 1, 1))))
    return cond


def filter_years(df: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Keep sales of the listed years; ``None`` or empty keeps all."""
    return df.where(year_predicate(years)) if years else df


def filter_flat_types(df: DataFrame, flat_types: Sequence[str] | None = None) -> DataFrame:
    """Keep sales whose flat type equals a listed value exactly."""
    return df.where(F.col("flat_type").isin(list(flat_types))) if flat_types else df


def _report(wide: DataFrame, keys: list[str], years, flat_types) -> DataFrame:
    sliced = filter_flat_types(filter_years(wide, years), flat_types)
    return sliced.groupBy(*keys).agg(mean_as_double("resale_price").alias("avg_resale_price"))


def avg_price_by_flat_type(wide: DataFrame, years=None, flat_types=None) -> DataFrame:
    return _report(wide, ["flat_type"], years, flat_types)


def avg_price_by_remaining_lease(wide: DataFrame, years=None, flat_types=None) -> DataFrame:
    return _report(wide, ["flat_type", "lease_value_category"], years, flat_types)


def avg_price_by_region(wide: DataFrame, years=None, flat_types=None) -> DataFrame:
    return _report(wide, ["region"], years, flat_types)


def avg_price_by_location_and_type(wide: DataFrame, years=None, flat_types=None) -> DataFrame:
    return _report(wide, ["region", "town", "flat_type"], years, flat_types)


def avg_price_drilldown(wide: DataFrame, years=None, flat_types=None) -> DataFrame:
    """Region level and town level in one pass (rollup without the total)."""
    sliced = filter_flat_types(filter_years(wide, years), flat_types)
    rolled = (sliced.rollup("region", "town")
              .agg(mean_as_double("resale_price").alias("avg_resale_price"),
                   F.grouping_id().alias("_gid")))
    return rolled.where(F.col("_gid") < 3).select(
        F.when(F.col("_gid") == 1, F.lit("region")).otherwise(F.lit("town")).alias("level"),
        "region", "town", "avg_resale_price")


def answer_report_requests(wide: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer every logged dashboard request in one batch.

    Sales are first reduced to price sums and counts per (year, flat type,
    region, town, lease band) cell, a table whose size depends on the
    dimensions rather than on the number of sales; the same cells summed over
    all years serve requests without a year slicer. Each request is expanded
    into its listed years and flat types, joined to the cells it selects and
    re-aggregated under its report's grouping.
    """
    keys = ["flat_type", "region", "town", "lease_value_category"]
    cells = (wide.groupBy("year", *keys)
             .agg(F.sum("resale_price").alias("_sum"), F.count("resale_price").alias("_cnt"),
                  F.count(F.lit(1)).alias("_rows")))
    all_years = (cells.groupBy(*keys)
                 .agg(F.sum("_sum").alias("_sum"), F.sum("_cnt").alias("_cnt"),
                      F.sum("_rows").alias("_rows"))
                 .withColumn("year", F.lit(-1)))
    cells = staged(
        cells.unionByName(all_years).withColumnRenamed("year", "_cell_year"))

    years = F.array_distinct(F.filter("years", lambda y: y.isNotNull()))
    types = F.array_distinct(F.filter("flat_types", lambda t: t.isNotNull()))
    no_years = F.col("years").isNull() | (F.size("years") == 0)
    no_types = F.col("flat_types").isNull() | (F.size("flat_types") == 0)
    req = (requests.select(
        "request_id", "report", F.col("region").alias("_req_region"),
        F.explode(F.when(no_years, F.array(F.lit(-1))).otherwise(years)).alias("_year_key"),
        no_types.alias("_all_types"),
        F.when(no_types, F.array(F.lit(None).cast("string"))).otherwise(types).alias("_types")))
    req = req.select("*", F.explode("_types").alias("_type_key")).drop("_types")

    by_type = req.where(~F.col("_all_types")).join(
        cells, (F.col("_year_key") == F.col("_cell_year")) & (F.col("_type_key") == F.col("flat_type")))
    any_type = req.where(F.col("_all_types")).join(
        cells, F.col("_year_key") == F.col("_cell_year"))
    matched = by_type.unionByName(any_type).drop("_year_key", "_type_key", "_cell_year")

    is_drill = F.col("report") == "drilldown"
    drill_region = is_drill & F.col("_req_region").isNull()
    drill_town = is_drill & F.col("_req_region").isNotNull()
    matched = matched.where(~drill_town | (F.col("region") == F.col("_req_region")))

    def keep(col: str, reports: list[str], extra: Column | None = None) -> Column:
        cond = F.col("report").isin(reports)
        if extra is not None:
            cond = cond | extra
        return F.when(cond, F.col(col)).alias(col)

    projected = matched.select(
        "request_id", "report",
        keep("region", ["by_region", "by_location_and_type"], drill_region | drill_town),
        keep("town", ["by_location_and_type"], drill_town),
        keep("flat_type", ["by_flat_type", "by_remaining_lease", "by_location_and_type"]),
        keep("lease_value_category", ["by_remaining_lease"]),
        "_sum", "_cnt", "_rows",
    ).where(F.col("report").isin([*REPORT_GROUPS, "drilldown"]))
    out = (projected.groupBy("request_id", "region", "town", "flat_type", "lease_value_category")
           .agg(F.sum("_rows").alias("_rows"), F.sum("_sum").alias("_sum"),
                F.sum("_cnt").alias("_cnt")))
    return out.where(F.col("_rows") > 0).select(
        "request_id", "region", "town", "flat_type", "lease_value_category",
        (F.col("_sum").cast("double") / F.col("_cnt")).alias("avg_resale_price"))
