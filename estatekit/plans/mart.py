"""The sales mart: staging view, three dimensions and the sales fact.

Each builder is a pure DataFrame -> DataFrame function. :func:`build_mart`
stores them: staging stays a view over history, the dimensions and the fact
are replaced in full. The dimensions are lookups of bounded size, so the fact
resolves them with broadcast joins after a row-count check; the calendar
dimension is a contiguous day range, so membership in it is a range filter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.functions.columns import (
    lease_band, lease_years_decimal, month_date, price_per_sqm, price_tier,
    remaining_lease_months, remaining_lease_years, storey_max, storey_min,
)
from estatekit.schemas import FACT_COLUMNS, STAGING_COLUMNS, WIDE_COLUMNS
from estatekit.sources.tables import expose_view, replace_table

CALENDAR_START = "2017-01-01"


def _date(value: str | dt.date | None) -> dt.date:
    if value is None:
        return dt.datetime.now(dt.timezone.utc).date()
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def stage_resale(history: DataFrame, *keep: str) -> DataFrame:
    """Add the parsed sale date, storey bounds and lease parts to history rows.

    Here and below, ``keep`` names further columns to pass on."""
    return history.select(
        "unique_id", "row_md5sum", "row_counter", "month",
        month_date("month").alias("date"),
        "town", "flat_type", "block", "street_name", "storey_range",
        storey_min().alias("storey_range_min"),
        storey_max().alias("storey_range_max"),
        "floor_area_sqm", "flat_model", "lease_commence_date", "remaining_lease",
        remaining_lease_years().alias("remaining_lease_years"),
        remaining_lease_months().alias("remaining_lease_months"),
        "resale_price", *keep,
    ).select(*STAGING_COLUMNS, *keep)


def dim_date(spark: SparkSession, as_of: str | dt.date | None = None,
             start: str | dt.date = CALENDAR_START) -> DataFrame:
    """One row per day from ``start`` through ``as_of`` (today by default)."""
    first, last = _date(start), _date(as_of)
    days = max((last - first).days + 1, 0)
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    return spark.range(days).select(
        d.alias("date"),
        F.year(d).cast("bigint").alias("year"),
        F.month(d).cast("bigint").alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
    )


def dim_property(storey_seed: DataFrame) -> DataFrame:
    """Storey bands with numeric lower and upper storey; repeats kept."""
    return storey_seed.select(
        "storey_id", "storey_range",
        storey_min().alias("storey_range_min"),
        storey_max().alias("storey_range_max"),
        "storey_category",
    )


def dim_regions(town_seed: DataFrame) -> DataFrame:
    """Towns with id, region and mature-estate flag; exact repeats removed."""
    return town_seed.select("town_id", "town", "region", "is_mature_estate").distinct()


def in_calendar(staging: DataFrame, as_of: str | dt.date | None = None,
                start: str | dt.date = CALENDAR_START) -> DataFrame:
    """Rows whose sale date lies in the calendar dimension."""
    return staging.where(F.col("date").between(F.lit(_date(start)), F.lit(_date(as_of))))


def fact_resale(staging: DataFrame, regions: DataFrame, storeys: DataFrame,
                as_of: str | dt.date | None = None,
                start: str | dt.date = CALENDAR_START, keep: Sequence[str] = ()) -> DataFrame:
    """The sales fact: in-calendar rows with town and storey keys and bands.

    Lookups join on the exact town text and on the lower storey alone; a
    lookup key listed twice yields one fact row per match, an unmatched one a
    NULL key.
    """
    towns = regions.select("town", "town_id")
    bands = storeys.select("storey_range_min", "storey_id")
    lease = lease_years_decimal("remaining_lease_years", "remaining_lease_months")
    return (
        in_calendar(staging, as_of, start)
        .join(towns, "town", "left")
        .join(bands, "storey_range_min", "left")
        .select(
            F.col("unique_id").alias("transaction_id"), "date", "town_id", "storey_id",
            "block", "street_name", "flat_type", "floor_area_sqm", "flat_model",
            "lease_commence_date", "remaining_lease",
            lease_band(lease).alias("lease_value_category"),
            "resale_price",
            price_per_sqm().alias("price_per_sqm"),
            price_tier().alias("price_tier"), *keep,
        )
        .select(*FACT_COLUMNS, *keep)
    )


def wide_sales(fact: DataFrame, regions: DataFrame, storeys: DataFrame, *keep: str) -> DataFrame:
    """The fact with year, town, region, mature-estate flag and storey category."""
    towns = regions.select("town_id", "town", "region", "is_mature_estate")
    cats = storeys.select("storey_id", "storey_category")
    return (
        fact.join(towns, "town_id", "left")
        .join(cats, "storey_id", "left")
        .withColumn("year", F.year("date"))
        .select(*WIDE_COLUMNS, *keep)
    )


def build_mart(spark: SparkSession, history: DataFrame, town_seed: DataFrame,
               storey_seed: DataFrame, out_dir: str,
               as_of: str | dt.date | None = None, in_order: bool = False) -> dict[str, DataFrame]:
    """Fully refresh staging (a view), the three dimensions and the fact.

    The fact is stored sorted by date, so read in stored order its dates never
    decrease. With ``in_order``, later sales already lie in later tasks of
    ``history``, so only each task's own rows are sorted. Returns each relation as
    read back from storage.
    """
    out = out_dir.rstrip("/")
    staging = expose_view(stage_resale(history), "stg_resale")
    dates = replace_table(dim_date(spark, as_of), f"{out}/dim_date")
    storeys = replace_table(dim_property(storey_seed), f"{out}/dim_property")
    regions = replace_table(dim_regions(town_seed), f"{out}/dim_regions")
    # Sales stay in their tasks only if the lookups are brought to them.
    fact = fact_resale(staging, F.broadcast(regions), F.broadcast(storeys), as_of)
    # The key breaks ties so that the range partitioner can split a date
    # holding many sales over several tasks; dates still never decrease.
    fact = fact.sortWithinPartitions("date") if in_order else fact.orderBy("date", "transaction_id")
    stored = replace_table(fact, f"{out}/fact_resale")
    return {"stg_resale": staging, "dim_date": dates, "dim_property": storeys,
            "dim_regions": regions, "fact_resale": stored}


def export_fact_by_month(fact: DataFrame, path: str, in_order: bool = False) -> DataFrame:
    """Write the fact partitioned by sale year and month, replacing the
    folder, and report each written partition's rows and total price.

    Rows are rebalanced by month, which splits a large month over as many
    writers as its size asks for. With ``in_order``, later sales already lie in
    later tasks, so each task writes its few months and no rows move.
    """
    spark = fact.sparkSession
    parts = fact.withColumn("year", F.year("date")).withColumn("month_number", F.month("date"))
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        ((parts if in_order else parts.hint("rebalance", F.col("year"), F.col("month_number")))
         .write.mode("overwrite").partitionBy("year", "month_number").parquet(path))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    written = spark.read.parquet(path)
    return written.groupBy(F.col("year").cast("int").alias("year"),
                           F.col("month_number").cast("int").alias("month_number")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("resale_price").cast("decimal(38,9)").alias("total_resale_price"))
