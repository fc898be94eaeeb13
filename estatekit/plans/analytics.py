"""Analyses over the denormalised sales (``wide_sales``) and the fact.

Aggregations run as partial + final hash aggregates. Windows run over
aggregated rows (one per group and month or year), never over raw sales, and
per-sale ranks come from :mod:`estatekit.operators.distribution`, so no task
has to hold a whole town's sales.

Where a result names single sales, ``unkeyed`` are the same sales without
keys. All counting is done on them, so that the sales are keyed only once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatekit.functions.columns import (
    area_band, mean_as_double, pct_change, remaining_lease_years,
)
from estatekit.operators.distribution import (
    exact_median, percent_rank_asc, rank_desc,
)
from estatekit.plans.mart import CALENDAR_START, _date
from estatekit.sources.tables import staged


def _share(df: DataFrame, parent: list[str], count: str = "sales") -> DataFrame:
    return df.withColumn("share", F.col(count) / F.sum(count).over(Window.partitionBy(*parent)))


def price_tier_mix(wide: DataFrame) -> DataFrame:
    """Sales per price tier in each region and year, with the tier's share."""
    counts = wide.groupBy("year", "region", "price_tier").agg(F.count(F.lit(1)).alias("sales"))
    return _share(counts, ["year", "region"])


def flat_type_share_by_town(wide: DataFrame) -> DataFrame:
    """Share of each flat type among a town's sales, per year."""
    counts = (wide.where(F.col("town").isNotNull())
              .groupBy("year", "town", "flat_type").agg(F.count(F.lit(1)).alias("sales")))
    return _share(counts, ["year", "town"])


def lease_band_mix(wide: DataFrame) -> DataFrame:
    """Sales, average price and price per sqm per lease band, year and type."""
    return wide.groupBy("year", "flat_type", "lease_value_category").agg(
        F.count(F.lit(1)).alias("sales"),
        mean_as_double("resale_price").alias("avg_resale_price"),
        F.avg("price_per_sqm").alias("avg_price_per_sqm"))


def storey_category_premium(wide: DataFrame, base_category: str = "Low") -> DataFrame:
    """Price per sqm by storey category, relative to the base category."""
    agg = (wide.where(F.col("storey_category").isNotNull() & F.col("price_per_sqm").isNotNull())
           .groupBy("year", "flat_type", "storey_category")
           .agg(F.count(F.lit(1)).alias("sales"), F.avg("price_per_sqm").alias("avg_price_per_sqm")))
    base = F.max(F.when(F.col("storey_category") == base_category, F.col("avg_price_per_sqm"))).over(
        Window.partitionBy("year", "flat_type"))
    return agg.withColumn("premium_pct", pct_change(F.col("avg_price_per_sqm"), base))


def mature_estate_premium(wide: DataFrame) -> DataFrame:
    """Mature versus non-mature price per sqm for each year and flat type."""
    rows = wide.where(F.col("is_mature_estate").isNotNull() & F.col("price_per_sqm").isNotNull())
    agg = rows.groupBy("year", "flat_type").agg(
        F.avg(F.when(F.col("is_mature_estate"), F.col("price_per_sqm"))).alias("mature_avg"),
        F.avg(F.when(~F.col("is_mature_estate"), F.col("price_per_sqm"))).alias("non_mature_avg"))
    return (agg.where(F.col("mature_avg").isNotNull() & F.col("non_mature_avg").isNotNull())
            .withColumn("premium_pct", pct_change("mature_avg", "non_mature_avg")))


def monthly_price_trend(wide: DataFrame) -> DataFrame:
    """Monthly sales count and average prices per town and flat type."""
    return wide.groupBy(F.col("date").alias("month_start"), "town", "flat_type").agg(
        F.count(F.lit(1)).alias("sales"),
        mean_as_double("resale_price").alias("avg_resale_price"),
        F.avg("price_per_sqm").alias("avg_price_per_sqm"))


def median_price_by_town_year(wide: DataFrame) -> DataFrame:
    """Exact median resale price per year, town and flat type."""
    med = exact_median(wide, ["year", "town", "flat_type"], "resale_price", "median_price")
    return med.select("year", "town", "flat_type", F.col("_total").alias("sales"), "median_price")


def price_per_sqm_by_town_year(wide: DataFrame) -> DataFrame:
    """Average, minimum and maximum price per sqm per town and year."""
    return (wide.where(F.col("price_per_sqm").isNotNull())
            .groupBy("year", "town").agg(
                F.count(F.lit(1)).alias("sales"),
                F.avg("price_per_sqm").alias("avg_price_per_sqm"),
                F.min("price_per_sqm").alias("min_price_per_sqm"),
                F.max("price_per_sqm").alias("max_price_per_sqm")))


def yoy_price_change(wide: DataFrame) -> DataFrame:
    """Year-over-year change of the average price per town and flat type."""
    rows = wide.where(F.col("town").isNotNull() & F.col("flat_type").isNotNull()
                      & F.col("resale_price").isNotNull())
    agg = rows.groupBy("town", "flat_type", "year").agg(
        mean_as_double("resale_price").alias("avg_resale_price"))
    w = Window.partitionBy("town", "flat_type").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("avg_resale_price").over(w))
    return (agg.withColumn("prev_avg_resale_price", prev)
            .withColumn("change_pct", pct_change("avg_resale_price", "prev_avg_resale_price")))


def rolling_12m_avg_price(wide: DataFrame, months: int = 12) -> DataFrame:
    """Trailing twelve-calendar-month sales count and mean price per town."""
    rows = wide.where(F.col("town").isNotNull() & F.col("resale_price").isNotNull())
    agg = rows.groupBy("town", F.col("date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("month_sales"), F.sum("resale_price").alias("_sum"))
    idx = F.year("month_start") * 12 + F.month("month_start")
    w = Window.partitionBy("town").orderBy(idx).rangeBetween(-(months - 1), 0)
    return agg.select(
        "town", "month_start", "month_sales",
        F.sum("month_sales").over(w).alias("rolling_sales"),
        (F.sum("_sum").over(w).cast("double") / F.sum("month_sales").over(w)).alias("rolling_avg_price"))


def _priced_in_town(wide: DataFrame) -> DataFrame:
    return wide.where(F.col("town").isNotNull() & F.col("resale_price").isNotNull()).select(
        "transaction_id", "town", "year", "resale_price")


def top_sales_per_town_year(wide: DataFrame, unkeyed: DataFrame, k: int = 5) -> DataFrame:
    """The k most expensive sales per town and year, ties at the cut kept."""
    ranked = rank_desc(_priced_in_town(wide), ["town", "year"], "resale_price", max_rank=k, out="price_rank",
                       counted=_priced_in_town(unkeyed))
    return ranked.select("town", "year", "transaction_id", "resale_price",
                         F.col("price_rank").cast("int").alias("price_rank"))


def town_rank_by_price_per_sqm(wide: DataFrame) -> DataFrame:
    """Towns ranked within each year by mean price per sqm (dense ranks)."""
    agg = (wide.where(F.col("town").isNotNull() & F.col("price_per_sqm").isNotNull())
           .groupBy("year", "town").agg(F.avg("price_per_sqm").alias("avg_price_per_sqm")))
    w = Window.partitionBy("year").orderBy(F.desc("avg_price_per_sqm"))
    return agg.withColumn("town_rank", F.dense_rank().over(w).cast("int"))


def cumulative_sales_by_region(wide: DataFrame) -> DataFrame:
    """Monthly sales per region with the running total."""
    agg = wide.groupBy("region", F.col("date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("month_sales"))
    w = (Window.partitionBy("region").orderBy("month_start")
         .rowsBetween(Window.unboundedPreceding, 0))
    return agg.withColumn("cumulative_sales", F.sum("month_sales").over(w))


def monthly_sales_grid(wide: DataFrame, regions: DataFrame,
                       as_of: str | dt.date | None = None,
                       start: str | dt.date = CALENDAR_START) -> DataFrame:
    """Every lookup town by every calendar month, with zero-sale months."""
    first, last = _date(start), _date(as_of)
    months = F.sequence(F.lit(first.replace(day=1)), F.lit(last.replace(day=1)),
                        F.expr("INTERVAL 1 MONTH"))
    grid = regions.select("town").distinct().select(
        "town", F.explode(months).alias("month_start"))
    agg = (wide.where(F.col("town").isNotNull())
           .groupBy("town", F.col("date").alias("month_start"))
           .agg(F.count(F.lit(1)).alias("sales"),
                mean_as_double("resale_price").alias("avg_resale_price")))
    return (grid.join(agg, ["town", "month_start"], "left")
            .select("town", "month_start", F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
                    "avg_resale_price"))


def price_percentile_within_town(wide: DataFrame, unkeyed: DataFrame) -> DataFrame:
    """Each sale's percentile rank within its town and year."""
    return percent_rank_asc(_priced_in_town(wide), ["town", "year"], "resale_price", counted=_priced_in_town(unkeyed)).select(
        "transaction_id", "town", "year", "resale_price", "pct_rank")


def price_histogram(wide: DataFrame, width: int = 50000) -> DataFrame:
    """Sales per year in ``width``-wide price buckets."""
    bucket = (F.floor(F.col("resale_price") / F.lit(width)) * F.lit(width)).cast("bigint")
    return (wide.where(F.col("resale_price").isNotNull())
            .groupBy("year", bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("sales")))


def block_sales_summary(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Sales, mean price and first and last sale per town, block and street."""
    towns = regions.select("town_id", "town")
    return (fact.join(towns, "town_id", "inner")
            .groupBy("town", "block", "street_name").agg(
                F.count(F.lit(1)).alias("sales"),
                mean_as_double("resale_price").alias("avg_resale_price"),
                F.min("date").alias("first_sale"), F.max("date").alias("last_sale")))


def lease_decay_curve(fact: DataFrame) -> DataFrame:
    """Mean price per sqm by whole years of remaining lease, per flat type.

    The years are parsed from the fact's remaining-lease text exactly as the
    staging view parses them, which avoids joining the fact back to staging.
    """
    rows = fact.select("flat_type", remaining_lease_years().alias("remaining_lease_years"),
                       "price_per_sqm")
    return (rows.where(F.col("remaining_lease_years").isNotNull() & F.col("price_per_sqm").isNotNull())
            .groupBy("flat_type", "remaining_lease_years").agg(
                F.count(F.lit(1)).alias("sales"), F.avg("price_per_sqm").alias("avg_price_per_sqm")))


def regional_price_spread(wide: DataFrame) -> DataFrame:
    """Spread of town mean prices within each region and year."""
    towns = (wide.where(F.col("region").isNotNull() & F.col("resale_price").isNotNull())
             .groupBy("year", "region", "town").agg(mean_as_double("resale_price").alias("_avg")))
    return (towns.groupBy("year", "region").agg(
        F.count(F.lit(1)).alias("towns"), F.min("_avg").alias("min_town_avg"),
        F.max("_avg").alias("max_town_avg"))
        .withColumn("spread_pct", pct_change("max_town_avg", "min_town_avg")))


def area_band_price(wide: DataFrame, width: int = 10) -> DataFrame:
    """Sales and mean price by floor-area band for each flat type."""
    return (wide.where(F.col("floor_area_sqm").isNotNull())
            .groupBy("flat_type", area_band("floor_area_sqm", width).alias("area_band")).agg(
                F.count(F.lit(1)).alias("sales"),
                mean_as_double("resale_price").alias("avg_resale_price")))


def price_outliers(wide: DataFrame, unkeyed: DataFrame, min_sales: int = 10, threshold: float = 3.0) -> DataFrame:
    """Sales whose price per sqm is more than ``threshold`` MADs from the
    median of their town, flat type and year."""
    keys = ["town", "flat_type", "year"]
    rows, counted = [df.where(F.col("town").isNotNull() & F.col("flat_type").isNotNull() & F.col("price_per_sqm").isNotNull())
                     .select("transaction_id", *keys, "price_per_sqm") for df in (wide, unkeyed)]
    med = staged(exact_median(counted, keys, "price_per_sqm", "group_median").where(
        F.col("_total") >= min_sales).drop("_total"))
    deviations = counted.join(med, keys, "inner").withColumn(
        "_dev", F.abs(F.col("price_per_sqm") - F.col("group_median")))
    mad = staged(exact_median(deviations, keys, "_dev", "_mad").drop("_total").where(F.col("_mad") > 0))
    scored = rows.join(med, keys, "inner").join(mad, keys, "inner").withColumn(
        "robust_z", F.try_divide(F.col("price_per_sqm") - F.col("group_median"), F.col("_mad")))
    return scored.where(F.abs("robust_z") > threshold).select(
        "transaction_id", "town", "flat_type", "year", "price_per_sqm", "group_median", "robust_z")


def approx_price_quantiles(wide: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile price per town and year."""
    q = F.percentile_approx(F.col("resale_price").cast("double"), [0.1, 0.5, 0.9], accuracy)
    return (wide.where(F.col("town").isNotNull() & F.col("resale_price").isNotNull())
            .groupBy("year", "town").agg(F.count(F.lit(1)).alias("sales"), q.alias("_q"))
            .select("year", "town", "sales", F.col("_q")[0].alias("p10"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")))


def approx_distinct_addresses(staging: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Sales and estimated distinct (block, street) addresses per town text."""
    rows = staging.where(F.col("town").isNotNull() & F.col("block").isNotNull()
                         & F.col("street_name").isNotNull())
    return rows.groupBy("town").agg(
        F.count(F.lit(1)).alias("sales"),
        F.approx_count_distinct(F.struct("block", "street_name"), rsd).cast("bigint")
        .alias("est_addresses"))


def stratified_sample(fact: DataFrame, fraction: float = 0.01, seed: int = 42,
                      stratum: str = "town_id", key: str = "transaction_id",
                      buckets: int = 1024, unkeyed: DataFrame | None = None) -> DataFrame:
    """A repeatable sample of ``fraction`` of each stratum.

    Every row gets a uniform pseudo-random draw from a hash of the seed and its
    key, and each stratum keeps its fraction * n smallest draws. That number is
    rounded up or down by a hash of seed and stratum, so that a row's chance
    is ``fraction`` in small strata too. The cut is found without ranking a
    whole stratum: draws are counted in ``buckets`` equal slices, and only the
    slices up to the one that the cut falls in are ranked, each on its own.
    The strata are counted in ``unkeyed`` if given.
    """
    u = (F.abs(F.xxhash64(F.lit(seed), F.col(key))) % F.lit(1 << 40)) / F.lit(float(1 << 40))
    skey = F.concat(F.col(stratum).isNull().cast("string"),
                    F.coalesce(F.col(stratum).cast("string"), F.lit("")))
    drawn = fact.withColumn("_u", u).withColumn("_s", skey).withColumn("_b", F.floor(F.col("_u") * buckets).cast("int"))
    sizes = ((fact if unkeyed is None else unkeyed).groupBy(skey.alias("_s")).agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_k", F.floor(F.col("_n") * fraction + F.pmod(
                 F.xxhash64(F.lit(seed), F.lit("quota"), "_s"), F.lit(1 << 30)) / F.lit(float(1 << 30)))))
    hist = drawn.groupBy("_s", "_b").agg(F.count(F.lit(1)).alias("_c")).join(staged(sizes), "_s")
    before = Window.partitionBy("_s").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.col("_k") - F.coalesce(F.sum("_c").over(before), F.lit(0))
    slices = staged(hist.select("_s", "_b", wanted.alias("_wanted")).where("_wanted > 0"))
    w = Window.partitionBy("_s", "_b").orderBy("_u", key)
    return (drawn.join(slices, ["_s", "_b"]).withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") <= F.col("_wanted")).select(*fact.columns))
