"""What later snapshots changed: revised months and corrected sales.

A sale row is published from ``landed_on`` until ``withdrawn_on``. Both
questions here follow from those two dates as events, +1 when a row appears
and -1 when it goes, so no snapshot is ever rebuilt to be compared.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatekit.functions.columns import lenient_numeric, mean_as_double, month_date
from estatekit.schemas import RAW_COLUMNS
from estatekit.sources.tables import staged

# What stays the same when a sale is corrected.
SALE_COLUMNS = [c for c in RAW_COLUMNS if c not in ("floor_area_sqm", "resale_price")]


def _ever_published() -> Column:
    return F.col("withdrawn_on").isNull() | (F.col("withdrawn_on") > F.col("landed_on"))


def monthly_price_revisions(raw: DataFrame, since: str = "2025-01-01", through: str = "2026-12-31") -> DataFrame:
    """Sales and mean price of each sale month as known on each later month end.

    One row per sale month from ``since`` on and month end up to ``through``
    on which the month has published sales. ``revision_ratio`` is the mean
    price known on ``through`` over the one known then; NULL when either is
    missing or this one is 0.

    Every row adds itself at the first month end after it landed and takes
    itself off at the first one after its withdrawal. Summed per sale month
    and month end before the shuffle, these are at most one row for each pair
    of months, and a running sum over them gives every state.
    """
    last = F.lit(dt.date.fromisoformat(through))
    month_end = lambda day: F.when(F.col(day).isNotNull(), F.greatest(F.last_day(day), F.last_day("month_start")))
    sales = (raw.where(_ever_published())
             .select(month_date("month").alias("month_start"), "landed_on", "withdrawn_on", lenient_numeric("resale_price"))
             .where(F.col("month_start").between(F.lit(since).cast("date"), last)))
    event = lambda day, sign: F.struct(month_end(day).alias("as_of"), F.lit(sign).alias("sign"))
    events = (sales.select("month_start", "resale_price",
                           F.explode(F.array(event("landed_on", 1), event("withdrawn_on", -1))).alias("e"))
              .select("month_start", "resale_price", "e.*").where(F.col("as_of") <= last))
    changes = events.groupBy("month_start", "as_of").agg(
        F.sum("sign").alias("sales"),
        F.sum(F.when(F.col("resale_price").isNotNull(), F.col("sign"))).alias("priced"),
        F.sum(F.when(F.col("sign") > 0, F.col("resale_price")).otherwise(-F.col("resale_price"))).alias("total"))
    # A month without changes keeps the state of the month before it.
    states = changes.select("month_start").distinct().select(
        "month_start", F.explode(F.sequence("month_start", last, F.expr("INTERVAL 1 MONTH"))).alias("m")).select(
        "month_start", F.last_day("m").alias("as_of")).where(F.col("as_of") <= last)
    month = Window.partitionBy("month_start")
    so_far = month.orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    running = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    known = (states.join(changes, ["month_start", "as_of"], "left")
             .select("month_start", "as_of", running("sales").alias("sales"), running("priced").alias("priced"),
                     running("total").alias("total"))
             .withColumn("avg_resale_price", F.when(F.col("priced") > 0, F.col("total").cast("double") / F.col("priced"))))
    final = F.max(F.when(F.col("as_of") == last, F.col("avg_resale_price"))).over(month)
    return (known.withColumn("revision_ratio", F.try_divide(final, F.col("avg_resale_price")))
            .where(F.col("sales") > 0)
            .select("month_start", "as_of", "sales", "avg_resale_price", "revision_ratio"))


def sale_corrections(raw: DataFrame) -> DataFrame:
    """Sales withdrawn and landed again on the same day, with the old and new means.

    Rows are of one sale when all texts but area and price agree, NULL with
    NULL. A row withdrawn on or before the day it landed was never published
    and does not count.

    Only days with withdrawals can correct anything. There is one for each
    day of the calendar at most, so they go to every task, and the landings of
    other days (the first load above all) are never shuffled.
    """
    rows = raw.where(_ever_published())
    gone = rows.where(F.col("withdrawn_on").isNotNull())
    days = staged(gone.select(F.col("withdrawn_on").alias("corrected_on")).distinct())
    values = [*SALE_COLUMNS, lenient_numeric("resale_price"), lenient_numeric("floor_area_sqm")]
    old = gone.select(F.col("withdrawn_on").alias("corrected_on"), F.lit(True).alias("old"), *values)
    new = (rows.select(F.col("landed_on").alias("corrected_on"), F.lit(False).alias("old"), *values)
           .join(days, "corrected_on", "left_semi"))
    side = lambda is_old, c: F.when(F.col("old") == is_old, F.col(c))
    # Few rows are of one sale, so summing them before they meet would only fill the memory of the scan.
    return (old.unionByName(new).repartition("corrected_on", *SALE_COLUMNS).groupBy("corrected_on", *SALE_COLUMNS)
            .agg(F.count_if(F.col("old")).alias("old_rows"), F.count_if(~F.col("old")).alias("new_rows"),
                 mean_as_double(side(True, "resale_price")).alias("old_price"),
                 mean_as_double(side(False, "resale_price")).alias("new_price"),
                 F.avg(side(True, "floor_area_sqm")).alias("old_area_sqm"),
                 F.avg(side(False, "floor_area_sqm")).alias("new_area_sqm"))
            .where((F.col("old_rows") > 0) & (F.col("new_rows") > 0))
            .withColumn("price_ratio", F.try_divide("new_price", "old_price")))


_MONTH_START = """CASE WHEN regexp_full_match(month, '[0-9]{4}-(0?[1-9]|1[0-2])')
    THEN make_date(CAST(split_part(month, '-', 1) AS INT), CAST(split_part(month, '-', 2) AS INT), 1) END"""

MONTHLY_PRICE_REVISIONS_SQL = f"""
WITH sales AS (SELECT {_MONTH_START} AS month_start, landed_on, withdrawn_on,
                      TRY_CAST(resale_price AS DECIMAL(38,9)) AS price FROM resale_raw),
ends AS (SELECT last_day(CAST(m AS DATE)) AS as_of
         FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH) t(m)),
known AS (SELECT month_start, as_of, count(*) AS sales, CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_resale_price
          FROM sales JOIN ends ON as_of >= month_start AND landed_on <= as_of AND (withdrawn_on IS NULL OR withdrawn_on > as_of)
          WHERE month_start >= DATE '2025-01-01' GROUP BY ALL)
SELECT k.*, f.avg_resale_price / nullif(k.avg_resale_price, 0) AS revision_ratio
FROM known k LEFT JOIN known f ON f.month_start = k.month_start AND f.as_of = DATE '2026-12-31'"""

SALE_CORRECTIONS_SQL = f"""
WITH sales AS (SELECT {", ".join(SALE_COLUMNS)}, landed_on, withdrawn_on, TRY_CAST(resale_price AS DECIMAL(38,9)) AS price,
                      TRY_CAST(floor_area_sqm AS DOUBLE) AS area
               FROM resale_raw WHERE withdrawn_on IS NULL OR withdrawn_on > landed_on),
old AS (SELECT withdrawn_on AS corrected_on, {", ".join(SALE_COLUMNS)}, count(*) AS old_rows,
               CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS old_price, avg(area) AS old_area_sqm
        FROM sales WHERE withdrawn_on IS NOT NULL GROUP BY ALL),
new AS (SELECT landed_on AS corrected_on, {", ".join(SALE_COLUMNS)}, count(*) AS new_rows,
               CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS new_price, avg(area) AS new_area_sqm
        FROM sales GROUP BY ALL)
SELECT old.*, new_rows, new_price, new_area_sqm, new_price / nullif(old_price, 0) AS price_ratio
FROM old JOIN new ON old.corrected_on = new.corrected_on
{" ".join(f"AND old.{c} IS NOT DISTINCT FROM new.{c}" for c in SALE_COLUMNS)}"""
