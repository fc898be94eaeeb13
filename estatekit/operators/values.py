"""History by what sales say, not by how they are written.

The row fingerprint hashes raw text, so a snapshot that writes ``90`` as
``90.0`` brings all its sales into history a second time. Comparing values
instead shows how many sales there really were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatekit.functions.columns import fingerprint, lenient_numeric, month_date
from estatekit.operators.keys import split_repeated
from estatekit.oracles.sql import _PEAKS, FINGERPRINT, MONTH_DATE

TEXTS = ["town", "flat_type", "block", "street_name", "storey_range", "flat_model", "remaining_lease"]
VALUES = ["date", "town", "flat_type", "block", "street_name", "storey_range", "floor_area_sqm", "flat_model",
          "lease_commence_date", "remaining_lease", "resale_price"]


def history_by_value(raw: DataFrame, first_day: str = "2025-01-02", last_day: str = "2026-12-31") -> DataFrame:
    """One row per group of sales with equal values that was published between the two days.

    Texts are compared without outer spaces and in upper case, numbers and
    months by value; what does not parse or is empty counts as NULL, and NULL
    equals NULL. ``sales`` is the largest number of the group's rows published
    together on one day, ``history_rows`` how many rows the insert-only
    history of daily snapshots keeps for them.

    Both are peaks of running sums, over the group and over each of its
    fingerprints. Rows are summed per fingerprint and day before they meet.
    Most sales are the only ones of their group, which needs no sums.
    """
    first, last = (F.lit(dt.date.fromisoformat(d)) for d in (first_day, last_day))
    year = F.col("lease_commence_date").try_cast("double")
    values = {"date": month_date(), **{c: F.nullif(F.upper(F.trim(c)), F.lit("")) for c in TEXTS},
              "floor_area_sqm": lenient_numeric("floor_area_sqm"), "resale_price": lenient_numeric("resale_price"),
              "lease_commence_date": F.when(year == F.floor(year), year.try_cast("bigint"))}
    start = F.greatest("landed_on", first)
    rows = raw.where((F.col("landed_on") <= last) & (F.col("withdrawn_on").isNull() | (F.col("withdrawn_on") > start)))
    alone, rows = split_repeated(rows, ["landed_on", "withdrawn_on"], F.xxhash64(*[values[c] for c in VALUES if c != "floor_area_sqm"]))
    one = F.lit(1).cast("bigint")
    alone = alone.select(*[values[c].alias(c) for c in VALUES], one.alias("sales"), one.alias("history_rows"))
    events = F.array(F.struct(start.alias("day"), F.lit(1).alias("delta")),
                     F.struct(F.col("withdrawn_on").alias("day"), F.lit(-1).alias("delta")))
    changes = (rows.select(*[values[c].alias(c) for c in VALUES], fingerprint().alias("written"), F.explode(events).alias("e"))
               .where(F.col("e.day") <= last)
               .groupBy(*VALUES, "written", F.col("e.day").alias("day")).agg(F.sum("e.delta").alias("delta")))
    # Rows of one day count together, so the window is a range of days.
    days = F.datediff("day", first)
    so_far = lambda *group: Window.partitionBy(*group).orderBy(days).rangeBetween(Window.unboundedPreceding, 0)
    peaks = (changes.withColumn("of_value", F.sum("delta").over(so_far(*VALUES)))
            .withColumn("as_written", F.sum("delta").over(so_far(*VALUES, "written")))
            .groupBy(*VALUES, "written").agg(F.max("of_value").alias("of_value"), F.max("as_written").alias("as_written"))
            .groupBy(*VALUES).agg(F.max("of_value").alias("sales"), F.sum("as_written").alias("history_rows")))
    return alone.unionByName(peaks)


_TEXT_VALUES = ", ".join(f"nullif(upper(trim({c}, ' ')), '') AS {c}" for c in TEXTS)

HISTORY_BY_VALUE_SQL = f"""{_PEAKS}
, valued AS (SELECT {MONTH_DATE} AS date, {_TEXT_VALUES}, TRY_CAST(floor_area_sqm AS DOUBLE) AS floor_area_sqm,
                    CASE WHEN TRY_CAST(lease_commence_date AS DOUBLE) = floor(TRY_CAST(lease_commence_date AS DOUBLE))
                         THEN CAST(TRY_CAST(lease_commence_date AS DOUBLE) AS BIGINT) END AS lease_commence_date,
                    TRY_CAST(resale_price AS DECIMAL(38,9)) AS resale_price, {FINGERPRINT} AS written,
                    greatest(landed_on, DATE '2025-01-02') AS landed_on, withdrawn_on
             FROM resale_raw WHERE landed_on <= DATE '2026-12-31')
, named AS (SELECT *, CAST(({", ".join(VALUES)}) AS VARCHAR) AS g FROM valued WHERE withdrawn_on IS NULL OR withdrawn_on > landed_on)
, daily AS (SELECT a.g, a.landed_on, count(DISTINCT b.rowid_) AS n
            FROM (SELECT DISTINCT g, landed_on FROM named) a JOIN (SELECT *, row_number() OVER () AS rowid_ FROM named) b
              ON a.g = b.g AND b.landed_on <= a.landed_on AND (b.withdrawn_on IS NULL OR b.withdrawn_on > a.landed_on)
            GROUP BY ALL)
, peaks AS (SELECT g, max(n) AS sales FROM daily GROUP BY g)
, kept AS (SELECT row_md5sum AS written, max(hi) AS n FROM steps GROUP BY ALL)
, held AS (SELECT g, sum(n) AS history_rows FROM (SELECT DISTINCT g, written FROM named) JOIN kept USING (written) GROUP BY g)
SELECT DISTINCT {", ".join(VALUES)}, sales, history_rows FROM named JOIN peaks USING (g) JOIN held USING (g)"""
