"""Report cells: the sums and counts that every price report can be made from.

All dashboard reports average prices over some of year, region, town, flat
type and lease band. One stored row for each combination answers them all,
and a day's load only has to add the rows it inserted.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.oracles.sql import _PEAKS, DIM_REGIONS, QUERIES, fact, staging
from estatekit.schemas import PRICE_TYPE
from estatekit.sources.tables import current_version, point_to

CELL = ["year", "region", "town", "flat_type", "lease_value_category"]


def update_cells(inserted: DataFrame, path: str, through: dt.date) -> DataFrame:
    """Add the rows of days not yet in the cells at ``path``, up to ``through``, and return the cells.

    ``inserted`` are wide sales with the day that inserted each into history
    in ``loaded_on``. The cells change when a small file names their new
    version together with its last day, so a stopped run adds nothing and a
    day is never added twice. ``updated_on`` is the last day that added a row
    to the cell.
    """
    spark = inserted.sparkSession
    state = _state(spark, path)
    new = inserted.where(F.col("loaded_on") <= F.lit(through))
    if state:
        if state["through"] >= str(through):
            return read_cells(spark, path)
        new = new.where(F.col("loaded_on") > F.lit(dt.date.fromisoformat(state["through"])))
    cells = new.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("sales"), F.count("resale_price").alias("priced_sales"),
        F.sum("resale_price").cast(PRICE_TYPE).alias("total_resale_price"), F.max("loaded_on").alias("updated_on"))
    if state:
        cells = read_cells(spark, path).unionByName(cells).groupBy(*CELL).agg(
            F.sum("sales").alias("sales"), F.sum("priced_sales").alias("priced_sales"),
            F.sum("total_resale_price").cast(PRICE_TYPE).alias("total_resale_price"), F.max("updated_on").alias("updated_on"))
    version = uuid.uuid4().hex
    cells.write.parquet(f"{path.rstrip('/')}/{version}")
    point_to(spark, path, json.dumps({"version": version, "through": str(through)}))
    return read_cells(spark, path)


def _state(spark: SparkSession, path: str) -> dict | None:
    text = current_version(spark, path)
    return json.loads(text) if text else None


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """The current cells at ``path``."""
    return spark.read.parquet(f"{path.rstrip('/')}/{_state(spark, path)['version']}")


def average_price(cells: DataFrame, *by: str) -> DataFrame:
    """Mean resale price per combination of ``by``, as a report over the sales themselves gives it."""
    return cells.groupBy(*by).agg(
        (F.sum("total_resale_price").cast("double") / F.sum("priced_sales")).alias("avg_resale_price"))


REPORT_CELLS_SQL = f"""{_PEAKS}
, keys AS (SELECT row_md5sum, day, unnest(generate_series(CAST(lo AS BIGINT), CAST(hi AS BIGINT))) AS row_counter
           FROM steps WHERE hi >= lo)
, days AS (SELECT row_md5sum || '-' || CAST(row_counter AS VARCHAR) AS transaction_id, day FROM keys)
, sales AS (SELECT f.*, r.region, r.town FROM ({fact(staging(QUERIES['replay_daily_snapshots']))}) f
            LEFT JOIN ({DIM_REGIONS}) r ON f.town_id = r.town_id)
SELECT CAST(year(date) AS INTEGER) AS year, region, town, flat_type, lease_value_category, count(*) AS sales,
       count(resale_price) AS priced_sales, CAST(sum(resale_price) AS DECIMAL(38,9)) AS total_resale_price, max(day) AS updated_on
FROM sales JOIN days USING (transaction_id) GROUP BY ALL"""
