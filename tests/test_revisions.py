"""Revised months, corrected sales and valuations against plain SQL and least squares."""

import numpy as np
import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from estatekit import jobs
from estatekit.functions.columns import month_date
from estatekit.operators import revisions, values
from estatekit.oracles.sql import STAGING
from estatekit.plans import valuation
from estatekit.schemas import RAW_COLUMNS
from test_columns import BASE

STATEMENTS = {
    jobs.monthly_price_revisions_job: revisions.MONTHLY_PRICE_REVISIONS_SQL,
    jobs.sale_corrections_job: revisions.SALE_CORRECTIONS_SQL,
    jobs.history_by_value_job: values.HISTORY_BY_VALUE_SQL,
    jobs.comparable_sales_job: valuation.COMPARABLE_SALES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", STATEMENTS)
def test_matches_reference_sql(spark, data_root, folder, job):
    data_dir = f"{data_root}/{folder}"
    df = job(spark, data_dir)
    problem = diff(rows_of_spark(df, df.columns), rows_of_duck(duck(data_dir), STATEMENTS[job], df.columns))
    assert problem is None, problem


def _dated(spark, rows):
    """Sale rows made up for the test, from (changed columns, landed on, withdrawn on)."""
    values = [tuple({**BASE, **changed}[c] for c in RAW_COLUMNS) + (landed, gone) for changed, landed, gone in rows]
    texts = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    return spark.createDataFrame(values, f"{texts}, l string, w string").selectExpr(
        *RAW_COLUMNS, "to_date(l) AS landed_on", "to_date(w) AS withdrawn_on")


def test_corrections_match_nulls_and_count_repeats(spark):
    raw = _dated(spark, [
        ({"flat_model": None, "resale_price": "100"}, "2025-01-02", "2025-02-01"),
        ({"flat_model": None, "resale_price": "300"}, "2025-01-02", "2025-02-01"),
        ({"flat_model": None, "resale_price": "400"}, "2025-02-01", None),
        ({"flat_model": "", "resale_price": "900"}, "2025-02-01", None),
        ({"block": "9"}, "2025-02-01", "2025-02-01"), ({"block": "9"}, "2025-02-01", None)])
    (row,) = revisions.sale_corrections(raw).collect()
    assert (row.flat_model, row.old_rows, row.new_rows, row.old_price, row.price_ratio) == (None, 2, 1, 200.0, 2.0)


def test_reformatted_sales_count_once(spark):
    raw = _dated(spark, [
        ({"floor_area_sqm": "90", "town": "BEDOK"}, "2025-01-02", "2025-02-01"),
        ({"floor_area_sqm": "90", "town": "BEDOK"}, "2025-01-02", "2025-02-01"),
        ({"floor_area_sqm": "90.0", "town": " Bedok"}, "2025-02-01", None),
        ({"floor_area_sqm": "90.0", "town": " Bedok"}, "2025-02-01", None)])
    (row,) = values.history_by_value(raw).collect()
    assert (row.town, row.floor_area_sqm, row.sales, row.history_rows) == ("BEDOK", 90.0, 2, 4)


def _dense_fit(data_dir):
    """Least squares with a column for every constant."""
    sales = duck(data_dir).sql(f"""
        SELECT town, flat_type || year(date) AS cell, ln(CAST(resale_price AS DOUBLE)) AS price, ln(floor_area_sqm) AS area,
               storey_range_min AS storey, remaining_lease_years + remaining_lease_months / 12.0 AS lease
        FROM ({STAGING}) WHERE date BETWEEN DATE '2017-01-01' AND DATE '2026-06-30' AND flat_type IS NOT NULL
        AND storey_range_min IS NOT NULL AND remaining_lease_years IS NOT NULL AND resale_price > 0
        AND floor_area_sqm > 0 AND town IN (SELECT town FROM town_lookup)""").df()
    for town, rows in sales.groupby("town"):
        cell = np.unique(rows.cell, return_inverse=True)[1]
        x = np.column_stack([rows.area, rows.storey, rows.lease, np.eye(cell.max() + 1)[cell]]).astype(float)
        if np.linalg.matrix_rank(x) == x.shape[1]:
            b = np.linalg.lstsq(x, rows.price.to_numpy(), rcond=None)[0]
            yield town, len(rows), float(b[0]), float(100 * np.expm1(b[1])), float(100 * np.expm1(b[2]))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_price_drivers_equal_a_dense_fit(spark, data_root, folder):
    df = jobs.price_drivers_job(spark, f"{data_root}/{folder}")
    assert diff(rows_of_spark(df, df.columns), list(_dense_fit(f"{data_root}/{folder}")), digits=6) is None


def test_town_with_unsettled_effects_has_no_drivers(spark):
    # Lease and storey rise together here, so no fit can tell them apart.
    rows = [("A", "4 ROOM", f"2020-0{i}-01", 80.0 + i % 3, i, 60 + i, 0, 1000 + i * i) for i in range(1, 9)]
    sales = spark.createDataFrame(rows, "town string, flat_type string, date string, floor_area_sqm double, storey_range_min "
                                        "bigint, remaining_lease_years bigint, remaining_lease_months bigint, resale_price int")
    sales = sales.selectExpr("* except (date)", "to_date(date) AS date")
    towns = spark.createDataFrame([("A",), ("A",)], "town string")
    assert valuation.price_drivers(sales, towns).count() == 0


def test_comparables_never_pair_sales(spark, data_root):
    plan = jobs.comparable_sales_job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Join") <= 2 and "NestedLoop" not in plan and "Cartesian" not in plan
