"""Edge cases of the column expressions, the keying and the mart rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from estatekit.functions import columns as C
from estatekit.operators.keys import key_snapshot
from estatekit.plans import mart
from estatekit.schemas import RAW_COLUMNS, RAW_SCHEMA, STOREY_SEED_SCHEMA, TOWN_SEED_SCHEMA

BASE = {"month": "2017-01", "town": "BEDOK", "flat_type": "4 ROOM", "block": "101A",
        "street_name": "SAMPLE ST 1", "storey_range": "04 TO 06", "floor_area_sqm": "90",
        "flat_model": "Model A", "lease_commence_date": "1985",
        "remaining_lease": "67 years 03 months", "resale_price": "450000"}

TOWNS = [(1, "ANG MO KIO", "north-east", True), (2, "BEDOK", "east", True)]
STOREYS = [(n, f"{3 * n - 2:02d} TO {3 * n:02d}",
            "Very Low" if n == 1 else "Low" if n == 2 else "Mid" if n <= 4 else "High" if n <= 7
            else "Very High") for n in range(1, 18)]


def raw(spark, *changes):
    rows = [tuple({**BASE, **c}[k] for k in RAW_COLUMNS) for c in changes]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def facts(spark, *changes, towns=TOWNS):
    regions = mart.dim_regions(spark.createDataFrame(towns, TOWN_SEED_SCHEMA))
    storeys = mart.dim_property(spark.createDataFrame(STOREYS, STOREY_SEED_SCHEMA))
    staged = mart.stage_resale(key_snapshot(raw(spark, *changes)))
    return mart.fact_resale(staged, regions, storeys, as_of="2022-06-15").collect()


def test_base_row_fact(spark):
    (row,) = facts(spark, {})
    assert row.transaction_id == "7538092eaa72cc7fed2d2e7f73df3c9a-1"
    assert row.date == dt.date(2017, 1, 1)
    assert (row.town_id, row.storey_id) == (2, 2)
    assert row.lease_value_category == "60-75 years"
    assert row.price_per_sqm == 5000.0
    assert row.price_tier == "Medium Range ($400k-$600k)"


@pytest.mark.parametrize("change,digest", [
    ({"floor_area_sqm": "90.0"}, "6d735f9310a9469a6f9925a6c445196d"),
    ({"flat_model": None}, "02a1ff050f7e143928fa1410e21a3bd9"),
    ({"flat_model": ""}, "02a1ff050f7e143928fa1410e21a3bd9"),
    ({c: None for c in RAW_COLUMNS}, "58f422b0439783eaccc97bcc232168d6"),
])
def test_fingerprints(spark, change, digest):
    (row,) = key_snapshot(raw(spark, change)).collect()
    assert row.row_md5sum == digest


@pytest.mark.parametrize("price,tier", [
    ("399999", "Budget Range (< $400k)"), ("400000", "Medium Range ($400k-$600k)"),
    ("599999", "Medium Range ($400k-$600k)"), ("600000", "High Range ($600k-$800k)"),
    ("799999", "High Range ($600k-$800k)"), ("800000", "Premium Range ($800k+)"),
    ("n.a.", "Premium Range ($800k+)"), ("450000.0", "Medium Range ($400k-$600k)"),
])
def test_price_tiers(spark, price, tier):
    (row,) = facts(spark, {"resale_price": price})
    assert row.price_tier == tier
    if price == "n.a.":
        assert row.resale_price is None and row.price_per_sqm is None
    if price == "450000.0":
        assert row.resale_price == Decimal("450000")


@pytest.mark.parametrize("lease,band", [
    ("75 years", "75+ years"), ("74 years 11 months", "60-75 years"),
    ("60 years", "60-75 years"), ("59 years 11 months", "30-60 years"),
    ("30 years", "30-60 years"), ("29 years 11 months", "0-30 years"),
    ("1 year 02 months", "0-30 years"), ("70", "0-30 years"), ("unknown", "0-30 years"),
    (None, "0-30 years"),
])
def test_lease_bands(spark, lease, band):
    (row,) = facts(spark, {"remaining_lease": lease})
    assert row.lease_value_category == band


def test_lease_parts(spark):
    df = raw(spark, {"remaining_lease": "61 years 01 month"}, {"remaining_lease": "1 year 02 months"},
             {"remaining_lease": "70"}).select(
        "remaining_lease", C.remaining_lease_years().alias("y"), C.remaining_lease_months().alias("m"),
        C.lease_years_decimal(C.remaining_lease_years(), C.remaining_lease_months()).alias("l"))
    got = {r.remaining_lease: (r.y, r.m, r.l) for r in df.collect()}
    assert got["61 years 01 month"] == (61, 1, 61.08)
    assert got["1 year 02 months"] == (None, 2, None)
    assert got["70"] == (None, 0, None)


def test_storey_join_uses_lower_bound_only(spark):
    rows = facts(spark, {"storey_range": "01 TO 05"}, {"storey_range": "06 TO 10"},
                 {"storey_range": "52 TO 54"}, {"storey_range": "10-12"})
    assert sorted((r.storey_id is None) for r in rows) == [False, False, True, True]


def test_area_edge_cases(spark):
    rows = {r.floor_area_sqm: r.price_per_sqm
            for r in facts(spark, {"floor_area_sqm": "abc"}, {"floor_area_sqm": "0"})}
    assert rows == {None: None, 0.0: None}


def test_towns_and_calendar(spark):
    rows = facts(spark, {"town": "Bedok"}, {"town": None}, {"month": "2016-12"}, {"month": "2022-07"},
                 {"month": None}, {"month": "2022-06"}, {"month": "2017-13"}, {"month": " 2022-04"},
                 {"month": "2017-1"})
    assert sorted(str(r.date) for r in rows) == [
        "2017-01-01", "2017-01-01", "2017-01-01", "2022-06-01"]
    assert sum(r.town_id is None for r in rows) == 2


def test_seed_repeats(spark):
    assert len(facts(spark, {}, towns=TOWNS + [TOWNS[1]])) == 1
    assert len(facts(spark, {}, towns=TOWNS + [(9, "BEDOK", "east", True)])) == 2


def test_month_parse(spark):
    df = spark.createDataFrame([(m,) for m in ["2017-01", "2017-1", "2017-13", "2017-00", "2018/07",
                                               " 2022-04", "2017-001", None]], "month string")
    got = {r.month: r.d for r in df.select("month", C.month_date().alias("d")).collect()}
    assert got == {"2017-01": dt.date(2017, 1, 1), "2017-1": dt.date(2017, 1, 1), "2017-13": None,
                   "2017-00": None, "2018/07": None, " 2022-04": None, "2017-001": None, None: None}


def test_lenient_casts(spark):
    (row,) = key_snapshot(raw(spark, {"lease_commence_date": "1985.0", "floor_area_sqm": "90.5"})).collect()
    assert row.lease_commence_date is None and row.floor_area_sqm == 90.5


def test_dim_date(spark):
    d = mart.dim_date(spark, "2022-06-15")
    assert d.count() == 1992
    first = d.orderBy("date").first()
    assert (first.date, first.year, first.month_number, first.month_name) == (
        dt.date(2017, 1, 1), 2017, 1, "January")
    assert mart.dim_date(spark, "2016-01-01").count() == 0


def test_mean_is_exact_for_decimals(spark):
    df = spark.createDataFrame([(Decimal("1.1"),), (Decimal("2.2"),), (None,)], "p decimal(38,9)")
    assert df.agg(C.mean_as_double("p").alias("m")).first().m == pytest.approx(1.65)
    assert df.where(F.col("p").isNull()).agg(C.mean_as_double("p").alias("m")).first().m is None
