"""Report slicers and the batch answering of dashboard requests."""

import pytest
from pyspark.sql import functions as F

from compare import diff, duck, rows_of_duck, rows_of_spark
from estatekit import jobs
from estatekit.oracles.sql import MEAN_PRICE, with_wide
from estatekit.plans import reports

REPORTS = {
    "avg_price_by_flat_type": (jobs.avg_price_by_flat_type_job, "flat_type"),
    "avg_price_by_remaining_lease": (jobs.avg_price_by_remaining_lease_job,
                                     "flat_type, lease_value_category"),
    "avg_price_by_region": (jobs.avg_price_by_region_job, "region"),
    "avg_price_by_location_and_type": (jobs.avg_price_by_location_and_type_job,
                                       "region, town, flat_type"),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_sliced_reports(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    fn, keys = REPORTS[name]
    got = fn(spark, data_dir, years=[2021], flat_types=["4 ROOM"])
    sql = with_wide(f"SELECT {keys}, {MEAN_PRICE} AS avg_resale_price FROM wide "
                    f"WHERE year = 2021 AND flat_type = '4 ROOM' GROUP BY {keys}")
    cols = got.columns
    assert diff(rows_of_spark(got, cols), rows_of_duck(duck(data_dir), sql, cols)) is None
    assert got.count() > 0


def test_drilldown_levels(spark, data_root):
    wide = jobs.wide(spark, f"{data_root}/sf0.01")
    rows = reports.avg_price_drilldown(wide, years=[2021], flat_types=["4 ROOM"]).collect()
    assert {r.level for r in rows} == {"region", "town"}
    assert all(r.town is None for r in rows if r.level == "region")
    sliced = wide.where((F.col("year") == 2021) & (F.col("flat_type") == "4 ROOM"))
    for r in rows:
        if r.level == "region" and r.region is not None:
            ref = sliced.where(F.col("region") == r.region).agg(
                (F.sum("resale_price").cast("double") / F.count("resale_price")).alias("m")).first().m
            assert r.avg_resale_price == pytest.approx(ref)


def test_case_sensitive_slicer(spark, data_root):
    wide = jobs.wide(spark, f"{data_root}/sf0.01")
    lower = reports.avg_price_by_flat_type(wide, flat_types=["4 room"]).collect()
    upper = reports.avg_price_by_flat_type(wide, flat_types=["4 ROOM"]).collect()
    assert [r.flat_type for r in lower] in ([], ["4 room"])
    assert [r.flat_type for r in upper] == ["4 ROOM"]


def test_requests_edge_cases(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    wide = jobs.wide(spark, data_dir)
    # Made-up requests: unknown region, a year without sales, repeated types.
    req = spark.createDataFrame([
        (1, "drilldown", [2021], None, "North"),
        (2, "by_flat_type", [2031], None, None),
        (3, "by_flat_type", [2021], ["4 ROOM", "4 ROOM"], None),
        (4, "drilldown", None, [], "west"),
        (5, "unknown_report", None, None, None),
    ], "request_id long, report string, years array<int>, flat_types array<string>, region string")
    out = reports.answer_report_requests(wide, req).collect()
    by_id = {}
    for r in out:
        by_id.setdefault(r.request_id, []).append(r)
    assert 1 not in by_id and 2 not in by_id and 5 not in by_id
    assert len(by_id[3]) == 1 and by_id[3][0].flat_type == "4 ROOM"
    assert all(r.region == "west" and r.town is not None for r in by_id[4])
