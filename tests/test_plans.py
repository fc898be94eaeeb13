"""Physical plans: broadcast lookups, pruned scans, no Python in hot paths."""

from estatekit import jobs
from estatekit.plans import mart, reports
from estatekit.sources.tables import replace_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_uses_broadcast_lookups_and_no_python(spark, data_root):
    plan = _plan(jobs.fact(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_keying_has_one_window(spark, data_root):
    plan = _plan(jobs.history(spark, f"{data_root}/sf0.001"))
    assert plan.count("Window [") == 1


def test_aggregate_reports_skip_the_keying_window(spark, data_root):
    df = reports.avg_price_by_region(jobs.wide(spark, f"{data_root}/sf0.001", keyed=False))
    assert "Window" not in _plan(df)


def test_year_slicer_reaches_the_scan(spark, data_root, workdir):
    data_dir = f"{data_root}/sf0.001"
    stored = replace_table(jobs.fact(spark, data_dir), f"{workdir}/fact")
    regions, storeys = jobs.dims(spark, data_dir)
    wide = mart.wide_sales(stored, regions, storeys)
    plan = _plan(reports.avg_price_by_flat_type(wide, years=[2021]))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2021-01-01)" in plan or \
        "GreaterThanOrEqual(date,2021-01-01)" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.avg_price_by_region_job(spark, f"{data_root}/sf0.001"))
    scan = [line for line in plan.splitlines() if "resale_raw" in line and "ReadSchema" in line][0]
    for unused in ("block", "street_name", "flat_model", "lease_commence_date"):
        assert unused not in scan.split("ReadSchema")[1]


def test_stored_fact_is_in_date_order(spark, data_root, workdir):
    data_dir = f"{data_root}/sf0.001"
    towns, storeys = jobs.seeds(spark, data_dir)
    out = mart.build_mart(spark, jobs.history(spark, data_dir), towns, storeys, workdir, "2026-06-30")
    import glob
    import pyarrow.parquet as pq
    from estatekit.sources.tables import current_version
    folder = f"{workdir}/fact_resale/{current_version(spark, workdir + '/fact_resale')}"
    dates = []
    for f in sorted(glob.glob(f"{folder}/part-*.parquet")):
        dates.extend(pq.read_table(f, columns=["date"]).column("date").to_pylist())
    assert dates == sorted(dates) and len(dates) == out["fact_resale"].count()


def test_history_join_reads_buckets_in_place(spark, data_root, workdir):
    from estatekit.operators import load
    raw = jobs.raw_sales(spark, f"{data_root}/sf0.001")
    history = f"{workdir}/history"
    load.merge_insert_only(spark, history, jobs.key_snapshot(raw), "first")
    name = load.history_table(spark, history)
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        plan = load.new_rows(jobs.key_snapshot(raw), spark.table(name))._jdf.queryExecution() \
            .executedPlan().toString()
    finally:
        for k, v in saved.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "Bucketed: true" in plan
    scan_side = plan.split("SortMergeJoin")[1]
    history_branch = scan_side[scan_side.rindex("+- "):]
    assert "Exchange" not in history_branch


def test_year_slicer_prunes_the_raw_scan(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    sliced = reports.avg_price_by_flat_type(jobs.wide(spark, data_dir, years=[2021]), years=[2021])
    assert "StringStartsWith(month,2021-)" in _plan(sliced)
    full = reports.avg_price_by_flat_type(jobs.wide(spark, data_dir), years=[2021])

    def rows(df):
        return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))
    assert rows(sliced) == rows(full)
    keys = jobs.fact(spark, data_dir, years=[2021]).select("transaction_id")
    all_keys = jobs.fact(spark, data_dir).where("year(date) = 2021").select("transaction_id")
    assert sorted(keys.collect()) == sorted(all_keys.collect())
