"""Stored mart tables: full replacement and repeatable rebuilds."""

from estatekit import jobs
from estatekit.plans import mart


def test_build_mart_twice_gives_the_same_tables(spark, data_root, workdir):
    data_dir = f"{data_root}/sf0.001"
    towns, storeys = jobs.seeds(spark, data_dir)
    first = mart.build_mart(spark, jobs.history(spark, data_dir), towns, storeys, workdir, "2026-06-30")
    snap = {k: sorted(v.collect()) for k, v in first.items() if k != "stg_resale"}
    second = mart.build_mart(spark, jobs.history(spark, data_dir), towns, storeys, workdir, "2026-06-30")
    assert {k: sorted(v.collect()) for k, v in second.items() if k != "stg_resale"} == snap
    assert spark.table("stg_resale").count() == jobs.history(spark, data_dir).count()


def test_export_replaces_the_folder(spark, data_root, workdir):
    fact = jobs.fact(spark, f"{data_root}/sf0.001")
    path = f"{workdir}/export"
    once = sorted(mart.export_fact_by_month(fact, path).collect())
    twice = sorted(mart.export_fact_by_month(fact, path).collect())
    assert once == twice
    assert sum(r.row_count for r in twice) == fact.count()
    assert sorted(jobs.export_fact_by_month_job(spark, f"{data_root}/sf0.001").collect()) == once
