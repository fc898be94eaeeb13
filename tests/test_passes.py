"""How often the jobs compute their costly inputs: keyed sales and the replayed history."""

import datetime as dt

import pytest

from estatekit import jobs
from estatekit.operators import keys
from estatekit.operators.revisions import sale_corrections
from estatekit.operators.values import history_by_value


@pytest.fixture
def counted(spark):
    """A counter, and a function that makes it count the rows of a table whenever they are computed."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return seen, lambda df: df.mapInArrow(count, df.schema)


@pytest.mark.parametrize("job, passes", [
    (jobs.price_outliers_job, 1), (jobs.top_sales_per_town_year_job, 1), (jobs.price_percentile_within_town_job, 1),
    (jobs.stratified_sample_sales_job, 2), (jobs.price_model_job, 0.5), (jobs.quarantine_unparseable_rows_job, 1.2)])
def test_sales_are_keyed_no_more_than_needed(spark, data_root, monkeypatch, counted, job, passes):
    seen, count = counted
    key = jobs.key_snapshot
    monkeypatch.setattr(jobs, "key_snapshot", lambda raw: count(key(raw)))
    data_dir = f"{data_root}/sf0.001"
    assert job(spark, data_dir).collect()
    assert 0 < seen.value <= passes * jobs.raw_sales(spark, data_dir).count()


def test_sales_meet_before_they_are_grouped(spark, data_root):
    """Grouping during the scan would hold nearly every row of a file in memory."""
    data_dir = f"{data_root}/sf0.001"
    for df in (jobs.repeat_sale_pairs_job(spark, data_dir), sale_corrections(jobs.raw_sales(spark, data_dir))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
        assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning")


def test_single_sales_need_no_sums(spark, data_root, monkeypatch):
    summed, staged = [], keys.staged
    monkeypatch.setattr(keys, "staged", lambda df: summed.append(staged(df)) or summed[-1])
    raw = jobs.raw_sales(spark, f"{data_root}/sf0.001")
    found = history_by_value(raw)
    assert len(summed) == 1 and summed[0].count() < raw.count() / 2 < found.count()
