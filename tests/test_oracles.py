"""Every job with a reference statement returns the same rows as DuckDB."""

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from estatekit import jobs
from estatekit.oracles import oracle_queries

# Query name -> job; the streaming jobs are exercised elsewhere.
JOBS = {
    name: getattr(jobs, f"{name}_job")
    for name in oracle_queries()
    if hasattr(jobs, f"{name}_job")
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    df = JOBS[name](spark, data_dir)
    cols = df.columns
    problem = diff(rows_of_spark(df, cols), rows_of_duck(duck(data_dir), oracle_queries()[name], cols))
    assert problem is None, problem
