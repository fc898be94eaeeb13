"""Report cells kept by day, and the fact stored for two filters."""

import datetime as dt
import re

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from estatekit import jobs
from estatekit.plans import cells
from estatekit.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cells_match_reference_sql(spark, data_root, folder):
    df = jobs.report_cells_job(spark, f"{data_root}/{folder}")
    expected = rows_of_duck(duck(f"{data_root}/{folder}"), cells.REPORT_CELLS_SQL, df.columns)
    assert diff(rows_of_spark(df, df.columns), expected) is None
