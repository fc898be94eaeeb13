"""Undoing loads: history must equal one that never saw the undone files."""

import datetime as dt

import pytest

from compare import diff
from estatekit.operators import load, undo
from estatekit.schemas import RAW_COLUMNS
from test_load import HEADER, _lines


def _sale(block, price="450000"):
    return f"2017-01,BEDOK,4 ROOM,{block},ST 1,04 TO 06,90,Model A,1985,67 years,{price}"


# Made-up landed files: sale 2 stands in all accepted ones, sale 3 twice in the second, sale 5 only in the last.
FILES = {
    "resale_prices_20260101_001.csv": [HEADER, _sale(1), _sale(2)],
    "resale_prices_20260102_001.csv": [HEADER, _sale(2), _sale(3), _sale(3), _sale(4)],
    "resale_prices_20260103_001.csv": ["month,town", "2017-01,BEDOK"],
    "resale_prices_20260104_001.csv": [HEADER, _sale(2), _sale(3), _sale(5)],
}


def _history(spark, work):
    rows = load.stored_history(spark, load.load_paths(work)["history"])
    return sorted((r.block, r.row_counter, r.source[14:22]) for r in rows.collect())


def test_rows_of_an_undone_file_leave_unless_another_holds_them(spark, workdir):
    lines = _lines(spark, FILES)
    load.ingest_landed_files(spark, lines, workdir)
    assert undo.undo_load(spark, workdir, [dt.date(2026, 1, 3), dt.date(2020, 1, 1)]) == 0
    assert undo.undo_load(spark, workdir, [dt.date(2026, 1, 2)]) == 2
    left = [("1", 1, "20260101"), ("2", 1, "20260101"), ("3", 1, "20260104"), ("5", 1, "20260104")]
    assert _history(spark, workdir) == left
    assert undo.undo_load(spark, workdir, [dt.date(2026, 1, 2)]) == 0
    load.ingest_landed_files(spark, lines, workdir)
    assert _history(spark, workdir) == left
    # A later file brings sale 4 again, and the row kept for the fourth file goes with it.
    more = _lines(spark, {**FILES, "resale_prices_20260105_001.csv": [HEADER, _sale(4), _sale(1)]})
    load.ingest_landed_files(spark, more, workdir)
    assert _history(spark, workdir) == sorted([*left, ("4", 1, "20260105")])
    assert undo.undo_load(spark, workdir, [dt.date(2026, 1, 4)]) == 2
    assert _history(spark, workdir) == [("1", 1, "20260101"), ("2", 1, "20260101"), ("4", 1, "20260105")]
    assert [r.rows_removed for r in undo.undo_report(spark, workdir).orderBy("file_name").collect()] == [2, 2]
