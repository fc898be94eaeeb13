"""Laws of the keying: row count kept, keys unique and independent of layout,
and copies of a row numbered without gaps however many there are."""

import pytest
from pyspark.sql import functions as F

from estatekit import jobs
from estatekit.functions.columns import month_date
from estatekit.operators import keys
from estatekit.operators.keys import key_rows, key_snapshot
from estatekit.schemas import RAW_COLUMNS, RAW_SCHEMA
from test_columns import BASE


def _ids(df):
    return sorted(r.unique_id for r in df.select("unique_id").collect())


def test_row_count_and_unique_keys(spark, data_root):
    raw = jobs.raw_sales(spark, f"{data_root}/odd").select(*RAW_COLUMNS)
    keyed = key_snapshot(raw)
    n = raw.count()
    assert keyed.count() == n
    assert keyed.select("unique_id").distinct().count() == n


def test_keys_ignore_order_and_partitioning(spark, data_root):
    raw = jobs.raw_sales(spark, f"{data_root}/sf0.001").select(*RAW_COLUMNS)
    a = _ids(key_snapshot(raw))
    b = _ids(key_snapshot(raw.repartition(7).orderBy(F.rand(3))))
    assert a == b


def test_copies_and_variants_share_one_sequence(spark, monkeypatch):
    # A made-up snapshot: one sale 2,000 times, and the same fingerprint from a NULL and an empty text.
    monkeypatch.setattr(keys, "CHUNK_ROWS", 7)
    row = lambda **texts: tuple({**BASE, **texts}[c] for c in RAW_COLUMNS)
    rows = [row()] * 2000 + [row(flat_model=None)] * 20 + [row(flat_model="")] * 30 + [row(block=str(i)) for i in range(50)]
    keyed = key_snapshot(spark.createDataFrame(rows, RAW_SCHEMA).repartition(5)).collect()
    numbers = {}
    for r in keyed:
        numbers.setdefault(r.row_md5sum, []).append(r.row_counter)
    assert sorted(map(len, numbers.values())) == [1] * 50 + [50, 2000]
    assert all(sorted(n) == list(range(1, len(n) + 1)) for n in numbers.values())
    assert {r.row_counter for r in keyed if r.flat_model is None} == set(range(1, 21))


def test_rows_move_once_to_be_numbered(spark):
    rows = [tuple({**BASE, "block": str(i % 40)}[c] for c in RAW_COLUMNS) for i in range(60)]
    keyed = key_snapshot(spark.createDataFrame(rows, RAW_SCHEMA))
    assert keyed._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert keyed.select("unique_id").distinct().count() == 60


def test_odd_texts_survive_keying(spark):
    # Made-up texts with separators, control characters, NULLs and empty texts.
    odd = ["a|b", "|", "", None, "\x01", "\x01n", "\x01b|", "é\n|\x01a"]
    rows = [tuple({**BASE, "town": a, "street_name": b}[c] for c in RAW_COLUMNS) for a in odd for b in odd]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    keyed = key_snapshot(raw).select("town", "street_name").collect()
    assert sorted(map(repr, keyed)) == sorted(map(repr, raw.select("town", "street_name").collect()))


def test_per_file_keying(spark):
    rows = [("a",) + tuple(BASE[c] for c in RAW_COLUMNS)] * 2 + [("b",) + tuple(BASE[c] for c in RAW_COLUMNS)]
    df = spark.createDataFrame(rows, "file_name string, " + ", ".join(f"{c} string" for c in RAW_COLUMNS))
    got = sorted((r.file_name, r.row_counter) for r in key_rows(df, partition_cols=["file_name"]).collect())
    assert got == [("a", 1), ("a", 2), ("b", 1)]


def test_ranges_are_written_out_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(keys, "CHUNK_ROWS", 7)
    ranges = spark.createDataFrame([("a", 1, 50), ("b", 3, 3)], "k string, lo long, hi long")
    got = sorted((r.k, r.n) for r in keys.numbered_rows(ranges, ["k"], "lo", "hi", "n").collect())
    assert got == [("a", i) for i in range(1, 51)] + [("b", 3)]


@pytest.mark.parametrize("chunk", [100_000, 7])
def test_rows_keyed_by_date_lie_in_order(spark, monkeypatch, chunk):
    monkeypatch.setattr(keys, "CHUNK_ROWS", chunk)
    # Made-up months and towns; those with separators share fingerprints with others.
    texts = [(f"20{17 + i % 9}-{1 + i % 12:02}", "A") for i in range(300)] + [("2018-3", "A")] * 40 + [
        (None, "A"), ("", "A"), ("2017-01|A", "B"), ("2017-01", "A|B"), ("2017-01", "A|B")]
    raw = spark.createDataFrame([tuple({**BASE, "month": m, "town": t}[c] for c in RAW_COLUMNS) for m, t in texts], RAW_SCHEMA)
    by_date = keys.key_snapshot_by_date(raw)
    if chunk > 40:
        assert by_date._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted(map(repr, by_date.collect())) == sorted(map(repr, key_snapshot(raw).collect()))
    tasks = (by_date.select(F.spark_partition_id().alias("task"), month_date().alias("date")).where("date is not null")
             .groupBy("task").agg(F.min("date").alias("first"), F.max("date").alias("last")).orderBy("task").collect())
    assert all(a["last"] <= b["first"] for a, b in zip(tasks, tasks[1:]))


def test_reports_need_no_shuffle_for_keys(spark, data_root):
    keyless = jobs.history(spark, f"{data_root}/odd", keyed=False)
    keyed = jobs.history(spark, f"{data_root}/odd")
    assert keyless.dtypes == keyed.dtypes
    texts = [c for c in keyed.columns if c in RAW_COLUMNS]
    assert keyless.select(texts).exceptAll(keyed.select(texts)).isEmpty() and keyless.count() == keyed.count()
    assert "Exchange" not in keyless._jdf.queryExecution().executedPlan().toString()


def test_keys_are_never_broadcast(spark, data_root):
    plan = jobs.withdrawn_sales_job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
