"""Insert-only loading, CSV landing and the file-by-file ingest."""

import pytest
from pyspark.sql import functions as F

from estatekit import jobs
from estatekit.operators import load
from estatekit.operators.filediff import snapshot_file_diff
from estatekit.operators.keys import key_snapshot
from estatekit.schemas import RAW_COLUMNS, RAW_SCHEMA
from estatekit.session import shared_dir
from estatekit.sources.tables import folders
from test_columns import BASE

B = tuple(BASE[c] for c in RAW_COLUMNS)
C = tuple({**BASE, "block": "202", "resale_price": "500000"}[c] for c in RAW_COLUMNS)
C2 = tuple({**BASE, "block": "202", "resale_price": "510000"}[c] for c in RAW_COLUMNS)


def test_load_sequence(spark, workdir):
    history = f"{workdir}/history"
    steps = [([B, B, C], 3), ([C, B, B], 0), ([B, B, B, C], 1), ([B, B, B, C2], 1), ([B], 0), ([], 0)]
    total = 0
    for i, (rows, inserted) in enumerate(steps):
        snap = spark.createDataFrame(rows, RAW_SCHEMA)
        assert load.merge_insert_only(spark, history, key_snapshot(snap), f"step{i}") == inserted
        total += inserted
        assert load.read_history(spark, history).count() == total
    ids = {r.unique_id.rsplit("-", 1)[1] for r in load.read_history(spark, history).collect()}
    assert ids == {"1", "2", "3"}


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, text in files.items() for i, line in enumerate(text)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


HEADER = ",".join(RAW_COLUMNS)


def test_ingest_is_idempotent_and_resumes(spark, data_root, workdir):
    lines = jobs.lines(spark, f"{data_root}/sf0.001")
    names = load.landed_files_in_order(lines)
    first = lines.where(F.col("file_name").isin(names[:3]))
    load.ingest_landed_files(spark, first, workdir)
    partial = load.read_history(spark, load.load_paths(workdir)["history"]).count()
    history = load.ingest_landed_files(spark, lines, workdir)
    full = history.count()
    assert full >= partial
    again = load.ingest_landed_files(spark, lines, workdir).count()
    assert again == full
    assert history.select("unique_id").distinct().count() == full
    fresh = load.ingest_landed_files(spark, lines, f"{workdir}-fresh")
    assert sorted(r.unique_id for r in fresh.collect()) == sorted(r.unique_id for r in history.collect())
    log = load.load_report(spark, workdir).collect()
    assert sum(r.rows_inserted for r in log) == full
    rejected = [r.source for r in log if not r.accepted]
    assert rejected, "each feed has a file without remaining_lease"


def test_mirror_never_broadcasts_a_snapshot(spark, workdir, monkeypatch):
    plans, replace = [], load.replace_table
    monkeypatch.setattr(load, "replace_table", lambda df, path: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or replace(df, path))
    for rows in ([B, B, C], [B, C, C2]):
        mirror = load.apply_snapshot_to_mirror(spark, workdir, "001", key_snapshot(spark.createDataFrame(rows, RAW_SCHEMA)))
        assert sorted(mirror.collect()) == sorted(key_snapshot(spark.createDataFrame(rows, RAW_SCHEMA)).collect())
    assert "SortMergeJoin" in plans[1] and "Broadcast" not in plans[1]


def test_new_rows_are_written_once(spark, workdir):
    """They go straight into history, without a copy beside it, and come back as they were."""
    kept = f"{shared_dir(spark)}/estatekit"
    before = folders(spark, kept)
    # Made-up values: no area, a fraction, a missing and an odd text.
    odd = [tuple({**BASE, **change}[c] for c in RAW_COLUMNS) for change in (
        {"floor_area_sqm": "x"}, {"floor_area_sqm": "0.1", "resale_price": "0"}, {"town": None}, {"town": "a|b\x01n"})]
    keyed = key_snapshot(spark.createDataFrame([B, B, *odd], RAW_SCHEMA))
    assert load.merge_insert_only(spark, f"{workdir}/history", keyed, "first") == 6
    assert sorted(map(repr, load.read_history(spark, f"{workdir}/history").collect())) == sorted(map(repr, keyed.collect()))
    assert folders(spark, kept) == before


def _csv(*rows):
    return [HEADER] + [",".join(r) for r in rows]


def test_file_diff_counts_copies_between_accepted_files(spark):
    # Made-up landed files of two feeds; the third file of feed 001 lacks a column, the fourth has no rows.
    name = "resale_prices_2026010{}_{}.csv".format
    files = {name(1, "001"): _csv(B, B, C), name(2, "001"): _csv(B, C2, C), name(3, "001"): ["month,town", "2017-01,BEDOK"],
             name(4, "001"): _csv(), name(2, "002"): _csv(B)}
    md5 = {key: key_snapshot(spark.createDataFrame([row], RAW_SCHEMA)).first().row_md5sum
           for key, row in {"b": B, "c": C, "c2": C2}.items()}
    got = {(r.file_name, r.row_md5sum): r.change for r in snapshot_file_diff(_lines(spark, files)).collect()}
    assert got == {(name(2, "001"), md5["b"]): -1, (name(2, "001"), md5["c2"]): 1, (name(4, "001"), md5["b"]): -1,
                   (name(4, "001"), md5["c"]): -1, (name(4, "001"), md5["c2"]): -1}


def test_bucket_count_stays_with_the_history(spark, workdir):
    history = f"{workdir}/history"
    rows = [tuple({**BASE, "block": str(i)}[c] for c in RAW_COLUMNS) for i in range(200)]
    keyed = key_snapshot(spark.createDataFrame(rows, RAW_SCHEMA))
    assert load.merge_insert_only(spark, history, keyed, "first") == 200
    # As a new session with another setting finds it.
    spark.sql(f"DROP TABLE {load.history_table(spark, history)}")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set(load.HISTORY_BUCKETS_SETTING, "8")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert load.merge_insert_only(spark, history, keyed, "second") == 0
    finally:
        spark.conf.unset(load.HISTORY_BUCKETS_SETTING)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_csv_folder_ingest_matches_lines_ingest(spark, data_root, workdir):
    import os
    from estatekit.pipeline import ingest_csv_folder, refresh_mart
    lines = jobs.lines(spark, f"{data_root}/sf0.001")
    folder = f"{workdir}/landing"
    os.makedirs(folder, exist_ok=True)
    # Write each landed file back out as a CSV file, line by line.
    for name in load.landed_files_in_order(lines):
        rows = lines.where(F.col("file_name") == name).orderBy("line_no").select("line").collect()
        with open(f"{folder}/{name}", "w", newline="") as fh:
            fh.write("\n".join(r.line for r in rows) + "\n")
    from_files = ingest_csv_folder(spark, folder, f"{workdir}/from-files")
    from_lines = load.ingest_landed_files(spark, lines, f"{workdir}/from-lines")
    assert sorted(r.unique_id for r in from_files.collect()) == sorted(r.unique_id for r in from_lines.collect())
    assert ingest_csv_folder(spark, folder, f"{workdir}/from-files").count() == from_files.count()
    data = f"{data_root}/sf0.001"
    out = refresh_mart(spark, f"{workdir}/from-files", f"{data}/town_lookup.parquet",
                       f"{data}/storey_bands.parquet", f"{workdir}/mart", as_of="2026-12-21")
    assert out["fact_resale"].count() > 0
