"""Take bad snapshots back out of the insert-only history.

A file that should never have been published leaves rows in history for good,
as later loads only insert. Undoing its load removes them, except for sales
that another loaded file holds too: those stay and count as that file's.

Nothing stored is rewritten. History keeps a small note of the undone files,
and every reader passes over their rows. The few rows that stay are stored
beside it, and one new note brings both into force, so a stopped undo leaves
history as it was.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.operators import load
from estatekit.operators.keys import add_fingerprint, key_rows
from estatekit.schemas import KEYED_COLUMNS, RAW_COLUMNS
from estatekit.sources import landed
from estatekit.sources.tables import point_to


def undo_load(spark: SparkSession, work_dir: str, dates: Iterable[dt.date]) -> int:
    """Undo all files that landed on ``dates`` and return how many rows history lost.

    ``work_dir`` is that of :func:`load.ingest_landed_files`, and the landing
    date is the one in a file's name. Afterwards history equals a load of the
    remaining files alone. Undone files stay in the load log, so they are not
    loaded again. Rejected files, dates without files and files undone before
    change nothing. One writer at a time is assumed.
    """
    paths = load.load_paths(work_dir)
    undone = load.undone_loads(spark, paths["history"])
    log = load.load_report(spark, work_dir).where("accepted").select(F.col("source").alias("file_name")).distinct()
    standing = log.where(~F.col("file_name").isin(list(undone["files"]))) if undone["files"] else log
    of_dates = landed.file_date(F.col("file_name")).isin(list(dates))
    names = sorted(r["file_name"] for r in standing.where(of_dates).collect())
    if not names:
        return 0
    lost = load.stored_history(spark, paths["history"]).where(F.col("source").isin(names))
    folder = f"{load.undo_folder(paths['history'])}/kept-{uuid.uuid4().hex}"
    _still_held(spark, lost, standing.where(~of_dates), paths["landed"]).write.parquet(folder)
    kept = spark.read.schema(load.HISTORY_SCHEMA).parquet(folder)
    removed = {r["source"]: r["n"] for r in load.new_rows(lost, kept).groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    note = {"files": undone["files"] | {n: removed.get(n, 0) for n in names}, "kept": [*undone["kept"], folder]}
    point_to(spark, load.undo_folder(paths["history"]), json.dumps(note))
    return sum(removed.values())


def undo_report(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every undone file and how many rows history lost with it."""
    files = load.undone_loads(spark, load.load_paths(work_dir)["history"])["files"]
    return spark.createDataFrame(sorted(files.items()), "file_name string, rows_removed bigint")


def _still_held(spark: SparkSession, lost: DataFrame, files: DataFrame, landing_dir: str) -> DataFrame:
    """Rows of history for the keys of ``lost`` that the landed ``files`` hold, each from the earliest of them.

    A key numbers the equal rows of its file, so only rows that share a
    fingerprint with a lost one are keyed again.
    """
    rows = add_fingerprint(spark.read.parquet(landing_dir).join(files, "file_name", "left_semi").select("file_name", *RAW_COLUMNS))
    keyed = key_rows(rows.join(lost.select("row_md5sum"), "row_md5sum", "left_semi"), partition_cols=["file_name"])
    order = F.struct(landed.file_date(F.col("file_name")), F.col("file_name"))
    row = F.struct(*KEYED_COLUMNS, F.col("file_name").alias("source"))
    return (keyed.join(lost.select("unique_id"), "unique_id", "left_semi")
            .groupBy("unique_id").agg(F.min_by(row, order).alias("_r")).select("_r.*"))
