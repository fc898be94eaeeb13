"""Daily entry points: load newly landed snapshots, then rebuild the mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.operators import load
from estatekit.operators.keys import key_rows, key_snapshot_by_date
from estatekit.plans import mart
from estatekit.schemas import KEYED_COLUMNS
from estatekit.sources import landed
from estatekit.sources.seeds import load_storey_seed, load_town_seed
from estatekit.sources.tables import read_source


def daily_refresh(spark: SparkSession, lines: DataFrame, work_dir: str, town_seed: DataFrame,
                  storey_seed: DataFrame, as_of=None) -> dict[str, DataFrame]:
    """Ingest every landed file not yet loaded into ``work_dir/history``
    (insert-only, rejected files logged), then fully rebuild staging, the
    dimensions and the fact under ``work_dir/mart``. Running it again on the
    same files inserts nothing and rebuilds identical tables."""
    history = load.ingest_landed_files(spark, lines, work_dir)
    return mart.build_mart(spark, history, town_seed, storey_seed,
                           f"{work_dir.rstrip('/')}/mart", as_of=as_of)


def refresh_mart(spark: SparkSession, namespace: str, town_seed_path: str, storey_seed_path: str,
                 out_dir: str, as_of: str | dt.date | None = None,
                 history_name: str = "history") -> dict[str, DataFrame]:
    """Rebuild the mart from the history table ``history_name`` in
    ``namespace`` (a catalog database or a folder) and the two seed files.

    A table of raw sale rows is keyed on the way, as one snapshot."""
    history = read_source(spark, history_name, namespace)
    raw = "unique_id" not in history.columns
    history = key_snapshot_by_date(history) if raw else history.select(*KEYED_COLUMNS)
    return mart.build_mart(spark, history, load_town_seed(spark, town_seed_path),
                           load_storey_seed(spark, storey_seed_path), out_dir, as_of=as_of, in_order=raw)


def csv_files_in_order(spark: SparkSession, folder: str) -> list[str]:
    """The ``.csv`` files of a landing folder, by the date in their name, then name."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(root) if s.getPath().getName().endswith(".csv")]

    def order(name: str):
        m = landed.FILE_DATE.search(name)
        return (m.group(1) if m else "", name)

    return [f"{folder.rstrip('/')}/{n}" for n in sorted(names, key=order)]


def ingest_csv_folder(spark: SparkSession, folder: str, work_dir: str) -> DataFrame:
    """Load every CSV snapshot file of a landing folder not yet in the load
    log, in landing order, into the insert-only history under ``work_dir``.

    Each file is read by Spark's CSV reader with its own header (so column
    order and extra columns do not matter), landed as Parquet, keyed over its
    own rows and merged insert-only. A file lacking a required column is
    logged as rejected and loads nothing.
    """
    paths = load.load_paths(work_dir)
    load.history_table(spark, paths["history"])
    done = load.logged_sources(spark, paths["log"])
    for path in csv_files_in_order(spark, folder):
        name = path.rsplit("/", 1)[1]
        if name in done:
            continue
        try:
            rows = landed.read_csv_files(spark, path)
        except ValueError:
            load.record_load(spark, paths["log"], name, False, 0, 0)
            continue
        target = f"{paths['landed']}/landing_date={landed_day(name)}/file_name={name}"
        rows.write.mode("overwrite").parquet(target)
        snapshot = spark.read.parquet(target)
        keyed = key_rows(snapshot.withColumn("file_name", F.lit(name)), partition_cols=["file_name"])
        inserted = load.merge_insert_only(spark, paths["history"], keyed, name)
        load.record_load(spark, paths["log"], name, True, snapshot.count(), inserted)
    return load.read_history(spark, paths["history"])


def landed_day(name: str) -> str:
    m = landed.FILE_DATE.search(name)
    return dt.datetime.strptime(m.group(1), "%Y%m%d").date().isoformat() if m else "unknown"


def daily_refresh_from_folder(spark: SparkSession, folder: str, work_dir: str,
                              town_seed_path: str, storey_seed_path: str,
                              as_of=None) -> dict[str, DataFrame]:
    """The daily job over a landing folder: ingest new CSV files into history,
    then rebuild the mart under ``work_dir/mart`` as of ``as_of``."""
    history = ingest_csv_folder(spark, folder, work_dir)
    return mart.build_mart(spark, history, load_town_seed(spark, town_seed_path),
                           load_storey_seed(spark, storey_seed_path),
                           f"{work_dir.rstrip('/')}/mart", as_of=as_of)
