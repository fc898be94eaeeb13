"""Insert-only loads into an append-only history, and a snapshot mirror.

Plain Parquet has no MERGE, so the insert-only merge is an anti join on
``unique_id`` followed by an append. Keys are deterministic, so the load is
idempotent: a retry after a failure, or a replay of the same snapshot,
inserts nothing twice. Progress is recorded in a small log table next to the
history, written after each file commits, so a stopped load resumes with the
first file not yet logged. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatekit.functions.columns import packed_texts, unpacked_texts
from estatekit.operators.keys import key_rows
from estatekit.schemas import KEYED_COLUMNS, KEYED_SCHEMA, RAW_COLUMNS
from estatekit.sources import landed
from estatekit.sources.tables import (
    current_version, data_files, ensure_table, has_data, read_table, read_text, replace_table, write_text,
)

HISTORY_SCHEMA = T.StructType(KEYED_SCHEMA.fields + [
    T.StructField("source", T.StringType()),
])

LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("rows_landed", T.LongType()),
    T.StructField("rows_inserted", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])


# History is bucketed by unique_id, so the anti join of each load reads
# history in place and shuffles only the new snapshot's keys. The bucket
# count is fixed when a history is created and kept in a file beside its rows,
# as rows are found by bucket. Each bucket is the work of one task, so a new
# history gets as many as the session has shuffle partitions, and HISTORY_BUCKETS
# at least, unless this session setting names another number.
HISTORY_BUCKETS_SETTING = "spark.estatekit.historyBuckets"
HISTORY_BUCKETS = 16


def _buckets(spark: SparkSession, history_path: str, wanted: int | None = None) -> int:
    """The bucket count of a history; the first call sets it."""
    kept = f"{history_path.rstrip('/')}/_buckets"
    stored = read_text(spark, kept)
    if stored is None:
        usual = max(HISTORY_BUCKETS, int(spark.conf.get("spark.sql.shuffle.partitions")))
        stored = str(wanted or spark.conf.get(HISTORY_BUCKETS_SETTING, str(usual)))
        write_text(spark, kept, stored)
    return int(stored)


def history_table(spark: SparkSession, history_path: str, buckets: int | None = None) -> str:
    """Register the history at ``history_path`` as a table bucketed by
    ``unique_id`` (creating it if absent) and return the table's name."""
    stored = _buckets(spark, history_path, buckets)
    name = "history_" + hashlib.md5(history_path.encode("utf-8")).hexdigest()[:16]
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in HISTORY_SCHEMA.fields)
    location = history_path.replace("'", "\\'")
    # Keys are hexadecimal text, which takes half the room in this compression.
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet OPTIONS (compression 'zstd') "
              f"CLUSTERED BY (unique_id) INTO {stored} BUCKETS LOCATION '{location}'")
    return name


def append_new_rows(spark: SparkSession, history_path: str, rows: DataFrame) -> dict[str, int]:
    """Append the rows of ``rows`` (history columns) whose ``unique_id`` the
    history lacks and return how many came from each source.

    History is read in place by bucket; only ``rows`` is shuffled, once. The
    new rows are written once and counted in the files that they added.
    """
    name = history_table(spark, history_path)
    undone = undone_loads(spark, history_path)
    before = set(data_files(spark, history_path))
    # The values move as one text beside the key, from which fingerprint and number of a row are taken afterwards.
    values = [f for f in HISTORY_SCHEMA.fields if f.name not in ("unique_id", "row_md5sum", "row_counter")]
    names = [f.name for f in values]
    fresh = (_standing(rows, undone).select("unique_id", *[F.col(c).cast("string").alias(c) for c in names])
             .select("unique_id", packed_texts(names).alias("_values"))
             .repartition(_buckets(spark, history_path), "unique_id"))
    for part in _history_parts(spark, undone, spark.table(name)) if before else []:
        fresh = new_rows(fresh, part)
    fresh = fresh.select("unique_id", F.substring_index("unique_id", "-", 1).alias("row_md5sum"),
                         F.substring_index("unique_id", "-", -1).cast("bigint").alias("row_counter"),
                         *[text.cast(f.dataType).alias(f.name) for text, f in zip(unpacked_texts("_values", names), values)])
    fresh.select(*HISTORY_SCHEMA.fieldNames()).write.insertInto(name)
    added = [f for f in data_files(spark, history_path) if f not in before]
    if not added:
        return {}
    counts = spark.read.schema(HISTORY_SCHEMA).parquet(*added).groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    return {r["source"]: int(r["n"]) for r in counts.collect()}


def new_rows(keyed: DataFrame, history: DataFrame) -> DataFrame:
    """Keyed rows whose ``unique_id`` is not in ``history``."""
    return keyed.join(history.select("unique_id"), "unique_id", "left_anti")


def merge_insert_only(spark: SparkSession, history_path: str, keyed: DataFrame,
                      source: str) -> int:
    """Append rows of ``keyed`` with unseen keys to the history table and
    return how many were inserted. Never updates or deletes."""
    rows = keyed.select(*KEYED_COLUMNS).withColumn("source", F.lit(source))
    inserted = append_new_rows(spark, history_path, rows)
    return _inserted_by(spark, history_path, [source], inserted)[source]


def _inserted_by(spark: SparkSession, history_path: str, sources: list[str], appended: dict[str, int]) -> dict[str, int]:
    """Rows that each of ``sources`` has in history, given what was just appended.

    A source that appended nothing either brought nothing new or is loaded
    again after a stop between its append and its log entry. History knows.
    """
    unsure = [s for s in sources if not appended.get(s)]
    if not unsure:
        return appended
    earlier = (stored_history(spark, history_path).where(F.col("source").isin(unsure))
               .groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect())
    return dict.fromkeys(sources, 0) | appended | {r["source"]: int(r["n"]) for r in earlier}


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    history_table(spark, history_path)
    return stored_history(spark, history_path).select(*KEYED_COLUMNS)


def undo_folder(history_path: str) -> str:
    """Where a history keeps note of the loads that were undone."""
    return f"{history_path.rstrip('/')}-undone"


def undone_loads(spark: SparkSession, history_path: str) -> dict:
    """What was undone: ``files`` maps each source to the rows it lost; ``kept``
    names the folders with rows that other files still held."""
    text = current_version(spark, undo_folder(history_path))
    return json.loads(text) if text else {"files": {}, "kept": []}


def stored_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The rows of history with their source, without those of undone loads."""
    first, *others = _history_parts(spark, undone_loads(spark, history_path),
                                    spark.read.schema(HISTORY_SCHEMA).parquet(history_path))
    for part in others:
        first = first.unionByName(part)
    return first


def _history_parts(spark: SparkSession, undone: dict, appended: DataFrame) -> list[DataFrame]:
    """The appended rows and, after an undo, those that it kept for other files."""
    kept = [spark.read.schema(HISTORY_SCHEMA).parquet(*undone["kept"])] if undone["kept"] else []
    return [_standing(rows, undone) for rows in [appended, *kept]]


def _standing(rows: DataFrame, undone: dict) -> DataFrame:
    """Rows whose source was not undone."""
    return rows.where(~F.col("source").isin(list(undone["files"]))) if undone["files"] else rows


def _log(spark: SparkSession, log_path: str) -> DataFrame:
    return ensure_table(spark, log_path, LOAD_LOG_SCHEMA)


def logged_sources(spark: SparkSession, log_path: str) -> set[str]:
    return {r["source"] for r in _log(spark, log_path).select("source").distinct().collect()}


def record_load(spark: SparkSession, log_path: str, source: str, accepted: bool,
                landed_rows: int, inserted: int) -> None:
    """Append one outcome to the load log."""
    _append_log(spark, log_path, source, accepted, landed_rows, inserted)


def _append_log(spark: SparkSession, log_path: str, source: str, accepted: bool,
                landed_rows: int, inserted: int) -> None:
    row = [(source, accepted, landed_rows, inserted, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    spark.createDataFrame(row, LOAD_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)


def landed_files_in_order(lines: DataFrame) -> list[str]:
    """File names ordered by the landing date in their name, then by name."""
    names = (lines.where(F.col("line_no") == 1).select("file_name").distinct()
             .withColumn("_d", landed.file_date(F.col("file_name")))
             .orderBy("_d", "file_name"))
    return [r["file_name"] for r in names.collect()]


def ingest_files(spark: SparkSession, lines: DataFrame, names: list[str], paths: dict) -> list[dict]:
    """Load the named landed files as one batch, in landing order.

    Files lacking a required column are recorded as rejected and load
    nothing. Accepted files are landed as Parquet snapshots, each keyed over
    its own rows; a key goes to the earliest file (by landing date, then
    name) of the batch that holds it, and is appended only if history lacks
    it. The append is one job, so a stopped batch leaves history unchanged
    and a rerun loads it whole; the log is written after the append.
    """
    if not names:
        return []
    batch = lines.where(F.col("file_name").isin(names))
    landed_rows = {r["file_name"]: int(r["row_count"])
                   for r in landed.land_snapshot_files(batch, paths["landed"]).collect()}
    inserted = {}
    if landed_rows:
        # Only the folders of this batch are read.
        snapshots = (spark.read.parquet(paths["landed"]).where(F.col("file_name").isin(list(landed_rows)))
                     .select("file_name", *RAW_COLUMNS))
        first = key_rows(snapshots, partition_cols=["file_name"]).select(*KEYED_COLUMNS, F.col("file_name").alias("source"))
        # A single file holds each key once.
        if len(landed_rows) > 1:
            order = F.struct(landed.file_date(F.col("source")), F.col("source"))
            first = first.groupBy("unique_id").agg(F.min_by(F.struct(*first.columns), order).alias("_r")).select("_r.*")
        inserted = _inserted_by(spark, paths["history"], list(landed_rows), append_new_rows(spark, paths["history"], first))
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    report = [{"source": n, "accepted": n in landed_rows,
               "rows_landed": landed_rows.get(n, 0), "rows_inserted": inserted.get(n, 0),
               "loaded_at": now} for n in names]
    spark.createDataFrame([tuple(r[f] for f in LOAD_LOG_SCHEMA.fieldNames()) for r in report],
                          LOAD_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(paths["log"])
    return report


def ingest_landed_files(spark: SparkSession, lines: DataFrame, work_dir: str) -> DataFrame:
    """Load every landed file not yet in the load log into the insert-only
    history under ``work_dir`` (``history``, ``landed``, ``load_log``), in
    landing order, and return the history. Rerunning it loads nothing new;
    a stopped run resumes with the files it had not logged."""
    paths = load_paths(work_dir)
    history_table(spark, paths["history"])
    done = logged_sources(spark, paths["log"])
    pending = [n for n in landed_files_in_order(lines) if n not in done]
    ingest_files(spark, lines, pending, paths)
    return read_history(spark, paths["history"])


def load_paths(work_dir: str) -> dict[str, str]:
    base = work_dir.rstrip("/")
    return {"history": f"{base}/history", "landed": f"{base}/landed", "log": f"{base}/load_log",
            "mirror": f"{base}/mirror"}


def load_report(spark: SparkSession, work_dir: str) -> DataFrame:
    """Rows landed and inserted per loaded file."""
    return _log(spark, load_paths(work_dir)["log"])


# -- mirror of each feed's latest snapshot -----------------------------------

def _mirror_feed_path(mirror_dir: str, feed: str) -> str:
    return f"{mirror_dir.rstrip('/')}/feed={feed}"


def apply_snapshot_to_mirror(spark: SparkSession, mirror_dir: str, feed: str,
                             keyed: DataFrame) -> DataFrame:
    """Merge one full snapshot of ``feed`` into its mirror: keys new to the
    mirror are inserted, keys the snapshot lacks are deleted, the rest stay
    as they were. The new version is committed with one pointer swap."""
    path = _mirror_feed_path(mirror_dir, feed)
    keyed = keyed.select(*KEYED_COLUMNS)
    version = _current(spark, path)
    if version and has_data(spark, f"{path}/{version}"):
        # Both sides are whole snapshots, far larger than the planner takes them for, so neither must be broadcast.
        old = read_table(spark, path, KEYED_SCHEMA).select("unique_id", F.struct(*KEYED_COLUMNS).alias("_old"))
        merged = keyed.join(old.hint("merge"), "unique_id", "left").select(
            *[F.when(F.col("_old").isNotNull(), F.col("_old")[c]).otherwise(F.col(c)).alias(c) for c in KEYED_COLUMNS])
    else:
        merged = keyed
    return replace_table(merged, path)


def _current(spark: SparkSession, path: str) -> str | None:
    from estatekit.sources.tables import current_version
    return current_version(spark, path)


def mirror_latest_snapshot(spark: SparkSession, lines: DataFrame, work_dir: str) -> DataFrame:
    """Apply every accepted file, feed by feed in date order, to a mirror
    keyed by (feed, unique_id). Files already applied (per the mirror log)
    are skipped on restart. Returns the mirror with its ``feed`` column."""
    paths = load_paths(work_dir)
    log_path = f"{paths['mirror']}/_log"
    done = logged_sources(spark, log_path)
    pending = [n for n in landed_files_in_order(lines) if n not in done]
    if pending:
        batch = lines.where(F.col("file_name").isin(pending))
        staged = f"{paths['mirror']}/_staged/{uuid.uuid4().hex[:12]}"
        key_rows(landed.read_landed_csv(batch), partition_cols=["file_name"]) \
            .write.partitionBy("file_name").parquet(staged)
        keyed = spark.read.parquet(staged)
        accepted = {r["file_name"] for r in landed.column_positions(batch)
                    .where("has_all_columns").select("file_name").collect()}
        for name in pending:
            if name in accepted:
                feed = landed.FEED.search(name).group(1)
                rows = keyed.where(F.col("file_name") == name).select(
                    *[F.col(f.name).cast(f.dataType) for f in KEYED_SCHEMA.fields])
                apply_snapshot_to_mirror(spark, paths["mirror"], feed, rows)
            _append_log(spark, log_path, name, name in accepted, 0, 0)
    return read_mirror(spark, paths["mirror"])


def read_mirror(spark: SparkSession, mirror_dir: str) -> DataFrame:
    fs_root = mirror_dir.rstrip("/")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(fs_root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    frames = []
    if fs.exists(hpath):
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if name.startswith("feed="):
                feed = name.split("=", 1)[1]
                frames.append(read_table(spark, f"{fs_root}/{name}", KEYED_SCHEMA)
                              .withColumn("feed", F.lit(feed)))
    if not frames:
        return spark.createDataFrame([], T.StructType(
            [T.StructField("feed", T.StringType())] + KEYED_SCHEMA.fields))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("feed", *KEYED_COLUMNS)


def key_files(rows: DataFrame) -> DataFrame:
    """Key parsed landed rows per file, each file as its own snapshot."""
    return key_rows(rows.select("file_name", *RAW_COLUMNS), partition_cols=["file_name"])
