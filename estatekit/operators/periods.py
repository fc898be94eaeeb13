"""Publication periods: from when to when each sale stood in a feed's snapshots.

Insert-only history forgets when a sale was withdrawn. Here every keyed sale
of a feed has one row for each unbroken run of snapshots that held it, dated
by the snapshots. The rows valid on a file's date are that file's sales, so
any published snapshot can be read back from one table.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatekit.operators.keys import key_rows
from estatekit.operators.load import landed_files_in_order
from estatekit.schemas import KEYED_COLUMNS, KEYED_SCHEMA
from estatekit.sources import landed
from estatekit.sources.tables import current_version, point_to

PERIODS_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), *KEYED_SCHEMA.fields,
    T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType())])

# How the table is stored: each load adds a folder with the periods it ended
# (ended=true) and all that were open after it (ended=false).
STORED_SCHEMA = T.StructType(PERIODS_SCHEMA.fields + [
    T.StructField("load", T.StringType()), T.StructField("ended", T.BooleanType())])


def read_periods(spark: SparkSession, path: str) -> DataFrame:
    """All periods of the table at ``path``; ``valid_to`` is NULL while one is open."""
    state = _state(spark, path)
    if not state["loads"]:
        return spark.createDataFrame([], PERIODS_SCHEMA)
    ended = (spark.read.schema(STORED_SCHEMA).parquet(path)
             .where(F.col("ended") & F.col("load").isin(state["loads"])).select(*PERIODS_SCHEMA.fieldNames()))
    return ended.unionByName(_open_periods(spark, path, state))


def _state(spark: SparkSession, path: str) -> dict:
    """Files applied so far, with whether they were accepted, and the folders that make up the table."""
    text = current_version(spark, path)
    return json.loads(text) if text else {"files": {}, "loads": []}


def publication_periods(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Apply all landed files that the table at ``path`` has not seen and return its periods.

    Files of a feed follow each other by the date in their names; those that
    lack a required column are noted and skipped. A new file only meets the
    open periods: it prolongs those of sales it holds, ends the others on its
    date and opens new ones. Ended periods are never read or written again. A
    file that is older than one already applied makes the table start afresh
    from all files of ``lines``.

    The table changes when a small file names its new folders, so a stopped
    run leaves it as it was.
    """
    state = _state(spark, path)
    names = [n for n in landed_files_in_order(lines) if n not in state["files"]]
    if not names:
        return read_periods(spark, path)
    accepted = {r["file_name"] for r in landed.accepted_files(lines.where(F.col("file_name").isin(names))).collect()}
    newest = {}
    for name in (n for n, ok in state["files"].items() if ok):
        newest[_feed(name)] = max(_day(name), newest.get(_feed(name), ""))
    if any(_day(n) <= newest.get(_feed(n), "") for n in accepted):
        names = landed_files_in_order(lines)
        accepted |= {n for n in names if state["files"].get(n)}
        state = {"files": {}, "loads": []}
    load = uuid.uuid4().hex
    if accepted:
        runs = _runs(_open_periods(spark, path, state), lines, [n for n in names if n in accepted])
        (runs.withColumn("ended", F.col("valid_to").isNotNull())
         .write.partitionBy("ended").parquet(f"{path.rstrip('/')}/load={load}"))
        state["loads"].append(load)
    state["files"] |= {n: n in accepted for n in names}
    point_to(spark, path, json.dumps(state))
    return read_periods(spark, path)


def _open_periods(spark: SparkSession, path: str, state: dict) -> DataFrame:
    """The open periods after the last load that ``state`` names."""
    if not state["loads"]:
        return spark.createDataFrame([], PERIODS_SCHEMA)
    return (spark.read.schema(STORED_SCHEMA).parquet(path)
            .where(~F.col("ended") & (F.col("load") == state["loads"][-1])).select(*PERIODS_SCHEMA.fieldNames()))


def _feed(name: str) -> str:
    return landed.FEED.search(name).group(1)


def _day(name: str) -> str:
    return landed.FILE_DATE.search(name).group(1)


def _runs(open_periods: DataFrame, lines: DataFrame, names: list[str]) -> DataFrame:
    """Periods after the accepted files ``names``, in landing order, on top of the open ones.

    Open periods stand for a file before all others (step 0). The steps of a
    sale minus their own numbering stay the same along an unbroken run.
    """
    spark = lines.sparkSession
    steps: dict[str, list[str]] = {}
    for name in names:
        steps.setdefault(_feed(name), []).append(name)
    files = spark.createDataFrame([(n, feed, i + 1) for feed, of_feed in steps.items() for i, n in enumerate(of_feed)],
                                  "file_name string, feed string, step int")
    # The date on which a run that ends with a step is over: that of the feed's next file.
    ends = spark.createDataFrame([(feed, i, _day(n)) for feed, of_feed in steps.items() for i, n in enumerate(of_feed)],
                                 "feed string, last int, day string").select(
        "feed", "last", F.to_date("day", "yyyyMMdd").alias("valid_to"))
    keyed = (key_rows(landed.read_landed_csv(lines.where(F.col("file_name").isin(names))), partition_cols=["file_name"])
             .join(files, "file_name")
             .select("feed", *KEYED_COLUMNS, landed.file_date(F.col("file_name")).alias("valid_from"), "step"))
    held = open_periods.drop("valid_to").withColumn("step", F.lit(0)).unionByName(keyed)
    sale = ["feed", "unique_id"]
    numbered = held.withColumn("run", F.col("step") - F.row_number().over(Window.partitionBy(*sale).orderBy("step")))
    runs = numbered.groupBy(*sale, "run").agg(
        *[F.first(c).alias(c) for c in KEYED_COLUMNS if c != "unique_id"],
        F.min("valid_from").alias("valid_from"), F.max("step").alias("last"))
    return runs.join(ends, ["feed", "last"], "left").select(*PERIODS_SCHEMA.fieldNames())
