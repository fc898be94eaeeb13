"""Stable, duplicate-preserving keys for keyless sale rows.

A raw sale row has no key and identical rows are genuine repeat sales, so a
row is keyed by the MD5 fingerprint of its eleven texts plus its occurrence
number among the rows sharing that fingerprint: ``<md5>-<n>``. Keys are
deterministic, so loading the same snapshot twice yields the same keys and an
insert-only merge treats the replay as a no-op.

The rows move once, dealt out by a hash of their texts, and are numbered where
they meet. Rows with very many copies would all meet in one task. They are
found beforehand and take another way: equal rows are counted, which collapses
them before they move, and their numbers are written out in chunks dealt over
all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatekit.functions.columns import fingerprint, joined_texts, lenient_numeric, month_date, packed_texts, unpacked_texts
from estatekit.schemas import KEYED_COLUMNS, KEYED_SCHEMA, RAW_COLUMNS, TYPED_COLUMNS
from estatekit.sources.tables import staged

# Numbers that one task writes out at a time.
CHUNK_ROWS = 100_000


def add_fingerprint(df: DataFrame, cols: Sequence[str] = RAW_COLUMNS,
                    name: str = "row_md5sum") -> DataFrame:
    """Add the row fingerprint over ``cols``."""
    return df.withColumn(name, fingerprint(cols))


def numbered_rows(df: DataFrame, key: Sequence[str], first: str, last: str, number: str) -> DataFrame:
    """Repeat every row for each ``number`` from its ``first`` to its ``last``.

    Ranges are cut into chunks, which are dealt over the tasks by ``key`` and
    chunk before they are written out, so a long range is the work of many.
    """
    step = F.lit(CHUNK_ROWS).cast("bigint")
    chunks = df.withColumn("_chunk", F.explode(F.sequence(
        F.col(first).cast("bigint"), F.col(last).cast("bigint"), step)))
    end = F.least(F.col("_chunk") + step - 1, F.col(last).cast("bigint"))
    return (chunks.repartition(*key, "_chunk")
            .withColumn(number, F.explode(F.sequence(F.col("_chunk"), end))).drop("_chunk"))


def number_copies(df: DataFrame, partition_cols: Sequence[str] = (), in_order: bool = False, task: str | None = None,
                  tasks: int | None = None) -> DataFrame:
    """Add ``row_md5sum``, and in ``row_counter`` number the rows sharing it and ``partition_cols`` 1..k.

    Rows are numbered in the order of their texts, so rows that differ but
    share a fingerprint are numbered deterministically; identical rows are
    interchangeable. The row count never changes. Returns ``partition_cols``,
    the raw columns and the two new ones. With ``in_order``, each task's rows come
    after those of the task before it in the order of ``partition_cols``. With ``task``, one of these
    columns names the one of ``tasks`` tasks that gets the row.
    """
    kept = [*partition_cols, *RAW_COLUMNS]
    rows = df.select(*kept, F.xxhash64(*partition_cols, joined_texts()).alias("_place"))
    common = _common(rows)
    # The texts move as one, and the fingerprint is added afterwards, so that little has to move.
    near = rows.where(~F.col("_place").isin(common)) if common else rows
    near = near.select("_place", *partition_cols, packed_texts().alias("_texts"))
    if task:
        near = near.repartitionById(tasks, task)
    else:
        near = near.repartitionByRange(*partition_cols, "_place") if in_order else near.repartition("_place")
    near = add_fingerprint(near.select("_place", *partition_cols, *unpacked_texts("_texts")))
    within = Window.partitionBy(*partition_cols, "_place", "row_md5sum").orderBy(*RAW_COLUMNS)
    numbered = near.withColumn("row_counter", F.row_number().over(within).cast("bigint")).drop("_place")
    if not common:
        return numbered
    group = [*partition_cols, "row_md5sum"]
    copied = add_fingerprint(rows.where(F.col("_place").isin(common)).groupBy(*kept).agg(F.count(F.lit(1)).alias("_copies")))
    through = Window.partitionBy(*group).orderBy(*RAW_COLUMNS).rowsBetween(Window.unboundedPreceding, 0)
    ranges = (copied.withColumn("_last", F.sum("_copies").over(through))
              .withColumn("_first", F.col("_last") - F.col("_copies") + 1))
    whole = numbered.unionByName(numbered_rows(ranges, group, "_first", "_last", "row_counter").select(*numbered.columns))
    if task:
        return whole.repartitionById(tasks, task)
    return whole.repartitionByRange(*group, "row_counter") if in_order else whole


def _common(rows: DataFrame) -> list[int]:
    """The places of ``rows`` where more than CHUNK_ROWS rows would meet.

    Places with less than a thousandth of all rows may be missing. They are
    no burden to one task, and any list gives the same keys.
    """
    found = rows.agg(F.expr("approx_top_k(_place, 1000, 10000)")).first()[0]
    return [f["item"] for f in found or [] if f["count"] > CHUNK_ROWS]


def split_repeated(df: DataFrame, others: Sequence[str], place: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows (``others`` and the raw columns) whose fingerprint no other row has, and the rest, which is stored.

    Instead of fingerprints, ``place`` may name a hash that is equal for rows of one kind.

    By far most sales are the only ones of their kind and need no counting.
    """
    rows = df.select(*others, packed_texts().alias("_texts"), (F.xxhash64(joined_texts()) if place is None else place).alias("_place"))
    common = _common(rows)
    near = rows.where(~F.col("_place").isin(common)) if common else rows
    near = near.repartition("_place").withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy("_place")))
    repeated = near.where("_rows > 1").select(*others, "_texts")
    if common:
        repeated = repeated.unionByName(rows.where(F.col("_place").isin(common)).select(*others, "_texts"))
    return tuple(part.select(*others, *unpacked_texts("_texts")) for part in (near.where("_rows = 1"), staged(repeated)))


def _typed() -> list:
    return [lenient_numeric(c) if c in TYPED_COLUMNS else F.col(c) for c in RAW_COLUMNS]


def key_rows(df: DataFrame, partition_cols: Sequence[str] = (), in_order: bool = False, task: str | None = None,
             tasks: int | None = None) -> DataFrame:
    """Key raw rows: fingerprint, numbering, ``unique_id`` and typed numbers.

    ``partition_cols`` key several snapshots at once, each over its own rows
    (for example one per landed file). The other arguments are those of :func:`number_copies`.
    """
    return number_copies(df, partition_cols, in_order, task, tasks).select(
        *partition_cols,
        F.concat_ws("-", "row_md5sum", F.col("row_counter").cast("string")).alias("unique_id"),
        "row_md5sum", "row_counter", *_typed(),
    )


def key_snapshot(raw: DataFrame) -> DataFrame:
    """Key one whole snapshot of raw sale rows (14 columns, rows unchanged)."""
    return key_rows(raw).select(*KEYED_COLUMNS)


def key_snapshot_by_date(raw: DataFrame) -> DataFrame:
    """The rows of :func:`key_snapshot`, with those of later sale months in later tasks.

    A table stored by date can be written from them without moving them again.
    Only rows whose month parses are in order. The month is read up to the
    first separator, so all rows that share a fingerprint stay together.
    """
    month = month_date(F.substring_index("month", "|", 1))
    return key_rows(raw.select(*RAW_COLUMNS, month.alias("_date")), ["_date"], in_order=True).select(*KEYED_COLUMNS)


def unkeyed_snapshot(raw: DataFrame) -> DataFrame:
    """The rows of :func:`key_snapshot` with NULL keys.

    Reports that only count and average sales need no keys; without them no
    rows have to meet, so the scan feeds the report directly.
    """
    keys = [F.lit(None).cast(KEYED_SCHEMA[c].dataType).alias(c) for c in ("unique_id", "row_md5sum", "row_counter")]
    return raw.select(*keys, *_typed()).select(*KEYED_COLUMNS)
