"""Spread documents over shards of equal count while keeping linked ones together.

Documents start on a shard drawn from their id. In every pass, a join moves
each group of linked documents towards the shard that holds most of its
members. What a shard may take in is bounded by its quota: when more rows
want to enter than there is room for, a hash lets in the matching share. At
the end, rows above a shard's exact quota fill the shards below theirs,
unlinked rows first, so that counts differ by at most one. Hot groups are
handled per (group, shard) cell, never as a whole. All of it is DataFrame
code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from estatekit.llm.storage import stored

PASSES = 4

# Rows that are numbered by one task at once, and the least number of such groups a shard has.
NUMBERED_ROWS, LEAST_GROUPS = 50_000, 16


def propagate(cells: DataFrame, shards: int, quota: float, passes: int = PASSES) -> DataFrame:
    """Move cells (link, home, n) towards the shard that holds most of their link; adds ``shard``."""
    now = cells.withColumn("shard", F.col("home"))
    for turn in range(passes):
        held = now.groupBy("link", "shard").agg(F.sum("n").alias("weight"))
        most = held.groupBy("link").agg(F.max_by("shard", F.struct("weight", F.xxhash64("link", "shard"))).alias("target"))
        wish = stored(now.join(most, "link"), "wishes")
        leaves = F.col("shard") != F.col("target")
        load = wish.groupBy("shard").agg(F.sum("n").alias("held"), F.sum(F.when(leaves, F.col("n")).otherwise(0)).alias("out"))
        enter = wish.where(leaves).groupBy(F.col("target").alias("shard")).agg(F.sum("n").alias("in"))
        # One row a shard. What leaves makes room for what comes.
        room = enter.join(load, "shard", "left").select(F.col("shard").alias("target"), F.least(F.lit(1.0), F.greatest(
            F.lit(0.0), F.lit(quota) - F.coalesce("held", F.lit(0)) + F.coalesce("out", F.lit(0))) / F.col("in")).alias("share"))
        lot = F.pmod(F.xxhash64("link", "shard", F.lit(turn)), F.lit(1_000_000)) / 1e6
        now = wish.join(F.broadcast(room), "target", "left").select(
            "link", "home", "n", F.when(leaves & (lot < F.col("share")), F.col("target")).otherwise(F.col("shard")).alias("shard"))
    return now


def numbered(rows: DataFrame, keys: list[str], order: list[str], groups: int) -> DataFrame:
    """Add ``rank``, a gapless number from 0 within ``keys``, by ``order`` and then by groups of hashed ids.

    Rows are numbered in small groups; each group starts where the counts of
    the groups before it end, so no task holds all rows of a key.
    """
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id", F.lit("part")), F.lit(groups)))
    within = Window.partitionBy(*keys).orderBy(*order, "part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*keys, *order, "part").count()
    starts = stored(counts.withColumn("before", F.coalesce(F.sum("count").over(within), F.lit(0))).drop("count"), "starts")
    own = Window.partitionBy(*keys, *order, "part").orderBy("id", "copy")
    return (rows.withColumn("nth", F.row_number().over(own) - 1).join(starts, [*keys, *order, "part"])
            .withColumn("rank", F.col("before") + F.col("nth")).drop("part", "nth", "before"))


def shard_documents(docs: DataFrame, shards: int, *, passes: int = PASSES) -> DataFrame:
    """Place rows (id, link, ...) on ``shards`` shards; adds ``shard`` and ``slot``, a gapless number within it.

    Rows with an equal ``link`` are kept together as far as the quotas allow;
    a null link ties a row to nothing. Shard sizes differ by at most one row.
    Repeated ids are placed row by row. An empty table gives an empty result.
    """
    home = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    rows = stored(docs.withColumn("home", home).withColumn("copy", F.monotonically_increasing_id()), "rows")
    total = rows.count()
    groups = LEAST_GROUPS + total // (shards * NUMBERED_ROWS)
    cells = (rows.where(F.col("link").isNotNull()).groupBy("link", "home").agg(F.count("*").alias("n")))
    several = cells.groupBy("link").agg(F.sum("n").alias("size")).where("size > 1").select("link")
    moved = stored(propagate(stored(cells.join(several, "link"), "cells"), shards, total / shards, passes)
                   .select("link", "home", "shard"), "moved")
    wished = rows.join(moved, ["link", "home"], "left")
    wished = (wished.withColumn("alone", F.col("shard").isNull().cast("int"))
              .withColumn("shard", F.coalesce("shard", "home")))
    placed = stored(numbered(wished, ["shard"], ["alone"], groups), "placed")
    # One row for each shard: its quota, its count, and where its surplus and its gaps begin.
    every = rows.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    held = (every.join(placed.groupBy("shard").count(), "shard", "left").fillna(0)
            .withColumn("quota", F.lit(total // shards) + (F.col("shard") < total % shards).cast("int"))
            .withColumn("surplus", F.greatest(F.col("count") - F.col("quota"), F.lit(0)))
            .withColumn("gap", F.greatest(F.col("quota") - F.col("count"), F.lit(0)))
            .withColumn("surplus_from", F.coalesce(F.sum("surplus").over(before), F.lit(0)))
            .withColumn("gap_from", F.coalesce(F.sum("gap").over(before), F.lit(0))))
    held = stored(held, "quotas")
    gaps = F.broadcast(held.where("gap > 0").select(F.col("shard").alias("to"), "gap", "gap_from", F.col("count").alias("filled")))
    joined = placed.join(F.broadcast(held.select("shard", "quota", "surplus_from")), "shard")
    extra = F.when(F.col("rank") >= F.col("quota"), F.col("surplus_from") + F.col("rank") - F.col("quota"))
    placed = joined.withColumn("extra", extra).join(
        gaps, (F.col("extra") >= F.col("gap_from")) & (F.col("extra") < F.col("gap_from") + F.col("gap")), "left")
    return placed.select(*docs.columns, F.coalesce("to", "shard").alias("shard"),
                         F.coalesce(F.col("filled") + F.col("extra") - F.col("gap_from"), F.col("rank")).cast("long").alias("slot"))


def document_shards(spark, data_dir: str, shards: int = 40) -> DataFrame:
    """Place every document on one of 40 shards of equal count, copies of a text together."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    body = F.col("text").cast("binary")
    rows = docs.select(F.col("doc_id").alias("id"), F.unhex(F.md5(body)).alias("link"),
                       (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
                       F.crc32(F.coalesce(body, F.lit("").cast("binary"))).alias("text_crc32"))
    placed = shard_documents(rows, shards)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
