"""Row-level differences between successive snapshot files of one feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatekit.functions.columns import fingerprint
from estatekit.sources import landed


def snapshot_file_diff(lines: DataFrame) -> DataFrame:
    """Per accepted file with an earlier accepted file in its feed, and per
    fingerprint: copies in this file minus copies in the previous one."""
    rows = landed.read_landed_csv(lines)
    counts = (rows.select("file_name", fingerprint().alias("row_md5sum"))
              .groupBy("file_name", "row_md5sum").agg(F.count(F.lit(1)).alias("_n")))
    files = (landed.accepted_files(lines)
             .withColumn("_feed", landed.feed_of(F.col("file_name")))
             .withColumn("_date", landed.file_date(F.col("file_name"))))
    order = Window.partitionBy("_feed").orderBy("_date", "file_name")
    pairs = (files.withColumn("_prev", F.lag("file_name").over(order))
             .where(F.col("_prev").isNotNull()).select("file_name", "_prev"))
    now = counts.join(pairs, "file_name").select("file_name", "row_md5sum", F.col("_n").alias("_d"))
    before = (counts.withColumnRenamed("file_name", "_prev").join(pairs, "_prev")
              .select("file_name", "row_md5sum", (-F.col("_n")).alias("_d")))
    return (now.unionByName(before).groupBy("file_name", "row_md5sum")
            .agg(F.sum("_d").alias("change")).where(F.col("change") != 0))
