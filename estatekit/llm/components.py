"""Connected components of groups that share members, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatekit.llm.storage import stored


def components(members: DataFrame) -> DataFrame:
    """Label every node of ``members`` (group, node) with the smallest node it is connected to.

    Nodes of one group are connected. Each group is first reduced to links
    with its smallest node, which makes groups of the same nodes one. In each
    pass a node takes the smallest label among its links; then every label is
    replaced by that label's own label, which halves long chains. Returns
    (node, component) for every node that shares a group with another one.
    """
    least = members.groupBy("group").agg(F.min("node").alias("least"), F.max("node").alias("most"))
    links = (members.join(least.where("least < most").select("group", "least"), "group")
             .where("node > least").select("least", "node").distinct())
    links = stored(links, "links")
    links = links.select(F.col("least").alias("a"), F.col("node").alias("b")).union(links.select("node", "least"))
    labels = links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component"))
    while True:
        labels = stored(labels, "labels")
        near = (links.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        jump = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        new = stored(near.join(jump, "near").join(labels, "node")
                     .select("node", F.least("near", "far", "component").alias("new"), "component"), "labels")
        if new.where(F.col("new") < F.col("component")).isEmpty():
            return labels
        labels = new.select("node", F.col("new").alias("component"))


def paired_parts(rows: DataFrame, key: list[str], together: int) -> DataFrame:
    """Deal the rows (id, ...) of every key into parts and pair the parts up, so that any two rows meet in one small group.

    Adds ``a`` and ``b``, the numbers of the two parts (equal for a part with
    itself), and ``part``, the row's own. Keys with one row are left out.
    """
    sizes = rows.groupBy(*key).agg(F.count("*").alias("members")).where("members > 1")
    return (rows.join(sizes, key).withColumn("parts", F.ceil(F.col("members") / together).cast("int"))
            .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumns({"a": F.least("part", "other"), "b": F.greatest("part", "other")})
            .drop("members", "parts", "other"))
