"""How corpus filters interact: what each removes, alone, in any order and beside the others.

Whether a document survives depends only on which filters it fails. With five
filters there are 32 subsets of them, so a document is one 32-bit word: bit s
is set when it passes every filter of subset s. Adding up the words bit by bit
gives the survivors of every subset, and every question about the order of
the filters is a difference of two such numbers.

The words are added by carry-save adders: three words of one weight become
their sum bits at that weight and their carries at twice the weight, for all
32 positions at once. Equal documents share a word and enter together, at the
weights of the bits of their number, so a text with a billion copies costs no
more than one without.
"""

from __future__ import annotations

import hashlib
import itertools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A: too short. B: too few distinct words. C: too many capitals. D: holds markup characters. E: a copy of an earlier document.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
INNER_BYTES = bytes(range(0x80, 0xC0))  # those that start no code point
MARKUP = b"#$%&*|"

CHECKED = "text_id binary, failed int"
GROUP = ["part", "good", "toxic"]


def failed_filters(text: bytes) -> int:
    """The filters A to D that a UTF-8 text fails, as bits. Words are what ASCII white space separates."""
    words = text.split()
    points = len(text.translate(None, INNER_BYTES))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    failed = (len(words) < 200, 2 * len(set(words)) < len(words), 100 * capitals > 2 * points,
              len(text.translate(None, MARKUP)) < len(text))
    return sum(bit << i for i, bit in enumerate(failed))


def survival_word(failed: np.ndarray) -> np.ndarray:
    """Per document the 32-bit word of the filter subsets it survives."""
    subsets = np.arange(1 << len(FILTERS))
    words = ((subsets[None, :] & np.arange(len(subsets))[:, None]) == 0) @ (1 << subsets.astype(np.uint64))
    return words.astype(np.uint32)[failed]


def positional_counts(words: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """How often each of the 32 bits is set in ``words``, each word taken as often as ``copies`` says."""
    counts = np.zeros(32, dtype=np.int64)
    carried = words[:0]
    level = 0
    while len(carried) or (copies >> level).any():
        column = np.concatenate([carried, words[(copies >> level) & 1 == 1]])
        carries = []
        while len(column) > 2:
            third = len(column) // 3
            a, b, c = column[:third], column[third:2 * third], column[2 * third:3 * third]
            carries.append((a & b) | (c & (a ^ b)))
            column = np.concatenate([a ^ b ^ c, column[3 * third:]])
        for word in column:
            counts += ((int(word) >> np.arange(32)) & 1) << level
        carried = np.concatenate([words[:0], *carries])
        level += 1
    return counts


def _check_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in texts]),
             pa.array([failed_filters(t) for t in texts], pa.int32())], ["row", "text_id", "failed"])


def _count_survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pandas()
        for (part, good, toxic), group in rows.groupby(GROUP, sort=False):
            counts = positional_counts(survival_word(group.failed.to_numpy()), group.copies.to_numpy())
            yield pa.RecordBatch.from_pydict({"part": [part], "good": [good], "toxic": [toxic], "survivors": [counts.tolist()]})


def subset_survivors(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Per part and label, the documents that survive each of the 32 filter subsets.

    ``docs`` have ``doc_id``, ``text`` and the column ``part``; ``labels`` have
    ``doc_id``, ``quality`` and ``toxic``. Returns part, good, toxic (whether
    the labels are 1) and ``survivors``, where element s counts the documents
    that pass every filter whose bit is set in s.

    A NULL text is empty and a NULL part is the empty string. Only a document
    with a smaller ``doc_id`` makes another a copy: rows that repeat one id are
    not copies of each other, and a NULL id neither is one nor makes one. A
    document labelled more than once is good or toxic if any label says so.
    Further columns are ignored; without documents there are no rows.
    """
    row = F.struct(F.col("doc_id").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"))
    plain = docs.select(row.alias("row"), "text")
    schema = f"row {plain.schema['row'].dataType.simpleString()}, {CHECKED}"
    checked = plain.mapInArrow(_check_texts, schema).select("row.*", "text_id", "failed")
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    known = (checked.join(marks, "doc_id", "left")
             .select("doc_id", "part", "text_id", "failed", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]))
    # Equal texts are counted before they meet, so what meets is one row per part and label, with its first document.
    same = ["text_id", "failed", *GROUP]
    equal = (known.groupBy(*same, "doc_id").agg(F.count(F.lit(1)).alias("n"))
             .groupBy(*same).agg(F.sum("n").alias("n"), F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))).alias("unnamed"),
                                 F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first")))
    earliest = F.min("first.doc_id").over(Window.partitionBy("text_id"))
    originals = F.coalesce("unnamed", F.lit(0)) + F.when(F.col("first.doc_id") == earliest, F.col("first.n")).otherwise(0)
    kinds = equal.select(*GROUP, "failed", "n", originals.alias("originals")).select(*GROUP, F.explode(F.array(
        F.struct("failed", F.col("originals").alias("copies")),
        F.struct(F.col("failed").bitwiseOR(F.lit(COPY)).alias("failed"), (F.col("n") - F.col("originals")).alias("copies"))
    )).alias("kind")).select(*GROUP, "kind.*").where("copies > 0")
    counted = kinds.mapInArrow(_count_survivors, "part string, good boolean, toxic boolean, survivors array<bigint>")
    return counted.groupBy(*GROUP).agg(F.array(*[F.sum(F.col("survivors")[s]) for s in range(32)]).alias("survivors"))


def _orders() -> str:
    """Every step of every filter order: the subsets applied before and after it."""
    steps = []
    for order in itertools.permutations(FILTERS):
        before = 0
        for i, name in enumerate(order):
            own = 1 << FILTERS.index(name)
            steps.append({"filter_order": "".join(order), "step": i + 1, "before": before, "after": before | own, "own": own})
            before |= own
    return json.dumps(steps)


def order_report(survivors: DataFrame) -> DataFrame:
    """What each step of each filter order keeps and removes, per part.

    ``redundant`` counts documents that fail the step's filter but were gone
    before, ``unique_fails`` those that fail no other filter, ``good_lost`` and
    ``toxic_lost`` the labelled ones removed by the step. ``shapley`` is what
    the filter removes, summed over all orders.
    """
    every = (1 << len(FILTERS)) - 1
    total = lambda only: F.array(*[F.sum(F.when(only, F.col("survivors")[s]).otherwise(0)) for s in range(every + 1)])
    parts = survivors.groupBy("part").agg(total(F.lit(True)).alias("all"), total(F.col("good")).alias("good"),
                                          total(F.col("toxic")).alias("toxic"))
    steps = F.from_json(F.lit(_orders()), "array<struct<filter_order string, step int, before int, after int, own int>>")
    rows = parts.select("*", F.explode(steps).alias("s")).select("part", "all", "good", "toxic", "s.*")
    left = lambda who, subset: F.get(who, subset)
    removed = lambda who: left(who, F.col("before")) - left(who, F.col("after"))
    return rows.select(
        "part", "filter_order", "step", left("all", F.col("after")).alias("kept"), removed("all").alias("removed"),
        (left("all", F.lit(0)) - left("all", F.col("own")) - removed("all")).alias("redundant"),
        (left("all", F.lit(every) - F.col("own")) - left("all", F.lit(every))).alias("unique_fails"),
        removed("good").alias("good_lost"), removed("toxic").alias("toxic_lost"),
        F.sum(removed("all")).over(Window.partitionBy("part", "own")).alias("shapley"))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the filters over the documents of a folder, by source."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return order_report(subset_survivors(docs, labels))
