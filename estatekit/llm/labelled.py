"""Bounded, repeatable samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> F.Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts and labels (doc_id, text, label) of at most ``rows`` labelled documents.

    The rows are those with the smallest hash of their id, so that a sample
    is repeatable and favours no source. Rows without a label are left out.
    The sample of ids is bounded by ``rows`` and is therefore broadcast.
    """
    chosen = (labels.where(F.col(label).isNotNull())
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "label").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
