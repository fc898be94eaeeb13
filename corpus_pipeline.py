"""Prepare a document table for language-model training, stage by stage.

Every stage reads what the one before it kept. All but the last return the
columns of the documents; the last turns their texts into token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatekit.llm import decontamination, ngram_join, pieces, pseudonyms, quality
from estatekit.llm.storage import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    network = quality.train(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)
    return quality.keep_good(docs, network)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group that shares at least 80% of its five-word shingles."""
    return ngram_join.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format, under the session's key or a random one."""
    return pseudonyms.pseudonymise(docs, spark.conf.get("spark.estatekit.pseudonymKey", None))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into token ids."""
    return pieces.encode_documents(docs, pieces.Pieces.load(pieces.model_path()))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("pseudonyms", pseudonymise),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's rows are stored before the next reads them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
