"""Hand-kept lookup seeds with declared types.

Seeds arrive as CSV files (header, CRLF line ends, ``TRUE``/``FALSE``
booleans) or as already typed tables; both load into the same schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatekit.schemas import STOREY_SEED_SCHEMA, TOWN_SEED_SCHEMA


def load_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load a seed with declared types, binding columns by header name.

    ``path`` may be a CSV file or a Parquet table.
    """
    if path.endswith(".csv"):
        raw = (spark.read.option("header", True).option("inferSchema", False)
               .option("escape", '"').csv(path))
    else:
        raw = spark.read.parquet(path)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_town_seed(spark: SparkSession, path: str) -> DataFrame:
    return load_seed(spark, path, TOWN_SEED_SCHEMA)


def load_storey_seed(spark: SparkSession, path: str) -> DataFrame:
    return load_seed(spark, path, STOREY_SEED_SCHEMA)
