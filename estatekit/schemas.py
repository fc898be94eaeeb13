"""Column lists and schemas of every relation the library produces."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven raw sale columns in the order the row fingerprint joins them.
RAW_COLUMNS = [
    "month", "town", "flat_type", "block", "street_name", "storey_range",
    "floor_area_sqm", "flat_model", "lease_commence_date", "remaining_lease",
    "resale_price",
]

PRICE_TYPE = T.DecimalType(38, 9)

# Types the three numeric raw columns take once keyed; the rest stay text.
TYPED_COLUMNS = {
    "floor_area_sqm": T.DoubleType(),
    "lease_commence_date": T.LongType(),
    "resale_price": PRICE_TYPE,
}

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

KEYED_COLUMNS = ["unique_id", "row_md5sum", "row_counter", *RAW_COLUMNS]

KEYED_SCHEMA = T.StructType(
    [
        T.StructField("unique_id", T.StringType()),
        T.StructField("row_md5sum", T.StringType()),
        T.StructField("row_counter", T.LongType()),
    ]
    + [T.StructField(c, TYPED_COLUMNS.get(c, T.StringType())) for c in RAW_COLUMNS]
)

STAGING_COLUMNS = [
    "unique_id", "row_md5sum", "row_counter", "month", "date", "town",
    "flat_type", "block", "street_name", "storey_range", "storey_range_min",
    "storey_range_max", "floor_area_sqm", "flat_model", "lease_commence_date",
    "remaining_lease", "remaining_lease_years", "remaining_lease_months",
    "resale_price",
]

FACT_COLUMNS = [
    "transaction_id", "date", "town_id", "storey_id", "block", "street_name",
    "flat_type", "floor_area_sqm", "flat_model", "lease_commence_date",
    "remaining_lease", "lease_value_category", "resale_price", "price_per_sqm",
    "price_tier",
]

WIDE_COLUMNS = [
    "transaction_id", "date", "year", "town", "region", "is_mature_estate",
    "storey_category", "flat_type", "floor_area_sqm", "lease_value_category",
    "resale_price", "price_per_sqm", "price_tier",
]

TOWN_SEED_SCHEMA = T.StructType([
    T.StructField("town_id", T.LongType()),
    T.StructField("town", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("is_mature_estate", T.BooleanType()),
])

STOREY_SEED_SCHEMA = T.StructType([
    T.StructField("storey_id", T.LongType()),
    T.StructField("storey_range", T.StringType()),
    T.StructField("storey_category", T.StringType()),
])

# Text a CSV snapshot uses for a missing value; each becomes NULL on reading.
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "nan", "NaN", "-NaN", "-nan",
    "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN",
    "-1.#QNAN",
]

# The flat types the open-data feed publishes.
FLAT_TYPES = ["1 ROOM", "2 ROOM", "3 ROOM", "4 ROOM", "5 ROOM", "EXECUTIVE",
              "MULTI-GENERATION"]
