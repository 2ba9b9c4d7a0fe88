"""Readers for the dealership input tables.

Each input is a Parquet table in a folder of tables (``<folder>/<name>.parquet``).
Readers select the declared columns with their declared types, so a file
with extra columns or wider types still yields the schema the jobs expect,
and Parquet column pruning applies from the first operator on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.session import table_path

# The flat sales feed: one row per delivered sale record.
FEED_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("auto", T.StringType()),
    T.StructField("gasoline_consumption", T.DecimalType(18, 2)),
    T.StructField("price", T.DecimalType(18, 2)),
    T.StructField("date", T.DateType()),
    T.StructField("person_name", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("discount", T.DecimalType(18, 6)),
    T.StructField("brand_origin", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# The record fields of a sale, without arrival metadata.
RECORD_COLUMNS = ["id", "auto", "gasoline_consumption", "price", "date",
                  "person_name", "phone", "discount", "brand_origin"]
FEED_COLUMNS = RECORD_COLUMNS + ["loaded_at"]

# Raw CSV export lines, one row per physical line of a file.
CSV_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

REMOVALS_SCHEMA = T.StructType([
    T.StructField("removal_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("car_name", T.StringType()),
    T.StructField("gasoline_consumption", T.DecimalType(18, 2)),
    T.StructField("price", T.DecimalType(18, 2)),
    T.StructField("color_name", T.StringType()),
])

DIAL_CODES_SCHEMA = T.StructType([
    T.StructField("dial_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
])

ERASURE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("phone", T.StringType()),
])


def read_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table and conform it to ``schema`` (names and types)."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The flat sales feed ``car_sales_raw``."""
    return read_typed(spark, table_path(folder, "car_sales_raw"), FEED_SCHEMA)


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw dealer CSV exports, one row per line (``sales_csv_lines``)."""
    return read_typed(spark, table_path(folder, "sales_csv_lines"), CSV_LINES_SCHEMA)


def read_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue removal requests (``catalog_removals``)."""
    return read_typed(spark, table_path(folder, "catalog_removals"), REMOVALS_SCHEMA)


def read_dial_codes(spark: SparkSession, folder: str) -> DataFrame:
    """International calling codes (``dial_codes``)."""
    return read_typed(spark, table_path(folder, "dial_codes"), DIAL_CODES_SCHEMA)


def read_erasure_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests of people to be forgotten (``erasure_requests``)."""
    return read_typed(spark, table_path(folder, "erasure_requests"), ERASURE_REQUESTS_SCHEMA)
