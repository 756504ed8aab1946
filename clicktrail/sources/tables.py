"""Declared schemas and readers for the clickstream and billing tables.

Tables are read with a fixed schema and no inference, so a file with an odd
first row cannot change a column's type. Only the named columns are read,
so Parquet scans prune everything else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CLICKSTREAM_SCHEMA = StructType(
    [
        StructField("userId", StringType()),
        StructField("eventId", StringType()),
        StructField("eventTime", TimestampType()),
        StructField("eventType", StringType()),
        StructField("attributes", StringType()),
    ]
)

CLICK_EVENTS_SCHEMA = StructType(
    CLICKSTREAM_SCHEMA.fields + [StructField("ingestTime", TimestampType())]
)

PURCHASES_SCHEMA = StructType(
    [
        StructField("purchaseId", StringType()),
        StructField("purchaseTime", TimestampType()),
        StructField("billingCost", DoubleType()),
        StructField("isConfirmed", BooleanType()),
    ]
)

EXPORT_LINES_SCHEMA = StructType(
    [
        StructField("fileName", StringType()),
        StructField("lineNumber", IntegerType()),
        StructField("line", StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_click_events(spark: SparkSession, path: str) -> DataFrame:
    """The clickstream with its arrival time (six columns)."""
    return spark.read.schema(CLICK_EVENTS_SCHEMA).parquet(path)


def read_purchases(spark: SparkSession, path: str) -> DataFrame:
    """Billing records (four columns)."""
    return spark.read.schema(PURCHASES_SCHEMA).parquet(path)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw export files held as one row per line (fileName, lineNumber, line)."""
    return spark.read.schema(EXPORT_LINES_SCHEMA).parquet(path)


def load_click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_click_events(spark, table_path(data_dir, "click_events"))


def load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_purchases(spark, table_path(data_dir, "purchases"))


def load_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export_lines(spark, table_path(data_dir, "export_lines"))
