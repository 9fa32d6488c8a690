"""Typed readers for the landing tables, always with a fixed schema (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BEHAVIOR_EVENTS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])

RAW_LINES_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "behavior_events": BEHAVIOR_EVENTS_SCHEMA,
    "behavior_lines": RAW_LINES_SCHEMA,
    "access_lines": RAW_LINES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landing table from ``folder`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def behavior_events(spark: SparkSession, folder: str) -> DataFrame:
    """The typed behaviour events."""
    return read_table(spark, folder, "behavior_events")


def behavior_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw behaviour feed."""
    return read_table(spark, folder, "behavior_lines")


def access_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw access log."""
    return read_table(spark, folder, "access_lines")
