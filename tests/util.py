"""Helpers shared by the tests: building tables and comparing results as multisets."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from clickpulse.sources.tables import BEHAVIOR_EVENTS_SCHEMA, RAW_LINES_SCHEMA

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    """A UTC instant some seconds after 2024-01-01 00:00:00."""
    return BASE + dt.timedelta(seconds=seconds)


def epoch(seconds: float) -> int:
    return int(at(seconds).timestamp())


def raw_lines(spark: SparkSession, lines: list[str], source: str = "test") -> DataFrame:
    """Lines as a raw feed: seq from 1 and one second between arrivals."""
    rows = [(i + 1, at(i), source, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, RAW_LINES_SCHEMA)


def typed_events(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Typed events from (seq, user, item, category, behavior, ts seconds, arrival seconds)."""
    data = [(seq, user, item, cat, beh, None if ts is None else at(ts), at(arr))
            for seq, user, item, cat, beh, ts, arr in rows]
    return spark.createDataFrame(data, BEHAVIOR_EVENTS_SCHEMA)


def write_folder(tables: dict[str, DataFrame], folder: str) -> str:
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _cell(value):
    if value is None or value is pd.NaT or value is pd.NA or (isinstance(value, float) and pd.isna(value)):
        return None
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return (value - _EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return value.item()
    return value


def rows_of(df: DataFrame, columns: list[str] | None = None) -> list[tuple]:
    columns = columns or df.columns
    return sorted((tuple(_cell(r[c]) for c in columns) for r in df.select(*columns).collect()),
                  key=lambda r: tuple((v is None, str(v)) for v in r))


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    picked = ", ".join(f'"{c}"' for c in columns)
    rows = con.execute(f"SELECT {picked} FROM ({sql})").fetchall()
    return sorted((tuple(_cell(v) for v in r) for r in rows), key=lambda r: tuple((v is None, str(v)) for v in r))
