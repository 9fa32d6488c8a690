"""Publishing rankings and landing events into durable tables.

Both writers are idempotent: running them again over the same or overlapping input leaves the
table as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.ranking import ranking_order, top_n
from clickpulse.plans.items import item_counts
from clickpulse.session import checkpoint_root, run_folder, use_utc
from clickpulse.sources.tables import behavior_events

PUBLISHED = ["day", "window_end", "row_num", "item_id", "cnt"]


def utc_day(ts: str) -> F.Column:
    """The UTC date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86_400).cast("int"))


def publish_by_day(ranking: DataFrame, path: str, first_day: dt.date | None = None,
                   last_day: dt.date | None = None) -> None:
    """Write ``ranking`` to a Parquet table partitioned by the UTC ``day`` of ``window_end``,
    replacing the partitions of the days from ``first_day`` to ``last_day`` (all days when omitted).
    A day in that range without rows ends up empty: one row without a window takes the place of its
    old ones, which ``read_published`` leaves out. The ranking itself should be computed over all
    events, so that windows at the edge of the range see their neighbours' views."""
    def in_range(rows: DataFrame) -> DataFrame:
        if first_day is not None:
            rows = rows.where(F.col("day") >= F.lit(first_day))
        return rows if last_day is None else rows.where(F.col("day") <= F.lit(last_day))

    # Read twice below; a ranking holds few rows for each window, so keeping it costs less than ranking again.
    checkpoint_root(ranking.sparkSession)
    rows = in_range(ranking.withColumn("day", utc_day("window_end"))).select(*PUBLISHED).checkpoint(eager=True)
    emptied = in_range(_published_days(ranking.sparkSession, path)).join(rows.select("day").distinct(), "day", "left_anti")
    blank = emptied.select("day", *(F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in PUBLISHED[1:]))
    (rows.unionByName(blank).repartition("day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def _published_days(spark: SparkSession, path: str) -> DataFrame:
    """The days that have a partition, written out so that replacing these does not disturb it."""
    try:
        days = spark.read.parquet(path).select(F.col("day").cast("date").alias("day")).distinct()
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], "day date")
    checkpoint_root(spark)
    return days.checkpoint(eager=True)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("window_end").isNotNull()).select(*PUBLISHED)


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(), dt.timezone.utc)


def hot_items_by_window(events: DataFrame, size_s: int = 60, slide_s: int = 5, n: int = 5) -> DataFrame:
    counts = item_counts(events, size_s, slide_s)
    return top_n(counts, ["window_end"], ranking_order("item_id"), n)


def publish_hot_items(spark: SparkSession, folder: str, path: str | None = None,
                      first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Publish the per-window hot items ranking by day and return the table read back."""
    use_utc(spark)
    path = path or run_folder(spark, "publish_hot_items")
    events = behavior_events(spark, folder)
    # A window's views lie within its size before its end, so other days need not be read.
    if first_day is not None:
        events = events.where(F.col("ts") >= F.lit(_midnight(first_day) - dt.timedelta(seconds=60)))
    if last_day is not None:
        events = events.where(F.col("ts") < F.lit(_midnight(last_day) + dt.timedelta(days=1)))
    ranking = hot_items_by_window(events)
    publish_by_day(ranking, path, first_day, last_day)
    return read_published(spark, path)


def new_rows_by_key(batch: DataFrame, existing: DataFrame | None, key: str) -> DataFrame:
    """Rows of ``batch`` whose ``key`` is not yet in ``existing``, one per key.

    Rows that share a key are copies, so any one of them stands for all; the aggregation that
    picks it is combined map-side, so a key repeated a great many times costs no more in the
    shuffle than any other.
    """
    columns = [c for c in batch.columns if c != key]
    first = batch.groupBy(key).agg(*[F.first(c).alias(c) for c in columns])
    if existing is not None:
        first = first.join(existing.select(key), key, "left_anti")
    return first.select(key, *columns)
