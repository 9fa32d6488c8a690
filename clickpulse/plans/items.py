"""Jobs over the typed behaviour events (``behavior_events``).

The table is the behaviour stream as landed: rows may repeat (a landing replay keeps its
``seq``), ids and times may be null, and ``behavior`` holds dirty values besides ``pv``,
``cart``, ``fav`` and ``buy``. Filters are exact and case-sensitive; every repeated row counts
each time, as the stream delivered it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.time import hour_start
from clickpulse.operators.lateness import ARRIVAL, arrival_key, fully_late, on_time_counts
from clickpulse.operators.ranking import rank_all, ranking_order, top_n
from clickpulse.operators.sketches import heavy_hitters, lag_percentiles
from clickpulse.operators.windows import window_of, windowed_counts
from clickpulse.session import use_utc
from clickpulse.sources.tables import BEHAVIOR_EVENTS_SCHEMA, behavior_events

EVENT_COLUMNS = [f.name for f in BEHAVIOR_EVENTS_SCHEMA.fields]
RANKING_COLUMNS = ["window_end", "row_num", "item_id", "cnt"]
HOUR = 3600
DAY = 86_400

# The behaviour values a view-counting job understands, exactly as sent.
KNOWN_BEHAVIORS = ("pv", "cart", "fav", "buy")


def _events(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return behavior_events(spark, folder)


def page_views(events: DataFrame) -> DataFrame:
    """Rows whose behaviour is exactly ``pv``; case and spaces matter."""
    return events.where(F.col("behavior") == "pv")


def item_views(events: DataFrame) -> DataFrame:
    """Page views that name an item and carry an event time."""
    return page_views(events).where(F.col("item_id").isNotNull() & F.col("ts").isNotNull())


def with_arrival(events: DataFrame) -> DataFrame:
    """Events with their arrival key, (arrived_at, seq)."""
    return events.withColumn(ARRIVAL, arrival_key("arrived_at"))


def timed(events: DataFrame) -> DataFrame:
    """Every row with an event time: the rows that move the largest time seen."""
    return events.where(F.col("ts").isNotNull())


# -- filters ---------------------------------------------------------------------------------

def filter_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """All page-view rows, every column unchanged, repeated rows as often as they occur."""
    return page_views(_events(spark, folder)).select(*EVENT_COLUMNS)


# -- windowed item counts and rankings ---------------------------------------------------------

def item_counts(events: DataFrame, size_s: int = 60, slide_s: int = 5) -> DataFrame:
    """Views per item and window, counting every view whatever its arrival."""
    return windowed_counts(item_views(events), ["item_id"], size_s, slide_s)


def item_window_counts(spark: SparkSession, folder: str, size_s: int = 60, slide_s: int = 5) -> DataFrame:
    """Views per item per 60 s window sliding by 5 s."""
    return item_counts(_events(spark, folder), size_s, slide_s)


def item_window_counts_hourly(spark: SparkSession, folder: str, size_s: int = HOUR,
                              slide_s: int = 300) -> DataFrame:
    """Views per item per one-hour window sliding by five minutes."""
    return item_counts(_events(spark, folder), size_s, slide_s)


def item_window_ranks(spark: SparkSession, folder: str, size_s: int = 60, slide_s: int = 5) -> DataFrame:
    """Every item's rank by views within each 60 s / 5 s window."""
    counts = item_counts(_events(spark, folder), size_s, slide_s)
    return rank_all(counts, ["window_end"], ranking_order("item_id")).select(*RANKING_COLUMNS)


def top_items_per_window(spark: SparkSession, folder: str, size_s: int = 60, slide_s: int = 5,
                         n: int = 5) -> DataFrame:
    """The n most-viewed items per 60 s / 5 s window."""
    counts = item_counts(_events(spark, folder), size_s, slide_s)
    return top_n(counts, ["window_end"], ranking_order("item_id"), n).select(*RANKING_COLUMNS)


def top_items_hourly(spark: SparkSession, folder: str, size_s: int = HOUR, slide_s: int = 300,
                     n: int = 5) -> DataFrame:
    """The n most-viewed items per one-hour window sliding by five minutes."""
    return top_items_per_window(spark, folder, size_s, slide_s, n)


def top_items_daily(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n most-viewed items per UTC day."""
    return top_items_per_window(spark, folder, DAY, DAY, n)


def top_items_per_category_hourly(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n most-viewed items within each category per UTC hour, category as stored per row."""
    views = item_views(_events(spark, folder)).where(F.col("category_id").isNotNull())
    counts = windowed_counts(views, ["category_id", "item_id"], HOUR)
    return (top_n(counts, ["window_end", "category_id"], ranking_order("item_id"), n)
            .select("window_end", "category_id", "row_num", "item_id", "cnt"))


def top_categories_hourly(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n most-viewed categories per UTC hour; views need no item here."""
    views = page_views(_events(spark, folder)).where(F.col("category_id").isNotNull())
    counts = windowed_counts(views, ["category_id"], HOUR)
    return (top_n(counts, ["window_end"], ranking_order("category_id"), n)
            .select("window_end", "row_num", "category_id", "cnt"))


def top_bought_items_hourly(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n most-bought items (behaviour exactly ``buy``) per UTC hour."""
    events = _events(spark, folder)
    buys = events.where((F.col("behavior") == "buy") & F.col("item_id").isNotNull())
    counts = windowed_counts(buys, ["item_id"], HOUR)
    return top_n(counts, ["window_end"], ranking_order("item_id"), n).select(*RANKING_COLUMNS)


def hot_users_hourly(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n most active users per UTC hour over all behaviours, to spot scrapers."""
    counts = windowed_counts(_events(spark, folder), ["user_id"], HOUR)
    return (top_n(counts, ["window_end"], ranking_order("user_id"), n)
            .select("window_end", "row_num", "user_id", "cnt"))


def approx_hot_items_hourly(spark: SparkSession, folder: str, n: int = 5,
                            error: float = 0.001) -> DataFrame:
    """Approximate n most-viewed items per UTC hour; each estimate is within ``error`` times
    the hour's views below the true count."""
    views = item_views(_events(spark, folder))
    hours = views.select(F.floor(F.unix_seconds("ts") / HOUR).alias("_hour"), "item_id")
    top = heavy_hitters(hours, "_hour", "item_id", n, error)
    return top.select(F.timestamp_seconds((F.col("_hour") + 1) * HOUR).alias("window_end"),
                      "row_num", "item_id", "est_cnt")


# -- site-wide totals and mixes ----------------------------------------------------------------

def hourly_page_view_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Site-wide views per UTC hour; views need no item."""
    return windowed_counts(page_views(_events(spark, folder)), [], HOUR)


def unique_visitors_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users with at least one page view per UTC hour, the visitor half of the hourly
    page-view report. Spark runs the distinct count as two aggregations, (hour, user) then
    hour, both combined map-side, so a scraping user with a huge share of rows costs one
    partial row per task."""
    views = page_views(_events(spark, folder)).where(F.col("ts").isNotNull())
    return (views.groupBy(window_of(F.col("ts"), HOUR).alias("_w"))
            .agg(F.countDistinct("user_id").alias("users"))
            .select(F.col("_w.end").alias("window_end"), "users"))


def conversion_funnel_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour, the distinct users who viewed, carted, favourited and bought (behaviour
    exactly ``pv``, ``cart``, ``fav``, ``buy``), and the share of viewers who also bought in
    that hour. The four distinct counts are combined map-side per (hour, behaviour, user), so a
    scraping user adds one partial row per task."""
    events = _events(spark, folder).where(F.col("ts").isNotNull() & F.col("behavior").isin(*KNOWN_BEHAVIORS))
    per_user = (events.groupBy(window_of(F.col("ts"), HOUR).alias("_w"), "user_id")
                .agg(*[F.max(F.col("behavior") == b).alias(f"_{b}") for b in KNOWN_BEHAVIORS])
                .withColumn("_converted", F.col("_pv") & F.col("_buy")))
    funnel = per_user.groupBy(F.col("_w.end").alias("window_end")).agg(
        F.count_if("_pv").alias("viewers"), F.count_if("_cart").alias("carters"),
        F.count_if("_fav").alias("favourers"), F.count_if("_buy").alias("buyers"),
        F.count_if("_converted").alias("viewers_who_bought"))
    return funnel.withColumn("view_to_buy", F.when(F.col("viewers") > 0,
                                                   F.col("viewers_who_bought") / F.col("viewers")))


def hourly_counts_by_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per UTC hour and behaviour value as stored; null behaviour is a group of its own."""
    counts = windowed_counts(_events(spark, folder), ["behavior"], HOUR)
    return counts.select("window_end", "behavior", "cnt")


def arrival_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of arrival delay in seconds per hour of
    event time, for choosing watermark delays and allowed lateness."""
    rows = timed(_events(spark, folder)).select(
        hour_start(F.col("ts")).alias("hour_start"),
        ((F.unix_micros("arrived_at") - F.unix_micros("ts")) / 1_000_000.0).alias("lag"))
    return lag_percentiles(rows, "hour_start", "lag", [0.5, 0.95, 0.99], ["p50", "p95", "p99"])


# -- lateness by arrival order -----------------------------------------------------------------

def on_time_item_counts(events: DataFrame, size_s: int = 60, slide_s: int = 5,
                        lateness_s: int = 0) -> DataFrame:
    """Views per item and window, leaving out (view, window) pairs whose window had already
    closed (plus ``lateness_s``) when the view arrived."""
    events = with_arrival(events)
    return on_time_counts(item_views(events), timed(events), ["item_id"], size_s, slide_s, lateness_s)


def item_counts_on_time(spark: SparkSession, folder: str, size_s: int = 60, slide_s: int = 5) -> DataFrame:
    """Views per item per 60 s / 5 s window, without views that arrived after their window closed."""
    return on_time_item_counts(_events(spark, folder), size_s, slide_s)


def late_item_views(spark: SparkSession, folder: str, size_s: int = 60, slide_s: int = 5) -> DataFrame:
    """View rows that the on-time item count leaves out of all of their windows."""
    events = with_arrival(_events(spark, folder))
    return fully_late(item_views(events), timed(events), size_s, slide_s).select(*EVENT_COLUMNS)


def hourly_views_with_lateness(events: DataFrame, lateness_s: int = 60, size_s: int = HOUR) -> DataFrame:
    """Site-wide views per tumbling window, each window accepting views until ``lateness_s``
    after it closes, decided by arrival order."""
    events = with_arrival(events)
    views = timed(page_views(events))
    return on_time_counts(views, timed(events), [], size_s, size_s, lateness_s)


def page_views_with_lateness(spark: SparkSession, folder: str, lateness_s: int = 60) -> DataFrame:
    """Site-wide views per UTC hour with 60 s of allowed lateness."""
    return hourly_views_with_lateness(_events(spark, folder), lateness_s)


def late_page_views(spark: SparkSession, folder: str, lateness_s: int = 60) -> DataFrame:
    """View rows that the hourly count with 60 s of lateness drops."""
    events = with_arrival(_events(spark, folder))
    views = timed(page_views(events))
    return fully_late(views, timed(events), HOUR, HOUR, lateness_s).select(*EVENT_COLUMNS)


# -- checks --------------------------------------------------------------------------------------

def validate_behavior_events(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a view-counting job cannot use, one per distinct seq, with the first check failed:
    ``null_ts``, then ``null_item``, then ``bad_behavior``."""
    events = _events(spark, folder)
    behavior = F.col("behavior")
    reason = (F.when(F.col("ts").isNull(), F.lit("null_ts"))
              .when(F.col("item_id").isNull(), F.lit("null_item"))
              .when(behavior.isNull() | ~behavior.isin(*KNOWN_BEHAVIORS), F.lit("bad_behavior")))
    # Copies share a seq and every column, so they share a reason; the aggregate folds them
    # map-side however many there are.
    return (events.select("seq", reason.alias("reason")).where(F.col("reason").isNotNull())
            .groupBy("seq").agg(F.min("reason").alias("reason")))
