"""Jobs over the raw behaviour CSV feed (``behavior_lines``).

Lines are parsed strictly (see ``clickpulse.sources.behavior_feed``); a job sets
malformed lines aside or fails on the first. Arrival order is
(received_at, seq), and lateness is decided by it: a (view, window) pair counts while no line
with an event time at or past the window's end (plus the allowed lateness) has arrived before
the view. Lines of every behaviour move that largest time seen, not only views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.report import render_reports
from clickpulse.operators.lateness import ARRIVAL, arrival_key, closing_slides, on_time_counts
from clickpulse.operators.ranking import ranking_order, top_n
from clickpulse.session import use_utc
from clickpulse.sources.behavior_feed import EVENT_COLUMNS, behavior_bad_lines_from, parse_behavior_lines
from clickpulse.sources.lines import OnBadLine, typed_rows
from clickpulse.sources.tables import behavior_lines

RANKING_COLUMNS = ["window_end", "row_num", "item_id", "cnt"]

# The hot-items query stated in SQL over two views: the parsed events and the closers by slide. Events
# are counted by how many of their windows had closed, and these counts spread over the open ones. The
# window count and the rank cut are SQL; N is a bound parameter.
HOT_ITEMS_SQL = """
WITH views AS (
  SELECT item_id, arrival, floor(unix_micros(ts) / ({slide} * 1000000)) AS slide
  FROM {events}
  WHERE behavior = 'pv'
), by_slide AS (
  SELECT item_id, slide, closed, count(*) AS cnt
  FROM (SELECT v.item_id, v.slide,
               CASE WHEN c.closing IS NULL THEN 0 ELSE size(filter(c.closing, closer -> closer <= v.arrival)) END AS closed
        FROM views v LEFT JOIN {closers} c ON v.slide = c.slide)
  GROUP BY item_id, slide, closed
), counts AS (
  SELECT item_id, timestamp_seconds(end * {slide}) AS window_end, sum(cnt) AS cnt
  FROM by_slide LATERAL VIEW explode(sequence(slide + closed + 1, slide + {windows})) AS end
  WHERE closed < {windows}
  GROUP BY item_id, end
), ranked AS (
  SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS row_num,
         item_id, cnt
  FROM counts
)
SELECT window_end, CAST(row_num AS BIGINT) AS row_num, item_id, cnt
FROM ranked
WHERE row_num <= :n
"""


def parsed_events(spark: SparkSession, folder: str, on_bad: OnBadLine | str = OnBadLine.SET_ASIDE,
                  bad_lines_path: str | None = None) -> DataFrame:
    """Typed events of the raw feed with their arrival key; malformed lines are set aside or fail the run."""
    use_utc(spark)
    events = typed_rows(parse_behavior_lines(behavior_lines(spark, folder)), EVENT_COLUMNS, on_bad, bad_lines_path)
    return events.withColumn(ARRIVAL, arrival_key("received_at"))


def ingest_behavior(spark: SparkSession, folder: str, on_bad: OnBadLine | str = OnBadLine.SET_ASIDE,
                    bad_lines_path: str | None = None) -> DataFrame:
    """Typed events, one per well-formed line, with the line's seq, received_at and source."""
    return parsed_events(spark, folder, on_bad, bad_lines_path).select(*EVENT_COLUMNS)


def behavior_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The malformed lines of the feed exactly as stored, each with a reason."""
    use_utc(spark)
    return behavior_bad_lines_from(behavior_lines(spark, folder))


def hot_items_ranking(events: DataFrame, size_s: int = 60, slide_s: int = 5, n: int = 5,
                      lateness_s: int = 0) -> DataFrame:
    """Top ``n`` items per window over parsed events that carry ``_arrival``."""
    views = events.where(F.col("behavior") == "pv")
    counts = on_time_counts(views, events, ["item_id"], size_s, slide_s, lateness_s)
    return top_n(counts, ["window_end"], ranking_order("item_id"), n).select(*RANKING_COLUMNS)


def hot_items(spark: SparkSession, folder: str, size_s: int = 60, slide_s: int = 5, n: int = 5,
              lateness_s: int = 0, on_bad: OnBadLine | str = OnBadLine.SET_ASIDE,
              bad_lines_path: str | None = None) -> DataFrame:
    """The n most-viewed items per 60 s window sliding by 5 s, ignoring views whose windows had
    already closed when they arrived."""
    events = parsed_events(spark, folder, on_bad, bad_lines_path)
    return hot_items_ranking(events, size_s, slide_s, n, lateness_s)


def hot_items_report(spark: SparkSession, folder: str, key_label: str = "item_id",
                     count_label: str = "views", header_label: str = "window_end") -> DataFrame:
    """One text report per window of the hot items ranking."""
    return render_reports(hot_items(spark, folder), "item_id", key_label, count_label, header_label)


def hot_items_sql(spark: SparkSession, folder: str, size_s: int = 3600, slide_s: int = 300,
                  n: int = 5, lateness_s: int = 0, on_bad: OnBadLine | str = OnBadLine.SET_ASIDE,
                  view_name: str = "behavior_parsed", bad_lines_path: str | None = None) -> DataFrame:
    """The n most-viewed items per one-hour window sliding by five minutes, stated in SQL over
    a view of the parsed feed."""
    events = parsed_events(spark, folder, on_bad, bad_lines_path).withColumnRenamed(ARRIVAL, "arrival")
    events.createOrReplaceTempView(view_name)
    closers = closing_slides(events.withColumnRenamed("arrival", ARRIVAL), size_s, slide_s, lateness_s)
    closers_view = f"{view_name}_closers"
    closers.createOrReplaceTempView(closers_view)
    sql = HOT_ITEMS_SQL.format(windows=size_s // slide_s, slide=slide_s, events=view_name, closers=closers_view)
    return spark.sql(sql, args={"n": n})


def page_views_hourly(spark: SparkSession, folder: str, size_s: int = 3600, lateness_s: int = 60,
                      on_bad: OnBadLine | str = OnBadLine.SET_ASIDE, bad_lines_path: str | None = None) -> DataFrame:
    """Site-wide views per hour from the raw feed, revising an hour's count for 60 s after it
    closes and dropping later views."""
    events = parsed_events(spark, folder, on_bad, bad_lines_path)
    views = events.where(F.col("behavior") == "pv")
    return on_time_counts(views, events, [], size_s, size_s, lateness_s)
