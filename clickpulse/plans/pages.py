"""Jobs over the web servers' access log (``access_lines``).

Lines are parsed strictly (see ``clickpulse.sources.access_log``). Requests are parsed lines
whose method is exactly ``GET``; urls are compared verbatim, query strings and case included.
The hot pages job allows one second of disorder and 60 seconds of lateness: a (request,
window) pair counts while no parsed line of any method with an event time at or past
``window_end + 61 s`` has arrived before it, arrival order being (received_at, seq).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.report import render_reports
from clickpulse.functions.text import ends_with_any, field, split_fields
from clickpulse.functions.time import hour_start
from clickpulse.operators.lateness import ARRIVAL, arrival_key, flag_fully_late, on_time_counts
from clickpulse.operators.ranking import rank_all, ranking_order, top_n
from clickpulse.operators.sketches import heavy_hitters
from clickpulse.operators.windows import windowed_counts
from clickpulse.session import use_utc
from clickpulse.sources.access_log import REQUEST_COLUMNS, access_bad_lines_from, parse_access_lines
from clickpulse.sources.lines import OnBadLine, typed_rows, well_formed
from clickpulse.sources.tables import access_lines

RANKING_COLUMNS = ["window_end", "row_num", "url", "cnt"]
LATE_COLUMNS = ["seq", "ip", "user_id", "ts", "method", "url"]
HOUR = 3600

# Stylesheet and script suffixes that mark a request as an asset rather than a page.
ASSET_SUFFIXES = (".css", ".js")


def parsed_requests(spark: SparkSession, folder: str, on_bad: OnBadLine | str = OnBadLine.SET_ASIDE,
                    bad_lines_path: str | None = None) -> DataFrame:
    """Typed requests of the log with their arrival key; malformed lines are set aside or
    fail the run."""
    use_utc(spark)
    requests = typed_rows(parse_access_lines(access_lines(spark, folder)), REQUEST_COLUMNS, on_bad, bad_lines_path)
    return requests.withColumn(ARRIVAL, arrival_key("received_at"))


def gets(requests: DataFrame) -> DataFrame:
    """Requests whose method is exactly GET; 'get' and a quoted '"GET' are not."""
    return requests.where(F.col("method") == "GET")


def pages_only(requests: DataFrame) -> DataFrame:
    """Requests whose whole url does not end with exactly '.css' or '.js'."""
    return requests.where(~ends_with_any(F.col("url"), ASSET_SUFFIXES))


# -- ingest -------------------------------------------------------------------------------------

def ingest_access_log(spark: SparkSession, folder: str, on_bad: OnBadLine | str = OnBadLine.SET_ASIDE,
                      bad_lines_path: str | None = None) -> DataFrame:
    """Typed requests, one per well-formed line, with the line's seq, received_at and source."""
    return parsed_requests(spark, folder, on_bad, bad_lines_path).select(*REQUEST_COLUMNS)


def access_log_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The malformed lines of the log exactly as stored, each with a reason."""
    use_utc(spark)
    return access_bad_lines_from(access_lines(spark, folder))


def filter_get_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed requests whose method is exactly GET."""
    return gets(ingest_access_log(spark, folder))


def non_asset_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed GET requests for pages, leaving out stylesheets and scripts."""
    return pages_only(filter_get_requests(spark, folder))


# -- counts and rankings, every request whatever its arrival -------------------------------------

def page_counts(requests: DataFrame, size_s: int = 10, slide_s: int = 5) -> DataFrame:
    return windowed_counts(gets(requests), ["url"], size_s, slide_s)


def page_window_counts(spark: SparkSession, folder: str, size_s: int = 10, slide_s: int = 5) -> DataFrame:
    """GET requests per url per 10 s window sliding by 5 s."""
    return page_counts(ingest_access_log(spark, folder), size_s, slide_s)


def page_window_ranks(spark: SparkSession, folder: str, size_s: int = 10, slide_s: int = 5) -> DataFrame:
    """Every url's rank by GET requests within each 10 s / 5 s window."""
    counts = page_counts(ingest_access_log(spark, folder), size_s, slide_s)
    return rank_all(counts, ["window_end"], ranking_order("url")).select(*RANKING_COLUMNS)


def top_pages_hourly(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n most-requested urls per UTC hour."""
    counts = page_counts(ingest_access_log(spark, folder), HOUR, HOUR)
    return top_n(counts, ["window_end"], ranking_order("url"), n).select(*RANKING_COLUMNS)


def hot_clients(spark: SparkSession, folder: str, n: int = 5, size_s: int = 60) -> DataFrame:
    """The n busiest client IPs per minute over all methods, to spot crawlers."""
    counts = windowed_counts(ingest_access_log(spark, folder), ["ip"], size_s)
    return top_n(counts, ["window_end"], ranking_order("ip"), n).select("window_end", "row_num", "ip", "cnt")


def hourly_requests_by_method(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed lines per UTC hour and method token, exactly as parsed."""
    counts = windowed_counts(ingest_access_log(spark, folder), ["method"], HOUR)
    return counts.select("window_end", "method", "cnt")


def approx_hot_pages_hourly(spark: SparkSession, folder: str, n: int = 5, error: float = 0.001) -> DataFrame:
    """Approximate n most-requested urls per UTC hour; each estimate is within ``error`` times
    the hour's requests below the true count."""
    requests = gets(ingest_access_log(spark, folder))
    hours = requests.select(F.floor(F.unix_seconds("ts") / HOUR).alias("_hour"), "url")
    top = heavy_hitters(hours, "_hour", "url", n, error)
    return top.select(F.timestamp_seconds((F.col("_hour") + 1) * HOUR).alias("window_end"),
                      "row_num", "url", "est_cnt")


# -- the hot pages job: disorder, lateness and late output --------------------------------------

def hot_page_counts(requests: DataFrame, size_s: int = 10, slide_s: int = 5, disorder_s: int = 1,
                    lateness_s: int = 60, assets: bool = True) -> DataFrame:
    """Final GET counts per url and window after late revisions, over requests with
    ``_arrival``. With ``assets=False`` stylesheets and scripts are not counted, though they
    still move the largest time seen."""
    counted = gets(requests) if assets else pages_only(gets(requests))
    return on_time_counts(counted, requests, ["url"], size_s, slide_s, disorder_s + lateness_s)


def page_counts_with_lateness(spark: SparkSession, folder: str, size_s: int = 10, slide_s: int = 5,
                              disorder_s: int = 1, lateness_s: int = 60) -> DataFrame:
    """Final GET count per url and 10 s / 5 s window after 60 s of late revisions."""
    counts = hot_page_counts(parsed_requests(spark, folder), size_s, slide_s, disorder_s, lateness_s)
    return counts.select("url", "window_end", "cnt")


def hot_pages(spark: SparkSession, folder: str, size_s: int = 10, slide_s: int = 5, n: int = 5,
              disorder_s: int = 1, lateness_s: int = 60, assets: bool = True,
              on_bad: OnBadLine | str = OnBadLine.SET_ASIDE, bad_lines_path: str | None = None) -> DataFrame:
    """The n most-requested urls per 10 s window sliding by 5 s, final after late revisions."""
    counts = hot_page_counts(parsed_requests(spark, folder, on_bad, bad_lines_path), size_s, slide_s,
                             disorder_s, lateness_s, assets)
    return top_n(counts, ["window_end"], ranking_order("url"), n).select(*RANKING_COLUMNS)


def hot_pages_no_assets(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The hot pages ranking without stylesheet and script requests."""
    return hot_pages(spark, folder, n=n, assets=False)


def hot_pages_report(spark: SparkSession, folder: str, key_label: str = "url",
                     count_label: str = "views", header_label: str = "window_end") -> DataFrame:
    """One text report per window of the hot pages ranking, headed by the window end."""
    return render_reports(hot_pages(spark, folder), "url", key_label, count_label, header_label)


def flag_late_gets(requests: DataFrame, size_s: int = 10, slide_s: int = 5, disorder_s: int = 1,
                   lateness_s: int = 60) -> DataFrame:
    """GET requests with ``late`` true when all of their windows had expired on arrival."""
    return flag_fully_late(gets(requests), requests, size_s, slide_s, disorder_s + lateness_s)


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """GET requests that arrived after both of their windows had expired: the hot pages job's
    separate output of late events."""
    flagged = flag_late_gets(parsed_requests(spark, folder))
    return flagged.where("late").select(*LATE_COLUMNS)


def late_rate_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of event time: GET requests seen and how many of them were late."""
    flagged = flag_late_gets(parsed_requests(spark, folder))
    return (flagged.groupBy(hour_start(F.col("ts")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("late")).alias("late")))


def error_counts(lines: DataFrame) -> DataFrame:
    """URLs with at least one response from 400 to 599, with their responses and errors.

    The status is the ninth token of a line, three digits; lines without one are left out."""
    status = field(split_fields(F.col("line"), " "), 8)
    answered = (well_formed(parse_access_lines(lines)).select("url", status.alias("status"))
                .where(F.col("status").rlike("^[0-9]{3}$")))
    return (answered.groupBy("url")
            .agg(F.count("*").alias("responses"), F.count_if(F.col("status").startswith("4")).alias("client_errors"),
                 F.count_if(F.col("status").startswith("5")).alias("server_errors"))
            .where("client_errors + server_errors > 0"))


def failing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """URLs that the servers answered with an error, to find broken links and failing pages."""
    use_utc(spark)
    return error_counts(access_lines(spark, folder))
