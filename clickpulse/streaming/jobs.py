"""The streaming jobs, each a function of (spark, folder) that replays a landing table as a
stream to its end and returns the table it wrote, read back.

``workdir`` holds the stream's checkpoint and state; pass the same folder again to resume a
stopped run (a new one under the shared checkpoint folder is taken when it is omitted), and
``max_files_per_trigger`` to cut the input into more micro-batches. Files may land out of arrival
order when ``landing_delay_s`` covers the mix; rows that land later than that go to the state table
``too_late`` and are not counted.
With ``finish=True`` (the default) the end of the input is the end of the stream: the returned table
includes rows that still wait and windows that are still open, as the end of a file closes every window.
The stream's own state leaves them as they are, so a later run over the same ``workdir`` carries on. ``finish=False`` returns what was released.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.operators.lateness import ARRIVAL, arrival_key
from clickpulse.plans.publish import new_rows_by_key
from clickpulse.session import run_folder, use_utc
from clickpulse.sources.access_log import REQUEST_COLUMNS, parse_access_lines
from clickpulse.sources.behavior_feed import EVENT_COLUMNS as LINE_EVENT_COLUMNS
from clickpulse.sources.behavior_feed import parse_behavior_lines
from clickpulse.sources.lines import LINE_COLUMNS, malformed
from clickpulse.sources.tables import BEHAVIOR_EVENTS_SCHEMA, SCHEMAS
from clickpulse.streaming.ordered import ArrivalOrder
from clickpulse.streaming.state import ANSWER, BatchTables, read_stream, run_until_caught_up
from clickpulse.streaming.windowed import WindowedStream

ITEM = [T.StructField("item_id", T.LongType())]
URL = [T.StructField("url", T.StringType())]
LATE_REQUEST_FIELDS = [T.StructField("seq", T.LongType()), T.StructField("ip", T.StringType()),
                       T.StructField("user_id", T.StringType()), T.StructField("ts", T.TimestampType()),
                       T.StructField("method", T.StringType()), T.StructField("url", T.StringType())]
EVENTS_TABLE = "behavior_events"


# -- how each feed's batches are prepared --------------------------------------------------------

def typed_events(batch: DataFrame) -> DataFrame:
    """Typed events with their arrival key (arrived_at, seq)."""
    return batch.withColumn(ARRIVAL, arrival_key("arrived_at"))


def parsed_feed(batch: DataFrame) -> DataFrame:
    """Well-formed lines of the behaviour feed with their arrival key (received_at, seq)."""
    parsed = parse_behavior_lines(batch).where(F.col("reason").isNull())
    return parsed.select(*LINE_EVENT_COLUMNS).withColumn(ARRIVAL, arrival_key("received_at"))


def well_formed_requests(parsed: DataFrame) -> DataFrame:
    """Well-formed lines of the parsed access log with their arrival key (received_at, seq)."""
    return parsed.where(F.col("reason").isNull()).select(*REQUEST_COLUMNS).withColumn(ARRIVAL, arrival_key("received_at"))


def parsed_log(batch: DataFrame) -> DataFrame:
    return well_formed_requests(parse_access_lines(batch))


def item_views(events: DataFrame) -> DataFrame:
    return events.where((F.col("behavior") == "pv") & F.col("item_id").isNotNull() & F.col("ts").isNotNull())


def any_views(events: DataFrame) -> DataFrame:
    return events.where((F.col("behavior") == "pv") & F.col("ts").isNotNull())


def get_requests(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("method") == "GET")


def _start(spark: SparkSession, job: str, workdir: str | None) -> str:
    use_utc(spark)
    return workdir or run_folder(spark, job)


def _replay(spark: SparkSession, job: WindowedStream, folder: str, table: str, root: str, max_files: int | None,
            name: str, landing_delay_s: int, finish: bool,
            process: Callable[[DataFrame, int], None] | None = None) -> WindowedStream:
    at = "arrived_at" if table == EVENTS_TABLE else "received_at"
    in_order = ArrivalOrder(job.tables, SCHEMAS[table], at, process or job.process, landing_delay_s)
    run_until_caught_up(read_stream(spark, folder, table, max_files), in_order, f"{root}/checkpoint", name)
    if finish:
        in_order.finish()
    return job


# -- typed events ------------------------------------------------------------------------------

def stream_item_counts(spark: SparkSession, folder: str, workdir: str | None = None,
                       max_files_per_trigger: int | None = None,
                       landing_delay_s: int = 0, finish: bool = True) -> DataFrame:
    """Views per item per 60 s / 5 s window, each window's counts appended once when the
    clock reaches its end; views arriving after their window closed are not counted."""
    root = _start(spark, "stream_item_counts", workdir)
    job = WindowedStream(spark, f"{root}/state", typed_events, item_views, ITEM, 60, 5, close_offset_s=0)
    _replay(spark, job, folder, EVENTS_TABLE, root, max_files_per_trigger, "item_counts", landing_delay_s, finish)
    return job.closed(finish).select("item_id", "window_end", "cnt")


def stream_hot_items(spark: SparkSession, folder: str, workdir: str | None = None,
                     max_files_per_trigger: int | None = None, n: int = 5,
                     landing_delay_s: int = 0, finish: bool = True) -> DataFrame:
    """Top n items per 60 s / 5 s window, each window's ranking appended once, when the clock
    reaches its end plus one second."""
    root = _start(spark, "stream_hot_items", workdir)
    job = WindowedStream(spark, f"{root}/state", typed_events, item_views, ITEM, 60, 5,
                         rank_key="item_id", n=n, close_offset_s=1)
    _replay(spark, job, folder, EVENTS_TABLE, root, max_files_per_trigger, "hot_items", landing_delay_s, finish)
    return job.closed(finish).select("window_end", "row_num", "item_id", "cnt")


def stream_hot_items_hourly(spark: SparkSession, folder: str, workdir: str | None = None,
                            max_files_per_trigger: int | None = None, n: int = 5,
                            landing_delay_s: int = 0, finish: bool = True) -> DataFrame:
    """Top n items per one-hour window sliding by five minutes, appended once at close."""
    root = _start(spark, "stream_hot_items_hourly", workdir)
    job = WindowedStream(spark, f"{root}/state", typed_events, item_views, ITEM, 3600, 300,
                         rank_key="item_id", n=n, close_offset_s=0)
    _replay(spark, job, folder, EVENTS_TABLE, root, max_files_per_trigger, "hot_items_hourly", landing_delay_s, finish)
    return job.closed(finish).select("window_end", "row_num", "item_id", "cnt")


def stream_page_views(spark: SparkSession, folder: str, workdir: str | None = None,
                      max_files_per_trigger: int | None = None, lateness_s: int = 60,
                      landing_delay_s: int = 0, finish: bool = True) -> DataFrame:
    """Site-wide views per UTC hour, revised for 60 s after each hour closes; returns the
    latest revision per hour."""
    root = _start(spark, "stream_page_views", workdir)
    job = WindowedStream(spark, f"{root}/state", typed_events, any_views, [], 3600, 3600,
                         horizon_s=lateness_s, revisions=True)
    _replay(spark, job, folder, EVENTS_TABLE, root, max_files_per_trigger, "page_views", landing_delay_s, finish)
    return job.latest_counts().select("window_end", "cnt")


def merge_behavior_events(spark: SparkSession, folder: str, workdir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Land the typed events into a table keyed by seq, storing replayed rows once."""
    root = _start(spark, "merge_behavior_events", workdir)
    tables = BatchTables(spark, f"{root}/state")
    tables.declare("events", BEHAVIOR_EVENTS_SCHEMA)
    columns = [f.name for f in BEHAVIOR_EVENTS_SCHEMA.fields]

    def merge(batch: DataFrame, batch_id: int) -> None:
        low, high = batch.agg(F.min("seq"), F.max("seq")).first()
        # Only a stored row with an equal seq can match, so the batch's seq range bounds what
        # must be read back; Parquet statistics skip the rest of the table.
        existing = tables.before("events", batch_id).where(F.col("seq").between(low, high))
        tables.write("events", new_rows_by_key(batch.select(*columns), existing, "seq"), batch_id)

    run_until_caught_up(read_stream(spark, folder, EVENTS_TABLE, max_files_per_trigger), merge,
                        f"{root}/checkpoint", "merge_events")
    return tables.all("events").select(*columns)


# -- the raw behaviour feed --------------------------------------------------------------------

def _ingest(spark, folder, table, parse, typed_columns, root, max_files, name) -> BatchTables:
    tables = BatchTables(spark, f"{root}/state")
    sample = parse(spark.createDataFrame([], SCHEMAS[table]))
    tables.declare("typed", T.StructType([sample.schema[c] for c in typed_columns]))
    tables.declare("bad", T.StructType([sample.schema[c] for c in LINE_COLUMNS + ["reason"]]))

    def land(batch: DataFrame, batch_id: int) -> None:
        parsed = parse(batch).persist()
        try:
            tables.write("typed", parsed.where(F.col("reason").isNull()), batch_id)
            tables.write("bad", parsed.where(F.col("reason").isNotNull()), batch_id)
        finally:
            parsed.unpersist()

    run_until_caught_up(read_stream(spark, folder, table, max_files), land, f"{root}/checkpoint", name)
    return tables


def stream_ingest_behavior(spark: SparkSession, folder: str, workdir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse the behaviour feed as a stream into a typed events table and a bad-lines table,
    each line landing exactly once across restarts; returns the typed table."""
    root = _start(spark, "stream_ingest_behavior", workdir)
    tables = _ingest(spark, folder, "behavior_lines", parse_behavior_lines, LINE_EVENT_COLUMNS, root,
                     max_files_per_trigger, "ingest_behavior")
    return tables.all("typed").select(*LINE_EVENT_COLUMNS)


def stream_ingest_access_log(spark: SparkSession, folder: str, workdir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse the access log as a stream into a typed requests table and a bad-lines table,
    each line landing exactly once across restarts; returns the typed table."""
    root = _start(spark, "stream_ingest_access_log", workdir)
    tables = _ingest(spark, folder, "access_lines", parse_access_lines, REQUEST_COLUMNS, root,
                     max_files_per_trigger, "ingest_access_log")
    return tables.all("typed").select(*REQUEST_COLUMNS)


def hot_items_changelog(spark: SparkSession, folder: str, workdir: str | None = None,
                        max_files_per_trigger: int | None = None, n: int = 5,
                        landing_delay_s: int = 0, finish: bool = True) -> DataFrame:
    """Additions and retractions that keep the hourly hot items ranking (one-hour windows
    sliding by five minutes, top n) current while the raw feed is read as a stream."""
    root = _start(spark, "hot_items_changelog", workdir)
    job = WindowedStream(spark, f"{root}/state", parsed_feed, lambda e: e.where(F.col("behavior") == "pv"),
                         ITEM, 3600, 300, rank_key="item_id", n=n, changelog=True)
    _replay(spark, job, folder, "behavior_lines", root, max_files_per_trigger, "hot_items_changelog", landing_delay_s, finish)
    return job.changes().select("batch_id", "is_add", "window_end", "row_num", "item_id", "cnt")


# -- the access log ----------------------------------------------------------------------------

def _hot_pages_job(spark, root, prepare=parsed_log, **outputs) -> WindowedStream:
    return WindowedStream(spark, f"{root}/state", prepare, get_requests, URL, 10, 5, horizon_s=61,
                          rank_key="url", **outputs)


def stream_page_counts(spark: SparkSession, folder: str, workdir: str | None = None,
                       max_files_per_trigger: int | None = None,
                       landing_delay_s: int = 0, finish: bool = True) -> DataFrame:
    """GET counts per url and 10 s / 5 s window, revised for 60 s after each window closes;
    returns the latest revision per url and window."""
    root = _start(spark, "stream_page_counts", workdir)
    job = _replay(spark, _hot_pages_job(spark, root, revisions=True), folder, "access_lines", root,
                  max_files_per_trigger, "page_counts", landing_delay_s, finish)
    return job.latest_counts().select("url", "window_end", "cnt")


def page_count_revisions(spark: SparkSession, folder: str, workdir: str | None = None,
                         max_files_per_trigger: int | None = None,
                         landing_delay_s: int = 0, finish: bool = True) -> DataFrame:
    """Every revised GET count per url and window as the hot pages stream emits it."""
    root = _start(spark, "page_count_revisions", workdir)
    job = _replay(spark, _hot_pages_job(spark, root, revisions=True), folder, "access_lines", root,
                  max_files_per_trigger, "page_count_revisions", landing_delay_s, finish)
    return job.tables.committed("revisions").select("batch_id", "url", "window_end", "cnt")


def hot_pages_changelog(spark: SparkSession, folder: str, workdir: str | None = None,
                        max_files_per_trigger: int | None = None,
                        landing_delay_s: int = 0, finish: bool = True) -> DataFrame:
    """Additions and retractions that keep the hot pages ranking current while the access
    log is read as a stream."""
    root = _start(spark, "hot_pages_changelog", workdir)
    job = _replay(spark, _hot_pages_job(spark, root, changelog=True), folder, "access_lines", root,
                  max_files_per_trigger, "hot_pages_changelog", landing_delay_s, finish)
    return job.changes().select("batch_id", "is_add", "window_end", "row_num", "url", "cnt")


class HotPagesStream:
    """The hot pages job as one streaming pass with three outputs: final counts per url and
    window, late requests, and each window's ranking, published once the clock passes the
    window's end plus a hold of six seconds and again whenever late requests change it. Malformed
    lines are set aside in a table beside them, each with its reason."""

    def __init__(self, spark: SparkSession, root: str, hold_s: int = 6):
        self.job = _hot_pages_job(spark, root, well_formed_requests, revisions=True, hold_s=hold_s,
                                  late_fields=LATE_REQUEST_FIELDS)
        bad = malformed(parse_access_lines(spark.createDataFrame([], SCHEMAS["access_lines"])))
        self.job.tables.declare("bad_lines", bad.schema)

    def process(self, batch: DataFrame, number: int) -> None:
        parsed = parse_access_lines(batch).persist()
        try:
            self.job.tables.write("bad_lines", malformed(parsed), number)
            self.job.process(parsed, number)
        finally:
            parsed.unpersist()

    def bad_lines(self) -> DataFrame:
        return self.job.tables.committed("bad_lines").drop("batch_id")

    def counts(self) -> DataFrame:
        return self.job.latest_counts().select("url", "window_end", "cnt")

    def late(self) -> DataFrame:
        return self.job.late().select(*[f.name for f in LATE_REQUEST_FIELDS])

    def rankings(self, ended: bool = False) -> DataFrame:
        return self.job.latest_published(ended).select("window_end", "row_num", "url", "cnt")


def stream_hot_pages(spark: SparkSession, folder: str, workdir: str | None = None,
                     max_files_per_trigger: int | None = None,
                     landing_delay_s: int = 0, finish: bool = True) -> DataFrame:
    """The hot pages job as one streaming pass; returns its ranking table (latest version per
    window). Its counts, late requests and malformed lines are in tables under the same work folder."""
    root = _start(spark, "stream_hot_pages", workdir)
    pages = HotPagesStream(spark, root)
    _replay(spark, pages.job, folder, "access_lines", root, max_files_per_trigger, "hot_pages", landing_delay_s, finish,
            pages.process)
    return pages.rankings(finish)


def upsert_page_counts(spark: SparkSession, folder: str, workdir: str | None = None,
                       max_files_per_trigger: int | None = None,
                       landing_delay_s: int = 0, finish: bool = True) -> DataFrame:
    """Keep a table of GET counts per url and 10 s window current by merging each batch's new
    and revised counts into it, keyed by (url, window_end); returns the table."""
    root = _start(spark, "upsert_page_counts", workdir)
    job = _hot_pages_job(spark, root, revisions=True)
    table = KeyedTable(spark, f"{root}/table", ["url", "window_end"], job.tables.schemas["revisions"])

    def process(batch: DataFrame, number: int) -> None:
        job.process(batch, number)
        if number != ANSWER:
            table.merge(job.tables.of("revisions", number).drop("batch_id"), number)

    _replay(spark, job, folder, "access_lines", root, max_files_per_trigger, "upsert_page_counts",
            landing_delay_s, finish, process)
    rows = table.read().select("url", "window_end", "cnt")
    return table.merged(rows, job.tables.of("revisions", ANSWER)).select(*rows.columns) if job.tables.answered else rows


class KeyedTable:
    """A Parquet table with one row per key, partitioned by the UTC hour of ``window_end``.

    ``merge`` replaces the rows of the keys it is given and inserts the new ones. It rewrites
    only the hours those keys fall in: the merged rows of those hours are staged first, then
    swapped in with a dynamic partition overwrite. A merge whose staging was completed is replayed
    from there, not from a table that a crash may have left half swapped.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.schema = T.StructType([*schema.fields, T.StructField("window_hour", T.LongType())])
        self.staging = BatchTables(spark, f"{self.root}/staging")
        self.staging.declare("rows", self.schema)
        self.staging.declare("complete", T.StructType([T.StructField("id", T.LongType())]))

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.schema).parquet(f"{self.root}/data")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.schema)

    def merge(self, updates: DataFrame, batch_id: int) -> None:
        if self.staging.of("complete", batch_id).isEmpty():
            updates = updates.withColumn("window_hour", F.floor(F.unix_seconds("window_end") / 3600))
            hours = updates.select("window_hour").distinct()
            current = self.read().join(hours, "window_hour", "left_semi").select(*self.schema.fieldNames())
            self.staging.write("rows", self.merged(current, updates), batch_id)
            self.staging.write("complete", self.spark.range(1), batch_id)
        self._swap(self.staging.of("rows", batch_id).drop("batch_id"))

    def merged(self, rows: DataFrame, updates: DataFrame) -> DataFrame:
        """``rows`` with those of the keys in ``updates`` replaced, and new keys added."""
        return rows.join(updates.select(*self.keys), self.keys, "left_anti").unionByName(updates.select(*rows.columns))

    def _swap(self, rows: DataFrame) -> None:
        (rows.repartition("window_hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("window_hour").parquet(f"{self.root}/data"))
