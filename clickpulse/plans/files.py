"""Ingesting feeds that arrive as text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.session import run_folder, use_utc
from clickpulse.sources.access_log import parse_access_lines
from clickpulse.sources.behavior_feed import parse_behavior_lines
from clickpulse.sources.lines import OnBadLine, typed_rows
from clickpulse.sources.text import POSITION, number_lines, read_text_lines, with_place
from clickpulse.streaming.state import BatchTables, run_until_caught_up

EVENT_FIELDS = ["user_id", "item_id", "category_id", "behavior", "ts"]
REQUEST_FIELDS = ["ip", "user_id", "ts", "method", "url"]


def behavior_from_files(spark: SparkSession, path: str, on_bad: OnBadLine | str = OnBadLine.SET_ASIDE,
                        bad_lines_path: str | None = None) -> DataFrame:
    """Typed events of the text files under ``path`` with ``line_no``, the line's number from 1 over
    all files in order of their names. Malformed lines are set aside under that number as ``seq``, or
    fail the run."""
    use_utc(spark)
    lines = read_text_lines(spark, path, order=("file", "block")).withColumn("seq", F.col("seq") + 1)
    events = typed_rows(parse_behavior_lines(lines), ["seq", *EVENT_FIELDS], on_bad, bad_lines_path)
    return events.withColumnRenamed("seq", "line_no")


class AccessLogFiles:
    """Follows a folder ``source=<source>/file_day=<day>/<files>`` of access logs.

    Every line of a new file lands once in the table ``requests`` or, malformed, in ``bad_lines``,
    with the file's source and day and its position there from 1. A file belongs to one micro-batch
    whole, and a batch that is repeated after a stop replaces what it had written.
    """

    def __init__(self, spark: SparkSession, folder: str, workdir: str | None = None):
        use_utc(spark)
        self.spark, self.folder = spark, folder
        self.root = workdir or run_folder(spark, "access_log_files")
        self.tables = BatchTables(spark, f"{self.root}/state")
        place = [T.StructField("source", T.StringType()), T.StructField("file_day", T.DateType()),
                 T.StructField("line_no", T.LongType())]
        text = {name: T.StructField(name, T.TimestampType() if name == "ts" else T.StringType())
                for name in [*REQUEST_FIELDS, "line", "reason"]}
        self.tables.declare("requests", T.StructType(place + [text[name] for name in REQUEST_FIELDS]))
        self.tables.declare("bad_lines", T.StructType(place + [text["line"], text["reason"]]))

    def _land(self, batch: DataFrame, batch_id: int) -> None:
        read = with_place(batch).persist()
        lines = number_lines(read, by=("log", "file_day")).withColumn("seq", F.col("seq") + 1)
        # The parser hands the arrival columns through, so the day travels as the time of arrival.
        parsed = parse_access_lines(lines.withColumn("received_at", F.col("file_day")).withColumn("source", F.col("log")))
        parsed = (parsed.withColumn("source", F.coalesce("source", F.lit("")))
                  .withColumnsRenamed({"received_at": "file_day", "seq": "line_no"}).persist())
        try:
            self.tables.write("requests", parsed.where("reason IS NULL"), batch_id)
            self.tables.write("bad_lines", parsed.where("reason IS NOT NULL"), batch_id)
        finally:
            parsed.unpersist()
            read.unpersist()

    def catch_up(self, max_files_per_trigger: int | None = None) -> None:
        """Land all files that are there and were not read before."""
        reader = self.spark.readStream.schema("value string, source string, file_day date").option("lineSep", "\n")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        lines = reader.text(self.folder).select(
            F.col("value").alias("line"), F.col("source").alias("log"), "file_day",
            F.col(POSITION["file"]).alias("file"), F.col(POSITION["block"]).alias("block"))
        run_until_caught_up(lines, self._land, f"{self.root}/checkpoint", "access_log_files")

    def requests(self) -> DataFrame:
        return self.tables.all("requests").drop("batch_id")

    def bad_lines(self) -> DataFrame:
        return self.tables.all("bad_lines").drop("batch_id")
