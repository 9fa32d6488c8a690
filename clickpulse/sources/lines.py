"""What to do with raw lines that fail parsing.

Every parser returns the lines with a ``reason`` column, null for a well-formed line. A job sets
the malformed lines aside (``on_bad="set_aside"``), each with its reason, so that nothing is lost
silently, or fails the run on the first one (``on_bad="fail"``). They go to ``bad_lines_path`` or,
without one, to the table in the shared folder where the parsed feed is landed.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.session import run_folder

LINE_COLUMNS = ["seq", "received_at", "source", "line"]


class OnBadLine(str, Enum):
    SET_ASIDE = "set_aside"
    FAIL = "fail"


def evaluate_once(parsed: DataFrame) -> DataFrame:
    """Compute a parsed projection once per line, whatever filters follow.

    Catalyst pushes a filter on a computed column beneath the projection that computes it, so
    ``reason IS NULL`` would repeat the whole parse inside the filter. Passing the row through
    a one-element generator keeps such filters above it.
    """
    return parsed.select(F.inline(F.array(F.struct(*parsed.columns))))


def well_formed(parsed: DataFrame, on_bad: OnBadLine | str = OnBadLine.SET_ASIDE) -> DataFrame:
    """The well-formed rows of a parsed feed.

    With ``fail`` the check runs inside the same scan: the first malformed line raises an error
    in its task, so no extra pass over the input is needed.
    """
    on_bad = OnBadLine(on_bad)
    if on_bad is OnBadLine.FAIL:
        message = F.concat(F.lit("malformed line, seq "), F.col("seq").cast("string"), F.lit(": "),
                           F.col("reason"))
        parsed = parsed.where(F.when(F.col("reason").isNotNull(), F.raise_error(message)).isNull())
    return parsed.where(F.col("reason").isNull())


def malformed(parsed: DataFrame) -> DataFrame:
    """The malformed lines exactly as stored, with the reason they were set aside."""
    return parsed.where(F.col("reason").isNotNull()).select(*LINE_COLUMNS, "reason")


def set_aside(parsed: DataFrame, path: str | None) -> None:
    """Write the malformed lines of a parsed feed to ``path`` (when given), exactly as stored
    and with their reason. An existing path is never replaced."""
    if path:
        malformed(parsed).write.mode("errorifexists").parquet(path)


def land(parsed: DataFrame, typed_columns: list[str], path: str, mode: str = "errorifexists") -> None:
    """Write a parsed feed in one pass: typed rows under ``status=typed``, set-aside lines with
    their reason under ``status=set_aside``, both in one table partitioned by ``status``. Only
    set-aside lines keep their text."""
    keep = list(dict.fromkeys(LINE_COLUMNS + typed_columns + ["reason"]))
    parsed = parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    status = F.when(F.col("reason").isNull(), F.lit("typed")).otherwise(F.lit("set_aside"))
    (parsed.select(*keep, status.alias("status"))
     .write.mode(mode).partitionBy("status").parquet(path))


def typed_rows(parsed: DataFrame, typed_columns: list[str], on_bad: OnBadLine | str = OnBadLine.SET_ASIDE,
               bad_lines_path: str | None = None) -> DataFrame:
    """The well-formed rows of a feed for a job, with the malformed ones dealt with.

    Unless they go to ``bad_lines_path`` or fail the run, the feed is parsed and landed once, and
    the typed rows are read from there however often the job needs them.
    """
    if OnBadLine(on_bad) is OnBadLine.FAIL or bad_lines_path:
        set_aside(parsed, bad_lines_path)
        return well_formed(parsed, on_bad).select(*typed_columns)
    path = run_folder(parsed.sparkSession, "lines")
    land(parsed, typed_columns, path)
    schema = T.StructType([*parsed.select(*typed_columns).schema, T.StructField("status", T.StringType())])
    return parsed.sparkSession.read.schema(schema).parquet(path).where("status = 'typed'").drop("status")
