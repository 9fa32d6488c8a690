"""Strict parser for the web servers' access log.

A good line has single-space-separated tokens ``ip user - dd/MM/yyyy:HH:mm:ss zone METHOD url``,
possibly followed by more tokens. It is not Common Log Format: the time has no brackets and the
request no quotes. The line is split at every single space (two spaces make an empty token),
trailing empty tokens are dropped, at least seven must remain, and each token is trimmed of
characters at or below U+0020. The time is read as UTC whatever the zone token says; a two-digit
year means 20yy. Method and url are kept verbatim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.text import field, split_fields
from clickpulse.functions.time import parse_log_time
from clickpulse.sources.lines import OnBadLine, evaluate_once, malformed, well_formed

REQUEST_COLUMNS = ["seq", "received_at", "source", "ip", "user_id", "ts", "method", "url"]

TOKEN_COUNT = 7


def parse_access_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed tokens and a ``reason`` that is null for a well-formed line."""
    tokens = split_fields(F.col("line"), " ")
    parts = lines.select("seq", "received_at", "source", "line", tokens.alias("_t"))
    typed = parts.select(
        "seq", "received_at", "source", "line",
        F.size("_t").alias("_n"),
        field(F.col("_t"), 0).alias("ip"),
        field(F.col("_t"), 1).alias("user_id"),
        parse_log_time(field(F.col("_t"), 3)).alias("ts"),
        field(F.col("_t"), 5).alias("method"),
        field(F.col("_t"), 6).alias("url"),
    )
    reason = (F.when(F.col("_n") < TOKEN_COUNT, F.lit("too few tokens"))
              .when(F.col("ts").isNull(), F.lit("time is not dd/MM/yyyy:HH:mm:ss")))
    return evaluate_once(typed.withColumn("reason", reason).drop("_n"))


def requests_from_lines(lines: DataFrame, on_bad: OnBadLine | str = OnBadLine.SET_ASIDE) -> DataFrame:
    """Typed requests, one per well-formed line, with the line's arrival columns."""
    return well_formed(parse_access_lines(lines), on_bad).select(*REQUEST_COLUMNS)


def access_bad_lines_from(lines: DataFrame) -> DataFrame:
    """The malformed access-log lines exactly as stored, each with a reason."""
    return malformed(parse_access_lines(lines))
