"""Strict parser for the raw behaviour CSV feed.

A good line is ``user_id,item_id,category_id,behavior,epoch_seconds``: no header and no quoting.
The line is split at every comma, trailing empty fields are dropped, at least five fields must
remain and any after the fifth are ignored. Each field is trimmed of characters at or below
U+0020. The ids and the seconds must be a signed run of ASCII digits within BIGINT (INT for the
category), and the seconds must fall in years 1 to 9999. The behaviour is kept as sent, case
included, and may be empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.text import field, split_fields, strict_int, strict_long
from clickpulse.functions.time import seconds_to_timestamp
from clickpulse.sources.lines import OnBadLine, evaluate_once, malformed, well_formed

EVENT_COLUMNS = ["seq", "received_at", "source", "user_id", "item_id", "category_id", "behavior", "ts"]

FIELD_COUNT = 5


def parse_behavior_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed fields and a ``reason`` that is null for a well-formed line."""
    fields = split_fields(F.col("line"), ",")
    parts = lines.select("seq", "received_at", "source", "line", fields.alias("_f"))
    seconds = strict_long(field(F.col("_f"), 4))
    typed = parts.select(
        "seq", "received_at", "source", "line",
        F.size("_f").alias("_n"),
        strict_long(field(F.col("_f"), 0)).alias("user_id"),
        strict_long(field(F.col("_f"), 1)).alias("item_id"),
        strict_int(field(F.col("_f"), 2)).alias("category_id"),
        field(F.col("_f"), 3).alias("behavior"),
        seconds.alias("_secs"),
        seconds_to_timestamp(seconds).alias("ts"),
    )
    reason = (F.when(F.col("_n") < FIELD_COUNT, F.lit("too few fields"))
              .when(F.col("user_id").isNull(), F.lit("user_id is not a BIGINT"))
              .when(F.col("item_id").isNull(), F.lit("item_id is not a BIGINT"))
              .when(F.col("category_id").isNull(), F.lit("category_id is not an INT"))
              .when(F.col("_secs").isNull(), F.lit("timestamp is not whole epoch seconds"))
              .when(F.col("ts").isNull(), F.lit("timestamp outside years 1 to 9999")))
    return evaluate_once(typed.withColumn("reason", reason).drop("_n", "_secs"))


def behavior_events_from_lines(lines: DataFrame, on_bad: OnBadLine | str = OnBadLine.SET_ASIDE) -> DataFrame:
    """Typed behaviour events, one per well-formed line, with the line's arrival columns."""
    return well_formed(parse_behavior_lines(lines), on_bad).select(*EVENT_COLUMNS)


def behavior_bad_lines_from(lines: DataFrame) -> DataFrame:
    """The malformed behaviour lines exactly as stored, each with a reason."""
    return malformed(parse_behavior_lines(lines))
