"""Validation summary of the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.session import use_utc
from clickpulse.sources.access_log import parse_access_lines
from clickpulse.sources.behavior_feed import parse_behavior_lines
from clickpulse.sources.tables import access_lines, behavior_lines


def feed_audit(parsed: DataFrame, feed: str) -> DataFrame:
    """Lines, parsed and rejected per source of one parsed feed."""
    bad = F.col("reason").isNotNull()
    return (parsed.groupBy("source")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(~bad).alias("parsed"),
                 F.count_if(bad).alias("rejected"))
            .select(F.lit(feed).alias("feed"), "source", "lines", "parsed", "rejected"))


def ingest_source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw feed ('behavior' or 'access') and source: lines arrived, parsed and rejected."""
    use_utc(spark)
    return (feed_audit(parse_behavior_lines(behavior_lines(spark, folder)), "behavior")
            .unionByName(feed_audit(parse_access_lines(access_lines(spark, folder)), "access")))
