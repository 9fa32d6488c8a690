"""Laws the jobs keep on the odd-rows tables: sums over windows, and every row accounted for
exactly once."""

import pytest
from pyspark.sql import functions as F

from clickpulse.plans import audit, feed, items, pages


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def _sum(df, col="cnt"):
    return df.agg(F.sum(col)).first()[0] or 0


def test_window_counts_sum_to_rows_times_windows(spark, odd):
    views = items.item_views(items.behavior_events(spark, odd)).count()
    assert _sum(items.item_window_counts(spark, odd)) == 12 * views
    assert _sum(items.item_window_counts_hourly(spark, odd)) == 12 * views
    gets = pages.filter_get_requests(spark, odd).count()
    assert _sum(pages.page_window_counts(spark, odd)) == 2 * gets
    timed = items.behavior_events(spark, odd).where("ts IS NOT NULL").count()
    assert _sum(items.hourly_counts_by_behavior(spark, odd)) == timed
    assert _sum(pages.hourly_requests_by_method(spark, odd)) == pages.ingest_access_log(spark, odd).count()


def test_every_view_is_counted_or_late_never_both(spark, odd):
    views = items.page_views(items.behavior_events(spark, odd)).where("ts IS NOT NULL").count()
    counted = _sum(items.page_views_with_lateness(spark, odd))
    late = items.late_page_views(spark, odd).count()
    assert counted + late == views


def test_every_get_is_in_a_window_or_late(spark, odd):
    gets = pages.filter_get_requests(spark, odd).select("seq")
    late = pages.late_events(spark, odd).select("seq")
    counted_pairs = _sum(pages.page_counts_with_lateness(spark, odd))
    # A request counts in at most two windows; the late ones in none.
    assert counted_pairs <= 2 * (gets.count() - late.count())
    assert counted_pairs >= gets.count() - late.count()
    assert late.join(gets, "seq", "left_anti").count() == 0
    assert _sum(pages.late_rate_hourly(spark, odd), "late") == late.count()
    assert _sum(pages.late_rate_hourly(spark, odd), "requests") == gets.count()


def test_every_line_lands_once_and_the_audit_adds_up(spark, odd):
    lines = spark.read.parquet(f"{odd}/behavior_lines.parquet")
    good = feed.ingest_behavior(spark, odd).select("seq")
    bad = feed.behavior_bad_lines(spark, odd).select("seq")
    assert good.count() + bad.count() == lines.count()
    assert good.join(bad, "seq").count() == 0
    totals = audit.ingest_source_audit(spark, odd).groupBy("feed").agg(
        F.sum("lines").alias("lines"), F.sum("parsed").alias("parsed"), F.sum("rejected").alias("rejected"))
    for row in totals.collect():
        assert row["lines"] == row["parsed"] + row["rejected"]
    assert feed.behavior_bad_lines(spark, odd).where("reason IS NULL").count() == 0
