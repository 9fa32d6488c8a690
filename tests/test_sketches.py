"""The approximate jobs keep their stated error bounds."""

import math

from pyspark.sql import functions as F

from clickpulse.functions.time import hour_start
from clickpulse.plans import items, pages
from clickpulse.plans.items import item_views


def _check_heavy_hitters(result, truth, key, error):
    """``truth``: {window: {key: count}}; ``result``: rows (window_end, row_num, key, est_cnt)."""
    got = {}
    for r in result:
        got.setdefault(r["window_end"], []).append((r["row_num"], r[key], r["est_cnt"]))
    assert set(got) == set(truth)
    for window, counts in truth.items():
        rows = sorted(got[window])
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
        total = sum(counts.values())
        e = error * total
        ranked = sorted(counts.values(), reverse=True)
        c5 = ranked[4] if len(ranked) >= 5 else 0
        assert len(rows) == min(5, len(counts))
        returned = {k for _, k, _ in rows}
        for _, k, est in rows:
            assert abs(est - counts[k]) <= e
            assert counts[k] >= c5 - 2 * e
        for k, c in counts.items():
            if c > c5 + 2 * e:
                assert k in returned


def test_approx_hot_items_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    result = items.approx_hot_items_hourly(spark, folder).collect()
    views = item_views(items.behavior_events(spark, folder))
    truth = {}
    for r in views.groupBy(F.window("ts", "1 hour").end.alias("w"), "item_id").count().collect():
        truth.setdefault(r["w"], {})[r["item_id"]] = r["count"]
    _check_heavy_hitters(result, truth, "item_id", 0.001)


def test_approx_hot_items_with_a_coarse_summary(spark, data_root):
    """With few counters the summary must drop items, and the bounds must still hold."""
    folder = f"{data_root}/sf0.01"
    result = items.approx_hot_items_hourly(spark, folder, error=0.05).collect()
    views = item_views(items.behavior_events(spark, folder))
    truth = {}
    for r in views.groupBy(F.window("ts", "1 hour").end.alias("w"), "item_id").count().collect():
        truth.setdefault(r["w"], {})[r["item_id"]] = r["count"]
    _check_heavy_hitters(result, truth, "item_id", 0.05)


def test_approx_hot_pages_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    result = pages.approx_hot_pages_hourly(spark, folder).collect()
    requests = pages.gets(pages.ingest_access_log(spark, folder))
    truth = {}
    for r in requests.groupBy(F.window("ts", "1 hour").end.alias("w"), "url").count().collect():
        truth.setdefault(r["w"], {})[r["url"]] = r["count"]
    _check_heavy_hitters(result, truth, "url", 0.001)


def test_lag_percentiles_within_rank_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    result = {r["hour_start"]: r for r in items.arrival_lag_percentiles(spark, folder).collect()}
    events = items.behavior_events(spark, folder).where(F.col("ts").isNotNull())
    lags = events.select(hour_start(F.col("ts")).alias("h"),
                         ((F.unix_micros("arrived_at") - F.unix_micros("ts")) / 1e6).alias("lag"))
    per_hour = {}
    for r in lags.collect():
        per_hour.setdefault(r["h"], []).append(r["lag"])
    assert set(result) == set(per_hour)
    for hour, values in per_hour.items():
        n = len(values)
        row = result[hour]
        assert row["n"] == n
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = row[name]
            assert sum(x < v for x in values) <= (q + 0.01) * n + 1e-9
            assert sum(x <= v for x in values) >= math.floor((q - 0.01) * n)
