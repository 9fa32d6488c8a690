"""Arrival-order lateness against a brute force over the definition, on random rows with
copies, nulls and disorder."""

import random

import pytest
from pyspark.sql import functions as F

from clickpulse.operators.lateness import ARRIVAL, arrival_key, fully_late, on_time_counts, on_time_pairs
from tests.util import at, typed_events


def _random_rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows, clock = [], 0
    for seq in range(n):
        clock += rng.choice([0, 0, 1, 2])
        ts = None if rng.random() < 0.03 else clock - rng.choice([0, 0, 0, 3, 12, 40, 90, 700])
        beh = rng.choice(["pv", "pv", "pv", "buy", "PV", None])
        item = None if rng.random() < 0.03 else rng.choice([1, 2, 3, 4, 5, 6, 7])
        arrival = seq // 3  # ties in arrival time, broken by seq
        rows.append((seq, 1, item, 1, beh, ts, arrival))
        if rng.random() < 0.05:  # a landing replay: the same row again
            rows.append((seq, 1, item, 1, beh, ts, arrival))
    return rows


def _brute(rows, size, slide, horizon):
    """Counts per (item, window end) and the fully late rows, straight from the definition."""
    keyed = [r for r in rows if r[5] is not None]
    counts, late = {}, []
    for row in rows:
        seq, _, item, _, beh, ts, arr = row
        if beh != "pv" or item is None or ts is None:
            continue
        earlier = [o[5] for o in keyed if (o[6], o[0]) < (arr, seq)]
        seen = max(earlier) if earlier else None
        first = (ts // slide) * slide + slide
        ends = list(range(first, first + size, slide))
        kept = [e for e in ends if seen is None or seen < e + horizon]
        for e in kept:
            counts[(item, e)] = counts.get((item, e), 0) + 1
        if not kept:
            late.append(seq)
    return counts, sorted(late)


@pytest.mark.parametrize("seed,size,slide,horizon", [(1, 60, 5, 0), (2, 10, 5, 61), (3, 3600, 3600, 60), (4, 20, 20, 0)])
def test_on_time_pairs_match_brute_force(spark, seed, size, slide, horizon):
    rows = _random_rows(seed)
    df = typed_events(spark, rows).withColumn(ARRIVAL, arrival_key("arrived_at"))
    timed = df.where(F.col("ts").isNotNull())
    views = df.where((F.col("behavior") == "pv") & F.col("item_id").isNotNull() & F.col("ts").isNotNull())
    pairs = on_time_pairs(views, timed, size, slide, horizon)
    got = {(r["item_id"], int(r["window_end"].timestamp() - at(0).timestamp())): r["cnt"]
           for r in pairs.groupBy("item_id", "window_end").count().withColumnRenamed("count", "cnt").collect()}
    want, late = _brute(rows, size, slide, horizon)
    assert got == want
    counts = on_time_counts(views, timed, ["item_id"], size, slide, horizon)
    assert {(r["item_id"], int(r["window_end"].timestamp() - at(0).timestamp())): r["cnt"] for r in counts.collect()} == want
    got_late = sorted(r["seq"] for r in fully_late(views, timed, size, slide, horizon).collect())
    assert got_late == late
