"""Sliding window counts against the definition, and what they cost in the shuffle."""

from collections import Counter

from clickpulse.operators.windows import windowed_counts
from tests.util import at, typed_events


def test_sliding_counts_shuffle_no_row_for_each_window(spark):
    """Overlapping, adjoining and far windows, a repeated row, a null key and a time before 1970."""
    seconds = [0, 0, 4, 5, 59, 60, 61, 300, 304.5, -2_000_000_003]
    rows = [(i, 1, item, 1, "pv", s, 0) for item in (1, 2, None) for i, s in enumerate(seconds[:item and item * 5])]
    counts = windowed_counts(typed_events(spark, rows), ["item_id"], 60, 5)
    want = Counter((r[2], int(r[5] // 5 + i) * 5) for r in rows for i in range(1, 13))
    assert {(r.item_id, round((r.window_end.timestamp() - at(0).timestamp()))): r.cnt for r in counts.collect()} == want
    plan = counts._jdf.queryExecution().sparkPlan().toString()
    prepared = counts._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and prepared.index("explode(sequence") < prepared.index("Exchange")


def test_partitions_grow_with_the_windows_of_a_span(spark):
    """Each count is listed for twelve windows, so its partitions are twelve times as many."""
    counts = windowed_counts(typed_events(spark, [(1, 1, 1, 1, "pv", 0, 0)]), ["item_id"], 60, 5)
    partitions = 12 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert any("hashpartitioning(item_id" in line and f", {partitions})" in line for line in plan.splitlines())
