"""Event-time window counts.

Windows are half-open, ``[end - size, end)``, with ends at multiples of the slide since the
epoch; a tumbling window is one whose slide equals its size. Counts are of rows, not of distinct
values, and a window without rows gets no row.

Rows are first counted per key and slide, combined map-side before the exchange, so a key that
holds a third of the input is no hotter in the shuffle than any other. Only these counts are
shuffled: a window's count is worked out from them in order of time, key by key, so a window size
of many slides costs no more in the shuffle than one of few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def window_of(ts: Column | str, size_s: int, slide_s: int | None = None) -> Column:
    """The window struct(start, end) holding ``ts``: sliding, or tumbling without a slide."""
    slide_s = slide_s or size_s
    if size_s % slide_s:
        raise ValueError("window size must be a whole number of slides")
    if slide_s == size_s:
        return F.window(ts, f"{size_s} seconds")
    return F.window(ts, f"{size_s} seconds", f"{slide_s} seconds")


def slide_of(ts: Column | str, slide_s: int) -> Column:
    """The number of the slide that holds ``ts``, counted from the epoch."""
    return F.floor(F.unix_seconds(ts) / slide_s).cast("bigint")


def windowed_counts(rows: DataFrame, keys: Sequence[str], size_s: int, slide_s: int | None = None,
                    ts: str = "ts") -> DataFrame:
    """Rows per key and window: ``keys..., window_end, cnt``.

    Rows with a null ``ts`` fall in no window.
    """
    rows = rows.where(F.col(ts).isNotNull())
    if slide_s is None or slide_s == size_s:
        return (rows.groupBy(*keys, window_of(F.col(ts), size_s).alias("_w"))
                .agg(F.count(F.lit(1)).alias("cnt"))
                .select(*keys, F.col("_w.end").alias("window_end"), "cnt"))
    if size_s % slide_s:
        raise ValueError("window size must be a whole number of slides")
    counts = rows.groupBy(*keys, slide_of(ts, slide_s).alias("_slide")).agg(F.count(F.lit(1)).alias("cnt"))
    spans = counts.select(*keys, (F.col("_slide") + 1).alias("first"), (F.col("_slide") + size_s // slide_s).alias("last"), "cnt")
    return counts_of_spans(spans, keys, slide_s, size_s // slide_s)


def counts_of_spans(spans: DataFrame, keys: Sequence[str], slide_s: int, windows: int) -> DataFrame:
    """The counts ``keys..., window_end, cnt`` of rows ``keys..., first, last, cnt``, each of which counts
    ``cnt`` in every window that ends with the slides ``first`` to ``last``, ``windows`` of them at most.

    A key's count changes only where one of its spans begins or has ended. The changes are summed in
    order, and each sum holds for all windows up to the next change. So neither a shuffle nor an
    aggregation sees a row for each window. A key has a few spans for each slide at most, however hot it is.
    """
    if not keys:  # a few rows for each slide in all, which need no order
        ends = spans.select(F.explode(F.sequence("first", "last")).alias("end"), "cnt")
        return ends.groupBy(F.timestamp_seconds(F.col("end") * slide_s).alias("window_end")).agg(F.sum("cnt").alias("cnt"))
    # A number keeps adaptive execution from merging partitions, which are small only until windows are listed.
    # There are more of them as each grows with the windows of a span, so that tasks can sort theirs in memory.
    partitions = windows * int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spans = spans.repartition(partitions, *keys)
    changes = F.array(F.struct(F.col("first").alias("at"), F.col("cnt").alias("change")),
                      F.struct((F.col("last") + 1).alias("at"), (-F.col("cnt")).alias("change")))
    in_order = Window.partitionBy(*keys).orderBy("at")
    return (spans.select(*keys, F.inline(changes))
            .select(*keys, "at", F.sum("change").over(in_order).alias("cnt"), F.lead("at").over(in_order).alias("next"))
            .where((F.col("cnt") > 0) & (F.col("next") > F.col("at")))
            .select(*keys, F.explode(F.sequence("at", F.col("next") - 1)).alias("end"), "cnt")
            .select(*keys, F.timestamp_seconds(F.col("end") * slide_s).alias("window_end"), "cnt"))


def window_ends(rows: DataFrame, size_s: int, slide_s: int | None = None, ts: str = "ts") -> DataFrame:
    """Rows with one ``window_end`` per window holding their ``ts`` (``size / slide`` each)."""
    return (rows.where(F.col(ts).isNotNull())
            .withColumn("_w", window_of(F.col(ts), size_s, slide_s))
            .withColumn("window_end", F.col("_w.end")).drop("_w"))


def last_window_end(ts: Column, size_s: int, slide_s: int | None = None) -> Column:
    """End of the last window holding ``ts``: the multiple of the slide at or below ``ts + size``
    (whole-second resolution below that, which is all the feeds carry)."""
    slide_s = slide_s or size_s
    seconds = F.floor(F.unix_micros(ts) / 1_000_000)
    return F.timestamp_seconds(F.floor(seconds / slide_s) * slide_s + size_s)
