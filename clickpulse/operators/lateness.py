"""Lateness decided by arrival order.

A feed's rows arrive in an order of their own (an arrival time, then a sequence number), and
their event times are not in that order. For a row ``x``, *seen* is the largest event time among
the rows that arrived strictly before it. A (row, window) pair counts when seen is null or
``seen < window_end + horizon``: the window had not yet expired when the row arrived. With a
zero horizon a window closes as soon as an event at or past its end has arrived; with a positive
horizon it keeps accepting late rows for that long.

No global ordering is needed. ``seen(x) >= end + horizon`` exactly when some row that arrived
before ``x`` has ``ts >= end + horizon``. So for each window end it is enough to know the
earliest arrival among such rows, its *closer*: the pair counts when the closer is missing or
arrived after ``x``. Every row with ``ts`` closes the windows whose ends are at most
``floor((ts - horizon) / slide) * slide``, so the closer of an end is a suffix minimum over a
table with one row per distinct window end. That table grows with the time span of the data,
not with its volume, and is computed with a map-side-combined aggregation and two small
windows. Copies of one row share their arrival key and event time; since an event lies before
the end of each of its windows, a copy can never close a window for its twin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.operators.sizing import BROADCAST_MAX_ROWS, broadcast_if_small
from clickpulse.operators.windows import counts_of_spans, last_window_end, slide_of, window_ends
from clickpulse.session import checkpoint_root

ARRIVAL = "_arrival"
SEQ_RANGE = 2 ** 64

_DAY_SECONDS = 86_400


def arrival_key(at: str, seq: str = "seq") -> Column:
    """The arrival order of a row as one number, ordered by (arrival time, sequence number).

    The time's microseconds stand above the 64 bits of the sequence number. Unlike a struct, a
    number keeps its minimum in a hash aggregation, without sorting the rows.
    """
    micros = F.unix_micros(F.col(at)).cast("decimal(18,0)")
    return (micros * F.lit(str(SEQ_RANGE)).cast("decimal(20,0)") + F.col(seq).cast("decimal(20,0)")).cast("decimal(38,0)")


def window_closers(seen_rows: DataFrame, size_s: int, slide_s: int, horizon_s: int,
                   ts: str = "ts") -> DataFrame:
    """``window_end, closed_by``: for every window end an event of ``seen_rows`` can lie in,
    the earliest arrival key among ``seen_rows`` with ``ts >= window_end + horizon``, or null.

    ``seen_rows`` carries ``ts`` and the arrival key column ``_arrival``; the events to count
    must be among them. One aggregation groups the rows by the last window end they close,
    ``floor((ts - horizon) / slide) * slide``. Rows of such a group lie in one of two slides, so
    the window ends they can fall in follow from the group alone; those ends join the closing
    ends on one grid, and a suffix minimum over the grid gives each end its closer.
    """
    micros = F.unix_micros(F.col(ts))
    slide_us = slide_s * 1_000_000
    group = F.floor((micros - horizon_s * 1_000_000) / slide_us).cast("bigint")
    closers = (seen_rows.where(F.col(ts).isNotNull())
               .groupBy(group.alias("_g"))
               .agg(F.min(ARRIVAL).alias("_k")))
    # One row per slide: written once, so that the branches below don't read the events again.
    checkpoint_root(seen_rows.sparkSession)
    closers = closers.checkpoint(eager=True)
    key_type = closers.schema["_k"].dataType
    first = F.col("_g") + horizon_s // slide_s + 1
    needed = (closers.select(F.explode(F.sequence(first, first + size_s // slide_s)).alias("_p"))
              .distinct()
              .select((F.col("_p") * slide_s).alias("_v"), F.lit(None).cast(key_type).alias("_k"),
                      F.lit(True).alias("_need")))
    grid = (closers.select((F.col("_g") * slide_s).alias("_v"), "_k", F.lit(False).alias("_need"))
            .unionByName(needed)
            .withColumn("_day", F.floor(F.col("_v") / _DAY_SECONDS)))
    # Suffix minimum in two levels so that no single task sees the whole grid: within each
    # day, then across the (few) later days. The per-day minima are joined back without a
    # hint; adaptive execution broadcasts them once it has measured how small they are.
    within_day = Window.partitionBy("_day").orderBy(F.col("_v").desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    later_days = Window.orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_day = (grid.groupBy("_day").agg(F.min("_k").alias("_dk"))
               .select("_day", F.min("_dk").over(later_days).alias("_later")))
    return (grid.withColumn("_within", F.min("_k").over(within_day))
            .where("_need")
            .join(per_day, "_day")
            .select(F.timestamp_seconds("_v").alias("window_end"),
                    F.least("_within", "_later").alias("closed_by")))


def closers_table(seen_rows: DataFrame, size_s: int, slide_s: int, horizon_s: int = 0,
                  ts: str = "ts") -> DataFrame:
    """``window_closers`` materialised once, ready to be joined by several outputs."""
    return broadcast_if_small(window_closers(seen_rows, size_s, slide_s, horizon_s, ts))


def on_time_pairs(events: DataFrame, seen_rows: DataFrame, size_s: int, slide_s: int,
                  horizon_s: int = 0, ts: str = "ts", closers: DataFrame | None = None) -> DataFrame:
    """The (event, window) pairs that count: ``events`` with one ``window_end`` per window that
    had not expired when the event arrived. Both inputs carry ``_arrival``, and ``events``
    must be among ``seen_rows``."""
    pairs = window_ends(events, size_s, slide_s, ts)
    if closers is None:
        closers = closers_table(seen_rows, size_s, slide_s, horizon_s, ts)
    return (pairs.join(closers, "window_end", "left")
            .where(F.col("closed_by").isNull() | (F.col("closed_by") > F.col(ARRIVAL)))
            .drop("closed_by"))


def closing_slides(seen_rows: DataFrame, size_s: int, slide_s: int, horizon_s: int = 0, ts: str = "ts",
                   closers: DataFrame | None = None) -> DataFrame:
    """``slide, closing``: for the events of each slide (counted from the epoch), the closers of those of
    their windows that were ever closed. There is a row for each slide at most."""
    windows = size_s // slide_s
    if closers is None:
        closers = window_closers(seen_rows, size_s, slide_s, horizon_s, ts)
    end = (F.unix_seconds("window_end") / slide_s).cast("bigint")
    closing = (closers.where(F.col("closed_by").isNotNull())
               .select(F.explode(F.sequence(end - windows, end - 1)).alias("slide"), "closed_by")
               .groupBy("slide").agg(F.collect_list("closed_by").alias("closing")))
    return broadcast_if_small(closing, BROADCAST_MAX_ROWS // windows)


def on_time_spans(events: DataFrame, seen_rows: DataFrame, keys: Sequence[str], size_s: int, slide_s: int,
                  horizon_s: int = 0, ts: str = "ts", closers: DataFrame | None = None) -> DataFrame:
    """The windows in which events count, as ``keys..., first, last, cnt``: ``cnt`` events count in each
    window that ends with the slides ``first`` to ``last``.

    Later windows close later, so an event counts in its last windows from some first open one on.
    A hot key costs one row for each slide, number of closed windows and task.
    """
    windows = size_s // slide_s
    closed = F.size(F.filter("closing", lambda closer: closer <= F.col(ARRIVAL)))
    return (events.where(F.col(ts).isNotNull())
            .select(*keys, ARRIVAL, slide_of(ts, slide_s).alias("slide"))
            .join(closing_slides(seen_rows, size_s, slide_s, horizon_s, ts, closers), "slide", "left")
            .select(*keys, "slide", F.when(F.col("closing").isNull(), 0).otherwise(closed).alias("closed"))
            .where(F.col("closed") < windows)
            .groupBy(*keys, "slide", "closed").agg(F.count(F.lit(1)).alias("cnt"))
            .select(*keys, (F.col("slide") + F.col("closed") + 1).alias("first"), (F.col("slide") + windows).alias("last"), "cnt"))


def on_time_counts(events: DataFrame, seen_rows: DataFrame, keys: Sequence[str], size_s: int, slide_s: int,
                   horizon_s: int = 0, ts: str = "ts") -> DataFrame:
    """How many events count in each window: ``keys..., window_end, cnt``, as ``on_time_pairs`` gives them."""
    return counts_of_spans(on_time_spans(events, seen_rows, keys, size_s, slide_s, horizon_s, ts), keys, slide_s, size_s // slide_s)


def flag_fully_late(events: DataFrame, seen_rows: DataFrame, size_s: int, slide_s: int,
                    horizon_s: int = 0, ts: str = "ts", flag: str = "late",
                    closers: DataFrame | None = None) -> DataFrame:
    """``events`` (with non-null ``ts``) and a boolean ``flag``: true when every window holding
    the event had expired on its arrival, so no window counted it.

    Closers only grow with the window end, so it is enough to test the last window.
    """
    events = events.where(F.col(ts).isNotNull()).withColumn(
        "_last_end", last_window_end(F.col(ts), size_s, slide_s))
    if closers is None:
        closers = closers_table(seen_rows, size_s, slide_s, horizon_s, ts)
    closers = closers.withColumnRenamed("window_end", "_last_end")
    late = F.col("closed_by").isNotNull() & (F.col("closed_by") < F.col(ARRIVAL))
    return (events.join(closers, "_last_end", "left")
            .withColumn(flag, F.coalesce(late, F.lit(False)))
            .drop("closed_by", "_last_end"))


def fully_late(events: DataFrame, seen_rows: DataFrame, size_s: int, slide_s: int,
               horizon_s: int = 0, ts: str = "ts") -> DataFrame:
    """The events that no window counted because all of them had expired on arrival."""
    return (flag_fully_late(events, seen_rows, size_s, slide_s, horizon_s, ts, "_late")
            .where("_late").drop("_late"))
