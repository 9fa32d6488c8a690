"""Arrival-order lateness across micro-batches.

``ArrivalOrder`` hands a stream's rows on in arrival order, batch after batch, whatever files they
landed in. So for a row of batch ``B``
the largest event time seen before it is the larger of two values: the largest event time of
all earlier batches (the *clock*, carried in a table) and the largest among earlier rows of its
own batch (decided by the closers operator, as in the batch jobs).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.operators.lateness import SEQ_RANGE, arrival_key, flag_fully_late, on_time_spans
from clickpulse.streaming.state import ANSWER, BatchTables

CLOCK_SCHEMA = T.StructType([T.StructField("max_us", T.LongType())])


def _key(value: int) -> Column:
    return F.lit(str(value)).cast("decimal(38,0)")


class ArrivalOrder:
    """Passes the rows of micro-batches to ``process`` in arrival order.

    Files need not land in the order their rows arrived. Rows wait until the latest arrival is
    ``delay_s`` ahead of them; with a delay that covers the mix, every row is handed on after all
    that arrived before it. Without a delay nothing waits. A row that turns up after later ones were
    handed on can no longer be counted rightly: it goes to the table ``too_late``, and the stream goes on.

    Only rows that still wait are read again, from the table ``waiting`` of the batch before. Replaying
    a batch hands on the same rows under the same number.
    """

    def __init__(self, tables: BatchTables, schema: T.StructType, at: str, process: Callable[[DataFrame, int], None],
                 delay_s: int = 0):
        self.tables, self.key, self.process, self.delay_s = tables, arrival_key(at), process, delay_s
        tables.declare("waiting", schema)
        tables.declare("too_late", schema)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        first, last = batch.agg(F.min(self.key), F.max(self.key)).first()
        if last is None:
            return
        before = self.tables.last_before("commits", batch_id)
        released = int(before["released"]) if before else None
        rows = batch
        if released is not None and int(first) < released:
            self.tables.write("too_late", batch.where(self.key < _key(released)), batch_id)
            rows = batch.where(self.key >= _key(released))
        upto = latest = max(int(last), released or int(last))
        if self.delay_s:
            if before:
                rows = rows.unionByName(self.tables.of("waiting", before["batch_id"]).drop("batch_id"))
            arrived = (latest + SEQ_RANGE // 2) // SEQ_RANGE - self.delay_s * 1_000_000
            upto = max(min(latest, arrived * SEQ_RANGE + SEQ_RANGE // 2 - 1), released or 0)
            self.tables.write("waiting", rows.where(self.key > _key(upto)), batch_id)
            rows = rows.where(self.key <= _key(upto))
        self.process(rows, batch_id)
        self.tables.commit(batch_id, upto)

    def finish(self) -> None:
        """Work out the answer as if no more rows came: what still waits is handed on as a batch that
        only this run's results include, so that the stream can go on from where it was."""
        last = self.tables.last_committed()
        if last is None or not self.delay_s:
            return
        waiting = self.tables.of("waiting", last).drop("batch_id")
        if not waiting.isEmpty():
            self.tables.answered = True
            self.process(waiting, ANSWER)


class Clock:
    """The largest event time up to each batch, in epoch microseconds."""

    def __init__(self, tables: BatchTables, name: str = "clock"):
        self.tables = tables
        self.name = name
        tables.declare(name, CLOCK_SCHEMA)

    def before(self, batch_id: int) -> int | None:
        row = self.tables.last_before(self.name, batch_id)
        return row and row["max_us"]

    def record(self, batch_id: int, timed_rows: DataFrame, prior: int | None) -> int | None:
        """Record and return the clock after the batch, given the one before it."""
        now = timed_rows.agg(F.unix_micros(F.max("ts"))).first()[0]
        now = prior if now is None else max(now, now if prior is None else prior)
        self.set(batch_id, now)
        return now

    def set(self, batch_id: int, now: int | None) -> None:
        self.tables.write(self.name, self.tables.spark.range(1).select(F.lit(now).cast("long").alias("max_us")), batch_id)

    def final(self) -> int | None:
        row = self.tables.of(self.name, ANSWER).first() if self.tables.answered else None
        return row["max_us"] if row else self.before(ANSWER)


def _instant(micros: int) -> Column:
    """A timestamp literal, so that comparisons with it reach the Parquet scan."""
    return F.timestamp_micros(F.lit(micros))


def crossed(window_end: Column, offset_s: int, prior_us: int | None, now_us: int | None) -> Column:
    """True when the clock passed ``window_end + offset`` during this batch."""
    if now_us is None:
        return F.lit(False)
    now = window_end <= _instant(now_us - offset_s * 1_000_000)
    if prior_us is None:
        return now
    return now & (window_end > _instant(prior_us - offset_s * 1_000_000))


def not_reached(window_end: Column, offset_s: int, now_us: int | None) -> Column:
    """True when the clock has not yet passed ``window_end + offset``."""
    if now_us is None:
        return F.lit(True)
    return window_end > _instant(now_us - offset_s * 1_000_000)


def batch_spans(counted: DataFrame, timed: DataFrame, keys: Sequence[str], prior_max: int | None, size_s: int,
                slide_s: int, horizon_s: int, closers: DataFrame | None = None) -> DataFrame:
    """The windows in which one batch's events count, given the clock before the batch, as the rows
    ``keys..., first, last, cnt`` of ``on_time_spans``."""
    spans = on_time_spans(counted, timed, keys, size_s, slide_s, horizon_s, closers=closers)
    if prior_max is None:
        return spans
    first_open = (prior_max - horizon_s * 1_000_000) // (slide_s * 1_000_000) + 1
    return spans.withColumn("first", F.greatest("first", F.lit(first_open).cast("bigint"))).where(F.col("first") <= F.col("last"))


def batch_late_flags(counted: DataFrame, timed: DataFrame, prior_max, size_s: int, slide_s: int,
                     horizon_s: int, closers: DataFrame | None = None) -> DataFrame:
    """The batch's counted rows with ``late`` true when every window had expired on arrival."""
    flagged = flag_fully_late(counted, timed, size_s, slide_s, horizon_s, closers=closers)
    if prior_max is None:
        return flagged
    slide = slide_s * 1_000_000
    last_end = F.floor(F.unix_micros("ts") / slide) * slide + size_s * 1_000_000
    expired_before = F.lit(prior_max) >= last_end + horizon_s * 1_000_000
    return flagged.withColumn("late", F.col("late") | expired_before)


__all__ = ["ArrivalOrder", "Clock", "batch_late_flags", "batch_spans", "crossed", "not_reached"]
