"""Low-latency window counts under Spark's lateness rule.

These are for live dashboards that can accept the rule of Spark's event-time watermark instead of
the exact arrival-order one: the watermark is the largest event time of all earlier micro-batches,
minus ``delay_s``; a window is appended once the watermark passes its end, and later rows no longer
count in it. Within one micro-batch every row is accepted, so results can differ from the exact jobs
on disordered input. The rows a filter removes do not move the watermark.

Spark's own windowed aggregation keeps a row in its state store for every key and window. Here the
state has one for every key and slide, in Parquet beside the checkpoint, and windows are listed only
when they are appended.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.operators.windows import slide_of
from clickpulse.session import run_folder, use_utc
from clickpulse.streaming.jobs import ITEM, item_views
from clickpulse.streaming.ordered import Clock
from clickpulse.streaming.state import read_stream, run_until_caught_up
from clickpulse.streaming.windowed import WindowedStream


class LiveWindows(WindowedStream):
    """``clock`` is the event time up to which windows were appended, plus the delay. It follows
    ``seen``, the largest event time so far, one batch later."""

    def __post_init__(self):
        super().__post_init__()
        self.seen = Clock(self.tables, "seen")
        self.tables.declare("closed_after", self.tables.schemas["closed"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.counted(self.prepare(batch))
        appended, seen = self.clock.before(batch_id), self.seen.before(batch_id)
        slides = rows.groupBy(*self.keys, slide_of("ts", self.slide_s).alias("slide")).agg(F.count(F.lit(1)).alias("cnt"))
        first = F.col("slide") + 1
        if appended is not None:
            first = F.greatest(first, F.lit((appended - self.close_offset_s * 1_000_000) // (self.slide_s * 1_000_000) + 1))
        spans = slides.select(*self.keys, first.alias("first"), (F.col("slide") + self.size_s // self.slide_s).alias("last"), "cnt")
        self.tables.write("partials", spans.where("first <= last"), batch_id)
        self.seen.record(batch_id, rows, seen)
        self._append("closed", batch_id, appended, seen)
        self.tables.commit(batch_id, 0)

    def catch_up(self) -> None:
        """Append what the last batch let the watermark pass, as no batch follows that would."""
        last, appended, seen = self.tables.last_committed(), self.clock.final(), self.seen.final()
        if last is not None and appended != seen:
            self._append("closed_after", last, appended, seen)

    def _append(self, table: str, batch_id: int, appended: int | None, seen: int | None) -> None:
        self.tables.write(table, self._counts_between(batch_id, self.close_offset_s, appended, seen), batch_id)
        self.clock.set(batch_id, seen)

    def appended(self) -> DataFrame:
        return self.tables.committed("closed").unionByName(self.tables.committed("closed_after")).drop("batch_id")


def live_window_counts(events: DataFrame, root: str, name: str, keys: Sequence[T.StructField], size_s: int,
                       slide_s: int | None = None, delay_s: int = 0) -> DataFrame:
    """Counts of a stream's rows per key and window under a watermark ``delay_s`` behind the largest
    event time ``ts``: ``keys..., window_end, cnt``. Runs the stream to its present end and returns
    what has been appended so far; ``root`` holds its checkpoint and tables."""
    windows = LiveWindows(events.sparkSession, f"{root}/state", lambda batch: batch, lambda rows: rows.where(F.col("ts").isNotNull()),
                          keys, size_s, slide_s or size_s, close_offset_s=delay_s)
    windows.catch_up()  # in case a run was stopped before it did
    run_until_caught_up(events, windows.process, f"{root}/checkpoint", name)
    windows.catch_up()
    return windows.appended()


def live_item_counts(spark: SparkSession, folder: str, workdir: str | None = None, size_s: int = 60,
                     slide_s: int = 5, delay_s: int = 1, max_files_per_trigger: int | None = None) -> DataFrame:
    """Views per item and window from the typed events, appended as the watermark passes each
    window, written to Parquet; returns what has been appended so far."""
    use_utc(spark)
    root = workdir or run_folder(spark, "live_item_counts")
    events = read_stream(spark, folder, "behavior_events", max_files_per_trigger)
    return live_window_counts(item_views(events), root, "live_item_counts", ITEM, size_s, slide_s, delay_s)
