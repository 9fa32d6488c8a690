"""Windowed counts and rankings over a stream, with arrival-order lateness.

``WindowedStream`` is configured with what a batch counts (keys, window, horizon) and which
outputs to keep; its ``process`` is the ``foreachBatch`` function. Per batch it writes the
batch's partial counts, one for each run of windows that the same events count in, then derives the
outputs from the cumulative counts of the windows the batch touched or closed:

* ``closed``: each window's counts, or its top-n ranking, appended once when the clock passes
  the window's end plus an offset (``close_offset_s``);
* ``revisions``: the cumulative count of every (key, window) the batch changed;
* ``changes``: additions and retractions that turn the previous ranking of each touched window
  into its new one (a changelog of the ranking);
* ``published``: a window's ranking once the clock passes its end plus ``hold_s``, and again
  whenever later rows change it;
* ``late``: counted rows that arrived after all of their windows had expired.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.operators.lateness import closers_table
from clickpulse.operators.ranking import ranking_order, top_n
from clickpulse.operators.windows import counts_of_spans
from clickpulse.streaming.ordered import Clock, batch_late_flags, batch_spans, crossed, not_reached
from clickpulse.streaming.state import ANSWER, EPOCH, BatchTables


@dataclass
class WindowedStream:
    spark: SparkSession
    root: str
    prepare: Callable[[DataFrame], DataFrame]
    counted: Callable[[DataFrame], DataFrame]
    key_fields: Sequence[T.StructField]
    size_s: int
    slide_s: int
    horizon_s: int = 0
    rank_key: str | None = None
    n: int = 5
    close_offset_s: int | None = None
    revisions: bool = False
    changelog: bool = False
    hold_s: int | None = None
    late_fields: Sequence[T.StructField] = ()
    tables: BatchTables = field(init=False)

    def __post_init__(self):
        self.tables = BatchTables(self.spark, self.root)
        self.clock = Clock(self.tables)
        self.keys = [f.name for f in self.key_fields]
        window = [T.StructField("window_end", T.TimestampType())]
        count = [T.StructField("cnt", T.LongType())]
        ranking = window + [T.StructField("row_num", T.LongType())] + list(self.key_fields) + count
        span = [T.StructField("first", T.LongType()), T.StructField("last", T.LongType())]
        self.tables.declare("partials", T.StructType(list(self.key_fields) + span + count))
        if self.close_offset_s is not None:
            closed = ranking if self.rank_key else list(self.key_fields) + window + count
            self.tables.declare("closed", T.StructType(closed))
        if self.revisions:
            self.tables.declare("revisions", T.StructType(list(self.key_fields) + window + count))
        if self.changelog:
            self.tables.declare("rankings", T.StructType(ranking))
            self.tables.declare("changes", T.StructType([T.StructField("is_add", T.BooleanType())] + ranking))
        if self.hold_s is not None:
            self.tables.declare("published", T.StructType(ranking))
        if self.late_fields:
            self.tables.declare("late", T.StructType(list(self.late_fields)))

    # -- helpers ---------------------------------------------------------------------------

    def _end(self, slide: str) -> Column:
        return F.timestamp_seconds(F.col(slide) * self.slide_s)

    def _live(self, rows: DataFrame, epoch: int, end: Column) -> DataFrame:
        """Rows of windows that batches of ``epoch`` or later can still change, close or publish."""
        keep_s = max(self.horizon_s, self.close_offset_s or 0, self.hold_s or 0)
        return rows.where(not_reached(end, keep_s, self.clock.before(epoch * EPOCH)))

    def _partials(self, batch_id: int) -> DataFrame:
        """Partial counts up to a batch of spans with live windows."""
        def merge(rows: DataFrame, epoch: int) -> DataFrame:
            return (self._live(rows, epoch, self._end("last")).groupBy(*self.keys, "first", "last")
                    .agg(F.sum("cnt").cast("bigint").alias("cnt"), F.max("batch_id").alias("batch_id")))

        return self.tables.state("partials", batch_id, merge)

    def _windows(self, spans: DataFrame, *keys: str) -> DataFrame:
        """The distinct windows of ``spans``, for each of their ``keys``."""
        return (spans.select(*keys, "first", "last").distinct()
                .select(*keys, F.explode(F.sequence("first", "last")).alias("_end"))
                .select(*keys, self._end("_end").alias("window_end")).distinct())

    def _cumulative(self, batch_id: int, windows: DataFrame) -> DataFrame:
        """Counts summed over all batches so far, for ``windows`` only (a small table of window ends)."""
        end, size = (F.unix_seconds("window_end") / self.slide_s).cast("bigint"), self.size_s // self.slide_s
        # A span that holds one of the windows ends with it or less than a window's size later.
        lasts = windows.select(F.explode(F.sequence(end, end + size - 1)).alias("last")).distinct()
        spans = self._partials(batch_id).join(lasts, "last", "left_semi").select(*self.keys, "first", "last", "cnt")
        return (counts_of_spans(spans, self.keys, self.slide_s, size).join(windows, "window_end", "left_semi")
                .select(*self.keys, "window_end", F.col("cnt").cast("bigint").alias("cnt")))

    def _counts_between(self, batch_id: int, offset_s: int, prior: int | None, now: int | None = None,
                        ended: bool = False) -> DataFrame:
        """Counts summed over all batches so far of the windows whose end plus ``offset_s`` the clock passed on
        its way from ``prior`` to ``now``; with ``ended``, of all that it had not passed at ``prior``."""
        def between(first: Column, last: Column) -> Column:
            return (F.lit(ended) | ~not_reached(first, offset_s, now)) & not_reached(last, offset_s, prior)

        spans = (self._partials(batch_id).where(between(self._end("first"), self._end("last")))
                 .select(*self.keys, "first", "last", "cnt"))
        return (counts_of_spans(spans, self.keys, self.slide_s, self.size_s // self.slide_s)
                .where(between(F.col("window_end"), F.col("window_end")))
                .select(*self.keys, "window_end", F.col("cnt").cast("bigint").alias("cnt")))

    def _rank(self, counts: DataFrame) -> DataFrame:
        ranked = top_n(counts, ["window_end"], ranking_order(self.rank_key), self.n)
        return ranked.select("window_end", "row_num", *self.keys, "cnt")

    # -- the foreachBatch function ----------------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        events = self.prepare(batch).persist()
        try:
            self._process(events, batch_id)
        finally:
            events.unpersist()

    def _process(self, events: DataFrame, batch_id: int) -> None:
        timed = events.where(F.col("ts").isNotNull())
        counted = self.counted(events)
        prior = self.clock.before(batch_id)
        closers = closers_table(timed, self.size_s, self.slide_s, self.horizon_s)
        spans = batch_spans(counted, timed, self.keys, prior, self.size_s, self.slide_s, self.horizon_s, closers)
        self.tables.write("partials", spans, batch_id)
        if self.late_fields:
            flagged = batch_late_flags(counted, timed, prior, self.size_s, self.slide_s, self.horizon_s,
                                       closers)
            self.tables.write("late", flagged.where("late"), batch_id)
        now = self.clock.record(batch_id, timed, prior)
        if self.close_offset_s is not None:
            self._emit(batch_id, None, {}, self._counts_between(batch_id, self.close_offset_s, prior, now))
        touched = self.tables.of("partials", batch_id)
        touched_windows = self._windows(touched)
        sets = {"touched": touched_windows} if self.revisions or self.changelog else {}
        if self.hold_s is not None:
            releasing = self._crossing(batch_id, self.hold_s, prior, now)
            if prior is not None:
                # Windows released earlier are published again when this batch revised them.
                again = touched_windows.where(~not_reached(F.col("window_end"), self.hold_s, prior))
                releasing = releasing.unionByName(again).distinct()
            sets["releasing"] = releasing
        if not sets:
            return
        sets = {name: windows.persist() for name, windows in sets.items()}
        needed = None
        for windows in sets.values():
            needed = windows if needed is None else needed.unionByName(windows)
        # Cumulative counts once per batch, for every window some output needs; kept only if several read them.
        cumulative = self._cumulative(batch_id, needed.distinct())
        if self.changelog or len(sets) > 1:
            cumulative = cumulative.persist()
        try:
            self._emit(batch_id, touched, sets, cumulative)
        finally:
            cumulative.unpersist()
            for windows in sets.values():
                windows.unpersist()

    def _crossing(self, batch_id: int, offset_s: int, prior: int | None, now: int | None) -> DataFrame:
        """Window ends with counts so far that the clock passed, plus ``offset_s``, in this batch."""
        return self._windows(self._partials(batch_id)).where(crossed(F.col("window_end"), offset_s, prior, now))

    def _emit(self, batch_id: int, touched: DataFrame | None, sets: dict[str, DataFrame], cumulative: DataFrame) -> None:
        """Write the outputs that need the windows in ``sets``; without any, ``cumulative`` holds the closing ones."""
        if not sets:
            self.tables.write("closed", self._ranked_or_counts(cumulative), batch_id)
            return

        def counts_of(name: str) -> DataFrame:
            return cumulative.join(sets[name], "window_end", "left_semi")

        if self.revisions:
            keys = self._windows(touched, *self.keys)
            self.tables.write("revisions", cumulative.join(keys, self.keys + ["window_end"]), batch_id)
        if self.changelog:
            current = self._rank(counts_of("touched"))
            previous = self._rankings_before(batch_id, sets["touched"])
            columns = ["window_end", "row_num", *self.keys, "cnt"]
            changes = (current.select(*columns).exceptAll(previous.select(*columns))
                       .withColumn("is_add", F.lit(True))
                       .unionByName(previous.select(*columns).exceptAll(current.select(*columns))
                                    .withColumn("is_add", F.lit(False))))
            self.tables.write("changes", changes, batch_id)
            self.tables.write("rankings", current, batch_id)
        if self.hold_s is not None:
            self.tables.write("published", self._rank(counts_of("releasing")), batch_id)

    def _rankings_before(self, batch_id: int, windows: DataFrame) -> DataFrame:
        def latest(rows: DataFrame, epoch: int | None = None) -> DataFrame:
            rows = rows if epoch is None else self._live(rows, epoch, F.col("window_end"))
            last = rows.groupBy("window_end").agg(F.max("batch_id").alias("batch_id"))
            return rows.join(last, ["window_end", "batch_id"])

        earlier = self.tables.state("rankings", batch_id, latest).where(F.col("batch_id") < batch_id)
        return latest(earlier.join(windows, "window_end", "left_semi"))

    # -- results: ``ended`` adds what only the end of the input releases --------------------

    def _ranked_or_counts(self, counts: DataFrame) -> DataFrame:
        return self._rank(counts) if self.rank_key else counts

    def closed(self, ended: bool = False) -> DataFrame:
        """The closed windows; with ``ended`` also those the clock has not passed yet. These are
        computed for this answer and not stored, so a stream that goes on can still close them."""
        rows = self.tables.committed("closed").drop("batch_id")
        if not ended:
            return rows
        pending = self._counts_between(ANSWER, self.close_offset_s, self.clock.final(), ended=True)
        return rows.unionByName(self._ranked_or_counts(pending).select(*rows.columns))

    def latest_counts(self) -> DataFrame:
        return self.tables.latest("revisions", self.keys + ["window_end"])

    def latest_published(self, ended: bool = False) -> DataFrame:
        """Each window's latest published ranking; with ``ended`` also of those still on hold."""
        rows = self.tables.latest("published", ["window_end"])
        if not ended:
            return rows
        pending = self._counts_between(ANSWER, self.hold_s, self.clock.final(), ended=True)
        return rows.unionByName(self._rank(pending).select(*rows.columns))

    def changes(self) -> DataFrame:
        return self.tables.committed("changes")

    def late(self) -> DataFrame:
        return self.tables.committed("late").drop("batch_id")
