"""Spark's watermark rule: on input that arrives in event-time order every appended window has
the exact count, and windows after the last watermark stay open."""

from pyspark.sql import functions as F

from clickpulse.operators.windows import windowed_counts
from clickpulse.streaming.live import live_item_counts
from tests.util import at, rows_of, typed_events


def test_live_counts_on_ordered_input(spark, tmp_path):
    folder = tmp_path / "in"
    batches = [[(i, 1, i % 3, 1, "pv", i, i) for i in range(0, 40)],
               [(i, 1, i % 3, 1, "pv", i, i) for i in range(40, 80)],
               [(i, 1, i % 3, 1, "pv", i, i) for i in range(80, 200)]]
    for rows in batches:
        typed_events(spark, rows).coalesce(1).write.mode("append").parquet(str(folder / "behavior_events.parquet"))
    got = live_item_counts(spark, str(folder), workdir=str(tmp_path / "work"), delay_s=0, max_files_per_trigger=1)
    every = windowed_counts(spark.read.parquet(str(folder / "behavior_events.parquet")), ["item_id"], 60, 5)
    emitted = set(rows_of(got, ["item_id", "window_end", "cnt"]))
    assert emitted <= set(rows_of(every, ["item_id", "window_end", "cnt"]))
    # The watermark had reached 79 s before the last batch, so every window ending by then closed.
    closed = every.where(F.col("window_end") <= F.lit(at(79)))
    assert set(rows_of(closed, ["item_id", "window_end", "cnt"])) <= emitted


def test_rows_count_in_the_windows_still_open_and_state_has_a_row_for_each_slide(spark, tmp_path):
    folder, work = str(tmp_path / "in"), str(tmp_path / "work")

    def run(rows):
        typed_events(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/behavior_events.parquet")
        got = live_item_counts(spark, folder, workdir=work, delay_s=0)
        return {((end - at(0)).total_seconds(), cnt) for _, end, cnt in
                ((r.item_id, r.window_end.astimezone(at(0).tzinfo), r.cnt) for r in got.where("item_id = 1").collect())}

    first = run([(1, 1, 1, 1, "pv", 2, 2), (2, 1, 2, 1, "pv", 31, 31)])
    assert first == {(end, 1) for end in range(5, 35, 5)}
    # This view is late for the windows up to 30 s, which were appended, and counts in the others.
    second = run([(3, 1, 1, 1, "pv", 3, 40), (4, 1, 2, 1, "pv", 100, 100)])
    assert second == first | {(end, 2) for end in range(35, 65, 5)}
    assert spark.read.parquet(f"{work}/state/partials").count() == 4
