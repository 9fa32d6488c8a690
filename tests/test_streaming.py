"""Streams over several micro-batches, restarts and replays give the batch jobs' tables."""

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickpulse.plans import feed, items, pages
from clickpulse.plans import statements as sql
from clickpulse.sources.tables import read_table
from clickpulse.streaming import jobs, state, windowed
from tests.util import duck_rows, rows_of

ARRIVAL = {"behavior_events": ["arrived_at", "seq"], "behavior_lines": ["received_at", "seq"],
           "access_lines": ["received_at", "seq"]}
CHUNKS = 4


def _land(spark, source: str, target: str, table: str, chunks: range) -> None:
    """Land chunks of a table, in arrival order, as separate files of a landing folder."""
    df = read_table(spark, source, table)
    order = ARRIVAL[table]
    ranked = df.withColumn("_chunk", F.ntile(CHUNKS).over(Window.orderBy(*order)))
    for chunk in chunks:
        (ranked.where(F.col("_chunk") == chunk + 1).drop("_chunk").coalesce(1)
         .write.mode("append").parquet(f"{target}/{table}.parquet"))


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def landed(spark, source, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    for table in ARRIVAL:
        _land(spark, source, folder, table, range(CHUNKS))
    return folder


@pytest.fixture(scope="module")
def duck(source):
    con = duckdb.connect()
    for table in ARRIVAL:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source}/{table}.parquet')")
    return con


def test_item_counts_and_hot_items_append_once(spark, landed, source, duck, tmp_path):
    counts = jobs.stream_item_counts(spark, landed, workdir=str(tmp_path / "c"), max_files_per_trigger=1)
    assert rows_of(counts) == rows_of(items.item_counts_on_time(spark, source))
    batches = spark.read.parquet(str(tmp_path / "c" / "state" / "partials")).select("batch_id").distinct().count()
    assert batches >= CHUNKS
    hot = jobs.stream_hot_items(spark, landed, workdir=str(tmp_path / "h"), max_files_per_trigger=1)
    assert rows_of(hot) == duck_rows(duck, sql.ON_TIME_HOT_ITEMS_SQL, hot.columns)
    hourly = jobs.stream_hot_items_hourly(spark, landed, workdir=str(tmp_path / "hh"), max_files_per_trigger=1)
    assert rows_of(hourly) == duck_rows(duck, sql.ON_TIME_HOT_ITEMS_HOURLY_SQL, hourly.columns)


def test_state_has_no_row_for_each_window(spark, source, tmp_path):
    jobs.stream_item_counts(spark, source, workdir=str(tmp_path))
    stored = spark.read.parquet(str(tmp_path / "state" / "partials")).count()
    assert 0 < stored <= items.filter_page_views(spark, source).count()


def test_counts_that_one_output_reads_are_not_cached(spark, source, monkeypatch):
    cached, emit = [], windowed.WindowedStream._emit

    def watched(job, batch_id, touched, sets, cumulative):
        cached.append(cumulative.is_cached)
        emit(job, batch_id, touched, sets, cumulative)

    monkeypatch.setattr(windowed.WindowedStream, "_emit", watched)
    jobs.stream_hot_items(spark, source)
    jobs.hot_pages_changelog(spark, source)
    assert cached == [False, True]


def test_revised_counts_equal_final_counts(spark, landed, source, tmp_path):
    views = jobs.stream_page_views(spark, landed, workdir=str(tmp_path / "v"), max_files_per_trigger=1)
    assert rows_of(views) == rows_of(items.page_views_with_lateness(spark, source))
    final = rows_of(pages.page_counts_with_lateness(spark, source))
    counts = jobs.stream_page_counts(spark, landed, workdir=str(tmp_path / "p"), max_files_per_trigger=1)
    assert rows_of(counts) == final
    upserted = jobs.upsert_page_counts(spark, landed, workdir=str(tmp_path / "u"), max_files_per_trigger=1)
    assert rows_of(upserted) == final
    assert upserted.groupBy("url", "window_end").count().where("count > 1").count() == 0


def test_hot_pages_three_outputs_survive_a_restart(spark, source, tmp_path):
    folder = str(tmp_path / "in")
    work = str(tmp_path / "work")
    _land(spark, source, folder, "access_lines", range(2))
    jobs.stream_hot_pages(spark, folder, workdir=work, max_files_per_trigger=1)
    _land(spark, source, folder, "access_lines", range(2, CHUNKS))
    ranking = jobs.stream_hot_pages(spark, folder, workdir=work, max_files_per_trigger=1)
    assert rows_of(ranking) == rows_of(pages.hot_pages(spark, source))
    stream = jobs.HotPagesStream(spark, work)
    assert rows_of(stream.bad_lines()) == rows_of(pages.access_log_bad_lines(spark, source))
    assert rows_of(stream.counts()) == rows_of(pages.page_counts_with_lateness(spark, source))
    assert rows_of(stream.late()) == rows_of(pages.late_events(spark, source))


def _fold(changes, key):
    state = {}
    for batch in sorted({r["batch_id"] for r in changes}):
        rows = [r for r in changes if r["batch_id"] == batch]
        adds = {(r["window_end"], r["row_num"], r[key], r["cnt"]) for r in rows if r["is_add"]}
        drops = {(r["window_end"], r["row_num"], r[key], r["cnt"]) for r in rows if not r["is_add"]}
        assert not adds & drops
        for row in drops:
            assert state.get(row) == 1
            state[row] = 0
        for row in adds:
            assert state.get(row, 0) == 0
            state[row] = 1
    return {row for row, live in state.items() if live}


def test_changelogs_fold_to_the_rankings(spark, landed, source):
    changes = jobs.hot_pages_changelog(spark, landed, max_files_per_trigger=1).collect()
    assert len({r["batch_id"] for r in changes}) > 1
    folded = _fold(changes, "url")
    want = {(r["window_end"], r["row_num"], r["url"], r["cnt"]) for r in pages.hot_pages(spark, source).collect()}
    assert folded == want
    changes = jobs.hot_items_changelog(spark, landed, max_files_per_trigger=1).collect()
    folded = _fold(changes, "item_id")
    want = {(r["window_end"], r["row_num"], r["item_id"], r["cnt"]) for r in feed.hot_items_sql(spark, source).collect()}
    assert folded == want


def test_ingest_lands_each_line_once_across_restarts(spark, source, tmp_path):
    folder = str(tmp_path / "in")
    work = str(tmp_path / "work")
    _land(spark, source, folder, "behavior_lines", range(1))
    jobs.stream_ingest_behavior(spark, folder, workdir=work, max_files_per_trigger=1)
    _land(spark, source, folder, "behavior_lines", range(1, CHUNKS))
    typed = jobs.stream_ingest_behavior(spark, folder, workdir=work, max_files_per_trigger=1)
    assert rows_of(typed) == rows_of(feed.ingest_behavior(spark, source))
    bad = spark.read.parquet(f"{work}/state/bad").drop("batch_id", "epoch")
    assert rows_of(bad) == rows_of(feed.behavior_bad_lines(spark, source))
    logs = jobs.stream_ingest_access_log(spark, source)
    assert rows_of(logs) == rows_of(pages.ingest_access_log(spark, source))


def test_merge_stores_each_seq_once_under_replayed_input(spark, source, tmp_path):
    folder = str(tmp_path / "in")
    work = str(tmp_path / "work")
    _land(spark, source, folder, "behavior_events", range(3))
    jobs.merge_behavior_events(spark, folder, workdir=work, max_files_per_trigger=1)
    # The whole table lands again on top: every seq in it is already stored or repeated.
    _land(spark, source, folder, "behavior_events", range(CHUNKS))
    merged = jobs.merge_behavior_events(spark, folder, workdir=work, max_files_per_trigger=1)
    assert merged.count() == merged.select("seq").distinct().count()
    assert rows_of(merged) == rows_of(read_table(spark, source, "behavior_events").distinct())


def test_a_replayed_batch_changes_nothing(spark, source, tmp_path):
    job = jobs._hot_pages_job(spark, str(tmp_path), revisions=True, changelog=True)
    lines = read_table(spark, source, "access_lines")
    job.process(lines, 0)
    first = rows_of(job.tables.all("revisions")), rows_of(job.tables.all("changes"))
    job.process(lines, 0)
    assert (rows_of(job.tables.all("revisions")), rows_of(job.tables.all("changes"))) == first


def test_windows_closed_before_a_restart_are_not_appended_again(spark, source, tmp_path):
    folder = str(tmp_path / "in")
    work = str(tmp_path / "work")
    _land(spark, source, folder, "behavior_events", range(2))
    jobs.stream_item_counts(spark, folder, workdir=work, max_files_per_trigger=1)
    _land(spark, source, folder, "behavior_events", range(2, CHUNKS))
    counts = jobs.stream_item_counts(spark, folder, workdir=work, max_files_per_trigger=1)
    # The first run's flush released the windows still open then; the resumed run's flush
    # replaces that release, so each window is in the table once.
    assert counts.groupBy("item_id", "window_end").count().where("count > 1").count() == 0
    assert rows_of(counts) == rows_of(items.item_counts_on_time(spark, source))


def test_revisions_only_grow_and_end_at_the_final_counts(spark, landed, source):
    revisions = jobs.page_count_revisions(spark, landed, max_files_per_trigger=1).collect()
    assert len({r["batch_id"] for r in revisions}) > 1
    last = {}
    for r in sorted(revisions, key=lambda r: r["batch_id"]):
        key = (r["url"], r["window_end"])
        assert r["cnt"] >= last.get(key, 0)
        last[key] = r["cnt"]
    final = {(r["url"], r["window_end"]): r["cnt"] for r in pages.page_counts_with_lateness(spark, source).collect()}
    assert last == final


def test_a_replayed_merge_leaves_the_keyed_table_unchanged(spark, tmp_path):
    rows = [("/a", 10, 1), ("/b", 10, 2), ("/a", 4000, 3)]
    updates = spark.createDataFrame(rows, "url string, t long, cnt long").select(
        "url", F.timestamp_seconds("t").alias("window_end"), "cnt")
    table = jobs.KeyedTable(spark, str(tmp_path / "keyed"), ["url", "window_end"], updates.schema)
    table.merge(updates, 0)
    revised = updates.where("url = '/a'").withColumn("cnt", F.col("cnt") + 10)
    table.merge(revised, 1)
    first = rows_of(table.read().drop("window_hour"))
    table.merge(revised, 1)
    assert rows_of(table.read().drop("window_hour")) == first
    assert sorted(r[2] for r in first) == [2, 11, 13]


def test_files_out_of_arrival_order_give_the_batch_tables(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    mixed = str(tmp_path / "mixed")
    lines = read_table(spark, folder, "access_lines")
    for i in range(4):  # each file holds a quarter of the lines by hash, from all over the feed
        lines.where(F.pmod(F.xxhash64("seq"), F.lit(4)) == i).coalesce(1).write.mode("append").parquet(f"{mixed}/access_lines.parquet")
    delay = 3 * 86_400
    counts = jobs.stream_page_counts(spark, mixed, max_files_per_trigger=1, landing_delay_s=delay)
    assert rows_of(counts) == rows_of(pages.page_counts_with_lateness(spark, folder), counts.columns)


def test_answers_at_the_end_of_input_are_not_stored(spark, source, tmp_path):
    folder, work = str(tmp_path / "in"), str(tmp_path / "work")
    _land(spark, source, folder, "behavior_events", range(2))
    jobs.stream_item_counts(spark, folder, workdir=work)
    _land(spark, source, folder, "behavior_events", range(2, CHUNKS))
    closed = jobs.stream_item_counts(spark, folder, workdir=work, finish=False)
    assert closed.count() == closed.select("item_id", "window_end").distinct().count()
    both = jobs.stream_item_counts(spark, folder, workdir=work)
    assert rows_of(both) == rows_of(items.item_counts_on_time(spark, source), both.columns)


def test_upserted_table_survives_restarts_and_a_crash_while_swapping(spark, data_root, tmp_path, monkeypatch):
    folder, work = f"{data_root}/sf0.001", str(tmp_path / "work")
    swap = jobs.KeyedTable._swap

    def lost(self, rows):
        raise OSError("lost")

    monkeypatch.setattr(jobs.KeyedTable, "_swap", lost)
    with pytest.raises(Exception, match="lost"):
        jobs.upsert_page_counts(spark, folder, workdir=work)
    monkeypatch.setattr(jobs.KeyedTable, "_swap", swap)
    expected = rows_of(pages.page_counts_with_lateness(spark, folder), ["url", "window_end", "cnt"])
    assert rows_of(jobs.upsert_page_counts(spark, folder, workdir=work)) == expected
    assert rows_of(jobs.upsert_page_counts(spark, folder, workdir=work)) == expected


def test_rows_that_land_too_late_are_set_aside(spark, source, tmp_path):
    """A stream goes on after a late file, and after an answer that counted rows still waiting."""
    folder, work = str(tmp_path / "in"), str(tmp_path / "work")
    _land(spark, source, folder, "behavior_events", range(1, 3))
    on_time = jobs.stream_item_counts(spark, folder, workdir=work, max_files_per_trigger=1, landing_delay_s=60)
    assert rows_of(on_time) == rows_of(items.item_counts_on_time(spark, folder), on_time.columns)
    _land(spark, source, folder, "behavior_events", range(1))
    _land(spark, source, folder, "behavior_events", range(3, CHUNKS))
    counts = jobs.stream_item_counts(spark, folder, workdir=work, max_files_per_trigger=1, landing_delay_s=60)
    late = spark.read.parquet(f"{work}/state/too_late").select(*read_table(spark, source, "behavior_events").columns)
    ranked = read_table(spark, source, "behavior_events").withColumn("_chunk", F.ntile(CHUNKS).over(Window.orderBy("arrived_at", "seq")))
    assert rows_of(late) == rows_of(ranked.where("_chunk = 1"), late.columns)
    rest = str(tmp_path / "rest")
    ranked.where("_chunk > 1").drop("_chunk").write.parquet(f"{rest}/behavior_events.parquet")
    assert rows_of(counts) == rows_of(items.item_counts_on_time(spark, rest), counts.columns)


def test_snapshots_take_the_place_of_earlier_batches(spark, source, tmp_path, monkeypatch):
    """With epochs of two batches the tables are those of one long epoch, also when a run stops inside
    one, and a batch reads its own epoch and one snapshot."""
    monkeypatch.setattr(state, "EPOCH", 2)
    monkeypatch.setattr(windowed, "EPOCH", 2)
    folder, work = str(tmp_path / "in"), str(tmp_path / "work")
    lines = read_table(spark, source, "access_lines").withColumn("_chunk", F.ntile(5).over(Window.orderBy("received_at", "seq")))
    for chunks in (range(1, 4), range(4, 6)):
        for chunk in chunks:
            lines.where(F.col("_chunk") == chunk).drop("_chunk").coalesce(1).write.mode("append").parquet(f"{folder}/access_lines.parquet")
        ranking = jobs.stream_hot_pages(spark, folder, workdir=work, max_files_per_trigger=1)
        changes = jobs.hot_pages_changelog(spark, folder, workdir=f"{work}-changes", max_files_per_trigger=1)
    assert rows_of(ranking) == rows_of(pages.hot_pages(spark, source), ranking.columns)
    stream = jobs.HotPagesStream(spark, work)
    assert rows_of(stream.counts()) == rows_of(pages.page_counts_with_lateness(spark, source))
    assert _fold(changes.collect(), "url") == {(r["window_end"], r["row_num"], r["url"], r["cnt"]) for r in pages.hot_pages(spark, source).collect()}
    read = stream.job._partials(4).inputFiles()
    assert read and all("/epoch=2/" in file for file in read)


def test_readers_see_complete_batches_only(spark, tmp_path):
    tables = state.BatchTables(spark, str(tmp_path))
    tables.declare("counts", spark.range(0).schema)
    for batch in (0, 1):
        tables.write("counts", spark.range(batch, batch + 1), batch)
    tables.commit(0, 10)
    assert [r.id for r in state.BatchTables.committed(tables, "counts").collect()] == [0]
    tables.commit(1, 20)
    assert sorted(r.id for r in tables.committed("counts").collect()) == [0, 1]
