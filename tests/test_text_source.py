from clickpulse.plans.feed import hot_items_ranking
from clickpulse.operators.lateness import ARRIVAL, arrival_key
from clickpulse.sources.behavior_feed import behavior_events_from_lines
from clickpulse.sources.text import read_text_lines
from tests.util import epoch, rows_of


def test_text_files_read_as_lines_in_file_order(spark, tmp_path):
    first = [f"1,{item},1,pv,{epoch(t)}" for item, t in [(1, 0), (1, 1), (2, 2)]]
    (tmp_path / "feed-a.csv").write_text("\n".join(first + ["junk line", ""]) + "\n")
    lines = read_text_lines(spark, str(tmp_path))
    got = [(r["source"], r["line"]) for r in lines.orderBy("received_at", "seq").collect()]
    assert got == [("feed-a.csv", line) for line in first + ["junk line", ""]]
    assert lines.select("seq").distinct().count() == 5
    events = behavior_events_from_lines(lines).withColumn(ARRIVAL, arrival_key("received_at"))
    ranking = rows_of(hot_items_ranking(events).where("row_num = 1"), ["item_id", "cnt"])
    assert (1, 2) in ranking


def test_line_numbers_over_splits_and_files(spark, tmp_path):
    for name in "ab":
        (tmp_path / f"{name}.txt").write_text("".join(f"{name}{i}\n" for i in range(5000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4kb")
    try:
        rows = read_text_lines(spark, str(tmp_path)).orderBy("seq").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.seq for r in rows] == list(range(10_000))
    for name in "ab":
        assert [r.line for r in rows if r.source == f"{name}.txt"] == [f"{name}{i}" for i in range(5000)]


def test_line_numbers_when_files_are_split_anew(spark, tmp_path):
    """Cores that come or go between two reads of a file change how it is split."""
    (tmp_path / "a.txt").write_text("".join(f"line {i}\n" for i in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for first, then in (("7kb", "50kb"), ("128mb", "3kb")):
            spark.conf.set("spark.sql.files.maxPartitionBytes", first)
            lines = read_text_lines(spark, str(tmp_path / "a.txt"))
            spark.conf.set("spark.sql.files.maxPartitionBytes", then)
            assert [(r.seq, r.line) for r in lines.orderBy("seq").collect()] == [(i, f"line {i}") for i in range(20_000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
