"""Jobs on text files: the order of lines, restarts and malformed lines."""

import datetime as dt

from clickpulse.plans.files import AccessLogFiles, behavior_from_files
from clickpulse.plans.pages import ingest_access_log
from clickpulse.plans.feed import ingest_behavior
from clickpulse.sources.tables import access_lines, behavior_lines
from tests.util import epoch, rows_of

FIELDS = ["user_id", "item_id", "category_id", "behavior", "ts"]


def test_files_give_the_events_in_arrival_order(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    lines = behavior_lines(spark, folder).orderBy("received_at", "seq")
    expected = ingest_behavior(spark, folder).orderBy("received_at", "seq").select(*FIELDS).collect()
    for files in (1, 7):
        path = str(tmp_path / f"files-{files}")
        lines.select("line", "received_at", "seq").repartitionByRange(files, "received_at", "seq").sortWithinPartitions(
            "received_at", "seq").select("line").write.text(path, lineSep="\n")
        got = behavior_from_files(spark, path).orderBy("line_no")
        assert got.select(*FIELDS).collect() == expected


def test_malformed_and_blank_lines_keep_their_numbers(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_bytes(f"1,2,3,pv,{epoch(0)}\r\n\nbroken\n".encode())
    (tmp_path / "in" / "b.csv").write_text(f"4,5,6,buy,{epoch(1)}\n")
    bad = str(tmp_path / "bad")
    got = behavior_from_files(spark, str(tmp_path / "in"), bad_lines_path=bad)
    assert rows_of(got, ["line_no", "user_id"]) == [(1, 1), (4, 4)]
    assert rows_of(spark.read.parquet(bad), ["seq", "line"]) == [(2, ""), (3, "broken")]


def _write_days(spark, folder, path):
    """One file for each source and day, as web servers drop them."""
    for r in access_lines(spark, folder).orderBy("received_at", "seq").collect():
        day = path / f"source={r.source}" / f"file_day={r.received_at.astimezone(dt.timezone.utc).date()}"
        day.mkdir(parents=True, exist_ok=True)
        with open(day / "access.log", "ab") as file:
            file.write(r.line.encode() + b"\n")


def test_log_files_land_once_across_restarts(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    _write_days(spark, folder, tmp_path / "logs")
    log, work = str(tmp_path / "logs"), str(tmp_path / "work")
    AccessLogFiles(spark, log, work).catch_up(max_files_per_trigger=4)
    late = tmp_path / "logs" / "source=web-new" / "file_day=2024-01-02"
    late.mkdir(parents=True)
    (late / "access.log").write_text("broken\n1.2.3.4 u - 02/01/2024:00:00:00 +0000 GET /new\n")
    files = AccessLogFiles(spark, log, work)
    files.catch_up()
    files.catch_up()
    requests = files.requests()
    assert rows_of(requests.where("source = 'web-new'"), ["file_day", "line_no", "url"]) == [("2024-01-02", 2, "/new")]
    fields = ["source", "ip", "user_id", "ts", "method", "url"]
    assert rows_of(requests.where("source != 'web-new'"), fields) == rows_of(ingest_access_log(spark, folder), fields)
    assert requests.count() + files.bad_lines().count() == access_lines(spark, folder).count() + 2
    assert requests.select("source", "file_day", "line_no").distinct().count() == requests.count()
    assert rows_of(files.bad_lines().where("source = 'web-new'"), ["line_no", "line"]) == [(1, "broken")]
