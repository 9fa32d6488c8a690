import pytest

from clickpulse.plans import feed
from clickpulse.sources import lines as line_tables
from clickpulse.sources.access_log import parse_access_lines, requests_from_lines
from clickpulse.sources.behavior_feed import behavior_events_from_lines, parse_behavior_lines
from tests.util import epoch, raw_lines, rows_of

NBSP = "\u00a0"  # a no-break space, which trimming keeps

# (line, expected (user_id, item_id, category_id, behavior, epoch seconds) or None if malformed)
BEHAVIOR_CASES = [
    ("7,29,9,pv,1704067200", (7, 29, 9, "pv", 1704067200)),
    ("7 , 29 ,9, pv ,1704067200,extra", (7, 29, 9, "pv", 1704067200)),
    ("\t+7,29,9,PV,1704067200", (7, 29, 9, "PV", 1704067200)),
    (f"7,29,9,pv{NBSP},1704067200", (7, 29, 9, f"pv{NBSP}", 1704067200)),
    ("7,29,9,,1704067200", (7, 29, 9, "", 1704067200)),
    ("-7,29,-9,buy,0", (-7, 29, -9, "buy", 0)),
    ("7,29,9,pv,1704067200,,,", (7, 29, 9, "pv", 1704067200)),
    ("007,29,9,cart,-1", (7, 29, 9, "cart", -1)),
    ("7,29,9,pv", None),
    ("7,29,9,pv,,,", None),
    ("user_id,item_id,category_id,behavior,timestamp", None),
    ("7,29,3000000000,pv,1704067200", None),
    ("7,29,9,pv,1704067200.5", None),
    ("9223372036854775808,29,9,pv,1", None),
    ("7,29,9,pv,253402300800", None),
    ("7,29,9,pv,9223372036854775807", None),
    ("7,29,9,pv,-9223372036854775808", None),
    ("7,,9,pv,1704067200", None),
    ("7,2 9,9,pv,1704067200", None),
    ("", None),
    ("    ", None),
    ("١,29,9,pv,1704067200", None),
    ("junk\twith\ttabs and ünïcode", None),
]


def test_behavior_lines_parse_strictly(spark):
    lines = raw_lines(spark, [line for line, _ in BEHAVIOR_CASES])
    parsed = {r["seq"]: r for r in parse_behavior_lines(lines).collect()}
    for i, (line, expected) in enumerate(BEHAVIOR_CASES, start=1):
        row = parsed[i]
        if expected is None:
            assert row["reason"] is not None, line
            continue
        assert row["reason"] is None, (line, row["reason"])
        got = (row["user_id"], row["item_id"], row["category_id"], row["behavior"], int(row["ts"].timestamp()))
        assert got == expected, line


def test_behavior_fail_mode_raises_on_malformed_line(spark):
    lines = raw_lines(spark, ["7,29,9,pv,1704067200", "not a line"])
    with pytest.raises(Exception, match="malformed line"):
        behavior_events_from_lines(lines, on_bad="fail").collect()
    good = raw_lines(spark, ["7,29,9,pv,1704067200"])
    assert behavior_events_from_lines(good, on_bad="fail").count() == 1


T = "01/01/2024:00:00:03"
ACCESS_CASES = [
    (f"192.0.2.1 - - {T} +0000 GET /a?x=1", ("192.0.2.1", "-", 3, "GET", "/a?x=1")),
    ("192.0.2.1 - - 01/01/24:00:00:03 +0800 GET /a?x=1", ("192.0.2.1", "-", 3, "GET", "/a?x=1")),
    (f"10.0.0.1 alice - {T} +0000 GET /a HTTP/1.1 200 123 ", ("10.0.0.1", "alice", 3, "GET", "/a")),
    (f'10.0.0.1 - - {T} +0000 "GET /a HTTP/1.1"', ("10.0.0.1", "-", 3, '"GET', "/a")),
    (f"10.0.0.1  - {T} +0000 GET /a", ("10.0.0.1", "", 3, "GET", "/a")),
    (f"10.0.0.1 - - {T} +0000 get /Index.html", ("10.0.0.1", "-", 3, "get", "/Index.html")),
    ("10.0.0.1 - - 29/02/2024:23:59:59 +0000 GET /leap", ("10.0.0.1", "-", 86400 * 59 + 86399, "GET", "/leap")),
    ('192.0.2.1 - - [01/Jan/2024:00:00:03 +0000] "GET /a HTTP/1.1"', None),
    (f"192.0.2.1 - - {T} +0000 GET", None),
    (f"192.0.2.1 - - {T} +0000 GET  ", None),
    ("192.0.2.1 - - 31/11/2024:00:00:03 +0000 GET /a", None),
    ("192.0.2.1 - - 01/13/2024:00:00:03 +0000 GET /a", None),
    ("192.0.2.1 - - 29/02/2023:00:00:03 +0000 GET /a", None),
    ("192.0.2.1 - - 01/01/2024:24:00:00 +0000 GET /a", None),
    ("192.0.2.1 - - 01/01/2024:00:00:60 +0000 GET /a", None),
    ("192.0.2.1 - - 1/01/2024:00:00:03 +0000 GET /a", None),
    ("192.0.2.1 - - 00/01/2024:00:00:03 +0000 GET /a", None),
    ("192.0.2.1 - - 01/01/0000:00:00:03 +0000 GET /a", None),
    ("192.0.2.1 - - ab/01/2024:00:00:03 +0000 GET /a", None),
    ("192.0.2.1 - - 01/01/2024:00:00:03/N +0000 GET /a", None),
    (f"192.0.2.1\t-\t-\t{T}\t+0000\tGET\t/a", None),
    ("", None),
]


def test_access_lines_parse_strictly(spark):
    lines = raw_lines(spark, [line for line, _ in ACCESS_CASES])
    parsed = {r["seq"]: r for r in parse_access_lines(lines).collect()}
    for i, (line, expected) in enumerate(ACCESS_CASES, start=1):
        row = parsed[i]
        if expected is None:
            assert row["reason"] is not None, line
            continue
        assert row["reason"] is None, (line, row["reason"])
        ip, user, offset, method, url = expected
        got = (row["ip"], row["user_id"], int(row["ts"].timestamp()), row["method"], row["url"])
        assert got == (ip, user, epoch(offset), method, url), line


def test_every_line_lands_in_exactly_one_output(spark):
    lines = raw_lines(spark, [line for line, _ in ACCESS_CASES])
    parsed = parse_access_lines(lines)
    good = requests_from_lines(lines).count()
    bad = parsed.where("reason IS NOT NULL").count()
    assert good + bad == len(ACCESS_CASES)
    assert parsed.where("reason IS NULL AND (ip IS NULL OR ts IS NULL OR url IS NULL)").count() == 0


def test_land_writes_typed_and_set_aside_lines_in_one_table(spark, tmp_path):
    from clickpulse.sources.behavior_feed import EVENT_COLUMNS
    from clickpulse.sources.lines import land

    lines = raw_lines(spark, [line for line, _ in BEHAVIOR_CASES])
    path = str(tmp_path / "landed")
    land(parse_behavior_lines(lines), EVENT_COLUMNS, path)
    landed = spark.read.parquet(path)
    good = sum(1 for _, expected in BEHAVIOR_CASES if expected is not None)
    assert landed.where("status = 'typed' AND reason IS NULL").count() == good
    assert landed.where("status = 'set_aside' AND reason IS NOT NULL").count() == len(BEHAVIOR_CASES) - good
    with pytest.raises(Exception):
        land(parse_behavior_lines(lines), EVENT_COLUMNS, path)


def test_jobs_set_malformed_lines_aside_or_fail(spark, tmp_path):
    from clickpulse.plans import feed
    from tests.util import write_folder

    lines = raw_lines(spark, [line for line, _ in BEHAVIOR_CASES])
    folder = write_folder({"behavior_lines": lines}, str(tmp_path / "in"))
    aside = str(tmp_path / "bad")
    feed.hot_items(spark, folder, bad_lines_path=aside).collect()
    bad = spark.read.parquet(aside)
    assert bad.count() == sum(1 for _, expected in BEHAVIOR_CASES if expected is None)
    assert bad.where("reason IS NULL").count() == 0
    with pytest.raises(Exception, match="malformed line"):
        feed.hot_items(spark, folder, on_bad="fail").collect()


def test_access_log_jobs_set_malformed_lines_aside_or_fail(spark, tmp_path):
    from clickpulse.plans import pages
    from tests.util import write_folder

    lines = raw_lines(spark, [line for line, _ in ACCESS_CASES])
    folder = write_folder({"access_lines": lines}, str(tmp_path / "in"))
    aside = str(tmp_path / "bad")
    pages.hot_pages(spark, folder, bad_lines_path=aside).collect()
    assert spark.read.parquet(aside).count() == sum(1 for _, expected in ACCESS_CASES if expected is None)
    with pytest.raises(Exception, match="malformed line"):
        pages.hot_pages(spark, folder, on_bad="fail").collect()


def test_typed_and_set_aside_lines_together_are_the_input(spark, data_root, monkeypatch, tmp_path):
    monkeypatch.setattr(line_tables, "run_folder", lambda spark, job: str(tmp_path / job))
    folder = f"{data_root}/sf0.001"
    typed = feed.ingest_behavior(spark, folder).count()
    landed = spark.read.parquet(str(tmp_path / "lines"))
    assert typed == landed.where("status = 'typed'").count() > 0
    aside = landed.where("status = 'set_aside'").select("seq", "received_at", "source", "line")
    assert rows_of(aside) == rows_of(feed.behavior_bad_lines(spark, folder), aside.columns)
    assert landed.count() == spark.read.parquet(f"{folder}/behavior_lines.parquet").count()
