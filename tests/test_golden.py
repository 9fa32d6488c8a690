"""Hand-derived cases for window boundaries, ties, short windows and partial lateness."""

from clickpulse.plans import feed, items, pages
from tests.util import at, epoch, raw_lines, rows_of, typed_events, write_folder


def test_hot_items_boundaries_and_ties(spark, tmp_path):
    # pv events as item@second, in arrival order, then a purchase that is not a view.
    views = [(1, 0), (1, 1), (1, 2), (2, 2), (2, 3), (3, 4), (4, 4), (5, 4), (6, 4), (6, 5), (6, 5)]
    lines = [f"100,{item},1,pv,{epoch(t)}" for item, t in views] + [f"100,7,1,buy,{epoch(5)}"]
    folder = write_folder({"behavior_lines": raw_lines(spark, lines)}, str(tmp_path))
    result = feed.hot_items(spark, folder)
    ranking = {}
    for r in result.collect():
        ranking.setdefault(int(r["window_end"].timestamp()) - epoch(0), []).append((r["row_num"], r["item_id"], r["cnt"]))
    assert result.count() == 61
    assert sorted(ranking[5]) == [(1, 1, 3), (2, 2, 2), (3, 3, 1), (4, 4, 1), (5, 5, 1)]
    for end in range(10, 61, 5):
        assert sorted(ranking[end]) == [(1, 1, 3), (2, 6, 3), (3, 2, 2), (4, 3, 1), (5, 4, 1)]
    assert ranking[65] == [(1, 6, 2)]


def test_hourly_views_with_lateness_and_a_filtered_event_moving_time(spark):
    # behavior@second in arrival order; the purchases move the time seen but are not counted.
    events = [("pv", 0), ("pv", 3599), ("pv", 3600), ("buy", 3659), ("pv", 3598), ("buy", 3660), ("pv", 3597)]
    rows = [(i, 1, 1, 1, beh, t, i) for i, (beh, t) in enumerate(events)]
    df = typed_events(spark, rows)
    counts = {int(r["window_end"].timestamp()) - epoch(0): r["cnt"]
              for r in items.hourly_views_with_lateness(df).collect()}
    assert counts == {3600: 3, 7200: 1}
    plain = {int(r["window_end"].timestamp()) - epoch(0): r["cnt"]
             for r in items.windowed_counts(items.page_views(df), [], 3600).collect()}
    assert plain == {3600: 4, 7200: 1}


def test_hot_pages_lateness_and_late_output(spark, tmp_path):
    # (method, url, event second) in arrival order.
    requests = [("GET", "/a", 1), ("GET", "/b", 11), ("GET", "/a", 2), ("POST", "/x", 66),
                ("GET", "/a", 3), ("POST", "/x", 71), ("GET", "/a", 4)]
    stamp = "%d/%m/%Y:%H:%M:%S"
    lines = [f"10.0.0.{i} - - {at(t).strftime(stamp)} +0000 {m} {u}" for i, (m, u, t) in enumerate(requests)]
    folder = write_folder({"access_lines": raw_lines(spark, lines)}, str(tmp_path))
    counts = {(r["url"], int(r["window_end"].timestamp()) - epoch(0)): r["cnt"]
              for r in pages.page_counts_with_lateness(spark, folder).collect()}
    assert counts == {("/a", 5): 2, ("/a", 10): 3, ("/b", 15): 1, ("/b", 20): 1}
    late = pages.late_events(spark, folder).collect()
    assert [r["seq"] for r in late] == [7]
    rate = rows_of(pages.late_rate_hourly(spark, folder), ["requests", "late"])
    assert rate == [(5, 1)]


def test_static_assets_are_exact_suffixes(spark, tmp_path):
    urls = ["/a.css", "/a.js", "/a", "/a.json", "/a.CSS", "/a.js?v=1", "/static/css/site.css"]
    lines = [f"10.0.0.1 - - 01/01/2024:00:00:0{i} +0000 GET {u}" for i, u in enumerate(urls)]
    folder = write_folder({"access_lines": raw_lines(spark, lines)}, str(tmp_path))
    kept = sorted(r["url"] for r in pages.non_asset_requests(spark, folder).collect())
    assert kept == sorted(["/a", "/a.json", "/a.CSS", "/a.js?v=1"])


def test_reports_render_ranks_in_order(spark, tmp_path):
    views = [(1, 0), (1, 1), (2, 2)]
    lines = [f"100,{item},1,pv,{epoch(t)}" for item, t in views]
    folder = write_folder({"behavior_lines": raw_lines(spark, lines)}, str(tmp_path))
    reports = {int(r["window_end"].timestamp()) - epoch(0): r["report"]
               for r in feed.hot_items_report(spark, folder).collect()}
    assert reports[5] == "window_end=2024-01-01 00:00:05\nNo1: item_id=1 views=2\nNo2: item_id=2 views=1"
    assert not reports[5].endswith("\n")


def test_hot_items_sql_is_a_query_over_a_named_view_with_n_bound(spark, tmp_path):
    views = [(1, 0), (1, 1), (2, 2), (3, 3)]
    lines = [f"100,{item},1,pv,{epoch(t)}" for item, t in views]
    folder = write_folder({"behavior_lines": raw_lines(spark, lines)}, str(tmp_path))
    assert ":n" in feed.HOT_ITEMS_SQL and "{events}" in feed.HOT_ITEMS_SQL
    top1 = feed.hot_items_sql(spark, folder, n=1, view_name="feed_view")
    assert spark.catalog.tableExists("feed_view")
    assert {r["row_num"] for r in top1.collect()} == {1}
    top3 = feed.hot_items_sql(spark, folder, n=3, view_name="feed_view")
    per_window = {}
    for r in top3.collect():
        per_window.setdefault(r["window_end"], []).append(r["item_id"])
    assert max(len(v) for v in per_window.values()) == 3
