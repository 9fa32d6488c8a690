"""Visitor jobs against their statements and on small cases worked out by hand."""

from collections import Counter
from itertools import permutations

import duckdb
import pytest

from clickpulse.plans import statements as sql
from clickpulse.plans import visitors
from tests.util import at, duck_rows, rows_of, typed_events

CASES = {
    "user_sessions": (visitors.user_sessions, sql.USER_SESSIONS_SQL),
    "abandoned_carts": (visitors.abandoned_carts, sql.ABANDONED_CARTS_SQL),
    "also_bought_items": (visitors.also_bought_items, sql.ALSO_BOUGHT_ITEMS_SQL),
    "page_transitions": (visitors.page_transitions, sql.PAGE_TRANSITIONS_SQL),
    "app_bot_share_hourly": (visitors.app_bot_share_hourly, sql.APP_BOT_SHARE_HOURLY_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, data_root, name, tables):
    job, statement = CASES[name]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("behavior_events", "behavior_lines", "access_lines"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_root}/{tables}/{table}.parquet')")
    result = job(spark, f"{data_root}/{tables}")
    assert rows_of(result) == duck_rows(con, statement, result.columns)


def test_sessions_end_after_more_than_the_gap(spark):
    rows = [(1, 7, 1, 1, "pv", 1700, 0), (2, 7, 1, 1, "buy", 3500, 0), (2, 7, 1, 1, "buy", 3500, 0),
            (3, 7, 1, 1, None, 5301, 0), (4, 7, 1, 1, "cart", None, 0), (5, 8, 1, 1, " pv", 5301, 0)]
    got = visitors.sessions(typed_events(spark, rows))
    assert sorted(tuple(r)[0:1] + tuple(r)[3:] for r in got.collect()) == [
        (7, 1, 0, 0, 0, 0), (7, 2, 1, 0, 0, 1), (8, 1, 0, 0, 0, 0)]


def test_steps_from_slot_to_slot(spark):
    rows = [("a", "/1", 0), ("a", "/2", 1799), ("a", "/3", 1800), ("a", "/4", 3600), ("a", "/5", 5401), ("b", "/1", 5), ("b", "/2", 6)]
    requests = spark.createDataFrame([(ip, url, at(s), at(s), i) for i, (ip, url, s) in enumerate(rows)],
                                     "ip string, url string, ts timestamp, received_at timestamp, seq long")
    assert rows_of(visitors.transitions(requests)) == [("/1", "/2", 2), ("/2", "/3", 1), ("/3", "/4", 1)]


def test_large_baskets_give_the_same_as_pairing_everything(spark):
    baskets = {1: range(12), 2: range(6, 20), 3: [0, 19, 30], 4: [0, 19], 5: [7, 8], 6: [40], 7: range(5, 11)}
    users = Counter(pair for items in baskets.values() for pair in permutations(items, 2))
    expected = []
    for item in {a for a, _ in users}:
        best = sorted((-n, b) for (a, b), n in users.items() if a == item)[:5]
        expected += [(item, i + 1, b, -n) for i, (n, b) in enumerate(best)]
    purchases = spark.createDataFrame([(u, i) for u, items in baskets.items() for i in items] * 2, "user_id long, item_id long")
    for large in (1, 4, 1000):
        assert sorted(map(tuple, visitors.bought_together(purchases, large_basket=large).collect())) == sorted(expected)
