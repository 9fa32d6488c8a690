"""Every batch job against its DuckDB statement, on the smallest tables and on the copy with
nulls, repeated rows and repeated keys."""

import duckdb
import pytest

from clickpulse.plans import audit, feed, items, pages, publish
from clickpulse.plans import statements as sql
from tests.util import duck_rows, rows_of

CASES = {
    "ingest_behavior": (feed.ingest_behavior, sql.INGEST_BEHAVIOR_SQL),
    "behavior_bad_lines": (feed.behavior_bad_lines, sql.BEHAVIOR_BAD_LINES_SQL),
    "ingest_access_log": (pages.ingest_access_log, sql.INGEST_ACCESS_LOG_SQL),
    "access_log_bad_lines": (pages.access_log_bad_lines, sql.ACCESS_LOG_BAD_LINES_SQL),
    "ingest_source_audit": (audit.ingest_source_audit, sql.INGEST_SOURCE_AUDIT_SQL),
    "validate_behavior_events": (items.validate_behavior_events, sql.VALIDATE_BEHAVIOR_EVENTS_SQL),
    "filter_page_views": (items.filter_page_views, sql.FILTER_PAGE_VIEWS_SQL),
    "item_window_counts": (items.item_window_counts, sql.ITEM_WINDOW_COUNTS_SQL),
    "item_window_counts_hourly": (items.item_window_counts_hourly, sql.ITEM_WINDOW_COUNTS_HOURLY_SQL),
    "item_window_ranks": (items.item_window_ranks, sql.ITEM_WINDOW_RANKS_SQL),
    "top_items_per_window": (items.top_items_per_window, sql.TOP_ITEMS_PER_WINDOW_SQL),
    "top_items_hourly": (items.top_items_hourly, sql.TOP_ITEMS_HOURLY_SQL),
    "top_items_daily": (items.top_items_daily, sql.TOP_ITEMS_DAILY_SQL),
    "top_items_per_category_hourly": (items.top_items_per_category_hourly, sql.TOP_ITEMS_PER_CATEGORY_HOURLY_SQL),
    "top_categories_hourly": (items.top_categories_hourly, sql.TOP_CATEGORIES_HOURLY_SQL),
    "top_bought_items_hourly": (items.top_bought_items_hourly, sql.TOP_BOUGHT_ITEMS_HOURLY_SQL),
    "hot_users_hourly": (items.hot_users_hourly, sql.HOT_USERS_HOURLY_SQL),
    "hourly_page_view_totals": (items.hourly_page_view_totals, sql.HOURLY_PAGE_VIEW_TOTALS_SQL),
    "hourly_counts_by_behavior": (items.hourly_counts_by_behavior, sql.HOURLY_COUNTS_BY_BEHAVIOR_SQL),
    "unique_visitors_hourly": (items.unique_visitors_hourly, sql.UNIQUE_VISITORS_HOURLY_SQL),
    "conversion_funnel_hourly": (items.conversion_funnel_hourly, sql.CONVERSION_FUNNEL_HOURLY_SQL),
    "item_counts_on_time": (items.item_counts_on_time, sql.ITEM_COUNTS_ON_TIME_SQL),
    "late_item_views": (items.late_item_views, sql.LATE_ITEM_VIEWS_SQL),
    "page_views_with_lateness": (items.page_views_with_lateness, sql.PAGE_VIEWS_WITH_LATENESS_SQL),
    "late_page_views": (items.late_page_views, sql.LATE_PAGE_VIEWS_SQL),
    "publish_hot_items": (publish.publish_hot_items, sql.PUBLISH_HOT_ITEMS_SQL),
    "hot_items": (feed.hot_items, sql.HOT_ITEMS_SQL),
    "hot_items_report": (feed.hot_items_report, sql.HOT_ITEMS_REPORT_SQL),
    "hot_items_sql": (feed.hot_items_sql, sql.HOT_ITEMS_HOURLY_SQL),
    "page_views_hourly": (feed.page_views_hourly, sql.PAGE_VIEWS_HOURLY_SQL),
    "filter_get_requests": (pages.filter_get_requests, sql.FILTER_GET_REQUESTS_SQL),
    "non_asset_requests": (pages.non_asset_requests, sql.NON_ASSET_REQUESTS_SQL),
    "page_window_counts": (pages.page_window_counts, sql.PAGE_WINDOW_COUNTS_SQL),
    "page_window_ranks": (pages.page_window_ranks, sql.PAGE_WINDOW_RANKS_SQL),
    "top_pages_hourly": (pages.top_pages_hourly, sql.TOP_PAGES_HOURLY_SQL),
    "hot_clients": (pages.hot_clients, sql.HOT_CLIENTS_SQL),
    "hourly_requests_by_method": (pages.hourly_requests_by_method, sql.HOURLY_REQUESTS_BY_METHOD_SQL),
    "hot_pages": (pages.hot_pages, sql.HOT_PAGES_SQL),
    "hot_pages_no_assets": (pages.hot_pages_no_assets, sql.HOT_PAGES_NO_ASSETS_SQL),
    "hot_pages_report": (pages.hot_pages_report, sql.HOT_PAGES_REPORT_SQL),
    "page_counts_with_lateness": (pages.page_counts_with_lateness, sql.PAGE_COUNTS_WITH_LATENESS_SQL),
    "late_events": (pages.late_events, sql.LATE_EVENTS_SQL),
    "late_rate_hourly": (pages.late_rate_hourly, sql.LATE_RATE_HOURLY_SQL),
}

# Jobs whose rules meet the odd rows most: parsing, filters, copies and lateness.
ODD = ["ingest_behavior", "ingest_access_log", "ingest_source_audit", "validate_behavior_events",
       "filter_page_views", "item_counts_on_time", "late_item_views", "late_page_views",
       "hourly_counts_by_behavior", "unique_visitors_hourly", "conversion_funnel_hourly", "hot_items", "hot_pages", "late_events"]


def _duck(folder: str):
    con = duckdb.connect()
    for table in ("behavior_events", "behavior_lines", "access_lines"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


@pytest.fixture(scope="module")
def smallest(data_root):
    folder = f"{data_root}/sf0.001"
    return folder, _duck(folder)


@pytest.fixture(scope="module")
def odd(data_root):
    folder = f"{data_root}/odd"
    return folder, _duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, smallest, name):
    folder, con = smallest
    job, statement = CASES[name]
    result = job(spark, folder)
    assert rows_of(result) == duck_rows(con, statement, result.columns)


@pytest.mark.parametrize("name", ODD)
def test_job_matches_statement_on_odd_rows(spark, odd, name):
    folder, con = odd
    job, statement = CASES[name]
    result = job(spark, folder)
    assert rows_of(result) == duck_rows(con, statement, result.columns)
