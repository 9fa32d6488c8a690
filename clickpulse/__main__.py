"""Run one job over a folder of landing tables and write its result as Parquet.

    python -m clickpulse hot_items --tables /data/landing --out /data/out/hot_items

A job's own parameters are given as ``--set name=value``, for example ``--set n=10``, or for a stream
that a later run should carry on ``--set workdir=/data/state/hot_pages --set finish=false``.

Options: ``--master`` (for local runs), ``--shuffle-partitions``, ``--mode`` (overwrite or
errorifexists) and ``--list`` to print the job names.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from clickpulse.functions.report import write_reports
from clickpulse.plans import audit, customers, feed, items, pages, publish, visitors
from clickpulse.session import build_session
from clickpulse.streaming import jobs as streams
from clickpulse.streaming import live

JOBS = {
    "ingest_behavior": feed.ingest_behavior,
    "behavior_bad_lines": feed.behavior_bad_lines,
    "ingest_access_log": pages.ingest_access_log,
    "access_log_bad_lines": pages.access_log_bad_lines,
    "ingest_source_audit": audit.ingest_source_audit,
    "validate_behavior_events": items.validate_behavior_events,
    "filter_page_views": items.filter_page_views,
    "item_window_counts": items.item_window_counts,
    "item_window_counts_hourly": items.item_window_counts_hourly,
    "item_window_ranks": items.item_window_ranks,
    "top_items_per_window": items.top_items_per_window,
    "top_items_hourly": items.top_items_hourly,
    "top_items_daily": items.top_items_daily,
    "top_items_per_category_hourly": items.top_items_per_category_hourly,
    "top_categories_hourly": items.top_categories_hourly,
    "top_bought_items_hourly": items.top_bought_items_hourly,
    "hot_users_hourly": items.hot_users_hourly,
    "hourly_page_view_totals": items.hourly_page_view_totals,
    "hourly_counts_by_behavior": items.hourly_counts_by_behavior,
    "unique_visitors_hourly": items.unique_visitors_hourly,
    "conversion_funnel_hourly": items.conversion_funnel_hourly,
    "approx_hot_items_hourly": items.approx_hot_items_hourly,
    "arrival_lag_percentiles": items.arrival_lag_percentiles,
    "item_counts_on_time": items.item_counts_on_time,
    "late_item_views": items.late_item_views,
    "page_views_with_lateness": items.page_views_with_lateness,
    "late_page_views": items.late_page_views,
    "publish_hot_items": publish.publish_hot_items,
    "hot_items": feed.hot_items,
    "hot_items_report": feed.hot_items_report,
    "hot_items_sql": feed.hot_items_sql,
    "page_views_hourly": feed.page_views_hourly,
    "filter_get_requests": pages.filter_get_requests,
    "non_asset_requests": pages.non_asset_requests,
    "page_window_counts": pages.page_window_counts,
    "page_window_ranks": pages.page_window_ranks,
    "top_pages_hourly": pages.top_pages_hourly,
    "hot_clients": pages.hot_clients,
    "hourly_requests_by_method": pages.hourly_requests_by_method,
    "approx_hot_pages_hourly": pages.approx_hot_pages_hourly,
    "hot_pages": pages.hot_pages,
    "hot_pages_no_assets": pages.hot_pages_no_assets,
    "hot_pages_report": pages.hot_pages_report,
    "page_counts_with_lateness": pages.page_counts_with_lateness,
    "late_events": pages.late_events,
    "late_rate_hourly": pages.late_rate_hourly,
    "stream_ingest_behavior": streams.stream_ingest_behavior,
    "stream_ingest_access_log": streams.stream_ingest_access_log,
    "merge_behavior_events": streams.merge_behavior_events,
    "stream_item_counts": streams.stream_item_counts,
    "stream_hot_items": streams.stream_hot_items,
    "stream_hot_items_hourly": streams.stream_hot_items_hourly,
    "stream_page_views": streams.stream_page_views,
    "stream_page_counts": streams.stream_page_counts,
    "page_count_revisions": streams.page_count_revisions,
    "upsert_page_counts": streams.upsert_page_counts,
    "stream_hot_pages": streams.stream_hot_pages,
    "hot_pages_changelog": streams.hot_pages_changelog,
    "hot_items_changelog": streams.hot_items_changelog,
    "live_item_counts": live.live_item_counts,
    "user_sessions": visitors.user_sessions,
    "abandoned_carts": visitors.abandoned_carts,
    "also_bought_items": visitors.also_bought_items,
    "page_transitions": visitors.page_transitions,
    "app_bot_share_hourly": visitors.app_bot_share_hourly,
    "search_terms": visitors.search_terms,
    "failing_pages": pages.failing_pages,
    "user_retention": customers.user_retention,
    "buyer_segments": customers.buyer_segments,
    "purchase_paths": customers.purchase_paths,
    "recommend_items": customers.recommend_items,
}


def job_parameters(job: str, settings: list[str]) -> dict[str, object]:
    """``name=value`` settings as arguments of a job, each of the type its signature names."""
    known = dict(list(inspect.signature(JOBS[job]).parameters.items())[2:])
    values = {}
    for setting in settings:
        name, given, value = setting.partition("=")
        if name not in known or not given:
            raise ValueError(f"{job} takes name=value for: {', '.join(known) or 'no parameters'}")
        kind = str(known[name].annotation)
        if "bool" in kind:
            if value.lower() not in ("true", "false"):
                raise ValueError(f"{name} is true or false")
            values[name] = value.lower() == "true"
        elif "date" in kind:
            values[name] = dt.date.fromisoformat(value)
        else:
            values[name] = int(value) if "int" in kind else float(value) if "float" in kind else value
    return values


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clickpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("--tables", help="folder holding <table>.parquet landing tables")
    parser.add_argument("--out", help="where to write the result as Parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    parser.add_argument("--mode", default="errorifexists", choices=["overwrite", "errorifexists"])
    parser.add_argument("--format", default="parquet", choices=["parquet", "text"],
                        help="text writes a report job's reports as text files")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="settings",
                        help="a parameter of the job; may be repeated")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if not args.tables or not args.out:
        parser.error("--tables and --out are required")
    try:
        parameters = job_parameters(args.job, args.settings)
    except ValueError as error:
        parser.error(str(error))
    spark = build_session(f"clickpulse-{args.job}", args.master, args.shuffle_partitions)
    result = JOBS[args.job](spark, args.tables, **parameters)
    if args.format == "text":
        if "report" not in result.columns:
            parser.error("--format text is for report jobs")
        write_reports(result, args.out, args.mode)
    else:
        result.write.mode(args.mode).parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
