"""Plan checks: filters and column pruning reach the scan, the hot jobs stay in the JVM, and
per-window top-N is cut on both sides of the exchange."""

from clickpulse.plans import feed, items, pages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_view_filter_and_pruning_reach_the_scan(spark, data_root):
    plan = _plan(items.top_items_per_window(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)" in plan
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "item_id" in schema and "ts" in schema
    assert not any(unused in schema for unused in ("user_id", "category_id", "arrived_at"))


def test_top_n_is_cut_before_the_shuffle(spark, data_root):
    plan = _plan(items.top_items_per_window(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_hot_jobs_run_without_python(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for df in (feed.hot_items(spark, folder), pages.hot_pages(spark, folder),
               items.item_counts_on_time(spark, folder)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_closers_are_broadcast_not_shuffled_with_the_events(spark, data_root):
    plan = _plan(pages.page_counts_with_lateness(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
