import datetime as dt

from pyspark.sql import functions as F

from clickpulse.plans import publish
from clickpulse.plans.items import behavior_events
from tests.util import rows_of, typed_events


def test_publish_rewrites_only_the_days_of_a_run(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    path = str(tmp_path / "hot_items")
    full = publish.publish_hot_items(spark, folder, path=path)
    days = sorted(r["day"] for r in full.select("day").distinct().collect())
    assert len(days) >= 2
    before = rows_of(full)
    # Publish one day again from a reduced ranking: only that day's partition may change.
    one_day = days[-1]
    ranking = publish.hot_items_by_window(behavior_events(spark, folder)).where("row_num = 1")
    publish.publish_by_day(ranking, path, one_day, one_day)
    after = spark.read.parquet(path).select(*full.columns)
    assert rows_of(after.where(F.col("day") != F.lit(one_day))) == rows_of(
        full.where(F.col("day") != F.lit(one_day)))
    assert after.where(F.col("day") == F.lit(one_day)).where("row_num > 1").count() == 0
    # Running the full publish again restores the table exactly, with no row twice.
    again = publish.publish_hot_items(spark, folder, path=path)
    assert rows_of(again) == before
    assert isinstance(one_day, dt.date)


def test_a_day_without_rows_is_emptied(spark, tmp_path):
    path = str(tmp_path / "hot_items")
    events = typed_events(spark, [(1, 1, 10, 1, "pv", 0, 0), (2, 1, 11, 1, "pv", 90_000, 90_000)])
    publish.publish_by_day(publish.hot_items_by_window(events), path)
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    corrected = publish.hot_items_by_window(events.where("seq = 1"))
    publish.publish_by_day(corrected, path, second, second)
    left = publish.read_published(spark, path)
    assert [r.day for r in left.select("day").distinct().collect()] == [first] and left.count() == 12
    publish.publish_by_day(publish.hot_items_by_window(events), path)
    assert publish.read_published(spark, path).count() == 24
