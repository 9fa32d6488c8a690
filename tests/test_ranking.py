"""Rankings against a plain row_number, with one group far larger than the rest."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from clickpulse.operators.ranking import rank_all, ranking_order, top_n


def _counts(spark):
    hot = [(1, k, k % 37) for k in range(6000)]  # one group spread over every sorted partition
    cold = [(g, k, (k * 7) % 5) for g in range(2, 40) for k in range(g)]
    return spark.createDataFrame(hot + cold, "g long, key long, cnt long")


def _row_number_ranking(counts):
    window = Window.partitionBy("g").orderBy(F.col("cnt").desc(), F.col("key"))
    return counts.withColumn("row_num", F.row_number().over(window).cast("bigint"))


def test_rank_all_matches_row_number_when_one_group_dominates(spark):
    counts = _counts(spark).repartition(7)
    got = sorted(map(tuple, rank_all(counts, ["g"], ranking_order("key")).select("g", "key", "cnt", "row_num").collect()))
    want = sorted(map(tuple, _row_number_ranking(counts).select("g", "key", "cnt", "row_num").collect()))
    assert got == want


def test_top_n_cuts_ties_without_extra_rows(spark):
    counts = _counts(spark)
    top = top_n(counts, ["g"], ranking_order("key"), 5)
    assert top.groupBy("g").count().where("count > 5").count() == 0
    got = sorted(map(tuple, top.select("g", "key", "row_num").collect()))
    want = sorted(map(tuple, _row_number_ranking(counts).where("row_num <= 5").select("g", "key", "row_num").collect()))
    assert got == want


def test_rank_all_stores_no_numbers_with_the_sorted_rows(spark):
    ranked = rank_all(_counts(spark), ["g"], ranking_order("key"))
    files = [file for file in ranked.inputFiles() if file.endswith(".parquet")]
    assert files and spark.read.parquet(*files).columns == ["g", "key", "cnt"]
