"""Per-group rankings of counts.

A ranking numbers rows within a group by a total order (count descending, then the key
ascending), with no shared numbers and no gaps, so ties at the cut never add rows.

``top_n`` is a ``row_number`` filter that Spark plans as a ``WindowGroupLimit`` on both sides of
the exchange: each task keeps only its best ``n`` rows per group before shuffling, so a group
with very many keys sends no more than ``n`` rows per task to the task that ranks it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.operators.sizing import broadcast_if_small
from clickpulse.session import run_folder


def ranking_order(key: str, count: str = "cnt") -> list[Column]:
    """Count descending, then ``key`` ascending (strings by code point)."""
    return [F.col(count).desc(), F.col(key).asc()]


def top_n(counts: DataFrame, by: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "row_num") -> DataFrame:
    """The first ``n`` rows of each group of ``by`` under ``order``, numbered from 1."""
    window = Window.partitionBy(*by).orderBy(*order)
    return (counts.withColumn(rank_col, F.row_number().over(window))
            .where(F.col(rank_col) <= n)
            .withColumn(rank_col, F.col(rank_col).cast("bigint")))


def rank_all(counts: DataFrame, by: Sequence[str], order: Sequence[Column],
             rank_col: str = "row_num") -> DataFrame:
    """Every row of each group of ``by`` numbered from 1 under ``order``, which must be a total
    order within a group.

    A ``row_number`` over ``partitionBy(by)`` would rank a whole group in one task. Instead the
    rows are sorted globally, which range-partitions them evenly however large one group is; a
    row's number is then its position within its sorted partition plus the rows of its group in
    earlier partitions. Those offsets come from a table with one row per (partition, group) run,
    at most the number of groups plus the number of partitions. The sorted rows are written to
    files, one for each partition, so that the positions and the offsets are those of the same rows.
    Sorted columns take little room there, and a row's position in its file need not be stored.
    """
    spark, path = counts.sparkSession, run_folder(counts.sparkSession, "ranking")
    (counts.orderBy(*[F.col(c).asc() for c in by], *order)
     .write.option("maxRecordsPerFile", 0).parquet(path))
    numbered = (spark.read.schema(counts.schema).parquet(path)
                .select("*", F.split_part("_metadata.file_name", F.lit("-"), F.lit(2)).cast("int").alias("_part"),
                        F.col("_metadata.row_index").alias("_pos")))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (numbered.groupBy("_part", *by)
            .agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
            .withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
    rank = F.col("_offset") + F.col("_pos") - F.col("_first") + 1
    return (numbered.join(broadcast_if_small(runs.drop("_n")), ["_part", *by])
            .withColumn(rank_col, rank.cast("bigint"))
            .drop("_part", "_pos", "_first", "_offset"))
