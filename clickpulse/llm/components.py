"""Connected groups of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.corpus import keep


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, group) for every node of ``links`` (a, b), where group is the smallest node that
    can be reached from it.

    Each round links every node's larger neighbours to its smallest neighbour, then every node
    with its smaller neighbours to the smallest of them. Groups shrink to stars in a number of
    rounds that grows with the logarithm of their diameter. A node with many links costs one
    partial minimum per task.
    """
    stars = keep(links.where(F.col("a") != F.col("b"))
                 .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("group")).distinct())
    before, now = None, _fingerprint(stars)
    while now != before:
        both = stars.union(stars.select("group", "node")).toDF("node", "near")
        lowest = both.groupBy("node").agg(F.least(F.min("near"), "node").alias("low"))
        large = (both.where(F.col("near") > F.col("node")).join(lowest, "node")
                 .select(F.col("near").alias("node"), F.col("low").alias("near")).distinct())
        lowest = large.groupBy("node").agg(F.min("near").alias("group"))
        small = large.join(lowest, "node")
        stars = keep(small.select("node", "group")
                     .union(small.where(F.col("near") != F.col("group")).select("near", "group")).distinct())
        before, now = now, _fingerprint(stars)
    return stars.union(stars.select("group", "group").distinct())


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "group")),
                           F.sum(F.xxhash64("group", "node").cast("decimal(38,0)"))).first())
