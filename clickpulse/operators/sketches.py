"""Approximate aggregates with stated error bounds.

``heavy_hitters`` is a Misra-Gries frequent-items summary, built per task and merged per group
(Misra and Gries 1982; mergeability after Agarwal et al., "Mergeable Summaries", PODS 2012).
With ``k`` counters the estimate of every item undercounts by at most ``W / (k + 1)``, ``W``
being the group's row count, and never overcounts. Each task counts its rows and reduces each
group's counters to at most ``k``, so the shuffle carries at most ``k`` rows per group and task
however many distinct items there are. The merge sums the counters per (group, item) and
applies the reduction once more in the JVM.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The per-task summary runs in Python workers, which need not have this package installed:
# ship this module's functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Distinct (group, item) counters a task holds before it reduces them, as a multiple of k.
_REDUCE_FACTOR = 4


def counters_for(error: float) -> int:
    """Counters per group that keep the undercount below ``error * W``."""
    return max(1, math.ceil(1.0 / error))


def _reduce(counts: pd.DataFrame, group: str, k: int, keep: int) -> pd.DataFrame:
    """One Misra-Gries reduction per group: subtract the (k+1)-th largest counter from all
    counters of the group and keep the positive ones, leaving at most k.

    The ``keep`` largest counters stay even when they drop to zero. An item a reduction zeroes
    has a true count of at most the total subtracted, within the error bound, so it remains a
    valid answer; keeping it means a group with ``keep`` or more items always offers that many
    candidates, even when ties at the cut zero every counter.
    """
    counts = counts.sort_values([group, "cnt"], ascending=[True, False], kind="stable")
    rank = counts.groupby(group, sort=False).cumcount()
    cut = counts["cnt"].where(rank == k).groupby(counts[group], sort=False).transform("max").fillna(0)
    reduced = counts["cnt"] - cut.astype("int64")
    kept = (reduced > 0) | (rank < keep)
    return counts[kept].assign(cnt=reduced[kept].clip(lower=0))


def _task_summaries(group: str, item: str, k: int, keep: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({group: pd.Series(dtype="int64"), item: pd.Series(dtype=object),
                             "cnt": pd.Series(dtype="int64")})
        for batch in batches:
            batch_counts = batch.groupby([group, item], sort=False).size().rename("cnt").reset_index()
            held = (pd.concat([held, batch_counts]).groupby([group, item], sort=False)["cnt"]
                    .sum().reset_index())
            groups = max(1, held[group].nunique())
            if len(held) > _REDUCE_FACTOR * k * groups:
                held = _reduce(held, group, k, keep)
        if len(held):
            yield _reduce(held, group, k, keep)
    return summarise


def heavy_hitters(rows: DataFrame, group: str, item: str, n: int, error: float,
                  est_col: str = "est_cnt", rank_col: str = "row_num") -> DataFrame:
    """Approximate top ``n`` items per group with a Misra-Gries summary of ``1/error`` counters.

    ``group`` must be a BIGINT column and rows with a null ``item`` are ignored. Returns
    ``group, rank_col, item, est_col`` with ``est_col`` within ``error * W`` below the true count.
    """
    k = counters_for(error)
    rows = rows.where(F.col(item).isNotNull()).select(F.col(group).cast("bigint").alias(group), item)
    item_type = rows.schema[item].dataType
    schema = T.StructType([T.StructField(group, T.LongType()), T.StructField(item, item_type),
                           T.StructField("cnt", T.LongType())])
    partial = rows.mapInPandas(_task_summaries(group, item, k, n), schema)
    # Summed task counters undercount by at most the sum of the tasks' W_t / (k + 1).
    merged = partial.groupBy(group, item).agg(F.sum("cnt").alias(est_col))
    by_estimate = Window.partitionBy(group).orderBy(F.col(est_col).desc(), F.col(item).asc())
    return (merged.withColumn(rank_col, F.row_number().over(by_estimate))
            .where(F.col(rank_col) <= n)
            .select(group, F.col(rank_col).cast("bigint").alias(rank_col), item, est_col))


def lag_percentiles(rows: DataFrame, group: str, value: str, quantiles: list[float],
                    names: list[str], accuracy: int = 10_000) -> DataFrame:
    """Exact row count and approximate quantiles of ``value`` per ``group``.

    ``percentile_approx`` keeps a mergeable quantile sketch per group and task, so a huge group
    is combined map-side; its rank error is at most ``1 / accuracy`` of the group's rows.
    """
    sketch = F.percentile_approx(value, quantiles, accuracy)
    return (rows.groupBy(group)
            .agg(F.count(F.lit(1)).alias("n"), sketch.alias("_q"))
            .select(group, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)]))
