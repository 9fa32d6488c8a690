"""Mixing sources to target weights with exact word budgets.

Each source has a budget of words. Its documents are put in a random order that depends only on
their ids, and taken in that order until the budget is used up, starting over from the first when
the source is smaller than its budget. The order is a hash, so ranges of hash values cut every
source, a hot one included, into parts of equal expected size: their totals give each part's place
in the running sum, and only within a part are documents sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.corpus import keep, read

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
PARTS = 4096


def size_in_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.0,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """source, source_size and target from (source, size): one row for each source.

    Sources in code-point order, null last, weigh ``weights`` in turn. ``share`` of all words is
    divided by weight; a source's target stops at ``max_repeats`` times its own words, and what
    lies above goes to the others by weight until none is above. That is the level where a target
    is the smaller of ``level * weight`` and the source's cap: with sources in order of cap per
    weight, those before the level are capped and the rest divide what is left.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(place - 1, F.lit(len(weights))) + 1).cast("int"))
    every = Window.partitionBy()
    by_cap = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    sources = (totals.withColumn("weight", weight.cast("double"))
               .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
               .withColumn("ratio", F.col("cap") / F.col("weight"))
               .withColumn("level", (F.sum("source_size").over(every) * F.lit(share)
                                     - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                           / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))))
    # The first source whose cap is not reached fixes the level for it and all after it.
    level = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "source", "level"))).over(every)["level"]
    target = F.least(F.coalesce(level * F.col("weight"), F.col("cap")), F.col("cap"))
    return sources.select("source", "source_size", target.alias("target"))


def mix_sources(sizes: DataFrame, targets: DataFrame, whole_documents: bool = False, seed: int = 0) -> DataFrame:
    """How many words the mix takes of each row of ``sizes`` (doc_id, source, size).

    Adds source_size, target and ``taken``, repeats counted. The document at which a source's
    budget runs out gives only its first words, so that budgets are met to the word, or, with
    ``whole_documents``, all or nothing of this pass, whichever is nearer. Documents without words
    take none. Repeated rows count separately; the same rows always give the same mix.
    """
    order = F.xxhash64("doc_id", F.lit(seed))
    # A struct of the source joins null with null and stays a plain equality for skew handling.
    rows = (sizes.withColumn("of", F.struct("source")).withColumn("order", order)
            .withColumn("part", F.pmod(F.shiftright("order", 20), F.lit(PARTS))))
    earlier = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("of", "part").agg(F.sum("size").alias("part_size"))
             .select("of", "part", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("part_start"))
             .join(targets.select(F.struct("source").alias("of"), "source_size", "target"), "of"))
    within = Window.partitionBy("of", "part").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - passes * F.col("source_size") - F.col("part_start") - F.col("in_part")
    if whole_documents:
        last = F.when(2 * left >= F.col("size"), F.col("size")).otherwise(0)
    else:
        last = F.greatest(F.lit(0), F.least("size", left))
    return (rows.withColumn("in_part", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(parts, ["of", "part"])
            .withColumn("taken", (passes * F.col("size") + last).cast("long"))
            .drop("of", "part", "order", "in_part", "part_start"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The share of every document in the mix of all sources."""
    docs = read(spark, folder, "documents")
    sizes = keep(docs.select("doc_id", "source", size_in_words(F.col("text")).alias("size")))
    return mix_sources(sizes, source_targets(sizes)).select("doc_id", "size", "source_size", "target", "taken", "source")
