"""Exact duplicates that differ in white space at most, by tree-merging runs of digests.

Every input partition sorts its documents by digest and keeps one entry for each text: how many
copies it has seen and which of them should stay. These runs are then merged ``FAN_IN`` at a time,
level by level, until one run is left. A level is a shuffle by (run, digest) whose partial
aggregation merges what a task holds before anything is sent, so a text that a third of all
documents share is one entry of each run, and no task gets more than the entries of its share of
digests. Texts themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.corpus import keep, only, read, row_key

WHITE_SPACE = r"[\x20\x09-\x0D]+"
RUNS = 512
FAN_IN = 8


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept, text_sha256 and row_key for each row of ``docs`` (doc_id, text).

    Texts are equal when they are the same after deleting white space (U+0020, U+0009 to U+000D);
    a null text counts as empty. Of equal texts the one with the most characters stays, then the
    one with the smallest doc_id (null last), then one of the repeated rows, so exactly one row of
    every group has ``kept``. Equality is decided by SHA-256 and verified by a second, unrelated
    hash. Other columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = keep(
        docs.select(F.col("doc_id").cast("long"), row_key().alias("row_key"), F.char_length(text).alias("n_chars"),
                    F.regexp_replace(text, WHITE_SPACE, "").alias("solid"))
        .select("doc_id", "row_key", "n_chars", F.sha2("solid", 256).alias("text_sha256"), F.xxhash64("solid").alias("verify"),
                F.monotonically_increasing_id().alias("row"), F.pmod(F.spark_partition_id(), F.lit(RUNS)).alias("run")))

    best = F.struct((-F.col("n_chars")).alias("fewer"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    runs = rows.select("run", "text_sha256", "verify", best.alias("best"), F.lit(1).cast("long").alias("copies"))
    left = RUNS
    while left:
        runs = (runs.groupBy("run", "text_sha256", "verify")
                .agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))
                .withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int")))
        left //= FAN_IN
    groups = runs.groupBy("text_sha256", "verify").agg(F.min("best").alias("best"), F.sum("copies").alias("group_size"))
    return (rows.join(groups, ["text_sha256", "verify"])
            .select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256", "row_key"))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every group of equal texts."""
    return only(docs, exact_duplicate_groups(docs).where("kept").select("row_key", F.lit(True).alias("single")))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-duplicate groups of all documents."""
    return exact_duplicate_groups(read(spark, folder, "documents"))
