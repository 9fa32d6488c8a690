"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.session import run_folder


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table ``<folder>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def keep(table: DataFrame) -> DataFrame:
    """Write ``table`` to a new folder under the cluster's shared checkpoint folder and go on from
    those files, so that a lost executor costs a re-read and later steps don't repeat this one."""
    spark, path = table.sparkSession, run_folder(table.sparkSession, "corpus")
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def hand_over_little(spark: SparkSession) -> None:
    """Let Python tasks get their rows about 4 MB at a time. By default a batch may hold 64 MB, and a task
    has it several times over: in the JVM, on its way, and in the worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def row_key() -> Column:
    """A fingerprint of a document's id and text; only repeated rows share one."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def only(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose fingerprint is in ``keys`` (row_key, single), whatever else their
    columns are called. Of repeated rows one is left where ``single`` is set."""
    rows = docs.select(F.struct("*").alias("document"), row_key().alias("row_key"), F.monotonically_increasing_id().alias("row"))
    return (rows.join(keys.distinct(), "row_key").withColumn("row", F.when(~F.col("single"), F.col("row")))
            .dropDuplicates(["row_key", "row"]).select("document.*"))
