"""Raw feeds that land as plain text files, one record per line.

``read_text_lines`` gives such files the shape of a landing table of lines
(``seq, received_at, source, line``) so that every raw-feed job can run on them: ``source`` is
the file name, ``received_at`` the file's modification time and ``seq`` the line's number over
all files, by default in order of modification time, path and position. Only a line feed ends a line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.session import run_folder

# What tells where a line comes from: its file and the split of the file that a task reads.
POSITION = {"file": "_metadata.file_path", "source": "_metadata.file_name", "block": "_metadata.file_block_start",
            "received_at": "_metadata.file_modification_time"}


def with_place(lines: DataFrame) -> DataFrame:
    """``lines`` with ``id``, which orders the lines within a split. Write or persist the result before
    numbering it: files that are read again may be split elsewhere, as Spark cuts them by its number of
    cores, and ids would then belong to other lines."""
    return lines.withColumn("id", F.monotonically_increasing_id())


def number_lines(lines: DataFrame, by: Sequence[str] = (), order: Sequence[str] = ("file", "block")) -> DataFrame:
    """The ``seq`` of ``lines`` (written or persisted, with ``file``, ``block`` and ``id``) from 0 within each
    group of ``by``, in ``order`` of their splits.

    Counts of the splits, in order, give each one the number of its first line, and the rest follows
    from the position within the split.
    """
    splits = lines.groupBy(*dict.fromkeys([*by, *order, "file", "block"])).agg(F.min("id").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("start"))
    return (lines.join(starts, ["file", "block"]).withColumn("seq", F.col("start") + F.col("id"))
            .drop("file", "block", "id", "start"))


def read_text_lines(spark: SparkSession, path: str, order: Sequence[str] = ("received_at", "file", "block")) -> DataFrame:
    """Lines of the text files under ``path`` as ``seq, received_at, source, line``. Pass ``order``
    ("file", "block") for files whose names say in which order they belong.

    The files are read once, into a table in the shared folder that fixes which line has which number,
    whatever becomes of the cluster or the files afterwards.
    """
    lines = with_place(spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"), *(F.col(c).alias(n) for n, c in POSITION.items())))
    copy = run_folder(spark, "text_lines")
    lines.write.parquet(copy)
    return number_lines(spark.read.schema(lines.schema).parquet(copy), order=order).select("seq", "received_at", "source", "line")
