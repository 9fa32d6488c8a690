"""Per-batch state and output tables of a streaming run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.sources.tables import SCHEMAS


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing table read as a file stream with its fixed schema.

    The table is ``<folder>/<name>.parquet``, a file or a folder of files; files are taken in
    the order they land, at most ``max_files_per_trigger`` per micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet*")


# Batches whose tables lie in one folder, and after which state is merged into one snapshot.
EPOCH = 50
# The number of the batch that holds what only the end of the input releases. Later than any other,
# written anew by each run that asks for it, and never part of the state of the batches that follow.
ANSWER = 2 ** 62


class BatchTables:
    """Tables with a part for each batch, in folders ``epoch=<n>/batch_id=<n>`` under one run folder.

    ``write`` replaces the batch's own part, so a batch can be repeated. ``commit`` marks a batch
    whose tables are all written; ``committed`` reads those batches only, so that no reader sees one
    table of a batch without the others. A table nothing was written to yet reads as empty.

    What a batch reads doesn't grow with the number of batches before it: ``state`` takes the parts
    of its own epoch and a snapshot of what earlier epochs left, written when an epoch begins.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas: dict[str, T.StructType] = {}
        self.snapshots: dict[tuple[str, int], DataFrame] = {}
        self.answered = False
        self.last: int | None = None
        self.declare("commits", T.StructType([T.StructField("released", T.DecimalType(38, 0))]))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def declare(self, name: str, schema: T.StructType) -> None:
        self.schemas[name] = schema

    def _schema(self, name: str) -> T.StructType:
        return T.StructType([*self.schemas[name].fields, T.StructField("batch_id", T.LongType())])

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        rows = df.select(*self.schemas[name].fieldNames())
        rows.write.mode("overwrite").parquet(f"{self.path(name)}/epoch={batch_id // EPOCH}/batch_id={batch_id}")

    def _found(self, name: str, folder: str = "") -> DataFrame | None:
        """The rows in a folder of a table with their batch_id, or None if there is none."""
        try:
            return (self.spark.read.schema(self._schema(name)).option("basePath", self.path(name))
                    .parquet(f"{self.path(name)}/{folder}").select(*self._schema(name).fieldNames()))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _or_none(self, name: str, rows: DataFrame | None) -> DataFrame:
        return self.spark.createDataFrame([], self._schema(name)) if rows is None else rows

    def all(self, name: str) -> DataFrame:
        return self._or_none(name, self._found(name))

    def of(self, name: str, batch_id: int) -> DataFrame:
        """One batch's part."""
        return self._or_none(name, self._found(name, f"epoch={batch_id // EPOCH}/batch_id={batch_id}"))

    def before(self, name: str, batch_id: int) -> DataFrame:
        return self.all(name).where(F.col("batch_id") < batch_id)

    # -- commits -----------------------------------------------------------------------------

    def commit(self, batch_id: int, released: int) -> None:
        """Mark a batch as complete, with the arrival key up to which it has handed on rows."""
        self.write("commits", self.spark.range(1).select(F.lit(str(released)).cast("decimal(38,0)").alias("released")), batch_id)
        self.last = batch_id

    def last_committed(self) -> int | None:
        if self.last is None:
            self.last = self.all("commits").agg(F.max("batch_id")).first()[0]
        return self.last

    def committed(self, name: str) -> DataFrame:
        """The rows of complete batches and, if this run computed it, of the answer at the end of the input."""
        last = self.last_committed()
        complete = F.lit(False) if last is None else F.col("batch_id") <= last
        return self.all(name).where(complete | (F.col("batch_id") == ANSWER) & F.lit(self.answered))

    def latest(self, name: str, keys: list[str]) -> DataFrame:
        """The row of the latest batch per key."""
        rows = self.committed(name)
        last = rows.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
        return rows.join(last, keys + ["batch_id"]).drop("batch_id")

    # -- state that batches carry on ---------------------------------------------------------------

    def _epoch(self, batch_id: int) -> int:
        return (self.last_committed() or 0 if batch_id == ANSWER else batch_id) // EPOCH

    def last_before(self, name: str, batch_id: int) -> Row | None:
        """The row that the nearest earlier batch wrote to a table with one row for each batch."""
        for epoch in range(self._epoch(batch_id), -1, -1):
            rows = self._found(name, f"epoch={epoch}")
            row = rows and rows.where(F.col("batch_id") < batch_id).orderBy(F.desc("batch_id")).first()
            if row:
                return row
        return None

    def state(self, name: str, batch_id: int, compact: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
        """The rows of a table up to and including a batch, with those of earlier epochs compacted.

        ``compact`` gets rows with their batch_id and the number of an epoch, and returns in the same
        columns what batches from that epoch on need.
        """
        epoch = self._epoch(batch_id)
        parts = [self._snapshot(name, epoch, compact)] if epoch else []
        parts.append(self._found(name, f"epoch={epoch}"))
        if batch_id == ANSWER and self.answered:
            parts.append(self.of(name, ANSWER))
        rows = self._or_none(name, None)
        for part in parts:
            rows = rows if part is None else rows.unionByName(part)
        return rows.where(F.col("batch_id") <= batch_id)

    def _snapshot(self, name: str, epoch: int, compact: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
        """What all epochs before ``epoch`` left. A run writes it when it first needs it: a snapshot
        that a crash left unfinished belongs to a batch that is repeated, and so is replaced."""
        if (name, epoch) not in self.snapshots:
            snapshots = f"{name}_snapshots"
            rows, earlier = self._or_none(name, None), epoch
            while earlier > 0:
                earlier -= 1
                part = self._found(name, f"epoch={earlier}")
                rows = rows if part is None else rows.unionByName(part)
                folder = f"{self.path(snapshots)}/epoch={earlier}"
                try:
                    rows = rows.unionByName(self.spark.read.schema(self._schema(name)).parquet(folder))
                    break
                except AnalysisException as error:
                    if error.getCondition() != "PATH_NOT_FOUND":
                        raise
            folder = f"{self.path(snapshots)}/epoch={epoch}"
            compact(rows, epoch).select(*self._schema(name).fieldNames()).write.mode("overwrite").parquet(folder)
            self.snapshots[name, epoch] = self.spark.read.schema(self._schema(name)).parquet(folder)
        return self.snapshots[name, epoch]


def run_until_caught_up(stream: DataFrame, on_batch, checkpoint: str, name: str | None = None) -> None:
    """Process everything the source holds now, in as many micro-batches as its limits allow,
    then stop. Restarting with the same checkpoint resumes after the last committed batch."""
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer.trigger(availableNow=True).start().awaitTermination()
