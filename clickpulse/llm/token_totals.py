"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A ledger is a folder of three append-only tables. Each batch of changes adds signed entries for the
documents it touches (+1 for a document that is now there, -1 for one that no longer is) and the
sums of these entries by key; totals are the sum over batches, so a batch costs as much as its own
documents. A batch becomes visible by one last row in the table of commits. Committing its number
again changes nothing, and what a failed attempt has left behind is never read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.chat import encoding
from clickpulse.llm.corpus import read
from clickpulse.session import run_folder

KEYS = ["source", "lang", "tokenizer"]
ENTRY = "doc_id long, source string, lang string, tokenizer string, n_tokens long, documents long"
TOTAL = "source string, lang string, tokenizer string, documents long, tokens long"
COMMIT = "batch long, attempt string"


def count_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, source, lang and n_tokens of each row; a null text has 0 tokens."""
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())  # the size of the vocabulary file

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks.value).encode_ordinary
        for batch in batches:
            sizes = [len(encode(text.as_py() or "")) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "source", "lang")), pa.array(sizes, pa.int64())],
                                             ["doc_id", "source", "lang", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long"), *(F.col(c).cast("string") for c in ("source", "lang", "text")))
            .mapInArrow(count, "doc_id long, source string, lang string, n_tokens long"))


class TokenLedger:
    """Token totals in ``folder``, counted with the vocabulary ``ranks_path``. The file's name is the
    tokenizer version of new entries; documents counted by earlier versions keep theirs until revised."""

    def __init__(self, spark: SparkSession, folder: str, ranks_path: str) -> None:
        self.spark, self.folder, self.ranks_path = spark, folder.rstrip("/"), ranks_path
        self.version = os.path.basename(ranks_path)

    def _write(self, table: DataFrame, name: str) -> None:
        table.write.mode("append").parquet(f"{self.folder}/{name}")

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)  # nothing was committed yet

    def _committed(self, name: str, schema: str) -> DataFrame:
        """The rows of committed batches."""
        commits = self._read("commits", COMMIT).groupBy("batch").agg(F.min("attempt").alias("attempt"))
        return self._read(name, f"{schema}, {COMMIT}").join(commits, ["batch", "attempt"]).drop("batch", "attempt")

    def is_committed(self, batch: int) -> bool:
        return not self._read("commits", COMMIT).where(F.col("batch") == batch).isEmpty()

    def commit(self, batch: int, inserts: DataFrame | None = None, deletes: DataFrame | None = None,
               revisions: DataFrame | None = None) -> None:
        """Apply a batch of changes once; a number that was committed before is skipped.

        ``inserts`` and ``revisions`` have doc_id, source, lang and text; ``deletes`` has doc_id. A
        revision replaces all entries of its doc_id. Repeated inserts count as often as they occur,
        also those with a null doc_id, which can't be deleted or revised.
        """
        if self.is_committed(batch):
            return
        attempt = uuid.uuid4().hex
        entries = self.spark.createDataFrame([], ENTRY)
        for rows in (inserts, revisions):
            if rows is not None:
                counted = count_tokens(rows, self.ranks_path).withColumn("tokenizer", F.lit(self.version))
                entries = entries.unionByName(counted.withColumn("documents", F.lit(1).cast("long")))
        gone = [rows.select(F.col("doc_id").cast("long")) for rows in (deletes, revisions) if rows is not None]
        if gone:
            ids = gone[0] if len(gone) == 1 else gone[0].union(gone[1])
            live = (self._committed("entries", ENTRY).join(ids.distinct(), "doc_id", "left_semi")
                    .groupBy("doc_id", *KEYS, "n_tokens").agg(F.sum("documents").alias("documents")).where("documents != 0"))
            entries = entries.unionByName(live.withColumn("documents", -F.col("documents")))
        marks = {"batch": F.lit(batch).cast("long"), "attempt": F.lit(attempt)}
        self._write(entries.withColumns(marks), "entries")
        own = self._read("entries", f"{ENTRY}, {COMMIT}").where((F.col("batch") == batch) & (F.col("attempt") == attempt))
        self._write(own.groupBy(*KEYS, "batch", "attempt")
                    .agg(F.sum("documents").alias("documents"), F.sum(F.col("documents") * F.col("n_tokens")).alias("tokens")), "deltas")
        self._write(self.spark.range(1).select(*(value.alias(name) for name, value in marks.items())), "commits")

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, documents and tokens; keys without documents are left out."""
        return (self._committed("deltas", TOTAL).groupBy(*KEYS)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0"))


def document_token_totals(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Totals of all documents, as the first batch of a new ledger."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ledger = TokenLedger(spark, run_folder(spark, "token_totals"), ranks_path)
    ledger.commit(1, inserts=read(spark, folder, "documents"))
    return ledger.totals()
