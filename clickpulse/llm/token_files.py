"""Token ids of a corpus as compressed files, in order of doc_id.

A folder of token files is a Parquet table whose rows are stripes of about ``STRIPE_IDS`` ids. A stripe
holds whole documents and one frequency table, which its independently coded blocks share. For each
block it keeps the number of words and the starting states, the checkpoints from which all blocks of a
stripe decode side by side, and for the stripe a checksum of its ids. Stripes are written and read
by separate tasks; none needs another's content.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm import rans
from clickpulse.llm.byte_bpe import encoder
from clickpulse.llm.corpus import read
from clickpulse.session import run_folder

STRIPE_IDS = 1 << 21
VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

STRIPE = pa.schema([
    ("part", pa.int64()),                       # files are in this order
    ("start", pa.int64()),                      # ids of the part before this stripe
    ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())),          # ids of each document
    ("frequencies", pa.list_(pa.int32())),
    ("block_words", pa.list_(pa.int32())),
    ("states", pa.binary()),
    ("words", pa.binary()),
    ("ids_crc32", pa.int64()),
])
STRIPE_SQL = ("part long, start long, n_ids long, doc_ids array<long>, lengths array<long>, frequencies array<int>, "
              "block_words array<int>, states binary, words binary, ids_crc32 long")
DOCUMENT = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])


def _stripe(part: int, start: int, doc_ids: list[int | None], texts_ids: list[bytes]) -> pa.RecordBatch:
    packed = b"".join(texts_ids)
    ids = np.frombuffer(packed, "<u4")
    frequencies = rans.frequency_table(ids)
    words, sizes, states = rans.encode(ids, frequencies)
    row = [part, start, len(ids), doc_ids, [len(x) // 4 for x in texts_ids], frequencies, sizes,
           states.astype("<u8").tobytes(), words.tobytes(), zlib.crc32(packed)]
    return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, STRIPE.types)], schema=STRIPE)


def write_token_files(docs: DataFrame, folder: str, vocabulary_path: str, end_of_document: int = END_OF_DOCUMENT,
                      stripe_ids: int = STRIPE_IDS) -> None:
    """Encode ``docs`` (doc_id, text) into new token files in ``folder``.

    Each document's ids are those of its text, without special tokens added, and ``end_of_document``; a
    null text counts as empty. Documents are in ascending order of doc_id, null first; equal ids are in
    an order that depends on their texts only, and repeated rows are all kept. Rows are dealt out by
    ranges of doc_id and text hash, so that one id with many rows is still spread over tasks.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())  # the size of the vocabulary file
    end = np.array([end_of_document], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids, part = encoder(vocabulary.value).encode, TaskContext.get().partitionId()
        start, held, doc_ids, ids = 0, 0, [], []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                doc_ids.append(doc_id.as_py())
                ids.append(to_ids(text.as_py() or "") + end)
                held += len(ids[-1]) // 4
                if held >= stripe_ids:
                    yield _stripe(part, start, doc_ids, ids)
                    start, held, doc_ids, ids = start + held, 0, [], []
        if ids:
            yield _stripe(part, start, doc_ids, ids)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64(F.col("text").cast("string")).alias("key"))
    (rows.repartitionByRange("doc_id", "key").sortWithinPartitions("doc_id", "key", "text")
     .select("doc_id", "text").mapInArrow(encode, STRIPE_SQL).write.parquet(folder))


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of stripes, whose ``start`` counts all ids before them."""
    for batch in batches:
        for row in range(batch.num_rows):
            stripe = {name: batch.column(name)[row] for name in batch.schema.names}
            numbers = {name: stripe[name].values.to_numpy(zero_copy_only=False) for name in ("lengths", "frequencies", "block_words")}
            ids = rans.decode(np.frombuffer(stripe["words"].as_buffer(), "<u4"), numbers["block_words"].astype(np.int64),
                              np.frombuffer(stripe["states"].as_buffer(), "<u8"), numbers["frequencies"])
            packed = ids[:stripe["n_ids"].as_py()].tobytes()
            if zlib.crc32(packed) != stripe["ids_crc32"].as_py():
                raise ValueError("damaged stripe: its ids have another checksum")
            ends = np.cumsum(numbers["lengths"])
            starts = ends - numbers["lengths"]
            # A binary array over the stripe's bytes as they lie.
            offsets = pa.py_buffer(np.concatenate([[0], ends * 4]).astype("<i4").tobytes())
            documents = pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(packed)])
            yield pa.RecordBatch.from_arrays([stripe["doc_ids"].values, pa.array(starts + stripe["start"].as_py()), documents],
                                             schema=DOCUMENT)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before) and ids (little-endian unsigned 32-bit integers) of
    each document in token files. Damaged stripes raise an error."""
    stripes = spark.read.schema(STRIPE_SQL).parquet(folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (stripes.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
             .select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before")))
    # One row for each task that wrote files.
    placed = stripes.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("before"))
    return (placed.select("start", "n_ids", "doc_ids", "lengths", "frequencies", "block_words", "states", "words", "ids_crc32")
            .mapInArrow(_decode, "doc_id long, start long, ids binary"))


def document_token_files(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Write the token files of all documents and read back where each one lies, its number of ids and
    their checksum."""
    vocabulary_path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    files = run_folder(spark, "token_files")
    write_token_files(read(spark, folder, "documents"), files, vocabulary_path)
    return read_token_files(spark, files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
