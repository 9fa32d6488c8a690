"""Packing tokenised documents into fixed-length training sequences by hierarchical best fit.

Documents become pieces of at most one sequence's length. Every task packs its own pieces by best
fit, largest first. Nearly full sequences are finished; the others are treated as single items
and meet those of other tasks in the next round, where best fit runs again. Rounds go on until one
group holds what is left or nothing more fits together. A group has at most about ``GROUP_ITEMS``
items, however large the corpus is, and only underfull sequences are ever shuffled.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.corpus import keep, read
from clickpulse.llm.word_bpe import encoder
from clickpulse.llm.words import text_bytes

CAPACITY = 2048
GROUP_ITEMS = 50_000
# Sequences with at most this share of padding are finished at once.
NEARLY_FULL = 0.005
VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = np.zeros(1, "<u4").tobytes()

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECES}, sequence_id long, offset long, filled long"


def tokenise(docs: DataFrame, vocabulary_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` token ids of each row of ``docs`` (doc_id, text).

    A document's ids are those of its text followed by id 0; only longer documents are cut. A null
    text counts as empty and gives the one id 0. ``start`` counts the ids before the piece.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())  # the size of the vocabulary file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = encoder(vocabulary.value).encode
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            rows = []
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                ids = encode_text(data[offsets[i]:offsets[i + 1]].tobytes()) + END_OF_DOCUMENT
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield _batch(rows, 5)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, PIECES)


def _batch(rows: list[tuple], width: int) -> pa.RecordBatch:
    names = [column.split()[0] for column in PLACED.split(", ")][:width]
    types = [pa.int32() if name == "piece" else pa.int64() for name in names]
    columns = list(zip(*rows)) or [()] * width
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bin, offset) of each item and how far each bin is filled. Items go largest first into the
    fullest bin that has room; ``open_sizes`` has a bit for every amount of room that some bin has."""
    bins, offsets, filled = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64), []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_sizes = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        fitting = open_sizes >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                open_sizes ^= 1 << room
        else:
            room, chosen = capacity, len(filled)
            filled.append(0)
        bins[item], offsets[item] = chosen, capacity - room
        room -= size
        filled[chosen] = capacity - room
        if room:
            with_room[room].append(chosen)
            open_sizes |= 1 << room
    return bins, offsets, np.array(filled, np.int64)


def _pack_locally(pieces: DataFrame, capacity: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 32
        for table in _grouped(batches, GROUP_ITEMS):
            bins, offsets, filled = best_fit(table["length"].to_numpy(), capacity)
            placed = (table.append_column("sequence_id", pa.array(first_id + bins))
                      .append_column("offset", pa.array(offsets)).append_column("filled", pa.array(filled[bins])))
            first_id += len(filled)
            yield from placed.combine_chunks().to_batches()

    return pieces.mapInArrow(pack, PLACED)


def _grouped(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        for at in range(0, len(batch), size):
            held.append(batch.slice(at, size))
            rows += len(held[-1])
            if rows >= size:
                yield pa.Table.from_batches(held)
                held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def _merge(underfull: DataFrame, level: int, groups: int, capacity: int) -> DataFrame:
    """Best fit over whole sequences as items, in ``groups`` groups."""
    def merge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        old, first, of = np.unique(table["sequence_id"].to_numpy(), return_index=True, return_inverse=True)
        bins, offsets, filled = best_fit(table["filled"].to_numpy()[first], capacity)
        first_id = (level << 58) + (key[0].as_py() << 32)
        return (table.select(range(5)).append_column("sequence_id", pa.array(first_id + bins[of]))
                .append_column("offset", pa.array(table["offset"].to_numpy() + offsets[of]))
                .append_column("filled", pa.array(filled[bins[of]])))

    group = F.pmod(F.xxhash64("sequence_id", F.lit(level)), F.lit(groups))
    return underfull.groupBy(group.alias("packing_group")).applyInArrow(merge, PLACED)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the sequence and the offset in it where each one is placed.

    Pieces fill their sequence from 0 without gaps. Repeated rows are packed as often as they
    occur; an empty table gives an empty result.
    """
    full = F.col("filled") >= capacity * (1 - NEARLY_FULL)
    placed = keep(_pack_locally(pieces, capacity))
    finished, underfull = placed.where(full), placed.where(~full)
    items, level, groups = underfull.where("offset = 0").count(), 1, 0
    while items and groups != 1:
        groups = -(-items // GROUP_ITEMS)
        placed = keep(_merge(underfull, level, groups, capacity))
        finished, underfull = finished.unionByName(placed.where(full)), placed.where(~full)
        before, items = items, underfull.where("offset = 0").count()
        if items > 0.99 * before:  # what is left hardly fits together
            break
        level += 1
    return finished.unionByName(underfull).drop("filled")


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = CAPACITY) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, sequence_id and offset of every piece of ``docs``.

    Pieces are written before they are packed: in one task, encoding and packing would each have a Python
    worker, and as workers change places, all of them would fill a table of words."""
    return pack_pieces(keep(tokenise(docs, vocabulary_path, capacity)), capacity)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens. ``tokenizer_dir`` holds the vocabulary;
    it defaults to the environment variable TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_documents(read(spark, folder, "documents"), path)
