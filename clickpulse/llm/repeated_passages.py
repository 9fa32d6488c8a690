"""Removing passages that occur more than once in a corpus, found by fixed-block anchors.

A passage counts as repeated when ``WINDOW`` consecutive words also start anywhere else, in another
document or in the same one.

1. Every document is cut into non-overlapping *blocks* of ``BLOCK`` words. The blocks are the
   index; the window of ``BLOCK`` words at every position of every document probes it. Any window
   of ``WINDOW`` words contains exactly one whole block of its own document, so a repeated one
   always has a block that was probed from somewhere else.
2. Blocks with such a hit are extended: the ``WINDOW``-word windows round them are compared across
   the corpus by 64-bit hashes, and those found twice are merged into maximal exact repeats.

Hashes travel packed, many to a row, to the bucket of their value. Each task first settles what it
can by itself and sends a hash at most twice however often it has seen it, so a passage that a
third of all documents share neither floods a bucket nor is skipped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.corpus import keep, read, row_key
from clickpulse.llm.words import Words, words

WINDOW = 35
BLOCK = (WINDOW + 1) // 2
# Windows that one task compares at a time, and bytes of text for each bucket of hashes.
CHUNK = 3_000_000
BUCKET_BYTES = 16 << 20

_U64 = np.uint64
_PACKED = "bucket int, seen binary, asked binary, owners binary, counts binary, places binary"
_ANSWERED = "share int, owners binary, counts binary, places binary"

# (hash, owner, place, whether the owner asks if the hash occurs elsewhere) of some windows.
Entries = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _pack_sorted(values: np.ndarray) -> bytes:
    """Sorted values as compressed byte planes of their differences."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    planes = steps.view(np.uint8).reshape(len(steps), values.dtype.itemsize).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack_sorted(packed: bytes, kind: type) -> np.ndarray:
    n, size = int.from_bytes(packed[:8], "little"), np.dtype(kind).itemsize
    planes = pa.decompress(packed[8:], decompressed_size=n * size, codec="zstd", asbytes=True)
    steps = np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, n).T).view(kind).ravel()
    return np.cumsum(steps, dtype=kind)


def _by_owner(owner: np.ndarray, place: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Places of consecutive equal owners as (owners, counts, places)."""
    first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]])) if len(owner) else np.empty(0, np.int64)
    counts = np.diff(np.concatenate([first, [len(owner)]]))
    return owner[first].tobytes(), counts.astype(np.uint32).tobytes(), place.astype(np.uint32).tobytes()


def _send(entries: Entries, bits: int, kind: type) -> Iterator[tuple]:
    """Rows of ``_PACKED`` for a chunk of windows, with hashes cut to their bucket and ``kind``."""
    hashes, owner, place, asks = entries
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    edge = np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])
    alone = np.empty(len(hashes), bool)
    alone[order] = edge[:-1] & edge[1:]

    settled = np.flatnonzero(asks & ~alone)
    if len(settled):
        yield int(owner[settled[0]] & ((1 << bits) - 1)), None, None, *_by_owner(owner[settled], place[settled])

    second = ~edge[:-1] & np.concatenate([[False], edge[:-2]])
    seen = ordered[(edge[:-1] | second) & ~(alone & asks)[order]]
    asking = np.flatnonzero(asks & alone)
    asking = asking[np.argsort(hashes[asking] >> _U64(64 - bits), kind="stable")]
    limits = np.arange((1 << bits) + 1).astype(object) << (64 - bits)
    limits = np.array(limits[:-1], _U64)
    seen_at = [*np.searchsorted(seen, limits).tolist(), len(seen)]
    ask_at = [*np.searchsorted(hashes[asking] >> _U64(64 - bits), np.arange(1 << bits).astype(_U64)).tolist(), len(asking)]

    def cut(values: np.ndarray) -> np.ndarray:
        return (values << _U64(bits) >> _U64(64 - 8 * np.dtype(kind).itemsize)).astype(kind)

    for bucket in range(1 << bits):
        own = asking[ask_at[bucket]:ask_at[bucket + 1]]
        some = seen[seen_at[bucket]:seen_at[bucket + 1]]
        if len(own) or len(some):
            yield bucket, _pack_sorted(cut(some)), cut(hashes[own]).tobytes(), *_by_owner(owner[own], place[own])


def _unpack(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """(owner, place) of all rows."""
    owner = [np.repeat(np.frombuffer(r["owners"], np.int64), np.frombuffer(r["counts"], np.uint32)) for r in rows]
    place = [np.frombuffer(r["places"], np.uint32) for r in rows]
    return np.concatenate([np.empty(0, np.int64), *owner]), np.concatenate([np.empty(0, np.uint32), *place])


def _answer(kind: type, bits: int) -> Callable[[pa.Table], pa.Table]:
    """For one bucket of hashes: the places whose hash occurs twice or more, packed by shares of owners."""
    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        asking = [r for r in rows if r["asked"] is not None]
        asked = np.concatenate([np.empty(0, kind), *(np.frombuffer(r["asked"], kind) for r in asking)])
        every = np.sort(np.concatenate([asked, *(_unpack_sorted(r["seen"], kind) for r in asking)]))
        twice = every[1:][every[1:] == every[:-1]]
        hit = twice[np.minimum(np.searchsorted(twice, asked), len(twice) - 1)] == asked if len(twice) else np.zeros(len(asked), bool)
        owner, place = _unpack(asking)
        settled_owner, settled_place = _unpack([r for r in rows if r["asked"] is None])
        owner, place = np.concatenate([owner[hit], settled_owner]), np.concatenate([place[hit], settled_place])
        share = owner & ((1 << bits) - 1)
        order = np.lexsort((owner, share))
        owner, place, share = owner[order], place[order], share[order]
        cuts = np.searchsorted(share, np.arange((1 << bits) + 1)).tolist()
        out = [(i, *_by_owner(owner[low:high], place[low:high])) for i, (low, high) in enumerate(zip(cuts, cuts[1:])) if high > low]
        columns = list(zip(*out)) or [()] * 4
        return pa.table({name: pa.array(c, pa.binary() if i else pa.int32())
                         for i, (name, c) in enumerate(zip(("share", "owners", "counts", "places"), columns))})
    return answer


def _by_document(table: pa.Table) -> pa.Table:
    """One row for each owner in a share, with all its places."""
    owner, place = _unpack(table.to_pylist())
    order = np.argsort(owner, kind="stable")
    owner, place = owner[order], place[order]
    keys, first = np.unique(owner, return_index=True)
    found = [part.tobytes() for part in np.split(place, first[1:])] if len(keys) else []
    return pa.table({"row_key": pa.array(keys, pa.int64()), "found": pa.array(found, pa.binary())})


def _find_repeated(rows: DataFrame, windows: Callable[[Words, pa.RecordBatch], Entries], bits: int, kind: type) -> DataFrame:
    """(row_key, packed places) of the windows that ask and occur more than once."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Entries] = []
        for batch in batches:
            for block in words(batch.column("text")):
                held.append(windows(block, batch))
                if sum(len(e[0]) for e in held) >= CHUNK:
                    yield packed(held)
                    held = []
        if held:
            yield packed(held)

    def packed(held: list[Entries]) -> pa.RecordBatch:
        sent = list(_send(tuple(np.concatenate(part) for part in zip(*held)), bits, kind))
        columns = list(zip(*sent)) or [()] * 6
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                                          ["bucket", "seen", "asked", "owners", "counts", "places"])

    return (rows.mapInArrow(send, _PACKED).groupBy("bucket").applyInArrow(_answer(kind, bits), _ANSWERED)
            .groupBy("share").applyInArrow(_by_document, "row_key long, found binary"))


def _keys(block: Words, batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("row_key").to_numpy()[block.first_row:block.first_row + block.rows]


def _blocks_and_probes(block: Words, batch: pa.RecordBatch) -> Entries:
    """Windows of ``BLOCK`` words; those that are blocks of the index ask for hits."""
    first, hashes = block.windows(BLOCK)
    row = block.row[first]
    long_enough = np.diff(block.bounds)[row] >= WINDOW
    first, hashes, row = first[long_enough], hashes[long_enough], row[long_enough]
    place = first - block.bounds[row]
    return hashes, _keys(block, batch)[row], place // BLOCK, place % BLOCK == 0


def _marks(block: Words, batch: pa.RecordBatch, size: int) -> np.ndarray:
    """For every word of the block's texts, whether ``place * size`` was found for it."""
    marks = np.zeros(len(block.hash), bool)
    for i, found in enumerate(batch.column("found").slice(block.first_row, block.rows).to_pylist()):
        if found:
            at = np.frombuffer(found, np.uint32).astype(np.int64) * size + block.bounds[i]
            marks[at[at < block.bounds[i + 1]]] = True
    return marks


def _extensions(block: Words, batch: pa.RecordBatch) -> Entries:
    """Windows of ``WINDOW`` words round the blocks that were hit."""
    hit = _marks(block, batch, BLOCK)
    first, hashes = block.windows(WINDOW)
    row = block.row[first]
    place = first - block.bounds[row]
    near = hit[block.bounds[row] + -(-place // BLOCK) * BLOCK]
    return hashes[near], _keys(block, batch)[row[near]], place[near], np.ones(int(near.sum()), bool)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, sizes, removed = [], [], []
        for block in words(batch.column("text")):
            starts = np.flatnonzero(_marks(block, batch, 1))
            change = np.zeros(len(block.hash) + 1, np.int32)
            change[starts] += 1
            change[np.minimum(starts + WINDOW, len(block.hash))] -= 1
            covered = np.cumsum(change)[:-1] > 0
            for i in range(block.rows):
                low, high = block.bounds[i], block.bounds[i + 1]
                own = block.data[block.offsets[i]:block.offsets[i + 1]].tobytes().split()
                gone = int(np.count_nonzero(covered[low:high]))
                if gone:
                    own = [own[k] for k in np.flatnonzero(~covered[low:high]).tolist()]
                texts.append(b" ".join(own).decode("utf-8", "replace"))
                sizes.append(high - low)
                removed.append(gone)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
            ["doc_id", "text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, text, n_words and n_removed for each row of ``docs`` (doc_id, text).

    ``text`` holds the words that are in no repeated window, joined by single spaces; ``n_words``
    counts the words before. All occurrences are removed, and windows are judged on the input.
    Null and blank texts give an empty text; a document of fewer than 35 words is never touched.
    Repeated rows are copies of each other. An empty table gives an empty result.
    """
    docs = (docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
            .withColumn("row_key", row_key()))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(2, math.ceil(math.log2(max(size, 1) / BUCKET_BYTES)))
    hits = keep(_find_repeated(docs, _blocks_and_probes, bits, np.uint32))
    repeats = _find_repeated(docs.join(hits, "row_key"), _extensions, bits, np.uint64)
    return docs.join(repeats, "row_key", "left").mapInArrow(_remove, "doc_id long, text string, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without their repeated passages, with a digest of what is left of each."""
    cleaned = remove_repeated_passages(read(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
