"""Near-duplicate documents by MinHash with tensored banding.

A document's set holds its distinct shingles of five words (lower-cased A to Z); a document with
fewer words has its whole word sequence as the one shingle. Two documents are linked when their
sets' Jaccard similarity reaches the threshold, and linked documents form groups.

* **Signatures.** ``COLLECTIONS`` small collections of ``PER_COLLECTION`` minhashes are computed
  once. The key of a table is a *pair* of collections, so 12 collections give 66 tables of
  4 minhashes each from 24 minhash functions instead of 264. A pair of documents becomes a
  candidate when at least two collections agree; at similarity 0.75 that fails for fewer than one
  pair in a thousand, and for far fewer above it.
* **Verification.** Every candidate is checked on the full sets of 64-bit shingle hashes.
* **Large groups.** Documents with equal sets are one class from the start. Within a table's
  bucket all members are compared with the smallest one, and their groups joined, so a bucket of
  thousands of copies costs one comparison each. Then every bucket offers a few members to all
  others, those that are most like the rest of it, which joins the copies that differ too much from
  the smallest one. Links that are left between groups are looked for among all pairs that can still
  be similar enough: a pair's overlap is at most the number of shingles that the poorer of the two
  shares with any other candidate, and a sketch of 1024 one-bit minhashes must put it within three
  standard deviations of the threshold. Each such pair is formed once, in the first collection where
  it agrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.llm.components import smallest_reachable
from clickpulse.llm.corpus import hand_over_little, keep, only, read, row_key
from clickpulse.llm.remembered import forget_tables
from clickpulse.llm.words import mix, words

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
COLLECTIONS = 12
PER_COLLECTION = 2
# One-bit minhashes of the sketch, in 64-bit words, and how many may differ. At similarity 0.75 an
# eighth (128) is expected to, with a standard deviation of 10.6.
SKETCH_WORDS = 16
SKETCH_DIFFERENCES = 160
OFFERS = 6

_U64 = np.uint64
_SEEDS, _SKETCH_SEEDS = (np.random.default_rng(seed).integers(1, 1 << 63, (2, n), dtype=_U64)
                         for seed, n in ((7, COLLECTIONS * PER_COLLECTION), (8, 64 * SKETCH_WORDS)))


def _shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for block in words(column, lower=True):
        first, hashes = block.windows(SHINGLE_WORDS)
        cuts = np.searchsorted(first, block.bounds)
        for i in range(block.rows):
            low, high = block.bounds[i], block.bounds[i + 1]
            if high - low >= SHINGLE_WORDS:
                yield np.unique(hashes[cuts[i]:cuts[i + 1]])
            elif high > low:
                digest = hashlib.blake2b(block.hash[low:high].tobytes(), digest_size=8).digest()
                yield np.frombuffer(digest, _U64)
            else:
                yield np.empty(0, _U64)


def _minhashes(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    parts = (shingles[i:i + 512, None] for i in range(0, len(shingles), 512))
    return np.min([((part ^ seeds[0]) * (seeds[1] | _U64(1))).min(axis=0) for part in parts], axis=0)


def _signature(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit value for each collection of minhashes."""
    lowest = _minhashes(shingles, _SEEDS)
    value = lowest[0::PER_COLLECTION]
    for i in range(1, PER_COLLECTION):
        value = mix(value) + lowest[i::PER_COLLECTION]
    return mix(value)


def _node(shingles: np.ndarray) -> int:
    """The class of all documents with this set."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forget_tables()
    for batch in batches:
        sizes, nodes, signatures = [], [], []
        for shingles in _shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            nodes.append(_node(shingles) if len(shingles) else None)
            signatures.append(_signature(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row_key"), pa.array(sizes, pa.int64()),
             pa.array(nodes, pa.int64()), pa.array(signatures, pa.binary())],
            ["doc_id", "row_key", "n_shingles", "node", "signature"])


def _table_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row (key, node) for every pair of collections."""
    left, right = (np.array(side) for side in zip(*combinations(range(COLLECTIONS), 2)))
    table = np.arange(len(left), dtype=_U64)
    for batch in batches:
        for part in (batch.slice(i, 4096) for i in range(0, len(batch), 4096)):
            signature = np.frombuffer(b"".join(part.column("signature").to_pylist()), _U64).reshape(-1, COLLECTIONS)
            keys = mix(mix(signature[:, left]) + signature[:, right] + table)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)),
                 pa.array(np.repeat(part.column("node").to_numpy(), len(left)))], ["key", "node"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.tobytes() for s in _shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.binary())], ["node", "shingles"])


@F.pandas_udf(T.BooleanType())
def _linked(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether two sorted shingle sets are similar enough."""
    def similar(x: bytes, y: bytes) -> bool:
        x, y = np.frombuffer(x, _U64), np.frombuffer(y, _U64)
        if 100 * min(len(x), len(y)) < SIMILARITY_PERCENT * max(len(x), len(y)):
            return False
        both = np.concatenate([x, y])
        both.sort(kind="stable")
        shared = int(np.count_nonzero(both[1:] == both[:-1]))
        return 100 * shared >= SIMILARITY_PERCENT * (len(both) - shared)
    return pd.Series([similar(x, y) for x, y in zip(a, b)], dtype=bool)


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.join(a, "a").join(b, "b").where(_linked("set_a", "set_b")).select("a", "b")


def _buckets(classes: DataFrame) -> DataFrame:
    """Members (node, pivot) of the buckets with two or more classes; the pivot is the smallest."""
    keys = classes.select("node", "signature").mapInArrow(_table_keys, "key long, node long")
    bucket = Window.partitionBy("key").orderBy("node")
    members = (keys.withColumn("pivot", F.first("node").over(bucket))
               .withColumn("next", F.lead("node").over(bucket))
               .where((F.col("pivot") != F.col("node")) | F.col("next").isNotNull()))
    return keep(members.select("node", "pivot").distinct())


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.frombuffer(s, _U64) for s in batch.column("shingles").to_pylist()]
        signatures = [_signature(s).view(np.int64) for s in sets]
        bits = [np.packbits(_minhashes(s, _SKETCH_SEEDS) >> _U64(20) & _U64(1)).view(np.int64) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array(signatures, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))], ["node", "size", "signature", "sketch"])


def _single_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for node, shingles in zip(batch.column("node").to_pylist(), batch.column("shingles").to_pylist()):
            hashes = np.frombuffer(shingles, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.full(len(hashes), node))], ["shingle", "node"])


def _described(sets: DataFrame) -> DataFrame:
    """Size, shingles shared with others, signature (u0, ...) and sketch (s0, ...) of each class that
    shares enough to be linked with another."""
    own = (sets.mapInArrow(_single_shingles, "shingle long, node long").groupBy("shingle")
           .agg(F.count("*").alias("holders"), F.min("node").alias("node")).where("holders = 1")
           .groupBy("node").agg(F.count("*").alias("own")))
    return keep(sets.mapInArrow(_sketches, "node long, size long, signature array<long>, sketch array<long>")
                .join(own, "node", "left")
                .select("node", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("shared"),
                        *(F.col("signature")[i].alias(f"u{i}") for i in range(COLLECTIONS)),
                        *(F.col("sketch")[i].alias(f"s{i}") for i in range(SKETCH_WORDS)))
                .where(100 * F.col("shared") >= SIMILARITY_PERCENT * F.col("size")))


def _in_buckets(described: DataFrame, groups: DataFrame) -> DataFrame:
    """A row for each class and collection, with the class's present group."""
    return (described.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
            .select("*", F.posexplode(F.array(*(f"u{i}" for i in range(COLLECTIONS)))).alias("collection", "value")))


def _differences() -> Column:
    return sum((F.bit_count(F.col(f"a.s{i}").bitwiseXOR(F.col(f"b.s{i}"))) for i in range(SKETCH_WORDS)), F.lit(0))


def _may_link() -> Column:
    """Whether a and b are of different groups and may still be similar enough."""
    return ((F.col("a.group") != F.col("b.group"))
            & ((100 + SIMILARITY_PERCENT) * F.least("a.shared", "b.shared")
               >= SIMILARITY_PERCENT * (F.col("a.size") + F.col("b.size")))
            & (_differences() <= SKETCH_DIFFERENCES))


def _offers(described: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs (a, b) of a class and members of other groups that its buckets offer to it.

    Each bucket offers the same few members to all others: those whose own buckets are the largest, as
    they are the least edited copies. Edited copies are more alike to these than to each other, so a
    large group is joined with the classes around it at a few comparisons each."""
    members = _in_buckets(described, groups)
    sizes = members.groupBy("collection", "value").agg(F.count("*").alias("members"))
    popular = (members.select("node", "collection", "value").join(sizes, ["collection", "value"])
               .groupBy("node").agg(F.sum("members").alias("popularity")))
    part = F.pmod(F.xxhash64("node"), F.lit(OFFERS))
    chosen = (members.select("node", "collection", "value").join(popular, "node")
              .groupBy("collection", "value", part.alias("part")).agg(F.max_by("node", "popularity").alias("node")))
    a, b = members.alias("a"), members.join(chosen, ["collection", "value", "node"], "left_semi").alias("b")
    return (a.join(b, (F.col("a.collection") == F.col("b.collection")) & (F.col("a.value") == F.col("b.value")) & _may_link())
            .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct())


def _pairs_between_groups(described: DataFrame, groups: DataFrame) -> DataFrame:
    """All pairs (a, b) of different groups that may still be similar enough, each one once."""
    members = _in_buckets(described, groups)
    a, b = members.alias("a"), members.alias("b")
    first_agreement = F.coalesce(*(F.when(F.col(f"a.u{i}") == F.col(f"b.u{i}"), i) for i in range(COLLECTIONS)))
    return a.join(b, (F.col("a.collection") == F.col("b.collection")) & (F.col("a.value") == F.col("b.value"))
                  & (F.col("a.node") < F.col("b.node")) & _may_link() & (first_agreement == F.col("a.collection"))
                  ).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def grouped_rows(docs: DataFrame) -> DataFrame:
    """doc_id, row_key, n_shingles and group for each row of ``docs`` (doc_id, text).

    ``group`` is the same for the rows of one group only, whatever their ids; it is null for rows
    without shingles."""
    hand_over_little(docs.sparkSession)
    docs = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .withColumn("row_key", row_key()))
    signed = keep(docs.mapInArrow(_sign, "doc_id long, row_key long, n_shingles long, node long, signature binary"))
    classes = (signed.where(F.col("node").isNotNull()).groupBy("node")
               .agg(F.min("row_key").alias("row_key"), F.first("signature").alias("signature")))
    members = _buckets(classes)
    chosen = classes.drop("signature").join(members.select("node").distinct(), "node")
    sets = keep(docs.join(chosen, "row_key").select("node", "text")
                .mapInArrow(_full_sets, "node long, shingles binary").dropDuplicates(["node"]))

    pairs = members.where(F.col("pivot") != F.col("node")).select(F.col("pivot").alias("a"), F.col("node").alias("b"))
    links = keep(_verified(pairs, sets))
    groups = smallest_reachable(links)
    described = _described(sets)
    for candidates in (_offers, _pairs_between_groups):
        found = keep(_verified(candidates(described, groups), sets))
        if not found.isEmpty():
            links = groups.toDF("a", "b").unionByName(found)
            groups = smallest_reachable(links)

    return (signed.join(groups, "node", "left")
            .select("doc_id", "row_key", "n_shingles", F.coalesce("group", "node").alias("group")))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id, kept and row_key for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id of the group and ``kept`` marks that document. Null,
    empty and blank texts have no shingles and are linked with nothing, not even each other.
    Repeated rows are members of the same group. A null doc_id takes its group's id, or null if
    its group has no other. Other columns are ignored; an empty table gives an empty result.
    """
    labelled = grouped_rows(docs)
    smallest = labelled.where(F.col("group").isNotNull()).groupBy("group").agg(F.min("doc_id").alias("smallest"))
    component = F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    return (labelled.join(smallest, "group", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept"), "row_key"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every group: that of the smallest doc_id, if it has any. Groups are
    told apart by their texts, not their ids. Rows without words all stay."""
    rows = keep(grouped_rows(docs))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))  # null ids come last
    linked = (rows.where(F.col("group").isNotNull()).groupBy("group").agg(first.alias("first"))
              .select("first.row_key", F.lit(True).alias("single")))
    return only(docs, linked.union(rows.where(F.col("group").isNull()).select("row_key", F.lit(False))))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read(spark, folder, "documents"))
