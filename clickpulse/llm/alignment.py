"""How the tokens of two tokenizers correspond, and how common each correspondence is in a corpus.

Both tokenizers cut a text into runs of bytes. Where a token of each ends at the same byte, the text
falls into groups; within a group, tokens whose bytes overlap are linked. A token never runs over a
single space between words, so each distinct word of a chunk of documents is aligned once.

How many documents link a pair of ids is counted over the whole corpus. Documents are kept in chunks of
bounded size that number their own pairs: only a chunk's distinct pairs are shuffled to be counted, and
their counts return to the chunk.
"""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clickpulse.llm.byte_bpe import ByteBpeEncoder, byte_letters, cut_into_words
from clickpulse.llm.corpus import keep, read

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Characters of text in a chunk; a longer document is a chunk of its own.
CHUNK_CHARS = 1 << 23

FIGURES = ["n_a", "n_b", "n_groups", "n_links"]
# links: numbers of the document's distinct pairs in its chunk; times: how often it has each.
ALIGNED = ("chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "links array<int>, times array<int>, pairs array<long>, documents array<int>")


def align(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of two arrays of token lengths in bytes that add up to the same.

    Returns where each group ends in a and in b, and the positions in a and in b of each link.
    """
    a_ends, b_ends = np.cumsum(a), np.cumsum(b)
    a_index = dict(zip(a_ends.tolist(), range(1, len(a) + 1)))
    b_index = dict(zip(b_ends.tolist(), range(1, len(b) + 1)))
    common = sorted(a_index.keys() & b_index.keys())
    # Between two neighbouring ends of either side lies the overlap of exactly one pair of tokens.
    ends = np.union1d(a_ends, b_ends)
    return (np.fromiter(map(a_index.__getitem__, common), np.int64, len(common)), np.fromiter(map(b_index.__getitem__, common), np.int64, len(common)),
            np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends))


@dataclass
class AlignedWords:
    """What the words of a chunk contribute to each text that has them, by the word's number."""

    figures: np.ndarray  # FIGURES of each word, all 0 where a tokenizer changes its bytes
    groups: list[str]    # each group ends with a semicolon
    links: np.ndarray    # of all words, one after the other, as places in pairs
    pairs: np.ndarray    # A id and B id in the upper and lower 32 bits


class WordAligner:
    """Aligns words with the space before them."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: bytes) -> None:
        self.a = ByteBpeEncoder(byte_vocabulary, plain=True, max_table_bytes=100_000_000)
        self.b = SentencePieceProcessor(model_proto=piece_vocabulary)
        of_letter = {letter: byte for byte, letter in enumerate(byte_letters())}
        entries = {i: entry for entry, i in self.a.tokenizer.get_vocab().items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.bytes = ([bytes(of_letter.get(c, 0) for c in entries.get(i, "")) for i in range(max(entries) + 1)],
                      [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])
        self.sizes = [np.array([*map(len, side)]) for side in self.bytes]
        # How an id is written inside a group and at the end of its side.
        self.written = [f"{i}{mark}" for side, end in zip(self.bytes, "|;") for i in range(len(side)) for mark in f",{end}"]

    def align(self, words: list[str]) -> AlignedWords:
        a_ids = [*map(self.a.after_space, words)]
        b_ids = self.b.encode(words, num_threads=1)
        counts = np.array([[len(ids) // 4 for ids in a_ids], [*map(len, b_ids)]], np.int64)
        a, b = np.frombuffer(b"".join(a_ids), "<u4").astype(np.int64), np.fromiter(chain.from_iterable(b_ids), np.int64, int(counts[1].sum()))
        del a_ids, b_ids
        changed = self._changed(words, a, b, counts)
        if changed.any():
            a, b = (ids[np.repeat(~changed, count)] for ids, count in zip((a, b), counts))
            counts[:, changed] = 0
        a_cuts, b_cuts, a_links, b_links = align(self.sizes[0][a], self.sizes[1][b])
        # Every word ends with a group, so groups and links belong to the word of their a token.
        word = np.repeat(np.arange(len(words)), counts[0])
        n_groups, n_links = (np.bincount(word[places], minlength=len(words)) for places in (a_cuts - 1, a_links))
        pairs, links = np.unique(a[a_links] << 32 | b[b_links], return_inverse=True)
        return AlignedWords(np.column_stack([*counts, n_groups, n_links]), self._groups(a, b, a_cuts, b_cuts, counts), links, pairs)

    def _changed(self, words: list[str], a: np.ndarray, b: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Which words' tokens don't have the bytes of a space and the word."""
        plain = [b" " + word.encode() for word in words]
        whole, sizes = b"".join(plain), np.array([*map(len, plain)])
        changed = np.zeros(len(words), bool)
        for ids, count, of, size in zip((a, b), counts, self.bytes, self.sizes):
            ends = np.cumsum(count)
            own = np.diff(np.concatenate([[0], np.cumsum(size[ids])])[np.concatenate([[0], ends])])
            if (own != sizes).any() or b"".join(map(of.__getitem__, ids.tolist())) != whole:
                changed |= [b"".join([of[i] for i in ids[end - n:end]]) != text for text, end, n in zip(plain, ends.tolist(), count.tolist())]
        return changed

    def _groups(self, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray, counts: np.ndarray) -> list[str]:
        """The groups of each word as text: each group's A ids, then its B ids."""
        codes, order = [], []
        for side, (ids, cuts) in enumerate(((a, a_cuts), (b, b_cuts))):
            last = np.zeros(len(ids), np.int64)
            last[cuts - 1] = 1
            codes.append(2 * (ids + side * len(self.bytes[0])) + last)
            order.append(2 * (np.cumsum(last) - last) + side)
        codes = np.concatenate(codes)[np.argsort(np.concatenate(order), kind="stable")]
        written = [*map(self.written.__getitem__, codes.tolist())]
        ends = np.cumsum(counts.sum(0)).tolist()
        return ["".join(written[start:end]) for start, end in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def word_aligner(byte_vocabulary: str, piece_vocabulary: bytes) -> WordAligner:
    """This worker process's aligner."""
    return WordAligner(byte_vocabulary, piece_vocabulary)


def _aligned_chunk(aligner: WordAligner, chunk: int, doc_ids: list[int | None], texts: list[str]) -> Iterator[pa.RecordBatch]:
    """A row for each document, and a last one with the chunk's pairs and the number of documents that have each."""
    known: defaultdict[str, int] = defaultdict()
    known.default_factory = known.__len__  # words are numbered as they come
    rows = [np.fromiter(map(known.__getitem__, cut_into_words(text) if text else ()), np.int64) for text in texts]
    words = aligner.align([*known])
    del known
    sizes = words.figures[:, FIGURES.index("n_links")]
    starts = np.cumsum(sizes) - sizes
    documents = np.zeros(len(words.pairs), np.int64)
    columns = {name: [] for name in [*FIGURES, "groups_sha256", "links", "times"]}
    for numbers in rows:
        if not words.figures[numbers, 0].all():
            numbers = numbers[:0]
        distinct, repeats = np.unique(numbers, return_counts=True)
        own = sizes[distinct]
        # The places in ``links`` of all links of the document's distinct words.
        places = np.repeat(starts[distinct] - np.cumsum(own) + own, own) + np.arange(own.sum())
        used, inverse = np.unique(words.links[places], return_inverse=True)
        documents[used] += 1
        for name, value in zip(FIGURES, words.figures[numbers].sum(0).tolist()):
            columns[name].append(value)
        groups = "".join(map(words.groups.__getitem__, numbers.tolist()))[:-1]
        columns["groups_sha256"].append(hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        columns["links"].append(used)
        columns["times"].append(np.bincount(inverse, np.repeat(repeats, own), len(used)).astype(np.int64))
    yield _batch(chunk, len(rows), doc_id=doc_ids, **columns)
    yield _batch(chunk, 1, pairs=[words.pairs], documents=[documents])


_SCHEMA = pa.schema([("chunk", pa.int64()), ("doc_id", pa.int64()), *((name, pa.int64()) for name in FIGURES), ("groups_sha256", pa.string()),
                     ("links", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())), ("pairs", pa.list_(pa.int64())), ("documents", pa.list_(pa.int32()))])


def _batch(chunk: int, rows: int, **columns) -> pa.RecordBatch:
    columns["chunk"] = [chunk] * rows
    return pa.RecordBatch.from_arrays([pa.array(columns.get(field.name, [None] * rows), field.type) for field in _SCHEMA], schema=_SCHEMA)


def align_tokenizers(docs: DataFrame, byte_vocabulary_path: str, piece_vocabulary_path: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Aligns the tokens of each row of ``docs`` (doc_id, text) under a byte-level (A) and a piece
    vocabulary (B), both applied to a space and the text; special tokens' strings are ordinary text.

    Returns doc_id, the numbers of tokens n_a and n_b, n_groups and n_links, ``n_best`` (links whose
    pair no other pair with the same A id exceeds in documents), ``count_sum`` (the documents that
    have each link's pair, added up over all links) and ``groups_sha256``, the digest of the groups
    ``a1,a2|b1;a3|b2``. Texts that are null or empty, or whose bytes a tokenizer changes, have no
    tokens: zeros and an empty digest. Repeated rows are documents of their own.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_vocabulary_path, encoding="utf-8") as a, open(piece_vocabulary_path, "rb") as b:
        vocabularies = context.broadcast((a.read(), b.read()))  # the size of the vocabulary files

    def align_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, chunk = word_aligner(*vocabularies.value), TaskContext.get().partitionId() << 32
        doc_ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                doc_ids.append(doc_id.as_py())
                texts.append(text.as_py() or "")
                held += len(texts[-1])
                if held >= chunk_chars:
                    yield from _aligned_chunk(aligner, chunk, doc_ids, texts)
                    doc_ids, texts, held, chunk = [], [], 0, chunk + 1
        if texts:
            yield from _aligned_chunk(aligner, chunk, doc_ids, texts)

    aligned = keep(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align_rows, ALIGNED))
    own = (aligned.where(F.col("pairs").isNotNull())
           .select("chunk", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "of"))
           .select("chunk", "place", F.col("of.pairs").alias("pair"), F.col("of.documents").alias("documents")))
    counts = own.groupBy("pair").agg(F.sum("documents").alias("documents"))
    most = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("documents").alias("most"))
    # ``most`` has a row for each id of the vocabulary at most.
    scored = (counts.withColumn("a", F.shiftright("pair", 32)).join(F.broadcast(most), "a")
              .select("pair", F.col("documents").alias("count"), (F.col("documents") == F.col("most")).alias("best")))
    scores = own.select("chunk", "place", "pair").join(scored, "pair").select(F.col("chunk").alias("of_chunk"), "place", "count", "best")
    texts = aligned.where(F.col("pairs").isNull()).select("chunk", "doc_id", *FIGURES, "groups_sha256", "links", "times")
    return (texts.groupBy("chunk").cogroup(scores.groupBy("of_chunk"))
            .applyInArrow(_score, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"))


def _score(texts: pa.Table, scores: pa.Table) -> pa.Table:
    """Adds n_best and count_sum to the documents of one chunk."""
    place = scores["place"].to_numpy()
    count, best = np.zeros((2, len(place)), np.int64)
    count[place], best[place] = scores["count"].to_numpy(), scores["best"].to_numpy()
    links, times = (pc.list_flatten(texts[name]).to_numpy() for name in ("links", "times"))
    ends = np.cumsum(pc.list_value_length(texts["links"]).to_numpy())
    sums = {}
    for name, value in (("n_best", best), ("count_sum", count)):
        sums[name] = np.diff(np.concatenate([[0], np.cumsum(value[links] * times)])[np.concatenate([[0], ends])])
    return pa.table({"doc_id": texts["doc_id"], **{name: texts[name] for name in FIGURES},
                     **{name: pa.array(value, pa.int64()) for name, value in sums.items()}, "groups_sha256": texts["groups_sha256"]})


def aligned_documents(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Token alignments of all documents between the two vocabularies in the folder ``vocabularies``."""
    vocabularies = vocabularies or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read(spark, folder, "documents"), os.path.join(vocabularies, BYTE_VOCABULARY), os.path.join(vocabularies, PIECE_VOCABULARY))
