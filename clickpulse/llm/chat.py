"""Formatting conversations as token sequences with a loss mask.

Every segment (a role, a text) is encoded on its own, and turns are put together from these ids and
reserved ids that no text can produce:

    <|im_start|> role <|im_sep|> text <|im_end|>

The loss mask covers the texts of assistant turns. Control strings that occur inside a role or text
are escaped by a backslash after the ``<``, so the sequence reads the same after it was written out
as plain text and can always be taken apart again.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
# How byte-level BPE vocabularies split text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def escape(text: str) -> str:
    """``text`` without the control strings' opening ``<|``."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content, with three reserved ids after the vocabulary."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    first = max(merges.values()) + 1
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=merges,
                             special_tokens={START: first, SEPARATOR: first + 1, END: first + 2})


def assemble(turns: list[tuple[np.ndarray, np.ndarray, bool]], control: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Ids and loss mask of a conversation from its turns (role ids, text ids, trained).

    The mask is a running sum of steps: up where a trained text begins, down where it ends.
    """
    start, separator, end = (np.array([c], np.int32) for c in control)
    parts = [part for role, text, _ in turns for part in (start, role, separator, text, end)]
    limits = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    trained = np.array([t for _, _, t in turns], np.int8)
    steps = np.zeros(limits[-1] + 1, np.int8)
    np.add.at(steps, limits[3::5], trained)
    np.add.at(steps, limits[4::5], -trained)
    return np.concatenate(parts), np.cumsum(steps[:-1], dtype=np.int8)


def format_conversations(turns: DataFrame, ranks_path: str) -> DataFrame:
    """One row (conv_id, ids, loss_mask) for each conversation of ``turns`` (conv_id, turn, role, text).

    Turns are encoded where they lie; only ids are shuffled, and a task holds one conversation at a
    time. Turns go by number (null first), equal numbers by role and text. A null role or text
    counts as empty, a null conv_id is a conversation of its own, and repeated rows are repeated
    turns. Other columns are ignored; an empty table gives an empty result.
    """
    with open(ranks_path, "rb") as file:
        ranks = turns.sparkSession.sparkContext.broadcast(file.read())  # the size of the vocabulary file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = encoding(ranks.value).encode_ordinary
        for batch in batches:
            roles, texts = batch.column("role").to_pylist(), batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), batch.column("tie"),
                 pa.array([np.array(plain(escape(r)), np.int32).tobytes() for r in roles], pa.binary()),
                 pa.array([np.array(plain(escape(t)), np.int32).tobytes() for t in texts], pa.binary()),
                 pa.array([r == TRAINED_ROLE for r in roles])], ["conv_id", "turn", "tie", "role_ids", "text_ids", "trained"])

    def splice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding(ranks.value)
        control = tuple(tokens.encode_single_token(c) for c in (START, SEPARATOR, END))
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role_ids", "text_ids", "trained"))))
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            ids, mask = assemble([(np.frombuffer(r, np.int32), np.frombuffer(t, np.int32), trained) for _, r, t, trained in own], control)
            yield pa.RecordBatch.from_arrays(
                [pa.array([conv_id], pa.int64()), pa.ListArray.from_arrays([0, len(ids)], pa.array(ids)),
                 pa.ListArray.from_arrays([0, len(mask)], pa.array(mask))], ["conv_id", "ids", "loss_mask"])

    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text)
    encoded = rows.withColumn("tie", F.sha2(F.concat_ws("\n", "role", "text"), 256)).mapInArrow(
        encode, "conv_id long, turn long, tie string, role_ids binary, text_ids binary, trained boolean")
    return (encoded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "tie")
            .mapInArrow(splice, "conv_id long, ids array<int>, loss_mask array<tinyint>"))


def take_apart(ids: np.ndarray, mask: np.ndarray, tokens: tiktoken.Encoding) -> tuple[list[tuple[str, str]], str, str]:
    """The turns (role, text) of a sequence, the text under its loss mask, and all of it as plain text."""
    start, separator, end = (tokens.encode_single_token(c) for c in (START, SEPARATOR, END))

    def text_of(part: np.ndarray) -> str:
        return unescape(tokens.decode(part.tolist()))

    cuts = zip(np.flatnonzero(ids == start), np.flatnonzero(ids == separator), np.flatnonzero(ids == end))
    turns = [(text_of(ids[a + 1:b]), text_of(ids[b + 1:c])) for a, b, c in cuts]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask, [0]])))
    trained = "".join(text_of(ids[a:b]) for a, b in zip(edges[::2], edges[1::2]))
    return turns, trained, tokens.decode(ids.tolist())


def summarise_formatted(formatted: DataFrame, ranks_path: str) -> DataFrame:
    """What can be read back from each formatted conversation: conv_id, n_turns, turns_sha256 (role,
    newline, text, newline for each turn), loss_chars and loss_sha256 of the text under the loss
    mask, and formatted_chars."""
    with open(ranks_path, "rb") as file:
        ranks = formatted.sparkSession.sparkContext.broadcast(file.read())

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding(ranks.value)
        for batch in batches:
            rows = []
            for conv_id, ids, mask in zip(batch.column("conv_id").to_pylist(), batch.column("ids"), batch.column("loss_mask")):
                turns, trained, whole = take_apart(ids.values.to_numpy(), mask.values.to_numpy(), tokens)
                digest = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
                rows.append((conv_id, len(turns), digest, len(trained), hashlib.sha256(trained.encode()).hexdigest(), len(whole)))
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.mapInArrow(read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                           "loss_sha256 string, formatted_chars long")
