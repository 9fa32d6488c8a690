"""Encoding large corpora with a lower-casing BPE vocabulary that ends words at white space.

Such a tokenizer encodes every white-space-separated word on its own, so each distinct word needs
encoding once per task; the ids of repeated words come from a table. Plain Latin words are split by
the vocabulary's own pattern and encoded by its model directly; all others, and words that may hold
special tokens, go through the complete tokenizer.
"""

from __future__ import annotations

import json
import struct
from functools import lru_cache

import regex
from tokenizers import Tokenizer

from clickpulse.llm.byte_bpe import byte_letters
from clickpulse.llm.remembered import Remembered

# What the tables of words and of their pieces may take of a worker's memory.
MAX_WORD_BYTES, MAX_PIECE_BYTES = 110_000_000, 45_000_000

_PLAIN = regex.compile(r"[!-~\xA1-\xAC\xAE-\xFF]+")


class WordEncoder:
    """Ids of texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them."""

    def __init__(self, vocabulary: str) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary)
        spec = json.loads(vocabulary)
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = regex.compile("|".join(regex.escape(t["content"][:2]) for t in spec["added_tokens"]) or r"(?!)")
        self.letters = byte_letters()
        self.piece_ids = Remembered(self._piece, MAX_PIECE_BYTES)
        self.word_ids = Remembered(self._word, MAX_WORD_BYTES)

    def _piece(self, piece: str) -> bytes:
        spelled = piece if piece.isascii() else "".join([self.letters[b] for b in piece.encode()])
        return _packed([t.id for t in self.tokenizer.model.tokenize(spelled)])

    def _word(self, raw: bytes) -> bytes:
        if raw.isalpha():  # ASCII letters only: one piece
            return self.piece_ids[raw.lower().decode()]
        if raw[-1:] in (b".", b",") and raw[:-1].isalpha():
            return self.piece_ids[raw[:-1].lower().decode()] + self.piece_ids[raw[-1:].decode()]
        word = raw.decode("utf-8", "replace")
        if len(word) < 200 and _PLAIN.fullmatch(word) and not self.special.search(word):
            return b"".join(map(self.piece_ids.__getitem__, self.pieces.findall(word.lower())))
        return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.word_ids.__getitem__, text.split()))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> WordEncoder:
    """The encoder of this worker process for a vocabulary file's content, with its table of words."""
    return WordEncoder(vocabulary)
