"""Encoding large corpora with a byte-level BPE vocabulary.

Such a tokenizer never joins a word with the space after it: a single space between two words always
starts a new token. So texts are cut there and each distinct word is encoded once; the ids of repeated
words come from a table of bounded size. Plain Latin words are split by the vocabulary's own pattern and
encoded by its model directly, all others go through the complete tokenizer.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import regex
from tokenizers import Tokenizer

from clickpulse.llm.remembered import Remembered

# The pattern of byte-level vocabularies that cut texts into words before merging.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_PLAIN = regex.compile(r"[\n!-~\xA1-\xAC\xAE-\xFF]+")
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
# How these vocabularies spell a space.
SPACE = "\u0120"
MAX_TABLE_BYTES = 250_000_000


def byte_letters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: printable Latin-1 bytes
    stand for themselves, the others for U+0100 onwards in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (chr(0x100 + i) for i in range(256))
    return [chr(b) if b in printable else next(others) for b in range(256)]


class OtherSpace(ValueError):
    """A part of a text between two spaces is no word: it is empty, or starts or ends with white space."""


def cut_into_words(text: str) -> list[str]:
    """The parts between single spaces that have a word on both sides; joined by spaces they give the
    text again. Other white space stays in the parts."""
    return _BETWEEN_WORDS.split(text)


class ByteBpeEncoder:
    """Ids of texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them, as
    little-endian unsigned 32-bit integers. With ``plain`` the strings of special tokens in a text are
    ordinary text."""

    def __init__(self, vocabulary: str, plain: bool = False, max_table_bytes: int = MAX_TABLE_BYTES) -> None:
        spec = json.loads(vocabulary)
        kind = spec["pre_tokenizer"]
        special = [token["content"] for token in spec["added_tokens"]]
        if (kind["type"], kind["add_prefix_space"], kind["use_regex"], spec["normalizer"]) != ("ByteLevel", False, True, None):
            raise ValueError("not a byte-level vocabulary that splits words by pattern")
        if any(re.search(r"\s", content) for content in special):
            raise ValueError("special tokens with white space are not supported")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = plain
        self.special = re.compile("|".join(map(re.escape, special)) if special and not plain else r"(?!)")
        self.letters = str.maketrans({chr(byte): letter for byte, letter in enumerate(byte_letters())})
        self.words = Remembered(self._word, max_table_bytes)
        self.stops = {stop: self._piece(stop) for stop in ",."}

    def _piece(self, piece: str) -> bytes:
        """The ids of what the vocabulary's pattern leaves in one piece."""
        return self._ids(piece.encode().decode("latin-1").translate(self.letters))

    def _ids(self, spelled: str) -> bytes:
        return array("I", [token.id for token in self.tokenizer.model.tokenize(spelled)]).tobytes()

    def _word(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise OtherSpace
        return self.after_space(word)

    def after_space(self, word: str) -> bytes:
        """The ids of a space followed by ``word``, which may hold white space of its own."""
        if word.isalpha():
            if word.isascii():
                return self._ids(SPACE + word)
            if _PLAIN.fullmatch(word):
                return self._piece(" " + word)
        elif word[-1:] in self.stops and word[:-1].isalpha():
            return self.words[word[:-1]] + self.stops[word[-1]]
        if len(word) < 200 and _PLAIN.fullmatch(word) and not self.special.search(word):
            return b"".join(map(self._piece, PIECES.findall(" " + word)))
        return self.whole(" " + word)

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        first, *words = text.split(" ")
        try:
            return self.whole(first) + b"".join(map(self.words.__getitem__, words))
        except OtherSpace:
            first, *words = cut_into_words(text)
            return self.whole(first) + b"".join(map(self.after_space, words))


@lru_cache(maxsize=2)
def encoder(vocabulary: str, plain: bool = False) -> ByteBpeEncoder:
    """This worker process's encoder for a vocabulary file's content."""
    return ByteBpeEncoder(vocabulary, plain)
