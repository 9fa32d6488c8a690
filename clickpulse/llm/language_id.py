"""Language identification by cross-parsing against labelled text.

For every language a suffix automaton is built from a bounded sample of labelled text. A text is
parsed greedily into the longest phrases that occur in that sample; a text in the same language
needs few, long phrases. The phrase count, normalised to bits per character, estimates the
cross-entropy, and the language with the lowest one wins. A phrase costs the same in every language:
if it cost less in a small sample, a label with hardly any text would win everywhere.

Texts are reduced to lower-case letters with single spaces between words. They are parsed in strips
of ``STRIP`` characters, many at a time, so that walking the automata is array work; every
character of a text is parsed, and a strip's end costs at most one extra phrase.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.corpus import hand_over_little, read
from clickpulse.llm.remembered import forget_tables
from clickpulse.llm.words import blocks

UNKNOWN = "und"
# The sample: so many labelled texts of each language at most, and so many letters of each language.
SAMPLE_TEXTS = 200
SAMPLE_LETTERS = 20_000
# Labels with fewer letters than this in all their texts say nothing about a language.
LEAST_LETTERS = 12
STRIP = 1024

_SPACE, _OTHER = 0, 1  # classes of characters; letters of the samples follow
_POINTS = 0x110000


def letter_class(letters: list[str]) -> np.ndarray:
    """The class of every code point: 0 for non-letters, 1 for letters that no sample has."""
    table = np.zeros(_POINTS, np.int32)
    points = (chr(p) for p in range(_POINTS) if not 0xD800 <= p < 0xE000)
    for c in points:
        if c.isalpha():
            table[ord(c)] = _OTHER
    for i, letter in enumerate(letters):
        for c in {letter, letter.upper(), letter.lower()}:
            if len(c) == 1:
                table[ord(c)] = _OTHER + 1 + i
    return table


def suffix_automaton(text: np.ndarray) -> list[dict[int, int]]:
    """For each state the next ones by character class, in the smallest automaton that accepts
    exactly the substrings of ``text``. State 0 is the start."""
    follow, link, length = [{}], [-1], [0]
    last = 0
    for c in text.tolist():
        new = len(follow)
        follow.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state != -1 and c not in follow[state]:
            follow[state][c] = new
            state = link[state]
        if state != -1:
            target = follow[state][c]
            if length[target] != length[state] + 1:
                copy = len(follow)
                follow.append(dict(follow[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                link[target] = copy
                while state != -1 and follow[state].get(c) == target:
                    follow[state][c] = copy
                    state = link[state]
                target = copy
            link[new] = target
        last = new
    return follow


@dataclass
class Steps:
    """An automaton's transitions in two flat arrays, however many classes there are. A state is
    named by its place: its transition by class c lies at place + c, where ``owner`` is the state."""

    owner: np.ndarray
    target: np.ndarray
    restart: np.ndarray  # by class: the state after a new phrase's first character
    start: int


def packed_steps(follow: list[dict[int, int]], width: int) -> Steps:
    """The transitions with the rows of all states slid into each other's gaps."""
    place, used, named = [0] * len(follow), bytearray(4 * len(follow)), bytearray(4 * len(follow))
    begin = 0
    for state in sorted(range(len(follow)), key=lambda s: -len(follow[s])):
        classes = list(follow[state]) or [0]
        first, tries = classes[0], 0
        at = max(begin, first)
        while True:
            if at - first + width > len(used):
                used.extend(bytes(len(used) + width))
                named.extend(bytes(len(named) + width))
            if not named[at - first] and not any(used[at - first + c] for c in classes):
                break
            at, tries = used.find(0, at + 1), tries + 1
            at = len(used) if at < 0 else at
        if tries > 8:
            begin = at  # it is crowded before here
        place[state] = at - first
        named[at - first] = 1
        for c in follow[state]:
            used[at - first + c] = 1
    owner, target = np.full(max(place) + width, -1, np.int32), np.zeros(max(place) + width, np.int32)
    for state, edges in enumerate(follow):
        for c, after in edges.items():
            owner[place[state] + c], target[place[state] + c] = place[state], place[after]
    restart = np.array([place[follow[0].get(c, 0)] for c in range(width)], np.int32)
    return Steps(owner, target, restart, place[0])


@dataclass
class LanguageModel:
    languages: list[str]
    classes: np.ndarray      # of code points
    steps: list[Steps]       # for each language
    bits: float              # cost of one phrase

    def entropies(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """(letters, bits per character by language) for each text, in order."""
        for _, data, offsets in blocks(texts, 2 << 20):
            yield from self._block(data, offsets)

    def _block(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)])[offsets]
        codes = self.classes[points]
        row = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(starts))
        solid = codes != _SPACE
        used = solid.copy()
        used[1:] |= solid[:-1] & (row[1:] == row[:-1])  # one space after each word
        letters = np.bincount(row[solid], minlength=len(offsets) - 1)
        codes, row = codes[used], row[used]
        size = np.bincount(row, minlength=len(offsets) - 1)
        begin = np.concatenate([[0], np.cumsum(size)])
        strips = -(-size // STRIP)
        owner = np.repeat(np.arange(len(size)), strips)
        at = begin[owner] + STRIP * (np.arange(len(owner)) - np.repeat(np.cumsum(strips) - strips, strips))
        length = np.minimum(STRIP, begin[owner + 1] - at)
        longest_first = np.argsort(-length, kind="stable")
        at, length, owner = at[longest_first], length[longest_first], owner[longest_first]
        active = len(at) - np.searchsorted(length[::-1], np.arange(STRIP), "right")
        phrases = np.zeros((len(self.languages), len(size)))
        for k, steps in enumerate(self.steps):
            state, count = np.full(len(at), steps.start, np.int32), np.ones(len(at), np.int32)
            for i in range(int(length[0]) if len(length) else 0):
                n = active[i]
                code = codes[at[:n] + i]
                place = state[:n] + code
                ends = steps.owner[place] != state[:n]
                count[:n] += ends
                state[:n] = np.where(ends, steps.restart[code], steps.target[place])
            phrases[k] = np.bincount(owner, count, minlength=len(size))
        yield from zip(letters.tolist(), (phrases * self.bits / np.maximum(size, 1)).T)


def train(samples: dict[str, list[str]], letters: int = SAMPLE_LETTERS) -> LanguageModel:
    """A model from labelled texts; of each language, texts are used until ``letters`` are reached.
    Labels with fewer than ``LEAST_LETTERS`` letters are left out."""
    languages = sorted(name for name, texts in samples.items() if sum(c.isalpha() for t in texts for c in t) >= LEAST_LETTERS)
    alphabet = sorted({c for name in languages for t in samples[name] for c in t.lower() if c.isalpha()})
    classes = letter_class(alphabet)
    steps, longest = [], 2
    for language in languages:
        joined = classes[np.frombuffer(" ".join(samples[language]).encode("utf-32-le"), np.uint32)]
        joined = joined[(joined != _SPACE) | (np.concatenate([[_SPACE], joined[:-1]]) != _SPACE)][:letters]
        steps.append(packed_steps(suffix_automaton(joined), len(alphabet) + 2))
        longest = max(longest, len(joined))
    return LanguageModel(languages, classes, steps, math.log2(longest))


def labelled_sample(docs: DataFrame, usable: Column, texts: int = SAMPLE_TEXTS) -> dict[str, list[str]]:
    """Up to ``texts`` texts of each label, chosen by a hash of their ids, cut to their share of letters."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where(usable & F.col("lang").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "lang")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= texts))
    share = 4 * SAMPLE_LETTERS // texts
    rows = (docs.select("doc_id", "lang", F.substring("text", 1, share).alias("text"))
            .join(chosen, ["doc_id", "lang"]).where(F.col("text").isNotNull()).orderBy("lang", "place", "text").collect())
    samples: dict[str, list[str]] = {}
    for r in rows:
        samples.setdefault(r.lang, []).append(r.text)
    return samples


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score added.

    ``score`` is how far the winner's entropy lies below the mean of all languages, from 0 (no
    difference) to 1. Texts that are null or without a letter are ``und`` with score 0, and so are
    all texts if the model knows no language. Ties go to the language first in order. Repeated rows
    are judged alike; an empty table gives an empty result. Only the text is looked at.
    """
    hand_over_little(docs.sparkSession)
    names_in = docs.drop("lang_pred", "score").columns
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by languages times SAMPLE_LETTERS

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_tables()
        model = shared.value
        for batch in batches:
            names, scores = [], []
            for letters, entropy in model.entropies(batch.column("text")):
                if not letters or not len(entropy):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                best = int(np.argmin(entropy))
                names.append(model.languages[best])
                scores.append(float(min(1.0, max(0.0, 1 - entropy[best] / entropy.mean()))))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names_in), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*names_in, "lang_pred", "score"])

    docs = docs.select(*names_in)
    return docs.mapInArrow(identify, docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema)


def held_out() -> Column:
    """Whether a document is kept out of training: a third of the ids by checksum."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from those that are not held out."""
    docs = read(spark, folder, "documents")
    model = train(labelled_sample(docs, ~held_out()))
    return identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
