"""Quality rules in a short-circuit cascade.

Every text gets its basic figures (words, symbols, repeated lines and phrases). Texts that pass the
fixed base rule go through a cascade of further rules, each of which sees only the texts that all
earlier ones let pass. The order comes from a sample: each rule's time per text and its share of
rejections are measured, and rules run by rejections per unit of time. A text is kept when no rule
rejects it, so the order changes the cost but never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickpulse.llm.corpus import read
from clickpulse.llm.words import Words, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# The cascade's order is estimated on this many texts.
SAMPLE_ROWS = 500

_SYMBOL, _LETTER, _UPPER, _CLOSING = (np.zeros(256, bool) for _ in range(4))
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER[ord("A"):ord("Z") + 1] = True
_LETTER[ord("A"):ord("Z") + 1] = _LETTER[ord("a"):ord("z") + 1] = _LETTER[128:] = True
_CLOSING[list(b"!?")] = True

FIGURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _share(table: np.ndarray, text: np.ndarray, of: int) -> float:
    return int(np.count_nonzero(table[text])) / max(of, 1)


# Each rule takes a text's bytes, its figures and the byte ranges of its words, and says whether to reject it.
Rule = Callable[[np.ndarray, dict, np.ndarray, np.ndarray], bool]


def symbols_among_words(text, figures, start, end) -> bool:
    """More than one symbol of ``#*$%&|<>`` for ten words."""
    return 10 * figures["n_symbols"] > figures["n_words"]


def repeated_lines(text, figures, start, end) -> bool:
    """More than half of the lines are copies of earlier ones."""
    return 2 * figures["n_dup_lines"] > (1 + int(np.count_nonzero(text == 10)))


def word_length(text, figures, start, end) -> bool:
    """The mean word has under 2 or over 15 characters."""
    return not 2 * figures["n_words"] <= figures["word_chars"] <= 15 * figures["n_words"]


def capitals(text, figures, start, end) -> bool:
    """More than half of the letters are capitals A to Z."""
    letters = int(np.count_nonzero(_LETTER[text]))
    return 2 * int(np.count_nonzero(_UPPER[text])) > letters


def exclamations(text, figures, start, end) -> bool:
    """More than 30% as many exclamation and question marks as words."""
    return _share(_CLOSING, text, figures["n_words"]) > 0.3


def words_without_letters(text, figures, start, end) -> bool:
    """More than 30% of the words have no letter."""
    letters = np.concatenate([[0], np.cumsum(_LETTER[text])])
    return 10 * int(np.count_nonzero(letters[end] == letters[start])) > 3 * len(start)


RULES: tuple[Rule, ...] = (words_without_letters, capitals, exclamations, word_length, repeated_lines, symbols_among_words)


def _repeated_words(block: Words) -> np.ndarray:
    """For each text, how many words lie in three-word windows that occur twice or more in it."""
    first, hashes = block.windows(3)
    row = block.row
    own = hashes ^ (row[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own)
    same = own[order[1:]] == own[order[:-1]]
    twice = np.zeros(len(own), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(row) + 1, bool)
    for i in range(3):
        covered[first[twice] + i] = True
    return np.bincount(row[covered[:-1]], minlength=block.rows)


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _figures(column: pa.Array) -> Iterator[tuple[Words, int, np.ndarray, dict]]:
    """(block, row in block, the text's bytes, its figures) for each text."""
    for block in words(column):
        chars = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
        in_words = np.concatenate([[0], np.cumsum(chars[block.end] - chars[block.start])])[block.bounds]
        symbols = np.concatenate([[0], np.cumsum(_SYMBOL[block.data])])[block.offsets]
        repeats = _repeated_words(block)
        for i in range(block.rows):
            text = block.data[block.offsets[i]:block.offsets[i + 1]]
            yield block, i, text, {
                "n_words": int(block.bounds[i + 1] - block.bounds[i]), "word_chars": int(in_words[i + 1] - in_words[i]),
                "n_symbols": int(symbols[i + 1] - symbols[i]), "n_dup_lines": _repeated_lines(text.tobytes()),
                "n_repeat_words": int(repeats[i])}


def _base_failed(figures: dict) -> bool:
    return (figures["n_words"] < MIN_WORDS
            or 100 * figures["n_repeat_words"] > MAX_REPEATED_PERCENT * figures["n_words"])


def _rule_input(block: Words, i: int, text: np.ndarray, figures: dict) -> tuple:
    own = slice(block.bounds[i], block.bounds[i + 1])
    return text, figures, block.start[own] - block.offsets[i], block.end[own] - block.offsets[i]


def order_rules(sample: list[str], rules: tuple[Rule, ...] = RULES) -> tuple[Rule, ...]:
    """``rules`` by rejections per second on a sample of texts, best first."""
    cases = [_rule_input(*case) for case in _figures(pa.array(sample, pa.string())) if not _base_failed(case[3])]

    def worth(rule: Rule) -> float:
        began = time.perf_counter()
        rejected = sum(rule(*case) for case in cases)
        return rejected / max(time.perf_counter() - began, 1e-9)

    return tuple(sorted(rules, key=worth, reverse=True))


def score_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id, the text's figures, base_failed and kept for each row of ``docs`` (doc_id, text).

    ``base_failed`` marks texts with fewer than 50 words or with more than half of their words in
    repeated three-word phrases. ``kept`` texts pass that and every rule of the cascade. A null text
    counts as empty and fails; repeated rows are judged alike; other columns are ignored; an empty
    table gives an empty result.
    """
    docs = docs.select(docs.doc_id.cast("long").alias("doc_id"), docs.text.cast("string").alias("text"))
    ordered = order_rules([r.text for r in docs.select("text").limit(SAMPLE_ROWS).toLocalIterator()], rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block, i, text, figures in _figures(batch.column("text")):
                failed = _base_failed(figures)
                kept = not failed and not any(rule(*case) for case in [_rule_input(block, i, text, figures)] for rule in ordered)
                rows.append((*figures.values(), failed, kept))
            columns = [pa.array(c) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5 + [pa.array([], pa.bool_())] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"])

    return docs.mapInArrow(judge, f"doc_id long, {FIGURES}, base_failed boolean, kept boolean")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Figures and verdict of every document."""
    return score_quality(read(spark, folder, "documents"))
