"""How many guesses a password withstands, by dynamic programming over its parts.

A value is segmented into words, dates, repeats, keyboard walks and stretches of brute force so
that the total cost in bits is smallest.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping

# Words that people build passwords and placeholders from, most common first.
COMMON_WORDS = (
    "password", "admin", "welcome", "login", "secret", "letmein", "monkey", "dragon", "master", "hello", "love",
    "sunshine", "princess", "football", "baseball", "shadow", "super", "trust", "user", "test", "guest", "root",
    "changeme", "default", "example", "sample", "required", "optional", "missing", "invalid", "expired", "token",
    "value", "string", "null", "none", "true", "false", "here", "your", "enter", "reset", "forgot", "change",
    "summer", "winter", "spring", "autumn", "monday", "friday", "january", "august", "michael", "jordan",
    "jennifer", "daniel", "andrew", "charlie", "thomas", "robert", "hunter", "killer", "soccer", "hockey",
    "ginger", "pepper", "cookie", "banana", "orange", "purple", "yellow", "silver", "golden", "diamond",
    "house", "horse", "correct", "battery", "staple", "computer", "internet", "server", "database", "system",
    "public", "private", "access", "key", "pass", "word", "the", "and", "for", "with", "this", "that", "from",
)


def word_ranks(words: Iterable[str] = ()) -> dict[str, int]:
    """The place of each word in ``words`` (most common first) or ``COMMON_WORDS``, the better one."""
    ranks = {word: place for place, word in enumerate(words, 1)}
    return ranks | {word: min(place, ranks.get(word, place)) for place, word in enumerate(COMMON_WORDS, 1)}


COMMON_RANKS = word_ranks()
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
_DATE = re.compile(r"(?:19|20)\d\d([-./_]?)(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12]\d|3[01])"
                   r"|(?:0?[1-9]|[12]\d|3[01])([-./_]?)(?:0?[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")
_REPEAT = re.compile(r"(.{1,8}?)\1+")
_LONGEST_PART = 32
_PART_BITS = 1.0  # for each further part: where it begins


def _neighbours() -> set[tuple[str, str]]:
    """Keys that lie next to each other, along a row or between rows."""
    at = {key: (row, column) for row, keys in enumerate(KEYBOARD_ROWS) for column, key in enumerate(keys)}
    return {(a, b) for a, (r, c) in at.items() for b, (s, d) in at.items()
            if a != b and abs(r - s) <= 1 and -1 <= (d - c) * (1 if s >= r else -1) <= (0 if r != s else 1)}


_NEIGHBOURS = _neighbours()


def _char_bits(c: str) -> float:
    size = 10 if c.isdigit() else 26 if c.isascii() and c.isalpha() else 33 if c.isascii() else 100
    return math.log2(size)


def guess_bits(value: str, ranks: Mapping[str, int] = COMMON_RANKS) -> float:
    """Binary logarithm of the guesses needed for ``value``; 0 for an empty one. The work grows with
    the value's length times the longest part."""
    lower, n = value.lower(), len(value)
    best = [0.0] + [math.inf] * n
    for start in range(n):
        here = best[start] + (_PART_BITS if start else 0.0)
        brute, walk = here, 1
        for end in range(start + 1, min(n, start + _LONGEST_PART) + 1):
            brute += _char_bits(value[end - 1])
            best[end] = min(best[end], brute)
            part = lower[start:end]
            if part in ranks:
                capital = 0.0 if part == value[start:end] else 1.0
                best[end] = min(best[end], here + math.log2(ranks[part]) + 1 + capital)
            if end - start > 1 and walk == end - start - 1:
                walk += (lower[end - 2], lower[end - 1]) in _NEIGHBOURS
                if walk == end - start >= 3:
                    best[end] = min(best[end], here + math.log2(36 * 6) + 0.5 * walk)
        if date := _DATE.match(value, start):
            best[date.end()] = min(best[date.end()], here + math.log2(366 * 100))
        if repeat := _REPEAT.match(value, start):
            unit = repeat[1]
            count = len(repeat[0]) / len(unit)
            best[repeat.end()] = min(best[repeat.end()], here + sum(map(_char_bits, unit)) + math.log2(count))
    return best[n]
