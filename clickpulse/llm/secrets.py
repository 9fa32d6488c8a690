"""Finding secrets in texts: known shapes, and values in credential contexts that are hard to guess.

The known shapes are assignments to names like ``password`` or ``api_key``, access keys and long
hexadecimal strings. Beyond them, whatever is assigned to a credential-like name, stands in the
credential part of a URL or follows ``Bearer`` is scored by how many guesses it withstands, which
tells ``pwd: "tr4k!Ue_9xQ"`` from ``pwd: required``. The words that are easy to guess are those that
the texts themselves use, whatever their language.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.corpus import keep, read
from clickpulse.llm.guessing import COMMON_RANKS, guess_bits, word_ranks

KINDS = ("assign", "access", "hex", "guess")
MIN_GUESS_BITS = 36.0
# The dictionary: about so many words at most, each in so many documents at least. Words of fewer than four
# letters are cheap anyway, and would make random letters look like words.
DICTIONARY_WORDS = 50_000
WORD_DOCUMENTS = 2
_WORD = r"(?<![\p{L}\p{N}_])\p{L}{4,32}(?![\p{L}\p{N}_])"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_NAMES = "password|passwd|passphrase|pwd|secret|token|api_?key|access_?key|private_?key|credentials?"
_CONTEXTS = (
    re.compile(rf"""(?:{_NAMES})["']?\x20*[:=]\x20*(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']+))""", re.I | re.A),
    re.compile(r"(?<=[a-z0-9+.-])://[^\s/:@]*:([^\s/@]+)@", re.I | re.A),
    re.compile(r"\bbearer\x20+([A-Za-z0-9+/_.=~-]+)", re.I | re.A),
)
_LETTERS = re.compile(r"[^\W\d_]*")
# A text without any of these cannot hold a span, so most texts are passed over in one quick scan.
_MAYBE = rf"(?i:{_NAMES}|bearer|://)|AKIA|[0-9a-f]{{24}}"

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def ordinary_words(docs: DataFrame) -> list[str]:
    """The words that most documents use, most common first. What stands in a credential context is
    not counted, so that a leaked password in many copies does not become a word."""
    contexts = "(?i)" + "|".join(context.pattern for context in _CONTEXTS)
    prose = F.lower(F.regexp_replace("text", F.lit(contexts), F.lit(" ")))
    words = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(prose, F.lit(_WORD), F.lit(0)))).alias("word"))
    counted = keep(words.groupBy("word").agg(F.count("*").alias("documents")).where(F.col("documents") >= WORD_DOCUMENTS))
    room, chosen = DICTIONARY_WORDS, F.lit(False)
    for documents, size in counted.groupBy("documents").count().orderBy(F.desc("documents")).collect():
        if size > room:  # of equally common words as many as fit, by a hash
            chosen = (F.col("documents") > documents) | ((F.col("documents") == documents) & (F.pmod(F.xxhash64("word"), F.lit(size)) < room))
            break
        room, chosen = room - size, F.col("documents") >= documents
    return [r.word for r in sorted(counted.where(chosen).collect(), key=lambda r: (-r.documents, r.word))]


def find_secrets(text: str, ranks: Mapping[str, int] = COMMON_RANKS) -> list[Span]:
    """All spans of a text in order of start, then kind; offsets count characters. ``ranks`` has the
    words that are easy to guess."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text) if m.end() - m.start() >= 24]
    known = {at for start, _, end in spans for at in (range(start, end) if end - start < 10_000 else (start, end - 1))}
    for context in _CONTEXTS:
        for m in context.finditer(text):
            start, end = m.span(m.lastindex)
            word_end = _LETTERS.match(text, end).end()  # a token's characters may end within a word, as in "contraseña"
            if start not in known and end - 1 not in known and guess_bits(text[start:word_end], ranks) >= MIN_GUESS_BITS:
                spans.append((start, 3, end))
    return sorted(set(spans))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """doc_id, n_assign, n_access, n_hex, base_sha256 and spans for each row of ``docs`` (doc_id, text).

    ``spans`` lists every finding as kind:start:end; ``base_sha256`` is the digest of the same list
    without the ``guess`` findings. Null and empty texts have none. Repeated rows are scanned alike;
    other columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ranks = docs.sparkSession.sparkContext.broadcast(word_ranks(ordinary_words(docs)))  # bounded by DICTIONARY_WORDS

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            maybe = pc.match_substring_regex(texts, _MAYBE).to_pylist()
            rows = []
            for i, worth_it in enumerate(maybe):
                spans = find_secrets(texts[i].as_py(), ranks.value) if worth_it else []
                base = [span for span in spans if span[1] < 3]
                counts = [sum(span[1] == kind for span in base) for kind in range(3)]
                rows.append((*counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans)))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                                             ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.mapInArrow(scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents."""
    return scan_secrets(read(spark, folder, "documents"))
