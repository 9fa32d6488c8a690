import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clickpulse.llm import alignment
from clickpulse.llm.alignment import align, align_tokenizers, aligned_documents
from clickpulse.llm.byte_bpe import byte_letters
from clickpulse.llm.corpus import read

FOLDER = os.environ.get("TOKENIZER_DIR", "")
A, B = os.path.join(FOLDER, alignment.BYTE_VOCABULARY), os.path.join(FOLDER, alignment.PIECE_VOCABULARY)
needs_vocabularies = pytest.mark.skipif(not (os.path.exists(A) and os.path.exists(B)), reason="TOKENIZER_DIR holds no vocabularies")


def spans(lengths):
    ends, at = [], 0
    for length in lengths:
        ends.append((at, at + length))
        at += length
    return ends


def overlaps(a, b):
    return [(i, j) for i, (x, y) in enumerate(spans(a)) for j, (p, q) in enumerate(spans(b)) if x < q and p < y]


def test_links_are_all_overlaps():
    pick = random.Random(1)
    for _ in range(500):
        size = pick.randint(1, 12)
        a, b = ([y - x for x, y in zip(cut, cut[1:])] for cut in
                (sorted({0, size, *pick.choices(range(1, size + 1), k=pick.randint(0, 6))}) for _ in range(2)))
        a_cuts, b_cuts, *links = align(np.array(a), np.array(b))
        assert sorted(zip(*map(list, links))) == overlaps(a, b)
        common = {y for _, y in spans(a)} & {y for _, y in spans(b)}
        assert [spans(a)[x - 1][1] for x in a_cuts] == [spans(b)[y - 1][1] for y in b_cuts] == sorted(common)


def plain_alignment(docs):
    """The whole texts tokenised and all pairs of tokens compared within each group."""
    tokenizer, pieces = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    tokenizer.encode_special_tokens = True
    letters = {letter: byte for byte, letter in enumerate(byte_letters())}
    texts, documents = [], Counter()
    for doc_id, text in docs:
        a = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in tokenizer.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            a, b, a_bytes, b_bytes = [], [], [], []
        a_spans, b_spans = spans(map(len, a_bytes)), spans(map(len, b_bytes))
        cuts = sorted({y for _, y in a_spans} & {y for _, y in b_spans})
        groups, links, start = [], [], 0
        x = y = 0
        for cut in cuts:
            own_a, own_b = [], []
            while x < len(a) and a_spans[x][1] <= cut:
                own_a.append(x)
                x += 1
            while y < len(b) and b_spans[y][1] <= cut:
                own_b.append(y)
                y += 1
            groups.append(f"{','.join(str(a[i]) for i in own_a)}|{','.join(str(b[j]) for j in own_b)}")
            links += [(a[i], b[j]) for i in own_a for j in own_b if a_spans[i][0] < b_spans[j][1] and b_spans[j][0] < a_spans[i][1]]
        documents.update(set(links))
        texts.append((doc_id, a, b, groups, links))
    best = Counter()
    for (a, _), count in documents.items():
        best[a] = max(best[a], count)
    return sorted((str(doc_id), len(a), len(b), len(groups), len(links), sum(documents[x] == best[x[0]] for x in links), sum(documents[x] for x in links),
                   hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for doc_id, a, b, groups, links in texts)


def rows_of(frame):
    return sorted((str(r.doc_id), r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in frame.collect())


@needs_vocabularies
def test_corpus(spark, data_root):
    docs = [(r.doc_id, r.text) for r in read(spark, f"{data_root}/sf0.001", "documents").collect()]
    assert rows_of(aligned_documents(spark, f"{data_root}/sf0.001")) == plain_alignment(docs)


@needs_vocabularies
def test_odd_rows(spark):
    texts = [None, "", " ", "a", " a", "a  b", "\n", "x\ny z ", "<s> </s> <|endoftext|> <0x0A>", "日本語 ½ ﬁ ①", "\x00 \x01", "▁ ▁▁a", "á \xa0b", "word " * 30_000, "🙂 x", "y" * 5_000]
    pick = random.Random(4)
    texts += ["".join(pick.choices([" ", "  ", "\n", "\t", "un", "believ", "able", "É", "▁", "🙂", "'s", "12", "\x85", "."], k=pick.randint(1, 12))) for _ in range(300)]
    docs = [(i % 40 or None, text) for i, text in enumerate(texts)] + [(1, "a")] * 5
    frame = spark.createDataFrame([(i, t, 1, "p") for i, t in docs], "doc_id long, text string, chunk int, pair string")
    assert rows_of(align_tokenizers(frame, A, B, chunk_chars=400)) == plain_alignment(docs)
    assert align_tokenizers(frame.limit(0), A, B).count() == 0
