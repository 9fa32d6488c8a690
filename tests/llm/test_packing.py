import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickpulse.llm import packing
from clickpulse.llm.corpus import read
from clickpulse.llm.packing import best_fit, pack_documents, packed_documents
from clickpulse.llm.word_bpe import WordEncoder

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), packing.VOCABULARY)
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR holds no vocabulary")


def check(rows, docs, capacity=2048):
    """Every piece is there once with the tokenizer's ids, and sequences have no gaps."""
    tokenizer = Tokenizer.from_file(PATH)
    expected = []
    for doc_id, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        expected += [(str(doc_id), k, at, len(ids[at:at + capacity]), zlib.crc32(np.array(ids[at:at + capacity], "<u4").tobytes()))
                     for k, at in enumerate(range(0, len(ids), capacity))]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(expected)
    at = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at.get(r.sequence_id, 0)
        at[r.sequence_id] = r.offset + r.length
    assert not at or max(at.values()) <= capacity
    return len(at), sum(at.values())


def test_round_trip_and_density_on_corpus(spark, data_root):
    docs = [(r.doc_id, r.text) for r in read(spark, f"{data_root}/sf0.01", "documents").collect()]
    sequences, tokens = check(packed_documents(spark, f"{data_root}/sf0.01").collect(), docs)
    assert sequences <= 1.01 * tokens / 2048 + 1


def test_odd_rows(spark):
    # Made-up rows: nulls, blanks, special tokens and other scripts in texts, repeated rows, a very long text.
    rows = [(1, None), (2, ""), (3, " \n"), (None, "a b"), (4, "x <|endoftext|> y"), (4, "x <|endoftext|> y"), (5, "ΑΣ 日本 é İ"),
            (6, "word " * 30_000), (7, "z" * 5000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, offset int")
    check(pack_documents(docs, PATH).collect(), rows)
    assert pack_documents(docs.limit(0), PATH).count() == 0


def test_many_small_groups_merge(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ITEMS", 60)
    rows = [(i, "a b c " * (i % 40)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    sequences, tokens = check(pack_documents(docs, PATH, 150).collect(), rows, 150)
    assert sequences <= 1.05 * tokens / 150 + 1


def test_encoding_ends_before_packing_starts(spark, monkeypatch):
    plans, pack = [], packing._pack_locally

    def noted(pieces, capacity):
        plans.append(pieces._jdf.queryExecution().toString())
        return pack(pieces, capacity)

    monkeypatch.setattr(packing, "_pack_locally", noted)
    docs = spark.createDataFrame([(1, "a b c"), (2, "d")], "doc_id long, text string")
    assert pack_documents(docs, PATH).count() == 2
    assert len(plans) == 1 and "MapInArrow" not in plans[0]


def test_best_fit_takes_the_fullest_bin_with_room():
    bins, offsets, filled = best_fit(np.array([5, 6, 4, 3, 2]), 10)
    assert filled.tolist() == [10, 10] and sorted(offsets.tolist()) == [0, 0, 5, 6, 8]


def test_encoder_equals_the_tokenizer(spark, data_root):
    with open(PATH, encoding="utf-8") as file:
        own = WordEncoder(file.read())
    texts = [r.text for r in read(spark, f"{data_root}/odd", "documents").collect() if r.text] + ["don't I'LL ½ x² ª ß µ", "a\xa0b \x85 c\x1cd"]
    for text, encoding in zip(texts, own.tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(own.encode(text.encode()), "<u4").tolist() == encoding.ids
