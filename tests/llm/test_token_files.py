import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickpulse.llm import rans, token_files
from clickpulse.llm.byte_bpe import ByteBpeEncoder
from clickpulse.llm.corpus import read
from clickpulse.llm.token_files import document_token_files, read_token_files, write_token_files

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), token_files.VOCABULARY)
needs_vocabulary = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR holds no vocabulary")


@pytest.mark.parametrize("size, symbols", [(1, 1), (7, 3), (rans.BLOCK, 1), (rans.BLOCK + 1, 40_000), (100_000, 900)])
def test_coding_round_trip(size, symbols):
    data = (np.random.default_rng(size).pareto(1.0, size) * 20).astype(int) % symbols
    frequencies = rans.frequency_table(data)
    words, sizes, states = rans.encode(data, frequencies)
    assert frequencies.sum() == 1 << rans.BITS
    assert rans.decode(words, sizes, states, frequencies)[:size].tolist() == data.tolist()
    # Any block decodes alone from its checkpoint.
    last = rans.decode(words[sizes[:-1].sum():], sizes[-1:], states[-1:], frequencies)
    assert last[:(size - 1) % rans.BLOCK + 1].tolist() == data[(size - 1) // rans.BLOCK * rans.BLOCK:].tolist()


def test_coding_is_near_entropy():
    data = (np.random.default_rng(5).pareto(1.0, 500_000) * 20).astype(int) % 50_000
    words, _, states = rans.encode(data, rans.frequency_table(data))
    share = np.bincount(data) / len(data)
    entropy = -sum(p * np.log2(p) for p in share if p)
    assert 32 * len(words) + 64 * states.size < 1.1 * entropy * len(data)


@needs_vocabulary
@pytest.mark.parametrize("plain", [False, True])
def test_encoder_equals_tokenizer(plain):
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = plain
    with open(PATH, encoding="utf-8") as file:
        encoder = ByteBpeEncoder(file.read(), plain, max_table_bytes=2_000)
    parts = [" ", "  ", "\n", "\t", "a", "b's", "I'll", "é", "für,", "<|endoftext|>", "\x1c", "\x85", "\xa0", "日本", "9", "½", "🙂", "　", "\r\n", "\xad", ".", "\x00"]
    pick = random.Random(3)
    for _ in range(3_000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 9)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def expected(docs):
    tokenizer, start, found = Tokenizer.from_file(PATH), 0, []
    for doc_id, text in docs:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        found.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return found


@needs_vocabulary
def test_files_of_the_corpus(spark, data_root):
    docs = sorted((r.doc_id, r.text) for r in read(spark, f"{data_root}/sf0.01", "documents").collect())
    rows = document_token_files(spark, f"{data_root}/sf0.01").collect()
    assert sorted(map(tuple, rows)) == expected(docs)


@needs_vocabulary
def test_odd_rows(spark, tmp_path):
    texts = [(3, "c " * 50_000), (1, "a"), (2, None), (2, ""), (4, "<|endoftext|> x"), (4, "<|endoftext|> x"), (None, "n"), (5, " \n ")]
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in texts], "doc_id long, text string, ids string, start long")
    write_token_files(docs, f"{tmp_path}/few", PATH, stripe_ids=10)
    rows = [(r.doc_id, r.start, len(r.ids) // 4, zlib.crc32(r.ids)) for r in read_token_files(spark, f"{tmp_path}/few").orderBy("start").collect()]
    assert rows == expected(sorted(texts, key=lambda row: (row[0] is not None, row[0] or 0)))
    write_token_files(docs.limit(0), f"{tmp_path}/none", PATH)
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


@needs_vocabulary
def test_damage_is_found(spark, tmp_path):
    write_token_files(spark.createDataFrame([(1, "some text")], "doc_id long, text string"), f"{tmp_path}/good", PATH)
    spark.read.parquet(f"{tmp_path}/good").withColumn("ids_crc32", F.lit(1).cast("long")).write.parquet(f"{tmp_path}/bad")
    with pytest.raises(Exception, match="damaged stripe"):
        read_token_files(spark, f"{tmp_path}/bad").collect()
