import os
from collections import Counter

import pytest

from clickpulse.llm.chat import encoding
from clickpulse.llm.corpus import read
from clickpulse.llm.token_totals import TokenLedger, document_token_totals

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATH, OTHER = (os.path.join(FOLDER, f"{name}.tiktoken") for name in ("byte_bpe_50k", "byte_bpe_multi_50k"))
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR holds no vocabulary")
SCHEMA = "doc_id long, source string, lang string, text string, documents int"


def tokens(text, path=PATH):
    with open(path, "rb") as file:
        return len(encoding(file.read()).encode_ordinary(text or ""))


def expected(rows):
    documents, sizes = Counter(), Counter()
    for path, (_, source, lang, text) in rows:
        key = (str(source), str(lang), os.path.basename(path))
        documents[key] += 1
        sizes[key] += tokens(text, path)
    return sorted((*key, n, sizes[key]) for key, n in documents.items())


def results(df):
    return sorted((str(r.source), str(r.lang), r.tokenizer, r.documents, r.tokens) for r in df.collect())


def test_totals_of_corpus(spark, data_root):
    docs = read(spark, f"{data_root}/sf0.001", "documents").collect()
    assert results(document_token_totals(spark, f"{data_root}/sf0.001")) == expected([(PATH, (r.doc_id, r.source, r.lang, r.text)) for r in docs])


def test_changes_and_repeated_commits(spark, tmp_path):
    # Made-up rows with nulls, repeated rows and a long text.
    def table(rows):
        return spark.createDataFrame([(*r, 7) for r in rows], SCHEMA)

    first = [(1, "a", "en", "one two"), (2, "a", "en", "three"), (2, "a", "en", "three"), (3, None, None, None), (None, "b", "de", "x " * 50_000)]
    revised = [(1, "b", "en", "one two three")]
    ledger = TokenLedger(spark, str(tmp_path / "ledger"), PATH)
    assert results(ledger.totals()) == []
    ledger.commit(1, inserts=table(first))
    ledger.commit(1, inserts=table(first))
    assert results(ledger.totals()) == expected([(PATH, r) for r in first])

    newer = TokenLedger(spark, str(tmp_path / "ledger"), OTHER)
    for _ in range(2):
        newer.commit(2, deletes=table(first).where("doc_id in (2, 99)").select("doc_id"), revisions=table(revised))
    left = [(PATH, first[3]), (PATH, first[4]), (OTHER, revised[0])]
    assert results(newer.totals()) == expected(left)
    newer.commit(3, inserts=table([]))
    assert results(newer.totals()) == expected(left)


def test_failed_attempt_is_not_read(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(1, "a", "en", "one two", 0)], SCHEMA)
    ledger = TokenLedger(spark, str(tmp_path / "ledger"), PATH)
    write = TokenLedger._write

    def fails_before_commit(self, table, name):
        if name == "commits":
            raise OSError("lost")
        write(self, table, name)

    monkeypatch.setattr(TokenLedger, "_write", fails_before_commit)
    with pytest.raises(OSError):
        ledger.commit(1, inserts=docs)
    assert results(ledger.totals()) == []
    monkeypatch.setattr(TokenLedger, "_write", write)
    ledger.commit(1, inserts=docs)
    assert results(ledger.totals()) == expected([(PATH, (1, "a", "en", "one two"))])
