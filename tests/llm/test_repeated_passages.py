import random
import re
from collections import Counter

from clickpulse.llm import repeated_passages
from clickpulse.llm.corpus import read
from clickpulse.llm.repeated_passages import remove_repeated_passages


def brute_force(rows):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    counts = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    out = []
    for (doc_id, _), w in zip(rows, split):
        gone = {i + j for i in range(len(w) - 34) if counts[tuple(w[i:i + 35])] > 1 for j in range(35)}
        out.append((str(doc_id), len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out)


def results(df):
    return sorted((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in df.collect())


def test_equals_brute_force_on_corpus(spark, data_root):
    docs = read(spark, f"{data_root}/sf0.01", "documents")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    expected = brute_force(rows)
    assert sum(r[2] for r in expected) > 0
    assert results(remove_repeated_passages(docs)) == expected


def test_odd_rows_and_small_chunks(spark, monkeypatch):
    # Made-up rows: passages of 34, 35 and 36 words at every alignment, a word repeated on and on, repeated rows.
    monkeypatch.setattr(repeated_passages, "CHUNK", 500)
    rng, rows = random.Random(5), [(1, None), (2, ""), (None, " \n"), (3, "a " * 34), (4, "b " * 36), (5, "c " * 20_000)]
    shared = [[f"s{k}-{i}" for i in range(33 + k)] for k in range(6)]
    for i in range(60):
        own = [f"o{i}-{j}" for j in range(rng.randrange(60))]
        at = rng.randrange(len(own) + 1)
        rows.append((10 + i, " ".join(own[:at] + shared[i % 6] + own[at:])))
    rows += [rows[-1], (7, rows[-2][1]), (None, rows[-3][1])]
    docs = spark.createDataFrame([(i, t, b"x") for i, t in rows], "doc_id long, text string, found binary").repartition(5)
    assert results(remove_repeated_passages(docs)) == brute_force(rows)
    assert remove_repeated_passages(docs.limit(0)).count() == 0
