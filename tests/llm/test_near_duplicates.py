import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from clickpulse.llm.components import smallest_reachable
from clickpulse.llm.near_duplicates import _sign, near_duplicate_groups, without_near_duplicates
from clickpulse.llm.corpus import read
from clickpulse.llm.remembered import Remembered
from tests.util import rows_of


def shingles(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(found[i:i + 5]) for i in range(len(found) - 4)} or ({tuple(found)} if found else set())


def brute_force(rows):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    holders = {}
    for i, own in enumerate(sets):
        for s in own:
            holders.setdefault(s, []).append(i)
    for i, own in enumerate(sets):
        for j in {j for s in own for j in holders[s] if j < i}:
            shared = len(own & sets[j])
            if 100 * shared >= 75 * (len(own) + len(sets[j]) - shared):
                group[top(i)] = top(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            smallest[top(i)] = min(smallest.get(top(i), doc_id), doc_id)
    return sorted((str(rows[i][0]), len(sets[i]), str(smallest.get(top(i))), rows[i][0] == smallest.get(top(i)))
                  for i in range(len(rows)))


def results(df):
    return sorted((str(r.doc_id), r.n_shingles, str(r.component_id), r.kept) for r in df.collect())


def test_groups_equal_brute_force_on_corpus(spark, data_root):
    docs = read(spark, f"{data_root}/sf0.01", "documents")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert results(near_duplicate_groups(docs)) == brute_force(rows)


def test_odd_rows(spark):
    # Made-up rows: nulls, blanks, short texts, repeated rows and ids, case and white space.
    long_text = " ".join(f"w{i}" for i in range(3000))
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "ONE\ttwo"), (6, "one two three"),
            (7, long_text), (7, long_text), (8, long_text + " end"), (9, "É a b c d e"), (10, "é a b c d e"),
            (None, "only copy of this one text here"), (11, None), (4, "other text under the same id")]
    docs = spark.createDataFrame([(i, t, "x", 0.5) for i, t in rows], "doc_id long, text string, node string, key double")
    assert results(near_duplicate_groups(docs)) == brute_force(rows)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_large_group_of_edited_copies_is_one_group(spark):
    # Made-up copies: each differs from the original in a few words, and so less from it than from each other.
    rng = random.Random(3)
    base = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(150):
        copy = list(base)
        for at in rng.sample(range(200), 4):
            copy[at] = f"x{i}-{at}"
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert results(near_duplicate_groups(docs)) == brute_force(rows)


def test_different_texts_under_null_and_repeated_ids_all_stay(spark):
    # Made-up rows: unrelated texts without an id and under one id, and copies of two of them.
    texts = ["the cat sat on the mat", "rain fell over the hills all night", "she sold her old boat in spring"]
    others = ["a train left the station late", "bread is baked before the sun rises"]
    rows = [(None, t) for t in texts] + [(7, t) for t in others] + [(None, texts[0].upper()), (9, others[1].upper()), (3, texts[1].upper())]
    left = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text.lower() for r in left) == sorted(texts + others)
    assert (7, others[1]) in left and (3, texts[1].upper()) in left


def test_smallest_reachable(spark):
    chain = [(i, i + 1) for i in range(1, 30)] + [(100, 40), (40, 77), (5, 5)]
    found = rows_of(smallest_reachable(spark.createDataFrame(chain, "a long, b long")))
    assert found == sorted([(i, 1) for i in range(1, 31)] + [(40, 40), (77, 40), (100, 40)], key=lambda r: tuple((False, str(v)) for v in r))


def test_python_tasks_get_a_few_megabytes_at_a_time(spark):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.repeat(F.concat(F.lit("word "), "id"), 40_000).alias("text")).coalesce(1)
    assert near_duplicate_groups(docs).count() == 40
    sizes = docs.mapInArrow(lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["bytes"]) for b in batches), "bytes long")
    assert sizes.agg(F.max("bytes")).first()[0] < 5 << 20


def test_signing_empties_tables_of_earlier_tasks():
    table = Remembered(str.upper, 1000)
    assert table["word"] == "WORD" and table.held_bytes
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "row_key": [1], "text": ["a b c d e f"]})
    assert next(_sign(iter([batch]))).column("n_shingles").to_pylist() == [2]
    assert not table and table.held_bytes == 0 and table["word"] == "WORD"
