import hashlib
import re

from clickpulse.llm.corpus import read
from clickpulse.llm.exact_duplicates import exact_duplicate_groups


def brute_force(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    out = []
    for solid, members in groups.items():
        best = min(members)
        for i, m in enumerate(sorted(members)):
            out.append((str(m[3]), str(best[3]), len(members), i == 0, hashlib.sha256(solid.encode()).hexdigest()))
    return sorted(out)


def results(df):
    return sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept, r.text_sha256) for r in df.collect())


def test_equals_brute_force_on_corpus(spark, data_root):
    docs = read(spark, f"{data_root}/sf0.01", "documents")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    found = exact_duplicate_groups(docs)
    assert results(found) == brute_force(rows)
    assert "Python" not in found._jdf.queryExecution().toString()


def test_odd_rows(spark):
    # Made-up rows: nulls, blanks, equal lengths, repeated rows, other kinds of space and a long text.
    rows = [(5, "a b"), (3, "ab"), (4, "a  b"), (2, "a\t\nb"), (9, None), (8, ""), (7, " "), (None, " "), (6, "a b"),
            (1, "x" * 200_000), (0, "x" * 200_000), (10, "same"), (10, "same"), (None, None)]
    docs = spark.createDataFrame([(i, t, 1, "r") for i, t in rows], "doc_id long, text string, run int, best string")
    assert results(exact_duplicate_groups(docs)) == brute_force(rows)
    assert exact_duplicate_groups(docs.limit(0)).count() == 0
