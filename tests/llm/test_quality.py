import re
from collections import Counter

from clickpulse.llm.corpus import read
from clickpulse.llm.quality import RULES, order_rules, score_quality


def figures(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
    counts = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    base = len(found) < 50 or 100 * len(repeated) > 50 * len(found)
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), base)


def test_figures_and_verdicts_on_corpus(spark, data_root):
    docs = read(spark, f"{data_root}/sf0.01", "documents")
    labels = {r.doc_id: r.quality for r in read(spark, f"{data_root}/sf0.01", "labels").collect()}
    rows = {r.doc_id: r for r in score_quality(docs).collect()}
    for r in docs.collect():
        own = rows[r.doc_id]
        assert tuple(own)[1:7] == figures(r.text)
        assert not (own.kept and own.base_failed)
    good = [r for r in rows.values() if not r.base_failed and labels.get(r.doc_id) == 1]
    bad = [r for r in rows.values() if labels.get(r.doc_id) == 0]
    assert sum(r.kept for r in good) >= 0.99 * len(good)
    assert sum(r.kept for r in bad) <= 0.1 * len(bad)


def test_odd_rows(spark):
    # Made-up rows: null, blank, other kinds of space, repeated lines, one very long text.
    texts = [None, "", " \n\t\r\x0b", "a b c d", "é\né\n\n \né", "a b c a b c x", "# * | <b>", "word " * 100_000,
             " ".join(f"w{i}" for i in range(300)), "x\r\nx\nx\r\n"]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    rows = {r.doc_id: r for r in score_quality(docs).collect()}
    for i, text in enumerate(texts):
        assert tuple(rows[i])[1:7] == figures(text)
    assert rows[8].kept and not rows[7].kept
    assert score_quality(docs.limit(0)).count() == 0


def test_order_keeps_every_rule_and_the_verdict(spark, data_root):
    docs = read(spark, f"{data_root}/sf0.001", "documents")
    ordered = order_rules([r.text for r in docs.collect()])
    assert set(ordered) == set(RULES)
    assert sorted(score_quality(docs).collect()) == sorted(score_quality(docs, ordered[::-1]).collect())
