import re

import pytest

from clickpulse.llm.corpus import read
from clickpulse.llm.mixing import mix_sources, mixed_sources, size_in_words, source_targets


def reshared(sizes, weights=(5, 2, 1), repeats=3):
    """Targets by sharing and resharing until no source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    total, open_, target = sum(sizes.values()), set(order), {}
    while open_:
        rest = total - sum(target.values())
        shares = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = {s for s in open_ if shares[s] > repeats * sizes[s]}
        target |= {s: repeats * sizes[s] for s in above} or shares
        open_ = open_ - above if above else set()
    return target


def check(rows, texts):
    sizes, taken = {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
    want = reshared(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 3 * r.size
    for source, words in taken.items():
        assert abs(words - want[source]) <= 1
    assert sorted(r.size for r in rows) == sorted(len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts)


def test_budgets_are_met_on_corpus(spark, data_root):
    mix = mixed_sources(spark, f"{data_root}/sf0.01")
    rows = mix.collect()
    check(rows, [r.text for r in read(spark, f"{data_root}/sf0.01", "documents").collect()])
    assert sorted(map(str, rows)) == sorted(map(str, mix.repartition(3).collect()))


def test_odd_rows(spark):
    # Made-up rows: a null source, sources without words, a tiny source that hits its cap, repeated rows.
    data = [(1, None, "a b c"), (1, None, "a b c"), (None, "a", "x " * 500), (2, "b", None), (3, "b", ""), (4, "c", "one"),
            (5, "a", "y y y"), (6, "é", "z " * 50_000), (7, "Z", "w w")]
    docs = spark.createDataFrame(data, "doc_id long, source string, text string")
    sizes = docs.select("doc_id", "source", size_in_words(docs.text).alias("size")).cache()
    check(mix_sources(sizes, source_targets(sizes)).collect(), [t for _, _, t in data])
    whole = mix_sources(sizes, source_targets(sizes), whole_documents=True).collect()
    assert len(whole) == len(data) and all(r.size == 0 or r.taken % r.size == 0 for r in whole)
    assert mix_sources(sizes.limit(0), source_targets(sizes.limit(0))).count() == 0
    blank = sizes.where("size = 0")
    assert [r.taken for r in mix_sources(blank, source_targets(blank)).collect()] == [0, 0]
