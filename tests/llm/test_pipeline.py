import importlib
from collections import Counter

import pytest

from clickpulse.llm.corpus import keep, read
from clickpulse.llm.near_duplicates import grouped_rows

pipeline = importlib.import_module("corpus_pipeline")


def test_stages_on_odd_tables(spark, data_root):
    docs = read(spark, f"{data_root}/odd", "documents")
    columns, counts = docs.columns, []
    for name, stage in pipeline.STAGES:
        before, docs = docs, keep(stage(spark, docs, f"{data_root}/odd"))
        counts.append(docs.count())
        if name != "packing":
            assert docs.columns == columns
        if name in ("exact duplicates", "near duplicates"):
            assert docs.subtract(before).isEmpty()
        if name == "near duplicates":
            assert docs.count() == grouped_rows(before).where("n_shingles > 0").select("group").distinct().count()
    assert 800 < counts[1] < counts[0] and 700 < counts[2] < counts[1] and counts[3] > 0
    assert {"doc_id", "sequence_id", "offset"} <= set(docs.columns)


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES[:-1]])
def test_repeated_rows_and_clashing_names(spark, stage):
    # Made-up rows: the same document twice, blanks twice, and columns named like the stages' own.
    rows = [(1, "the cat and the dog went home with me", "en", "a")] * 2 + [(2, "", "en", "a")] * 2 + [(None, None, None, None)]
    docs = spark.createDataFrame([(*r, 5, "s", 0.1, 2) for r in rows],
                                 "doc_id long, text string, lang string, source string, size int, row_key string, score double, `of` int")
    out = stage(spark, docs, "")
    assert out.columns == docs.columns and stage(spark, docs.limit(0), "").count() == 0
    kept = Counter((r.doc_id, r.text) for r in out.collect())
    expected = {"identify_language": {(1, rows[0][1]): 2}, "drop_exact_duplicates": {(1, rows[0][1]): 1, (2, ""): 1},
                "drop_near_duplicates": {(1, rows[0][1]): 1, (2, ""): 2, (None, None): 1}, "mix": {(1, rows[0][1]): 2}}
    assert kept == expected[stage.__name__]


def test_texts_stay_where_no_language_can_be_learnt(spark):
    # Made-up rows: a table without labels, and one whose only label is that of undetermined texts.
    rows = [(1, "the cat went home"), (2, "по-русски"), (3, "12 !?"), (4, None), (5, "漢字")]
    for label in (None, "und"):
        docs = spark.createDataFrame([(*r, label) for r in rows], "doc_id long, text string, lang string")
        left = pipeline.identify_language(spark, docs, "").collect()
        assert sorted(left) == [(*rows[i], label) for i in (0, 1, 4)]
