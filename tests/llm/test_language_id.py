import numpy as np
import pyarrow as pa

from clickpulse.llm.corpus import read
from clickpulse.llm.language_id import document_languages, identify_languages, letter_class, suffix_automaton, train


def test_automaton_accepts_exactly_the_substrings():
    text = np.array([2, 3, 3, 2, 3, 2, 2, 3, 3, 4, 2])
    follow = suffix_automaton(text)
    substrings = {tuple(text[i:j]) for i in range(12) for j in range(i, 12)}

    def accepts(word):
        state = 0
        for c in word:
            state = follow[state].get(c, -1)
            if state < 0:
                return False
        return True

    words = {()}
    for _ in range(4):
        words |= {w + (c,) for w in words for c in range(1, 5)}
    assert all(accepts(w) == (w in substrings) for w in words | substrings)


def test_phrase_counts_equal_a_plain_parse():
    samples = {"x": ["abracadabra cadabra"], "y": ["hocus pocus focus"]}
    model = train(samples)
    text = "Abra  hocus, CADABRA pocus!"
    plain = "abra hocus cadabra pocus "
    [(letters, entropy)] = list(model.entropies(pa.array([text])))
    assert letters == 21
    for k, name in enumerate(model.languages):
        sample, phrases, phrase = samples[name][0], 1, ""
        for c in plain:
            if phrase + c in sample:
                phrase += c
            else:
                phrases, phrase = phrases + 1, c if c in sample else ""
        assert round(entropy[k] * len(plain) / model.bits) == phrases


def test_labels_with_hardly_any_text_do_not_win():
    # Made-up samples: two languages, a label of blanks and digits, one of a few letters, one of a short text.
    english, german = "the cat and the dog went with the man to the house", "der hund und die katze gingen mit dem mann in das haus"
    model = train({"en": [english] * 9, "de": [german] * 9, "zxx": ["12 34", " "], "qaa": ["abc"], "qab": ["one thin sample"]})
    assert model.languages == ["de", "en", "qab"]
    texts = ["a man and a dog with the cat", "the house with the thin dog", "ein mann mit dem hund und der katze", "das haus und der mann"]
    assert [model.languages[int(np.argmin(e))] for _, e in model.entropies(pa.array(texts))] == ["en", "en", "de", "de"]


def test_letters_of_large_alphabets_are_told_apart():
    # Made-up samples: two languages without spaces that use different ideographs, and one in Hangul.
    sets = {"a": range(0x4E00, 0x5200), "b": range(0x5200, 0x5600), "c": range(0xAC00, 0xB000)}
    samples = {name: ["".join(map(chr, points))] for name, points in sets.items()}
    model = train(samples)
    texts = [samples[name][0][900:940] for name in sets]
    assert [model.languages[int(np.argmin(e))] for _, e in model.entropies(pa.array(texts))] == list(sets)


def test_held_out_accuracy(spark, data_root):
    truth = {r.doc_id: r.lang for r in read(spark, f"{data_root}/sf0.01", "documents").collect()}
    rows = document_languages(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == len(truth)
    tested = [r for r in rows if r.held_out]
    assert len(tested) > 250
    assert sum(r.lang_pred == truth[r.doc_id] for r in tested) >= 0.98 * len(tested)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    # Made-up rows: null, blank, no letters, unknown letters, one very long text, a clashing column.
    model = train({"en": ["the cat and the dog went with the man"], "de": ["der hund und die katze gingen mit dem mann"]})
    rows = [(1, None), (2, ""), (3, "12 !? 34"), (4, "the cat"), (4, "the cat"), (None, "und die katze"), (5, "по-русски"),
            (6, "the dog and " * 20_000)]
    docs = spark.createDataFrame([(i, t, 9) for i, t in rows], "doc_id long, text string, score int")
    found = [(r.doc_id, r.lang_pred) for r in identify_languages(docs, model).collect()]
    assert found[:6] == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (None, "de")]
    assert found[6][1] in ("en", "de") and found[7] == (6, "en")
    assert identify_languages(docs.limit(0), model).count() == 0
    assert {r.lang_pred for r in identify_languages(docs, train({})).collect()} == {"und"}


def test_letter_class_ignores_case():
    table = letter_class(["a", "é"])
    assert table[ord("A")] == table[ord("a")] == 2 and table[ord("É")] == 3 and table[ord("z")] == 1 and table[ord("1")] == 0
