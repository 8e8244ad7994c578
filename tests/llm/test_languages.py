"""Language identification on small made-up texts."""

import random

import numpy as np

from linkfunnel.llm.languages import UNKNOWN, LanguageFilters, identified_languages, letter_grams

SYLLABLES = {"aa": "ka mi to re sun pel", "bb": "zor blik grum vash ent oq", "cc": "ще жи то ка на вер"}
SCHEMA = "doc_id long, text string, lang string, found string, size int"


def made_up(lang, rng, words=40):
    """A text of invented words from the language's syllables."""
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words)).capitalize() + "."


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(3)
    rows = [(k, made_up(lang, rng), lang, "x", 1) for k, lang in enumerate(rng.choices(list(SYLLABLES), k=240))]
    odd = [(900, None, "aa", "x", 1), (901, "", "bb", "x", 1), (902, "12 -- ́ !", None, "x", 1), (None, "ka mi", None, "x", 1),
           (903, made_up("cc", rng, 30_000).upper(), None, "x", 1), (904, "Zorblik", None, "x", 1)] + rows[:3]
    found = identified_languages(spark.createDataFrame(rows + odd, SCHEMA)).collect()
    assert len(found) == len(rows) + len(odd)
    by_id = {r.doc_id: r for r in found}
    assert all(by_id[k].lang_pred == lang and 0.5 < by_id[k].score <= 1 for k, _, lang, _, _ in rows)
    assert {r.held_out for r in found} == {True, False}
    assert [by_id[k].lang_pred for k in (900, 901, 902, None, 903, 904)] == [UNKNOWN] * 3 + ["aa", "cc", "bb"]
    assert by_id[902].score == 0


def test_without_languages_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None, "x", 1)], SCHEMA)
    assert [(r.lang_pred, r.score) for r in identified_languages(docs).collect()] == [(UNKNOWN, 0.0)]
    assert identified_languages(docs.limit(0)).count() == 0


def test_filters_give_all_languages_of_an_ngram():
    rng = np.random.default_rng(1)
    grams = rng.integers(0, 2**64, 5000, np.uint64)
    language = rng.integers(0, 20, 5000)
    filters = LanguageFilters.of([str(k) for k in range(20)], np.r_[language, (language + 1) % 20], np.r_[grams, grams])
    bits = np.unpackbits(filters.languages(grams), axis=1, bitorder="little")
    assert bits[np.arange(5000), language].all() and bits[np.arange(5000), (language + 1) % 20].all()
    assert bits.sum() < 2 * 5000 + 20  # hardly a language by mistake


def test_ngrams_stay_within_words():
    count = lambda text: len(letter_grams(text.encode())[0])
    assert count("ab cde") == count("ab") + count("cde") == count("AB -- 12 cde!")
    assert count("a") == 1 and count("12") == 0
    assert set(letter_grams("Éa".encode())[0]) == set(letter_grams("éA".encode())[0])


def test_blocks_of_a_long_text_add_up(monkeypatch):
    from linkfunnel.llm import languages
    text = " ".join(["ka", "mito", "zorblik"] * 50).encode()
    filters = LanguageFilters.of(["aa"], np.zeros(3, int), letter_grams(b"ka mi")[0][:3])
    whole = filters.identify(text)
    monkeypatch.setattr(languages, "text_blocks", lambda t: iter([t[:100], t[100:]]) if t[100:101] == b" " else iter(
        [t[:t.index(b" ", 100)], t[t.index(b" ", 100):]]))
    assert filters.identify(text) == whole
