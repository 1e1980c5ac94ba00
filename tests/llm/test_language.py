from __future__ import annotations

import random

from cinerank.llm.language import fit_languages, predict_languages

# Made-up languages: each joins its own syllables to words.
SYLLABLES = {"aa": ["the", "ing", "er", "ou"], "bb": ["que", "eau", "é", "re"], "cc": ["sch", "ung", "ü", "er"]}


def text(lang: str, rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


def test_held_out_texts_and_unseen_words(spark):
    rng = random.Random(1)
    train = [(text(lang, rng, 40), lang) for lang in SYLLABLES for _ in range(30)]
    model = fit_languages(spark.createDataFrame([*train, (None, "aa"), ("x", None)], "text string, lang string"))
    assert model.languages == sorted(SYLLABLES)
    new = [(i, text(lang, rng, 12), lang) for i, lang in enumerate([*SYLLABLES] * 40)]
    found = {r["doc_id"]: r for r in predict_languages(
        spark.createDataFrame(new, "doc_id int, text string, lang_pred string"), model).collect()}
    assert sum(found[i]["lang_pred"] == lang for i, _, lang in new) >= 0.98 * len(new)
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_a_rare_language_is_learned_from_one_row(spark):
    rng = random.Random(2)
    train = [(text(lang, rng, 6), lang) for lang in ("aa", "bb") for _ in range(20_000)] + [(text("cc", rng, 60), "cc")]
    model = fit_languages(spark.createDataFrame(train, "text string, lang string"))
    assert model.languages == ["aa", "bb", "cc"]
    new = [(i, text(lang, rng, 12), lang) for i, lang in enumerate([*SYLLABLES] * 40)]
    found = predict_languages(spark.createDataFrame(new, "doc_id int, text string, lang string"), model).collect()
    assert sum(r["lang_pred"] == new[r["doc_id"]][2] for r in found) >= 0.95 * len(new)


def test_odd_rows_and_no_training_data(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 ²_!"), (4, "the"), (None, "Ж")], "doc_id int, text string")
    model = fit_languages(spark.createDataFrame([("the", "aa")], "text string, lang string"))
    assert {r["doc_id"]: r["lang_pred"] for r in predict_languages(docs, model).collect()} \
        == {1: "und", 2: "und", 3: "und", 4: "aa", None: "aa"}
    empty = fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r["lang_pred"] for r in predict_languages(docs, empty).collect()} == {"und"}
