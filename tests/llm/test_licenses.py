from __future__ import annotations

from cinerank.llm.licenses import BASE_PHRASES, scan_licenses
from rows import sentences, words


def test_base_phrases_equal_a_plain_search(spark):
    phrases = ["GNU General Public License", "apache license", "CC BY-NC 4.0", "MIT\nLicense", "gnu general", "mit mit license"]
    texts = [f"{a} {phrases[i % 6]}. {a} {phrases[i % 5]}" for i, a in enumerate(sentences(5, 60, 12))]
    docs = list(enumerate([*texts, None, "", "license", "cc", "by cc by", "General public license", "mit license" * 2]))
    found = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert len(found) == len(docs)
    for doc, text in docs:
        w = words(text)
        places = {(label, i) for label, phrase in BASE_PHRASES.items() for i in range(len(w))
                  if w[i:i + len(phrase.split())] == phrase.split()}
        assert {(p["label"], p["start"]) for p in found[doc]["places"] if p["base"]} == places
        assert found[doc]["n_words"] == len(w)
        assert all(0 <= p["score"] <= 1 for p in found[doc]["places"])


def test_more_precise_labels_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "Licensed under the Apache License, Version 2.0."), (2, "CC BY-NC 4.0")],
                                 "words long, note string")
    found = {r["doc_id"]: {p["label"] for p in r["places"]} for r in scan_licenses(docs, "words", "note").collect()}
    assert found == {1: {"apache", "apache-2.0"}, 2: {"cc-by", "cc-by-nc"}}
    assert scan_licenses(docs.limit(0), "words", "note").count() == 0
