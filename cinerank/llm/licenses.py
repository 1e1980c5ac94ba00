"""Licence scan with a positional index of rare words.

Every notice below is a template: a sequence of words whose mandatory key phrase
must stand complete. The words' document frequencies in the scanned corpus say which
word of each key phrase is rarest; only places of those words are looked up. A place
implies where the template would start, and the template's other words are compared
at their relative positions, weighted by rarity.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.words import let, words

# label, key phrase that must be there, words that usually follow it directly
NOTICES = [
    ("gpl", "gnu general public license", ""),
    ("gpl-2.0", "gnu general public license version 2", ""),
    ("gpl-3.0", "gnu general public license version 3", ""),
    ("lgpl", "gnu lesser general public license", ""),
    ("agpl", "gnu affero general public license", ""),
    ("apache", "apache license", ""),
    ("apache-2.0", "apache license version 2 0", ""),
    ("mit", "mit license", ""),
    ("mit", "permission is hereby granted free of charge", "to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use in source and binary forms", "with or without modification are permitted"),
    ("mpl", "mozilla public license", "v 2 0"),
    ("epl", "eclipse public license", "v 2 0"),
    ("isc", "isc license", ""),
    ("cc-by", "cc by", ""),
    ("cc-by-nc", "cc by nc", "4 0"),
    ("cc-by-sa", "cc by sa", "4 0"),
    ("cc-by", "creative commons attribution", "4 0 international license"),
]
# Phrases whose every occurrence is counted.
BASE_PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}


def word_rarity(texts: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of each vocabulary word over all rows of ``texts`` (column ``words``)."""
    known = F.array(*[F.lit(w) for w in vocabulary])
    seen = texts.select(F.explode(F.array_union(F.array_intersect("words", known), F.array(F.lit(""))))
                        .alias("word")).groupBy("word").count()
    counts = {r["word"]: r["count"] for r in seen.collect()}  # at most one row for each vocabulary word
    total = counts.pop("", 0)
    return {w: log((total + 1) / (counts.get(w, 0) + 0.5)) for w in vocabulary}


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, places`` for every row of ``docs``.

    ``places`` lists each match as ``(label, base, start, score)``: the label, whether
    it is one of the counted base phrases, the 0-based word where its key phrase
    starts, and the share of the template found there, weighted by rarity (0 to 1).
    Null and empty texts have no words and no places; repeated rows each get a row.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), words(F.col(text_col)).alias("words"))
    templates = [(label, key.split(), more.split(), BASE_PHRASES.get(label) == key) for label, key, more in NOTICES]
    rarity = word_rarity(texts, sorted({w for _, key, more, _ in templates for w in key + more}))

    by_anchor: dict[str, list[tuple[int, tuple]]] = {}
    for template in templates:
        key = template[1]
        anchor = max(range(len(key)), key=lambda i: (rarity[key[i]], -i))
        by_anchor.setdefault(key[anchor], []).append((anchor, template))

    def places(tokens: Column) -> Column:
        anchors = F.filter(F.transform(tokens, lambda w, i: F.when(w.isin(*by_anchor), i)), lambda i: i.isNotNull())
        return F.struct(F.size(tokens).cast("long").alias("n_words"), F.flatten(F.transform(anchors, lambda i: F.filter(
            F.array(*[_posting(tokens, i, anchor, template, rarity)
                      for entries in by_anchor.values() for anchor, template in entries]),
            lambda m: m.isNotNull()))).alias("places"))

    return texts.select("doc_id", let(F.col("words"), places).alias("scan")).select("doc_id", "scan.*")


def _posting(tokens: Column, place: Column, anchor: int, template: tuple, rarity: dict[str, float]) -> Column:
    """The match that a rare word at ``place`` implies, or null where the key phrase is not complete."""
    label, key, more, base = template
    start = place - anchor
    # The anchor is compared first: it fails at once for the postings of other rare words.
    checks = sorted(range(len(key)), key=lambda j: j != anchor)
    complete = start >= 0
    for j in checks:
        complete = complete & (F.get(tokens, start + j) == key[j])
    total = sum(rarity[w] for w in key + more) or 1.0
    score = F.lit(sum(rarity[w] for w in key) / total if total else 1.0)
    for j, w in enumerate(more):
        score = score + F.when(F.get(tokens, start + len(key) + j) == w, rarity[w] / total).otherwise(0.0)
    return F.when(complete, F.struct(F.lit(label).alias("label"), F.lit(base).alias("base"),
                                     start.cast("long").alias("start"), F.least(score, F.lit(1.0)).alias("score")))
