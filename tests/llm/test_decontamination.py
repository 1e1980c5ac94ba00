from __future__ import annotations

import random

from cinerank.llm.decontamination import contamination_report, drop_contaminated
from rows import sentences, words


def expected(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for i in range(len(w)):
            for n in range(1, 11):
                if i + n <= len(w) and tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i:i + n])]
        out[doc] = (len(w), len(hit), found)
    return out


def check(spark, docs, items):
    found = contamination_report(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(docs)
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], set(r["item_ids"] or [])) for r in found} == expected(docs, items)


def test_equals_brute_force_on_random_texts(spark):
    rng = random.Random(3)
    items = list(enumerate(sentences(1, 12, 45)))
    docs = list(enumerate(sentences(2, 60, 200)))
    for doc in range(0, 60, 3):
        item = rng.choice(items)[1].split()
        start = rng.randrange(max(1, len(item) - 8))
        passage = " ".join(item[start:start + rng.randrange(6, 16)]).upper()
        docs[doc] = (doc, f"{docs[doc][1]}, {passage}!\n{docs[doc][1]}")
    check(spark, docs, items)


def test_passages_across_blocks_of_a_long_text(spark):
    passage = " ".join(f"p{i}" for i in range(14))
    filler = " ".join(f"f{i}" for i in range(994))
    check(spark, [(1, f"{filler} {passage} {filler} {filler} {passage}"), (2, f"{passage} {passage}")], [(7, passage)])


def test_odd_rows(spark):
    items = [(1, None), (2, ""), (3, "one"), (4, "two words"), (5, "É é É é É"), (6, "a a a a a a a a a a a a")]
    docs = [(1, None), (2, ""), (3, "?!"), (4, "One two, WORDS"), (5, "É é É é É é"), (6, "a " * 25), (7, "é É é É é")]
    check(spark, docs, items)


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "x y", "a", 5)], "doc_id long, text string, words string, item_id int")
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination_report(docs, none).collect()[0]["n_hit"] == 0
    assert drop_contaminated(docs, none).columns == docs.columns
    assert drop_contaminated(docs, spark.createDataFrame([(1, "X")], none.schema)).count() == 0
    assert contamination_report(docs.limit(0), none).count() == 0
