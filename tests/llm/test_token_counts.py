from __future__ import annotations

import os
import random

from cinerank.llm import token_counts
from cinerank.llm.token_counts import CountTree, count_tokens, load_counter, recount_edited

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_edits_equal_counting_anew(monkeypatch):
    monkeypatch.setattr(token_counts, "LEAF", 12)
    rng = random.Random(2)
    with open(FILE, "rb") as file:
        count = load_counter(file.read())
    for _ in range(40):
        text = "".join(rng.choice("ab é's  \n1!") for _ in range(rng.randrange(400)))
        tree = CountTree.build(text, count)
        for _ in range(15):
            start = rng.randrange(len(text) + 1)
            stop = min(len(text), start + rng.randrange(30))
            new = "".join(rng.choice("xy  \n'2") for _ in range(rng.randrange(12)))
            expected = text[:start] + new + text[stop:]
            text, _ = tree.edit(text, start, stop, new, count)
            assert text == expected
            assert (tree.tokens[1], tree.chars[1]) == (count(text), len(text))


def test_rows(spark):
    docs = spark.createDataFrame([(1, "one two", [(0, 3, "three"), (99, 99, "!")]), (2, None, None), (3, "", [(0, 0, "new")]),
                                  (4, "word " * 4000, [(10_000, 10_001, "x")])],
                                 "doc_id int, text string, edits array<struct<start:int,stop:int,new:string>>")
    counted = count_tokens(docs, FILE).join(docs.select("doc_id", "edits"), "doc_id")
    found = {r["doc_id"]: r for r in recount_edited(counted, FILE).collect()}
    assert [found[i]["text"] for i in (1, 2, 3)] == ["three two!", "", "new"]
    assert [found[i]["tokens"][1] for i in (1, 2, 3)] == [3, 0, 1]
    assert found[4]["encoded"] < 1000 < found[4]["tokens"][1]
    assert count_tokens(docs.limit(0), FILE).count() == 0
