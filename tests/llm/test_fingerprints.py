from __future__ import annotations

import random
from collections import Counter

import numpy as np

from cinerank.llm.fingerprints import SLOTS, Sampler, fingerprint_texts, likeness
from pyspark.sql import functions as F


def test_agreement_is_generalised_jaccard():
    rng = random.Random(1)
    sampler = Sampler(slots=4000)

    def text():
        return [f"w{int(rng.paretovariate(0.7))}" for _ in range(300)]

    for shared in range(0, 300, 50):
        one = text()
        other = one[:shared] + text()[shared:]
        a, b = Counter(one), Counter(other)
        true = sum((a & b).values()) / sum((a | b).values())
        equal = np.mean(sampler.sign(" ".join(one)) == sampler.sign(" ".join(other)))
        assert abs(equal - true) < 0.04


def test_memory_changes_nothing():
    texts = [" ".join(f"w{(i * j) % 97}" for j in range(i)) for i in range(1, 60)]
    small, large = Sampler(memory=400), Sampler()
    assert all((small.sign(t) == large.sign(t)).all() for t in texts)


def test_odd_texts(spark):
    texts = [None, "", "!?", "?!", "a b a", "A  b,a", "word " * 50_000, "é ü 漢字", "a b a"]
    docs = spark.createDataFrame([(i or None, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, fingerprint string")
    found = {r["doc_id"]: r["fingerprint"] for r in fingerprint_texts(docs).collect()}
    assert len(found) == len(texts) and all(len(f) == SLOTS for f in found.values())
    assert found[None] == found[1] == [-1] * SLOTS
    assert found[4] == found[5] == found[8]
    assert len({tuple(f) for f in found.values()}) == 6
    assert fingerprint_texts(docs.limit(0)).count() == 0
    near = fingerprint_texts(docs).select(likeness(F.col("fingerprint"), F.col("fingerprint")).alias("l"))
    assert {r["l"] for r in near.collect()} == {1.0}
