from __future__ import annotations

import hashlib
import math
import zlib

import pytest

from cinerank.llm.resampling import resample
from rows import sentences, words


def runs(text, max_n):
    own = words(text)
    return [" ".join(own[i:i + n]) for n in range(1, max_n + 1) for i in range(len(own) - n + 1)]


def plain(docs, target, percent, min_words, buckets, max_n, seed):
    def counted(texts):
        counts = [0] * buckets
        for t in texts:
            for f in runs(t, max_n):
                counts[zlib.crc32(f.encode()) % buckets] += 1
        return counts

    own, wanted = counted(t for _, t, _ in docs), counted(target)
    gains = [math.floor(1000 * math.log((t + 1) * (sum(own) + buckets) / ((s + 1) * (sum(wanted) + buckets))))
             for s, t in zip(own, wanted)]
    scored = []
    for doc, text, _ in docs:
        found = runs(text, max_n)
        weight = sum(gains[zlib.crc32(f.encode()) % buckets] for f in found)
        h = int(hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((doc, len(found), weight, score, len(words(text)) >= min_words))
    order = sorted((r for r in scored if r[4]), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = order[:len(order) * percent // 100]
    left = list(range(len(scored)))
    out = [(*r[:4], i + 1) for i, r in enumerate(drawn)]
    for r in drawn:
        left.remove(next(i for i in left if scored[i] == r))
    return sorted(out + [(*scored[i][:4], None) for i in left], key=str)


@pytest.mark.parametrize("percent,max_n", [(10, 1), (35, 2), (100, 1), (0, 1)])
def test_equals_plain_draw(spark, percent, max_n):
    docs = [(i, t, "x") for i, t in enumerate(sentences(1, 150))]
    docs += [(1000, None, None), (1001, "", "x"), (1002, "!?", "x"), (None, "w1 w2 Éa w3 W4 w5", "x"), (1003, "w5 " * 30_000, "x")]
    # Repeated rows tie in score and id, also at the cutoff.
    docs += [(2000, "w1 w2 w3 w4 w5 w6 w7 w8", "x")] * 40
    target = sentences(2, 20, vocabulary=9) + [None]
    found = resample(spark.createDataFrame(docs, "doc_id long, text string, score string"),
                     spark.createDataFrame([(t,) for t in target], "text string"), percent, 5, buckets=50, max_n=max_n)
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain(docs, target, percent, 5, 50, max_n, 2024)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    assert resample(none, some).count() == 0
    assert [r["rank"] for r in resample(some, none, percent=50, min_words=0).orderBy("rank").collect()] == [None, 1]
