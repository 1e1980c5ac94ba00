from __future__ import annotations

from collections import Counter

import corpus_pipeline
from rows import sentences


def test_repeated_rows_and_null_ids_lose_no_text(spark, scratch):
    """Made-up documents: every text stays once through all stages that drop documents, whatever the ids are."""
    own = [f"start {t} end" for t in sentences(4, 12, 60, 5000)]
    near = " ".join(f"v{i}" for i in range(80))
    leak = " ".join(f"q{i}" for i in range(12))
    rows = [(1, own[0]), (1, own[0]), (2, own[1]), (3, own[1]), (3, own[1]), (None, own[2]), (None, own[2]), (None, own[3]),
            (4, own[4]), (4, own[5]), (5, own[4]), (None, own[6]), (6, own[6]), (None, leak), (7, leak), (7, own[7]),
            (8, near), (9, near + " more"), (9, own[8]), (None, near + " other"), (None, None), (10, "12")]
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    more = ["_id", "_text", "_row", "_gone", "_lang", "_score", "row", "row_id", "key", "kept", "node", "size"]
    docs = spark.createDataFrame([(*r, "en", *more) for r in rows],
                                 "doc_id long, text string, lang string, " + ", ".join(f"{c} string" for c in more))
    counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{scratch}/{name.replace(' ', '_')}"
        stage(spark, docs, scratch).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == ["doc_id", "text", "lang", *more]
        assert docs.select(*more).distinct().collect() == [tuple(more)]
        counts.append(docs.count())
    assert counts[0] == len(rows) - 2
    found = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert Counter(t for _, t in found) == Counter([*own[:9], near])
    assert {(1, own[0]), (3, own[1]), (5, own[4]), (4, own[5]), (6, own[6]), (8, near)} <= set(found)
