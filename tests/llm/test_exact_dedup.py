from __future__ import annotations

import pytest

from cinerank.llm.exact_dedup import drop_duplicates, mark_duplicates
from rows import sha256


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_equals_grouping_by_text(spark, keep):
    docs = [(i, ["same", f"own {i}", f"pair {i // 2}", None, "", "Same"][i % 6]) for i in range(600)]
    groups = {}
    for doc, text in docs:
        groups.setdefault(text or "", []).append(doc)
    best = max if keep == "largest" else min
    found = mark_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), keep=keep).collect()
    assert {tuple(r) for r in found} == {
        (doc, best(groups[text or ""]), len(groups[text or ""]), doc == best(groups[text or ""]), sha256(text or ""))
        for doc, text in docs}


def test_repeated_rows_and_null_ids_keep_one_row(spark):
    docs = spark.createDataFrame([(5, "a"), (5, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    found = mark_duplicates(docs).collect()
    assert sorted((r["text_sha256"] == sha256("a"), r["keep_id"] or 0, r["group_size"]) for r in found if r["kept"]) \
        == [(False, 0, 2), (True, 5, 3)]
    assert len(found) == 5


def test_long_common_beginnings_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "x" * 50_000 + "a", "p"), (2, "x" * 50_000 + "b", "q"), (3, "x" * 50_000 + "a", "r")],
                                 "doc_id long, text string, part string")
    assert {r["doc_id"] for r in drop_duplicates(docs).collect()} == {2, 3}
    assert drop_duplicates(docs).columns == docs.columns
    assert mark_duplicates(docs.limit(0)).count() == 0
