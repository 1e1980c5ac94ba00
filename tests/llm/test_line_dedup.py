from __future__ import annotations

import random

import pandas as pd

from cinerank.llm import line_dedup
from cinerank.llm.line_dedup import dedup_lines


def test_near_equal_lines_keep_the_first(spark):
    rng = random.Random(3)
    own = [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(12)) for _ in range(300)]
    docs = [(i, f"{own[i]}\n\n{own[i // 10 * 10][:-1]}{i % 10}\nshort") for i in range(300)]
    found = {r["doc_id"]: r for r in dedup_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert len(found) == len(docs)
    for i, row in found.items():
        first = own[i] + "\n" + ("\nshort" if i == 0 else "")
        assert row["text"] == first, (i, row)
        assert row["n_lines"] == 4 and row["n_dropped"] == (1 if i == 0 else 2)


def test_chains_of_edits_against_brute_force(spark):
    """Lines made up by editing others again and again: no group is joined wrongly, and at least 99% of copies are found."""
    rng = random.Random(5)
    lines = ["".join(rng.choices("abcdefghij ", k=120)).strip() for _ in range(60)]
    for _ in range(340):
        line = list(rng.choice(lines))
        for _ in range(rng.randrange(1, 6)):
            line[rng.randrange(len(line))] = rng.choice("klmnopqrst")
        lines.append("".join(line))

    sets = [{(x + "\n" * 4)[i:i + 5] for i in range(len(x))} for x in lines]
    group = list(range(len(lines)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if group[i] != group[j] and len(one & other) >= 0.75 * len(one | other):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    kept = {r["doc_id"] for r in dedup_lines(docs).where("n_dropped = 0").collect()}
    assert 60 < len(set(group)) < 300
    first = set(group)
    assert first <= kept
    assert len(kept - first) <= 0.01 * (len(lines) - len(first))


def test_pairs_of_lines_are_hashed_together(monkeypatch):
    """Exact similarities of many pairs, with one hashing of all lines of a block."""
    rng = random.Random(6)
    one = ["".join(rng.choices("abc ", k=rng.randrange(1, 90))) for _ in range(400)]
    other = [x[:rng.randrange(1, 90)] + "b" * rng.randrange(4) for x in one]
    calls, char_grams = [], line_dedup.char_grams
    monkeypatch.setattr(line_dedup, "char_grams", lambda lines: calls.append(len(lines)) or char_grams(lines))
    pairs = pd.DataFrame({"a": range(400), "b": range(400), "line_a": one, "line_b": other})
    found = {a for part in line_dedup._similar(iter([pairs])) for a in part["a"]}

    def grams(line):
        return {(line + "\n" * 4)[i:i + 5] for i in range(len(line))}

    assert found == {i for i in range(400) if len(grams(one[i]) & grams(other[i])) >= 0.75 * len(grams(one[i]) | grams(other[i]))}
    assert sum(calls) == 800 and len(calls) <= 1 + sum(map(len, one + other)) // line_dedup.BLOCK


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "a\na\n \n \nb", 1), (4, "x" * 60_000, 1), (5, "x" * 60_000, 1), (None, "b", 1)],
                                 "doc_id long, text string, place int")
    found = {r["doc_id"]: r["text"] for r in dedup_lines(docs).collect()}
    assert found[1] is None and found[2] == "" and found[3] == "a\n \n " and found[4] == "x" * 60_000 and found[5] == ""
    assert found[None] == "b"
    assert dedup_lines(docs.limit(0)).count() == 0


def test_pairs_inside_one_template_are_found(spark):
    """Made-up lines of one template: nearly all similar pairs are found among thousands of other lines of their bands."""
    rng = random.Random(9)

    def word(size):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=size))

    template, lines = word(100), []
    for _ in range(1500):
        own = word(10)
        lines += [template + own + word(12), template + own + word(12)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")

    def similar(one, other):
        one, other = ({(x + "\n" * 4)[i:i + 5] for i in range(len(x))} for x in (one, other))
        return len(one & other) >= 0.75 * len(one | other)

    assert similar(lines[0], lines[1])
    dropped = {r["doc_id"] for r in dedup_lines(docs).where("n_dropped > 0").collect()}
    assert len([i for i in range(1, len(lines), 2) if i in dropped]) >= 0.98 * len(lines) / 2
