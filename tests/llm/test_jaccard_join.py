from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pytest

from cinerank.llm import jaccard_join
from cinerank.llm.components import connected_components
from cinerank.llm.jaccard_join import drop_near_duplicates, near_duplicates, similar_sets
from rows import ASCII_LOWER


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected(docs):
    sets = {d: shingles(t) for d, t in docs}
    top = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    top[a] = top[b] = min(top[a], top[b])
        if all(top[top[d]] == top[d] for d in top):
            break
    return {d: (len(sets[d]), top[d]) for d in sets}


def near_copies(seed, count=90):
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        if texts and rng.random() < 0.7:
            words = rng.choice(texts).split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"new{rng.randrange(50)}"
            texts.append(" ".join(words))
        else:
            shared = "a line that many texts share with each other word for word"
            texts.append(" ".join([shared] + [f"w{rng.randrange(400)}" for _ in range(rng.randrange(1, 80))]))
    return texts


@pytest.mark.parametrize("family", [1500, 7])
def test_equals_comparing_all_pairs(spark, monkeypatch, family):
    monkeypatch.setattr(jaccard_join, "FAMILY", family)
    odd = [None, "", " \n", "One two", "one TWO", "one two three four five", "É é", "é é", "x" * 3000, "a b c d e f " * 500]
    docs = list(enumerate([*odd, *near_copies(family)]))
    rows = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert len(rows) == len(docs)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected(docs)


def test_trie_equals_plain_overlap():
    rng = np.random.default_rng(4)
    base = [np.unique(rng.integers(0, 60, 30)) for _ in range(4)]
    sets = [np.unique(np.append(base[i % 4][rng.random(len(base[i % 4])) < 0.93], rng.integers(0, 60, i % 3))).astype(np.uint64)
            for i in range(80)]
    sizes = np.array([len(s) for s in sets])
    found = {tuple(sorted(p)) for p in similar_sets(sets, sizes)}
    assert found == {(i, j) for j in range(80) for i in range(j)
                     if 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j]))}


def test_components(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (70, 60), (80, 80)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {50: 50, 60: 50, 70: 50}


def test_repeated_rows_empty_table_and_other_columns(spark):
    docs = spark.createDataFrame([(3, "a b", 1), (3, "a b", 1), (None, "A b", 2), (9, "c", 3)], "doc_id long, text string, size int")
    assert sorted(r["component_id"] for r in near_duplicates(docs).collect()) == [3, 3, 3, 9]
    assert near_duplicates(docs.limit(0)).count() == 0
    assert drop_near_duplicates(docs.where("doc_id = 9")).collect() == docs.where("doc_id = 9").collect()


def test_similar_sets_show_enough_common_hashes():
    rng = np.random.default_rng(8)
    for _ in range(2000):
        both, a, b = rng.integers(1, 60), rng.integers(0, 12), rng.integers(0, 12)
        if 4 * both < 3 * (both + a + b):
            continue
        grams = rng.permutation(10_000)[:both + a + b]
        sets = [np.sort(grams[:both + a]), np.sort(np.concatenate([grams[:both], grams[both + a:]]))]
        shown, needed = zip(*(jaccard_join._small_part(np.array(len(s))) for s in sets))
        common = np.intersect1d(*(s[:n] for s, n in zip(sets, shown)))
        assert len(common) >= max(needed)


def test_only_texts_with_possible_partners_are_compared(spark):
    texts = [" ".join(f"t{i}w{j}" for j in range(100)) for i in range(40)]
    near = texts[0] + " one more word"
    docs = spark.createDataFrame([(t,) for t in [*texts, near, texts[5], None]], "text string")
    found = jaccard_join._partnered_nodes(docs, np.zeros(0, np.uint64), 3)
    _, names = jaccard_join._named([texts[0], near])
    assert {r["node"] for r in found.collect()} == set(names.view(np.int64).tolist())


def test_links_between_possible_partners_do_not_repeat(spark):
    """Near copies share many n-grams, which are counted in many groups; each link still comes once."""
    texts = [" ".join(f"t{i}w{j}" for j in range(200)) for i in range(20)]
    docs = spark.createDataFrame([(t + end,) for t in texts for end in ("", " more", " and more")], "text string")
    found = [tuple(r) for r in jaccard_join._partnered_nodes(docs, np.zeros(0, np.uint64), 16).collect()]
    assert len({node for node, _ in found}) == 60
    assert len(found) == len(set(found))


def test_memory_of_many_copies_grows_with_their_number():
    """A group of sets that are all similar is linked without a list of its pairs."""
    count = 1200
    sets = [np.append(np.arange(1, 20), 20 + i % 3).astype(np.uint64) for i in range(count)]
    tracemalloc.start()
    links = jaccard_join.connecting_links(np.arange(count), sets, np.full(count, 20))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(links) == count - 1
    assert peak < 8 * count * count


def test_sets_travel_whole_only_once(spark, monkeypatch):
    texts = [" ".join(f"t{i}w{j}" for j in range(300)) for i in range(30)]
    docs = list(enumerate([*texts, *(t + " more" for t in texts)]))
    packed = spark.sparkContext.accumulator(0)
    split_packed = jaccard_join.split_packed

    def counted(part, **columns):
        packed.add(sum(v.nbytes for v in columns.values()))
        return split_packed(part, **columns)

    monkeypatch.setattr(jaccard_join, "split_packed", counted)
    found = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i % 30 for i in range(60)}
    # Fewer than two 64-bit numbers for each n-gram, though every text has a near copy.
    assert 0 < packed.value < 16 * 60 * 300


def test_dropping_near_copies_keeps_one_of_each_group(spark):
    texts = [" ".join(f"t{i}w{j}" for j in range(60)) for i in range(6)]
    docs = list(enumerate([*texts, texts[0] + " more", texts[4] + " more", "more " + texts[4]]))
    left = drop_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left)) == docs[:6]
