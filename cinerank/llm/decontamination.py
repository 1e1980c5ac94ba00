"""Benchmark decontamination by winnowing.

Of every run of consecutive k-gram hashes the smallest is kept as a fingerprint. On
the benchmark's side these runs start at every word; on the documents' side they slide
by a few words at once, just narrow enough that every shared window holds a whole run.
Joining the fingerprints therefore finds every shared window; the hits are then
extended to whole windows and compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.joins import small
from cinerank.llm.words import count_words, let, words

WINDOW = 10
# Words handled at once, which bounds the arrays built for very long texts.
BLOCK = 1000
# A selected hash and its place share one long: the upper bits hold the hash.
PLACE_BITS = 12


def _windows(items: DataFrame, size: int) -> DataFrame:
    """``window, item_ids``: each distinct run of ``size`` words and the items that hold it."""
    runs = let(F.col("words"), lambda w: F.transform(
        F.sequence(F.lit(1), F.size(w) - size + 1), lambda i: F.array_join(F.slice(w, i, size), " ")))
    return items.where((F.size("words") == size) if size < WINDOW else (F.size("words") >= size)) \
        .select("item_id", F.explode(runs).alias("window")) \
        .groupBy("window").agg(F.collect_set("item_id").alias("item_ids"))


def _shape(size: int) -> tuple[int, int]:
    """For shared windows of ``size`` words: words in a k-gram, k-grams in a winnowing window."""
    gram = min(4, size)
    return gram, min(3, size - gram + 1)


def _winnow(tokens: Column, size: int, step: int) -> Column:
    """Packed hash and 0-based place of the smallest k-gram hash of each window, which slides by ``step`` words."""
    gram, grams = _shape(size)

    def packed(place: Column) -> Column:
        hashed = F.xxhash64(*[F.get(tokens, place + j) for j in range(gram)])
        return F.shiftleft(F.shiftright(hashed, PLACE_BITS), PLACE_BITS).bitwiseOR(place.cast("long"))

    def smallest(start: Column) -> Column:
        places = [packed(start + i) for i in range(grams)]
        return F.least(*places) if grams > 1 else places[0]

    return F.transform(F.sequence(F.lit(0), F.size(tokens) - gram - grams + 1, F.lit(step)), smallest)


def _blocks(texts: DataFrame, size: int) -> DataFrame:
    """``doc_id, block``: overlapping blocks of words (``start, words``) that hold every window whole."""
    blocks = let(F.col("words"), lambda w: F.when(F.size(w) >= size, F.transform(
        F.sequence(F.lit(0), F.size(w) - size, F.lit(BLOCK)),
        lambda s: F.struct(s.alias("start"), F.slice(w, s + 1, BLOCK + size - 1).alias("words")))))
    return texts.select("doc_id", F.explode(blocks).alias("block"))


def _hits(docs: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """``doc_id, place, size, item_ids``: every place where a document holds a benchmark window of ``size`` words."""
    windows = _windows(items, size).checkpoint()
    prints = small(windows.select(F.explode(_winnow(F.split("window", " "), size, 1)).alias("packed"))
                    .select(F.shiftright("packed", PLACE_BITS).alias("print")).distinct().checkpoint())
    # The widest step with which every window of ``size`` words still holds a whole winnowing window.
    gram, grams = _shape(size)
    step = size - gram - grams + 2

    # Few documents share a fingerprint at all; only for those are the words around it looked up.
    touched = _blocks(_tokens(docs), size) \
        .select("doc_id", F.explode(_winnow(F.col("block.words"), size, step)).alias("packed")) \
        .select("doc_id", F.shiftright("packed", PLACE_BITS).alias("print")) \
        .join(prints, "print", "left_semi").select(F.col("doc_id").alias("_id")).distinct().checkpoint()
    suspects = _tokens(docs.join(small(touched), F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi"))

    def around(packed: Column) -> Column:
        place = packed.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")
        before = F.least(place, F.lit(size - gram))
        return F.struct(F.shiftright(packed, PLACE_BITS).alias("print"),
                        (F.col("block.start") + place - before).alias("start"),
                        F.slice("block.words", place - before + 1, before + size).alias("near"))

    near = _blocks(suspects, size) \
        .select("doc_id", F.explode(F.transform(_winnow(F.col("block.words"), size, step), around)).alias("hit")) \
        .select("doc_id", "hit.*").join(prints, "print", "left_semi")
    spans = let(F.col("near"), lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - size), lambda i: F.struct(
        (F.col("start") + i).alias("place"), F.array_join(F.slice(w, i + 1, size), " ").alias("window"))))
    return near.where(F.size("near") >= size).select("doc_id", F.explode(spans).alias("span")) \
        .select("doc_id", "span.*").distinct().join(windows, "window") \
        .select("doc_id", "place", F.lit(size).alias("size"), "item_ids")


def _tokens(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", words(F.col("text")).alias("words"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``doc_id, n_hit, item_ids`` of each document that shares a window with the benchmark.

    A window is ten consecutive words of an item; an item with fewer words is one
    window, an item without words has none. ``n_hit`` counts the document's words
    inside any shared window. Null texts have no words. Rows sharing an id, also a
    null one, count as one document; items without an id are ignored. Either table
    may be empty.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item_id"), words(F.col(item_text_col)).alias("words")) \
        .where(F.col("item_id").isNotNull() & (F.size("words") > 0)).checkpoint()
    sizes = [r[0] for r in items.select(F.least(F.size("words"), F.lit(WINDOW))).distinct().collect()]
    hits = None
    for size in sorted(sizes) or [WINDOW]:
        found = _hits(texts, items, size)
        hits = found if hits is None else hits.unionByName(found)
    places = F.flatten(F.transform("spans", lambda s: F.sequence(s["place"], s["place"] + s["size"] - 1)))
    return hits.groupBy("doc_id") \
        .agg(F.collect_set(F.struct("place", "size")).alias("spans"), F.collect_set("item_ids").alias("item_sets")) \
        .select("doc_id", F.size(F.array_distinct(places)).alias("n_hit"),
                F.array_distinct(F.flatten("item_sets")).alias("item_ids"))


def contamination_report(docs: DataFrame, benchmark: DataFrame, **columns: str) -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids`` for every row of ``docs``, clean ones with no hits."""
    found = find_contamination(docs, benchmark, **columns).withColumnRenamed("doc_id", "_id")
    sizes = docs.select(F.col(columns.get("id_col", "doc_id")).alias("doc_id"),
                        count_words(F.col(columns.get("text_col", "text"))).alias("n_words"))
    return sizes.join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left") \
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), "item_ids")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **columns: str) -> DataFrame:
    """The rows of ``docs`` that share no window with the benchmark, with all their columns.

    Each row is judged by its own text, also where ids are null or repeated. Rows without
    text stay. The columns of ``docs`` may have any names.
    """
    text = docs[columns.get("text_col", "text")]
    named = docs.select(F.struct("*").alias("row"), text.alias("text"), F.xxhash64(text).alias("key"))
    found = find_contamination(named, benchmark, **columns | {"id_col": "key", "text_col": "text"})
    return named.join(found, F.col("key") == F.col("doc_id"), "left_anti").select("row.*")
