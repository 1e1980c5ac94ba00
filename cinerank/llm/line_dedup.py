"""Removes lines that nearly repeat another line anywhere in the corpus.

Each line is a set of character 5-grams with a MinHash signature. All lines that agree in
a band of it are compared: a few lines pair by pair, many by a join that shares the work
along common 5-grams. Lines whose exact Jaccard similarity reaches the threshold are
joined, and of each connected group the first line stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.components import connected_components
from cinerank.llm.jaccard_join import connecting_links, in_blocks
from cinerank.llm.joins import small
from cinerank.llm.packing import split_packed, unpacked

CHARS = 5
SIMILARITY = 0.75
# A pair at the threshold shares a band with probability 0.992, one at 0.1 with 0.0002.
BANDS, BAND_ROWS = 18, 5
# Lines of a band up to which each pair of them is compared on its own.
FEW = 6
# Names of bands that one group holds in memory.
GROUP = 500_000
# Bytes of the sketch that is compared before the lines are, and the share of them that must be equal.
SKETCH, LIKELY = 32, 0.5
# Characters hashed at once, few enough for a processor's cache.
BLOCK = 1 << 15

_rng = np.random.default_rng(11)
_WEIGHTS = _rng.integers(1, 2**32, CHARS, dtype=np.uint32) | np.uint32(1)
_FACTORS = _rng.integers(1, 2**32, BANDS * BAND_ROWS, dtype=np.uint32) | np.uint32(1)
_PADDING = "\n" * (CHARS - 1)


def char_grams(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the 5-grams that start at each character of each line, and where each line starts."""
    chars = np.frombuffer((_PADDING.join(lines) + _PADDING).encode("utf-32-le", "surrogatepass"), np.uint32)
    hashes = np.zeros(len(chars) - CHARS + 1, np.uint32)
    for i in range(CHARS):
        hashes += chars[i:len(hashes) + i] * _WEIGHTS[i]
    hashes ^= hashes >> np.uint32(15)
    hashes *= np.uint32(0x85EBCA6B)
    hashes ^= hashes >> np.uint32(13)
    sizes = np.array([len(x) for x in lines])
    starts = np.cumsum(sizes + CHARS - 1) - sizes - CHARS + 1
    # What starts in the padding repeats the line's last 5-gram, which changes no set.
    for i in range(CHARS - 1):
        padded = starts + sizes + i
        hashes[padded[padded < len(hashes)]] = hashes[(starts + sizes - 1)[padded < len(hashes)]]
    return hashes, starts


def _blocks(lengths: pd.Series) -> Iterator[slice]:
    """Runs of lines, given by their lengths, with about ``BLOCK`` characters."""
    ends = np.cumsum(lengths.to_numpy()) // BLOCK
    cuts = [0, *(1 + np.flatnonzero(np.diff(ends))).tolist(), len(lengths)]
    return (slice(a, b) for a, b in zip(cuts, cuts[1:]) if a < b)


def signatures(lines: pd.Series, size: int) -> np.ndarray:
    """The first ``size`` MinHash values of each line."""
    found = np.zeros((size, len(lines)), np.uint32)
    for block in _blocks(lines.str.len()):
        hashes, starts = char_grams(lines.iloc[block].tolist())
        for i in range(size):
            found[i, block] = np.minimum.reduceat(hashes * _FACTORS[i], starts)
    return found


def _band_names(lines: pd.Series) -> np.ndarray:
    """A 64-bit name for each band of each line, line by line."""
    values = signatures(lines, BANDS * BAND_ROWS).reshape(BANDS, BAND_ROWS, len(lines)).astype(np.uint64)
    names = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(lines), 1)
    for i in range(BAND_ROWS):
        names = (names ^ (names >> np.uint64(29)) ^ values[:, i]) * np.uint64(0x9E3779B97F4A7C15)
    return (names ^ (names >> np.uint64(32))).T.ravel()


def _band_pairs(bands: np.ndarray, nodes: np.ndarray) -> pd.DataFrame:
    """What to compare: pairs ``a, b`` of the lines in small bands, and the lines ``a`` of each large band.

    A large band is named by its lines in ``family``, so that bands with the same lines are one.
    """
    order = np.lexsort((nodes, bands))
    bands, nodes = bands[order], nodes[order]
    new = np.concatenate([[True], (bands[1:] != bands[:-1]) | (nodes[1:] != nodes[:-1])])[:len(bands)]
    bands, nodes = bands[new], nodes[new]
    starts = np.flatnonzero(np.concatenate([[True], bands[1:] != bands[:-1]])[:len(bands)])
    sizes = np.diff(starts, append=len(bands))
    place = np.arange(len(bands)) - np.repeat(starts, sizes)
    held = np.repeat(sizes, sizes)
    pairs = [np.zeros((2, 0), np.uint64)]
    for step in range(1, FEW):
        later = np.flatnonzero((place >= step) & (held <= FEW))
        pairs.append(np.stack([nodes[later - step], nodes[later]]))
    a, b = np.unique(np.concatenate(pairs, 1), axis=1).view(np.int64)
    many = held > FEW
    mixed = (nodes ^ (nodes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    names = np.add.reduceat(mixed * mixed, starts) if len(starts) else mixed
    return pd.concat([pd.DataFrame({"a": a, "b": b, "family": None}), pd.DataFrame({
        "a": nodes[many].view(np.int64), "b": None, "family": np.repeat(names, sizes)[many].view(np.int64)})]) \
        .astype({"b": "Int64", "family": "Int64"})


def _candidates(lines: DataFrame) -> DataFrame:
    """``a, b, family``: all lines that share a band, as ``_band_pairs`` has them."""
    # More lines make more groups, not larger ones.
    parts = 1 + lines.count() * BANDS // GROUP

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.drop_duplicates("node")
            bands = _band_names(batch["line"])
            yield split_packed((bands >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), band=bands,
                               node=np.repeat(batch["node"].to_numpy().astype(np.int64), BANDS))

    def pair(group: pd.DataFrame) -> pd.DataFrame:
        return _band_pairs(unpacked(group["band"], np.uint64), unpacked(group["node"], np.uint64))

    return lines.select("node", "line").mapInPandas(deal, "part int, band binary, node binary") \
        .groupBy("part").applyInPandas(pair, "a long, b long, family long").distinct()


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch = batch.drop_duplicates("node")
        yield batch[["node"]].assign(sketch=[x.tobytes() for x in signatures(batch["line"], SKETCH).T.astype(np.uint8)])


def _likely(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs whose sketches do not rule out that they are similar."""
    for batch in batches:
        one, other = (np.frombuffer(b"".join(batch[c]), np.uint8).reshape(-1, SKETCH) for c in ("sketch_a", "sketch_b"))
        yield batch.loc[(one == other).mean(1) >= LIKELY, ["a", "b"]]


def _line_grams(lines: pd.Series) -> np.ndarray:
    """Distinct 5-grams of each line, below the number of the line."""
    hashes, starts = char_grams(lines.tolist())
    line = np.repeat(np.arange(len(lines), dtype=np.uint64), np.diff(starts, append=len(hashes)))
    found = np.sort(line << np.uint64(32) | hashes)
    return found[np.concatenate([[True], found[1:] != found[:-1]])]


def _similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs whose sets of 5-grams have the exact Jaccard similarity."""
    for batch in batches:
        one, other = batch["line_a"].tolist(), batch["line_b"].tolist()
        similar = np.zeros(len(batch), bool)
        for block in _blocks(batch["line_a"].str.len() + batch["line_b"].str.len()):
            hashes, starts = char_grams(one[block] + other[block])
            # A 5-gram is numbered by its pair, its hash and, in the last bit, its line: sorted, shared ones are neighbours.
            pair = np.arange(len(starts) // 2, dtype=np.uint64) << np.uint64(33)
            found = np.repeat(np.concatenate([pair, pair | np.uint64(1)]), np.diff(starts, append=len(hashes)))
            found = np.sort(found | hashes.astype(np.uint64) << np.uint64(1))
            found = found[np.concatenate([[True], found[1:] != found[:-1]])]
            begins = np.searchsorted(found, pair)
            total = np.diff(begins, append=len(found))
            common = np.add.reduceat(np.append(found[1:] ^ found[:-1] == 1, False), begins, dtype=np.int64)
            similar[block] = common >= SIMILARITY * (total - common)
        yield batch.loc[similar, ["a", "b"]]


def _similar_in_family(group: pd.DataFrame) -> pd.DataFrame:
    """Links that connect all similar lines of a large band."""
    found = _line_grams(group["line"])
    line = (found >> np.uint64(32)).astype(np.int64)
    _, which, counts = np.unique(found & np.uint64(0xFFFFFFFF), return_inverse=True, return_counts=True)
    # Rare 5-grams come first in the order; those of a single line cannot be shared.
    rank = np.argsort(np.argsort(counts, kind="stable")).astype(np.uint64)[which]
    sizes = np.bincount(line, minlength=len(group))
    shared = counts[which] > 1
    held = np.bincount(line[shared], minlength=len(group))
    order = np.lexsort((rank[shared], line[shared]))
    sets = np.split(rank[shared][order], np.cumsum(held)[:-1])
    linkable = np.flatnonzero((held > 0) & (held >= SIMILARITY * sizes))
    if not len(linkable):
        return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
    return connecting_links(group["node"].to_numpy()[linkable], [sets[i] for i in linkable], sizes[linkable])


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_lines, n_dropped, text`` for every row of ``docs``, without lines that repeat an earlier one.

    Lines end at a line feed; blank ones always stay. The line that stays is the first in
    the order of ``doc_id`` and place; rows that share an id, also a null one, are treated
    as one document, so a place is dropped from all of them. Null stays null, with no lines.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    lines = texts.select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line")) \
        .where(F.trim("line") != "").withColumn("node", F.xxhash64("line"))
    candidates = _candidates(lines).checkpoint()
    pairs = candidates.where(F.col("family").isNull()).select("a", "b")

    def ends(pairs: DataFrame) -> DataFrame:
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().checkpoint()
        return lines.join(small(nodes), "node", "left_semi").select("node", "line")

    def with_both(pairs: DataFrame, named: DataFrame, column: str) -> DataFrame:
        one, other = (named.select(F.col("node").alias(end), F.col(column).alias(f"{column}_{end}")) for end in "ab")
        return pairs.join(one, "a").join(other, "b")

    # Most candidates differ; their short sketches show it, so only few lines travel as text.
    sketches = ends(pairs).mapInPandas(_sketch, "node long, sketch binary").dropDuplicates(["node"]).checkpoint()
    likely = with_both(pairs, sketches, "sketch").mapInPandas(_likely, "a long, b long").checkpoint()
    likely_lines = ends(likely).dropDuplicates(["node"]).checkpoint()
    links = with_both(likely, likely_lines, "line").mapInPandas(_similar, "a long, b long")

    members = candidates.where(F.col("family").isNotNull()).select(F.col("a").alias("node"), "family")
    member_lines = lines.join(small(members.select("node").distinct()), "node", "left_semi") \
        .select("node", "line").dropDuplicates(["node"])
    more = in_blocks(members, "family").join(member_lines, "node").groupBy("family", "low", "high") \
        .applyInPandas(_similar_in_family, "a long, b long")
    groups = connected_components(links.unionByName(more))

    # Only lines that occur again or have a similar one can be dropped.
    placed = lines.select("doc_id", "place", "node").join(groups, "node", "left") \
        .select("doc_id", "place", F.coalesce("component", "node").alias("group")).checkpoint()
    first = placed.groupBy("group").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count(F.lit(1)).alias("n")) \
        .where("n > 1")
    dropped = placed.join(first, "group").where(~F.struct("doc_id", "place").eqNullSafe(F.col("first"))) \
        .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("place").alias("dropped")).checkpoint()
    rest = F.filter(F.split("text", "\n"), lambda _, i: ~F.coalesce(F.array_contains("dropped", i), F.lit(False)))
    return texts.join(small(dropped), F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")).alias("text"))
