"""Exact near-duplicate detection: documents whose sets of word n-grams are similar.

1. Every document becomes a set of hashed n-grams; equal sets are one node.
2. Similar sets share several of their smallest hashes. Only those are dealt over
   partitions, to count the nodes that hold each; a node that shares too few has no partner.
3. Put in one global order, rare ones first, similar sets share one of the first few of
   these hashes, which gathers them into families.
4. Only sets of families travel whole, once. Those of a family form a trie. Every set walks it once: the overlap along a common
   beginning is counted once for all sets below, and a branch ends where the n-grams that
   remain cannot reach the required overlap.

N-grams and sets are named by 64-bit hashes. Hashes travel as packed arrays, a few large
rows for each task instead of one row for each n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.components import connected_components
from cinerank.llm.joins import keep_marked, small
from cinerank.llm.packing import split_packed, unpacked

WORDS = 5
# Two sets are similar when SHARED * overlap >= TOTAL * (size + size): a Jaccard similarity of 3/4.
SHARED, TOTAL = 7, 3
# The most frequent n-grams, which are last in the order whatever their exact counts.
FREQUENT = 100_000
# Occurrences within one batch from which an n-gram may count as frequent.
REPEATED = 8
# Documents hashed at once, and bytes of a text hashed at once.
ROWS, BYTES = 2000, 1 << 20
# N-grams that one group holds in memory while they are counted or put in order.
GROUP = 500_000
# Sets of a family that one task compares with as many others.
FAMILY = 1500
# Bytes of the table that says which n-grams the sets hold that walk the trie together.
TABLE = 1 << 24

_MULTIPLIER = 0x9E3779B97F4A7C17
_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]
_CODES[_BLANK] = 0


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd number modulo 2**64, as many as were asked for."""

    def __init__(self, base: int):
        self.base, self.known = base, np.ones(1, np.uint64)

    def upto(self, count: int) -> np.ndarray:
        while len(self.known) < count:
            step = np.uint64(pow(self.base, len(self.known), 2**64))
            self.known = np.concatenate([self.known, self.known * step])
        return self.known[:count]


_UP, _DOWN = _Powers(_MULTIPLIER), _Powers(pow(_MULTIPLIER, -1, 2**64))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word between ASCII white space, A-Z lower-cased."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    blank = _BLANK[data]
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]])) if len(data) else np.zeros(0, np.int64)
    parts = []
    firsts = np.flatnonzero(np.diff(starts // BYTES, prepend=-1))
    for first, last in zip(firsts, [*firsts[1:], len(starts)]):
        begin, end = starts[first], starts[last] if last < len(starts) else len(data)
        own = starts[first:last] - begin
        parts.append(np.add.reduceat(_CODES[data[begin:end]] * _UP.upto(end - begin), own) * _DOWN.upto(end - begin)[own])
    return _mixed(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``WORDS`` words; a shorter text is one run."""
    hashes = word_hashes(text or "")
    width = min(WORDS, len(hashes))
    if not width:
        return hashes
    runs = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        runs = _mixed(runs) + hashes[i:len(hashes) - width + 1 + i]
    return np.unique(_mixed(runs))


def _named(texts: pd.Series) -> tuple[list[np.ndarray], np.ndarray]:
    """The set of each text, and a hash that names it."""
    sets = [shingle_set(t) for t in texts]
    names = [_mixed(np.array([len(s)], np.uint64) + np.bitwise_xor.reduce(_mixed(s + np.uint64(1))))[0] if len(s) else 0
             for s in sets]
    return sets, np.array(names, np.uint64)


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            yield batch.iloc[start:start + ROWS]


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each document, and one for each n-gram that many documents of the batch hold."""
    for batch in _parts(batches):
        sets, names = _named(batch["text"])
        yield pd.DataFrame({"doc_id": batch["doc_id"].array, "size": [len(s) for s in sets],
                            "node": names.view(np.int64), "gram": None, "text_key": batch["text_key"].array})
        grams, counts = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
        often = counts >= REPEATED
        yield pd.DataFrame({"doc_id": None, "size": counts[often], "node": None, "gram": grams[often].view(np.int64),
                            "text_key": None})


def _small_part(size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many of its smallest hashes a set of this size shows, and how many of them a similar set shows too.

    Of two similar sets, at most ``size - ceil(3/4 size)`` n-grams of each are not shared. So the
    ``s`` smallest shared ones are among the first ``size - ceil(3/4 size) + s`` of both, and the
    smaller set, of at least 3/4 of the size, still shows an eighth of its own size more.
    """
    least = (3 * size + 3) // 4
    return size - least + (size + 7) // 8, (least + 7) // 8


def _partnered_nodes(texts: DataFrame, frequent: np.ndarray, parts: int) -> DataFrame:
    """``node, partner`` of each set whose smallest hashes do not rule out a similar one.

    Partners connect each set with all similar ones, and with some others; one of them is its own.

    Of the hashes that a set shows, those that others show too are put in one global order, rare
    ones first. A similar set shares ``needed`` of them, so one of the two sets' first
    ``shared - needed + 1`` is the same. A set with fewer shared ones has no partner.
    """
    last = np.uint64(63 << 58)

    def place(names: np.ndarray) -> np.ndarray:
        return (_mixed(names) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _parts(batches):
            sets, names = _named(batch["text"])
            nodes, firsts = np.unique(names, return_index=True)
            shown, needed = _small_part(np.array([len(sets[i]) for i in firsts], np.int64))
            grams = np.concatenate([*(sets[i][:n] for i, n in zip(firsts, shown)), np.zeros(0, np.uint64)])
            owner = np.repeat(np.arange(len(nodes)), shown)
            # Frequent n-grams count as shared, without a look at who else holds them, and are last in the order.
            often = np.isin(grams, frequent)
            needed = needed - np.bincount(owner[often], minlength=len(nodes))
            rare, mixed = owner[~often], _mixed(grams[~often])
            yield split_packed((mixed >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32),
                               keys=mixed.astype(np.uint32), nodes=nodes[rare]).assign(ranks=None, needed=None)
            grams, owner = grams[often], owner[often]
            first = np.arange(len(owner)) - np.searchsorted(owner, owner) <= -needed[owner]
            grams, owner = grams[first], owner[first]
            yield split_packed(place(nodes[owner]), nodes=nodes[owner], ranks=last | (grams >> np.uint64(6))) \
                .assign(keys=None, needed=None)
            filled = shown > 0
            yield split_packed(place(nodes[filled]), nodes=nodes[filled], needed=needed[filled].astype(np.int32)) \
                .assign(keys=None, ranks=None)

    def count(group: pd.DataFrame) -> pd.DataFrame:
        whole = group["keys"].isna()
        keys, nodes = unpacked(group["keys"][~whole], np.uint32), unpacked(group["nodes"][~whole], np.uint64)
        keys, nodes = _distinct(keys, nodes)
        _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        holders = counts[which]
        keys, nodes, holders = keys[holders > 1], nodes[holders > 1], holders[holders > 1]
        # The upper bits hold how frequent an n-gram is, so numbers sort in the global order.
        ranks = (np.ceil(np.log2(holders)).astype(np.uint64) << np.uint64(58)) | np.uint64(int(group["part"].iloc[0]) << 32) | keys
        found = split_packed(place(nodes), nodes=nodes, ranks=ranks).assign(needed=None)
        return pd.concat([found, group.loc[whole, found.columns]])

    def lead(group: pd.DataFrame) -> pd.DataFrame:
        whole = group["ranks"].isna()
        every, firsts = np.unique(unpacked(group["nodes"][whole], np.uint64), return_index=True)
        needed = unpacked(group["needed"][whole], np.int32)[firsts]
        nodes, ranks = _distinct(unpacked(group["nodes"][~whole], np.uint64), unpacked(group["ranks"][~whole], np.uint64))
        which = np.searchsorted(every, nodes)
        shared = np.bincount(which[ranks < last], minlength=len(every))
        leading = np.arange(len(nodes)) - np.searchsorted(nodes, nodes) <= (shared - needed)[which]
        ranks, nodes = _distinct(ranks[leading], nodes[leading])
        # Nodes of this group are linked here, so that only one of them travels for each n-gram.
        new, a, b = _to_first(ranks, nodes)
        return pd.concat([
            split_packed(place(ranks[new]), ranks=ranks[new], a=nodes[new]).assign(b=None),
            pd.DataFrame({"part": group["part"].iloc[:1].array, "ranks": None, "a": [a.tobytes()], "b": [b.tobytes()]})])

    def link(group: pd.DataFrame) -> pd.DataFrame:
        linked = group["ranks"].isna()
        _, a, b = _to_first(*_distinct(unpacked(group["ranks"][~linked], np.uint64), unpacked(group["a"][~linked], np.uint64)))
        b = np.concatenate([b, unpacked(group["b"][linked], np.uint64)])
        a, b = _distinct(np.concatenate([a, unpacked(group["a"][linked], np.uint64), b]), np.concatenate([b, b]))
        return split_packed(place(a), a=a, b=b)

    def unite(group: pd.DataFrame) -> pd.DataFrame:
        # Similar sets share many n-grams, and each of them gave the same link.
        a, b = _distinct(unpacked(group["a"], np.uint64), unpacked(group["b"], np.uint64))
        return pd.DataFrame({"node": a.view(np.int64), "partner": b.view(np.int64)})

    return texts.mapInPandas(deal, "part int, keys binary, nodes binary, ranks binary, needed binary") \
        .groupBy("part").applyInPandas(count, "part int, nodes binary, ranks binary, needed binary") \
        .groupBy("part").applyInPandas(lead, "part int, ranks binary, a binary, b binary") \
        .groupBy("part").applyInPandas(link, "part int, a binary, b binary") \
        .groupBy("part").applyInPandas(unite, "node long, partner long")


def _distinct(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of two arrays in order."""
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    new = np.ones(len(first), bool)
    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    return first[new], second[new]


def _to_first(ranks: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each n-gram begins in the ordered ``ranks``, and links from its other nodes to its first one."""
    new = np.ones(len(ranks), bool)
    new[1:] = ranks[1:] != ranks[:-1]
    hubs = nodes[new][np.cumsum(new) - 1]
    return new, nodes[~new], hubs[~new]


def _whole_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``node, size, grams`` of the texts' sets, packed; equal ones of a task once."""
    seen = np.zeros(0, np.uint64)
    for batch in _parts(batches):
        sets, names = _named(batch["text"])
        nodes, firsts = np.unique(names, return_index=True)
        new = ~np.isin(nodes, seen)
        seen = np.concatenate([seen, nodes[new]])
        yield pd.DataFrame({"node": nodes[new].view(np.int64), "size": [len(sets[i]) for i in firsts[new]],
                            "grams": [sets[i].tobytes() for i in firsts[new]]})


def similar_sets(sets: list[np.ndarray], sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of similar sets. Each set is sorted; ``sizes`` also count n-grams that no other set holds."""
    return ((i, j) for i, others in _with_similar(sets, sizes) for j in others)


def _with_similar(sets: list[np.ndarray], sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The pairs of ``similar_sets``, many at once: a set and others that are similar to it."""
    order = np.array(sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes()))
    ends = np.cumsum([len(sets[i]) for i in order])
    grams, local = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    paths = np.split(local, ends[:-1])
    held = np.array([len(p) for p in paths])
    sizes = sizes[order].astype(np.int64)
    width = max(1, TABLE // max(1, len(grams)))
    for begin in range(0, len(order), width):
        walkers = np.arange(begin, min(begin + width, len(order)))
        holds = np.zeros((len(grams), len(walkers)), np.uint8)
        for w in walkers:
            holds[paths[w], w - begin] = 1
        stack = [(0, int(walkers[-1]), 0, walkers, np.zeros(len(walkers), np.int64))]
        while stack:
            low, high, depth, active, overlap = stack.pop()
            keep = active > low
            active, overlap = active[keep], overlap[keep]
            if low >= high or not len(active):
                continue
            first, last = paths[low], paths[high - 1]
            common = min(len(first), len(last))
            differ = np.flatnonzero(first[depth:common] != last[depth:common])
            stop = depth + int(differ[0]) if len(differ) else common
            overlap = overlap + holds[first[depth:stop]].sum(0, dtype=np.int64)[active - begin]
            reach = overlap + np.minimum(held[low:high].max() - stop, held[active] - overlap)
            keep = SHARED * reach >= TOTAL * (sizes[active] + sizes[low:high].min())
            active, overlap = active[keep], overlap[keep]
            while low < high and held[low] == stop:
                alike = SHARED * overlap >= TOTAL * (sizes[active] + sizes[low])
                yield order[low], order[active[alike & (active > low)]]
                low += 1
            if low < high and len(active):
                branches = np.array([paths[i][stop] for i in range(low, high)])
                cuts = [low, *(low + 1 + np.flatnonzero(np.diff(branches))).tolist(), high]
                stack += [(a, b, stop, active, overlap) for a, b in zip(cuts, cuts[1:])]


def connecting_links(nodes: np.ndarray, sets: list[np.ndarray], sizes: np.ndarray) -> pd.DataFrame:
    """``a, b``: links that connect all similar sets, one for each set at most; see ``similar_sets``."""
    top = np.arange(len(nodes))
    # Pairs are linked as they are found: in a group of copies there are far more of them than sets.
    for i, others in _with_similar(sets, sizes):
        joined = top[others]
        joined = joined[joined != top[i]]
        if len(joined):
            top[np.isin(top, joined)] = top[i]
    linked = top != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[linked], "b": nodes[top[linked]]})


def _link(group: pd.DataFrame) -> pd.DataFrame:
    """Links between the similar sets of a group. N-grams of a single set are left out, the others go rare ones first."""
    group = group.drop_duplicates("node")
    nodes, sizes = group["node"].to_numpy(), group["size"].to_numpy()
    _, local, counts = np.unique(unpacked(group["grams"], np.uint64), return_inverse=True, return_counts=True)
    ranks = np.empty(len(counts), np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)
    sets = [np.sort(ranks[s[counts[s] > 1]]) for s in np.split(local, np.cumsum(sizes)[:-1])]
    linkable = np.flatnonzero(4 * np.array([len(s) for s in sets]) >= 3 * sizes)
    if len(linkable) < 2:
        return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
    return connecting_links(nodes[linkable], [sets[i] for i in linkable], sizes[linkable])


def in_blocks(members: DataFrame, family: str, size: int = FAMILY) -> DataFrame:
    """``members`` (``node`` and the name of its family) once for each pair of blocks to compare, ``low`` and ``high``.

    A family of up to ``size`` nodes is one block. Any two nodes of a larger one meet in some pair of blocks.
    """
    blocks = members.groupBy(family).agg(F.ceil(F.count(F.lit(1)) / size).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    return members.join(blocks, family).withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("blocks", "own", "other")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that similar documents lead to, the document's
    own included. Texts without words, and null, have no n-grams and no links. Repeated
    rows each get a row. A null id is never the smallest unless all ids of its component
    are null. Ids are 64-bit integers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                        F.xxhash64(text_col).alias("text_key"))
    described = texts.mapInPandas(_describe, "doc_id long, size long, node long, gram long, text_key long").checkpoint()
    rows = described.where(F.col("gram").isNull()).select("doc_id", "size", F.when(F.col("size") > 0, F.col("node")).alias("node"))
    often = described.where(F.col("gram").isNotNull()).groupBy("gram").agg(F.sum("size").alias("n")) \
        .orderBy(F.desc("n"), "gram").limit(FREQUENT).select("gram").collect()
    frequent = np.array([r[0] for r in often], np.int64).view(np.uint64)

    # More documents make more groups, not larger ones.
    total = rows.agg(F.sum("size")).first()[0] or 0
    partnered = _partnered_nodes(texts.select("text"), frequent, 1 + 3 * total // (8 * GROUP))
    families = connected_components(partnered.toDF("a", "b"))
    members = in_blocks(families, "component").checkpoint()
    # One text stands for all with the same set.
    chosen = described.where("size > 0 and gram is null").join(families, "node").groupBy("node").agg(F.min("text_key").alias("text_key")) \
        .select("text_key").checkpoint()
    links = texts.join(small(chosen), "text_key", "left_semi").select("text") \
        .mapInPandas(_whole_sets, "node long, size long, grams binary").join(small(members), "node") \
        .groupBy("component", "low", "high").applyInPandas(_link, "a long, b long")
    linked = connected_components(links).withColumnRenamed("component", "linked")

    placed = rows.join(linked, "node", "left").withColumn("linked", F.coalesce("linked", "node"))
    smallest = placed.where(F.col("linked").isNotNull()).groupBy("linked").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "linked", "left") \
        .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of similar documents, that with the smallest id, with all its columns.

    Ids may be repeated or null; a null id stays only when the whole group has none.
    """
    text_key = F.xxhash64(F.coalesce(docs[text_col], F.lit("")))
    rows = docs.select(docs[id_col].alias("_id"), text_key.alias("_text"), docs[text_col].alias("text")) \
        .withColumn("_row", F.xxhash64(F.col("_id").isNull(), "_id", "_text"))
    groups = near_duplicates(rows, "_row").select(F.col("doc_id").alias("_row"), "component_id").distinct()
    placed = rows.drop("text").join(groups, "_row").checkpoint()
    place = F.struct(F.col("_id").isNull(), "_id", "_text")
    first = placed.groupBy("component_id").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    marked = placed.join(small(first), "component_id").select("_id", "_text", place.eqNullSafe(F.col("first")).alias("kept"))
    return keep_marked(docs, marked, id_col, text_key)
