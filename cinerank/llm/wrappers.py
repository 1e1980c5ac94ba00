"""Main text of web pages by wrapper induction.

The elements of a page that hold text form a tree; only a run of paragraphs, list items
or the like is one node. The trees of a host's pages are aligned with its most frequent one
by simple tree matching. Nodes whose text is the same on most pages are constant. The part
of the tree that holds all text that varies is the content, without sections in which
nothing varies; a constant heading or paragraph beside text that varies belongs to it. An
``article`` or ``main`` with such text narrows it down, since menus and advertisements may
vary as well.
"""

from __future__ import annotations

import hashlib
import json
import sys
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.joins import small

INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q ruby s samp small span strike "
             "strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text, and words in class, id or role that hint at the same.
ASIDE = set("head nav footer aside form script style noscript template iframe button select textarea svg object dialog".split())
ASIDE_NAMES = set("ad ads advert advertisement banner comment comments cookie cookies disqus footer masthead menu modal nav "
                  "navbar navigation newsletter notice popup promo related share sidebar social sponsor sponsored "
                  "subscribe widget".split())
MAIN = ("article", "main")
# Stands in the name of a node between its tag and such hints.
HINT = "?"
# Elements that hold sections rather than text.
CONTAINERS = {"html", "body", "article", "main", "section", "div", "table", "tbody", "tr", "td", "center", ""}
# Elements that end an open paragraph or item of the same kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}


class PageTree(HTMLParser):
    """``nodes`` are ``(parent, name)``; ``blocks`` are ``(node, text)`` in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes, self.known = [(-1, "")], {}
        # Tag, node, whether its text is skipped, and whether it stands in an article, of each open element.
        self.open: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
        self.count = Counter([""])
        self.blocks: list[tuple[int, str]] = []
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()
        self.drop_empty()

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.blocks.append((self.open[-1][1], text))
        self.text = []

    def drop_empty(self) -> None:
        """Leave out nodes without any text in them."""
        held = {0, *(node for node, _ in self.blocks)}
        for i in range(len(self.nodes) - 1, 0, -1):
            if i in held:
                held.add(self.nodes[i][0])
        place = {node: i for i, node in enumerate(sorted(held))}
        self.nodes = [(place.get(self.nodes[i][0], -1), self.nodes[i][1]) for i in place]
        self.blocks = [(place[node], text) for node, text in self.blocks]

    def end_element(self) -> str:
        tag = self.open.pop()[0]
        self.count[tag] -= 1
        return tag

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE:
            if tag == "br":
                self.text.append(" ")
            return
        self.end_block()
        ends = {"p"} | ENDS.get(tag, set())
        while self.open[-1][0] in ends:
            self.end_element()
        if tag in EMPTY:
            return
        hints = {w.strip("0123456789") for k, v in attrs if k in ("class", "id", "role") and v for w in v.lower().split()
                 if not ASIDE_NAMES.isdisjoint(w.replace("_", "-").split("-"))}
        _, parent, skipped, inside = self.open[-1]
        skipped = skipped or tag in ASIDE or tag == "header" and not inside
        name = tag + HINT + " ".join(sorted(hints)) if hints and tag not in ("html", "body", *MAIN) else tag
        node = parent
        if not skipped:
            node = len(self.nodes) if tag in CONTAINERS else self.known.setdefault((parent, name), len(self.nodes))
            if node == len(self.nodes):
                self.nodes.append((parent, name))
        self.open.append((tag, node, skipped, inside or tag in MAIN))
        self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE or not self.count[tag]:
            return
        self.end_block()
        while self.end_element() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.text.append(data)


def node_texts(blocks: list[tuple[int, str]]) -> list[dict]:
    """For each node with text a digest of all its text on the page, and its length."""
    texts: dict[int, list[str]] = {}
    for node, text in blocks:
        texts.setdefault(node, []).append(text)
    return [{"node": node, "chars": sum(map(len, found)), "digest": int.from_bytes(
        hashlib.blake2b("\n".join(found).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)}
        for node, found in texts.items()]


def _children(tree: list) -> list[list[int]]:
    found = [[] for _ in tree]
    for i, (parent, _) in enumerate(tree):
        if parent >= 0:
            found[parent].append(i)
    return found


def _shapes(tree: list, below: list[list[int]], known: dict[tuple, int]) -> list[int]:
    """A number for each node, the same for nodes with equal names and equal trees below them."""
    found = [0] * len(tree)
    for i in range(len(tree) - 1, -1, -1):
        found[i] = known.setdefault((tree[i][1], *(found[c] for c in below[i])), len(known))
    return found


def match_trees(one: list, other: list) -> dict[int, int]:
    """Simple tree matching: the largest ordered alignment of equally named nodes, as ``{node of one: node of other}``."""
    if one == other:
        return {i: i for i in range(len(one))}
    below_one, below_other, known = _children(one), _children(other), {}
    shape_one, shape_other = _shapes(one, below_one, known), _shapes(other, below_other, known)
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 1000 + 2 * len(one)))

    def match(a: int, b: int) -> list[tuple[int, int]]:
        rows, columns = below_one[a], below_other[b]
        found = [(a, b)]
        # Equal trees at either end always belong to a largest alignment.
        first, last = 0, 0
        shortest = min(len(rows), len(columns))
        while first < shortest and shape_one[rows[first]] == shape_other[columns[first]]:
            found += match(rows[first], columns[first])
            first += 1
        while last < shortest - first and shape_one[rows[-1 - last]] == shape_other[columns[-1 - last]]:
            found += match(rows[-1 - last], columns[-1 - last])
            last += 1
        rows, columns = rows[first:len(rows) - last], columns[first:len(columns) - last]
        above: list[list] = [[] for _ in range(len(columns) + 1)]
        for x in rows:
            best: list[list] = [[]]
            for j, y in enumerate(columns):
                options = [above[j + 1], best[j]]
                if one[x][1] == other[y][1]:
                    options.append(above[j] + match(x, y))
                best.append(max(options, key=len))
            above = best
        return found + above[-1]

    return dict(match(0, 0))


def _sums(tree: list, chars: dict[int, int], without: set[int] = frozenset()) -> list[int]:
    """Characters in each node and all below it."""
    total = [0 if i in without else chars.get(i, 0) for i in range(len(tree))]
    for i in range(len(tree) - 1, 0, -1):
        total[tree[i][0]] += total[i]
    return total


def _below(tree: list, top: int) -> set[int]:
    inside = {top}
    for i in range(top + 1, len(tree)):
        if tree[i][0] in inside:
            inside.add(i)
    return inside


def _asides(tree: list, varying: dict[int, int], constant: dict[int, int]) -> set[int]:
    """Nodes in elements whose names hint at an aside, but not in those that hold the article or most of the text."""
    text = _sums(tree, varying | constant)
    weight = _sums(tree, varying) if varying else text
    mains = [i for i in range(len(tree)) if tree[i][1] in MAIN and text[i]]
    found: set[int] = set()
    for i, (_, name) in enumerate(tree):
        if HINT in name and i not in found:
            inside = _below(tree, i)
            other = max((text[m] for m in mains if m not in inside and i not in _below(tree, m)), default=0)
            if text[i] <= other or 2 * weight[i] <= weight[0] and inside.isdisjoint(mains):
                found |= inside
    return found


def content_nodes(tree: list, varying: dict[int, int], constant: dict[int, int] | None = None) -> list[int]:
    """Nodes of the part of ``tree`` that holds the content.

    ``varying`` and ``constant`` have the characters of such text by node. Where nothing
    varies, no template can be told, and all text counts as varying.
    """
    if not varying:
        varying, constant = constant or {}, {}
    below = _children(tree)
    asides = _asides(tree, varying, constant or {})
    weight = _sums(tree, varying, asides)
    # Of several with the same text the innermost counts: only constant text is left outside.
    top = max((i for i in range(len(tree)) if tree[i][1] in MAIN and weight[i]), key=lambda i: (weight[i], i), default=None)
    if top is None:
        top = 0
        while (inner := [c for c in below[top] if tree[c][1].split(HINT)[0] in CONTAINERS and weight[c] == weight[top] > 0]):
            top = inner[0]
    content = _below(tree, top) - asides
    if weight[top]:
        for i in sorted(content - {top}):
            if not weight[i] and (tree[i][0] not in content or tree[i][1].split(HINT)[0] in CONTAINERS):
                content.remove(i)
    return sorted(content)


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.iloc[start:start + 500]
            pages = [PageTree(html or "") for html in part["html"]]
            yield part[["page_id", "url"]].assign(
                tree=[json.dumps(p.nodes) for p in pages],
                blocks=[[{"node": n, "text": t} for n, t in p.blocks] for p in pages],
                slots=[node_texts(p.blocks) for p in pages])


def _induce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Align each tree of a host with its reference."""
    for batch in batches:
        matched = [match_trees(json.loads(a), json.loads(b)) for a, b in zip(batch["tree"], batch["reference"])]
        yield pd.DataFrame([(h, t, n, r) for h, t, m in zip(batch["host"], batch["tree"], matched) for n, r in m.items()],
                           columns=["host", "tree", "node", "aligned"])


def _select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        kept = [content_nodes(json.loads(tree), {s["node"]: s["chars"] for s in slots if not s["constant"]},
                              {s["node"]: s["chars"] for s in slots if s["constant"]})
                for tree, slots in zip(batch["tree"], batch["slots"])]
        yield batch[["host", "tree"]].assign(content=kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``).

    ``text`` has a line for each block of the article, in page order, and is empty where
    there is none, as for null html. Pages without a host in their URL form one host.
    A host with one page, or whose pages all say the same, has no template. Sections that
    say the same on more than half of a host's pages are left out, also inside the article.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    parsed = pages.select("page_id", "url", "html") \
        .mapInPandas(_parse, f"page_id {kind}, url string, tree string, blocks array<struct<node:int,text:string>>, "
                             "slots array<struct<node:int,chars:long,digest:long>>") \
        .withColumn("host", F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1)), F.lit(""))).checkpoint()

    slots = parsed.select("host", "tree", F.explode("slots").alias("s")).groupBy("host", "tree", F.col("s.node").alias("node")) \
        .agg(F.min("s.digest").alias("low"), F.max("s.digest").alias("high"), F.sum("s.chars").alias("chars"),
             F.count(F.lit(1)).alias("pages"))
    trees = parsed.groupBy("host", "tree").count().checkpoint()
    hosts = trees.groupBy("host").agg(F.max_by("tree", F.struct("count", "tree")).alias("reference"), F.sum("count").alias("all_pages"))
    aligned = trees.join(hosts, "host").select("host", "tree", "reference") \
        .mapInPandas(_induce, "host string, tree string, node int, aligned int")
    placed = slots.join(aligned, ["host", "tree", "node"], "left").checkpoint()
    same = placed.where(F.col("aligned").isNotNull()).groupBy("host", "aligned") \
        .agg((F.min("low") == F.max("high")).alias("constant"), F.sum("pages").alias("held")) \
        .where("constant").join(hosts.select("host", "all_pages"), "host") \
        .where("held > 1 AND 2 * held > all_pages").select("host", "aligned", "constant")
    wrappers = placed.join(same, ["host", "aligned"], "left") \
        .groupBy("host", "tree").agg(F.collect_list(F.struct("node", "chars", F.coalesce("constant", F.lit(False)).alias("constant"))).alias("slots")) \
        .mapInPandas(_select, "host string, tree string, content array<int>").checkpoint()

    kept = F.filter("blocks", lambda b: F.array_contains("content", b["node"]))
    return parsed.join(small(wrappers), ["host", "tree"], "left") \
        .select("page_id", "url", F.coalesce(F.array_join(F.transform(kept, lambda b: b["text"]), "\n"), F.lit("")).alias("text"))
