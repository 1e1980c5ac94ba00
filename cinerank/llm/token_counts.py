"""Token counts that follow edits.

A document is kept with a segment tree: its leaves are runs of whole pre-tokens with their
lengths and token counts, its inner nodes the sums below them. An edit encodes only the
leaves that it touches, and those around it up to a place where pre-tokens surely end, and
then corrects the sums above them.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters of a leaf, at least; it ends where white space follows other characters.
LEAF = 200
# How the tokenizer splits text before encoding.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_END = re.compile(r"(?<=\S)(?=\s)")


def load_counter(ranks: bytes) -> Callable[[str], int]:
    """A function that counts the tokens of a text; ``ranks`` is the content of a rank file."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                                 mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
    return lambda text: len(encoding.encode_ordinary(text))


class CountTree:
    """``chars`` and ``tokens`` are complete binary trees as lists: node ``i`` is the sum of ``2i`` and ``2i + 1``."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def build(cls, text: str, count: Callable[[str], int]) -> CountTree:
        cuts = [0]
        while (end := _END.search(text, cuts[-1] + LEAF)) is not None:
            cuts.append(end.start())
        leaves = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]
        width = 1 << (len(leaves) - 1).bit_length()
        tree = cls([0] * 2 * width, [0] * 2 * width)
        tree.chars[width:width + len(leaves)] = map(len, leaves)
        tree.tokens[width:width + len(leaves)] = map(count, leaves)
        for i in range(width - 1, 0, -1):
            tree._add_up(i)
        return tree

    def _add_up(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def _leaf(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, and where it starts."""
        i, start = 1, 0
        while i < len(self.chars) // 2:
            i *= 2
            if place >= start + self.chars[i] and self.chars[i + 1]:
                start += self.chars[i]
                i += 1
        return i, start

    def edit(self, text: str, start: int, stop: int, new: str, count: Callable[[str], int]) -> tuple[str, int]:
        """Replace ``text[start:stop]``; the new text, and how many characters were encoded again."""
        first, low = self._leaf(start)
        last, high = self._leaf(max(start, stop - 1))
        high += self.chars[last]
        changed = text[:start] + new + text[stop:]
        moved = len(new) - (stop - start)

        def ends_at(place: int) -> bool:
            return place in (0, len(changed)) or not changed[place - 1].isspace() and changed[place].isspace()

        while not ends_at(low):
            first, low = self._leaf(low - 1)
        while not ends_at(high + moved):
            last, begin = self._leaf(high)
            high = begin + self.chars[last]
        for leaf in range(first, last + 1):
            self.chars[leaf] = self.tokens[leaf] = 0
        self.chars[first], self.tokens[first] = high + moved - low, count(changed[low:high + moved])
        above = {leaf // 2 for leaf in range(first, last + 1)} - {0}
        while above:
            for i in above:
                self._add_up(i)
            above = {i // 2 for i in above} - {0}
        return changed, high + moved - low


def count_tokens(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text, chars, tokens`` for every row: the text with its tree, whose first sum is ``tokens[1]``.

    Null counts as the empty text, with no tokens.
    """
    ranks = _read(rank_file)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = load_counter(ranks)
        for batch in batches:
            trees = [CountTree.build(text, count) for text in batch["text"]]
            yield batch.assign(chars=[t.chars for t in trees], tokens=[t.tokens for t in trees])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(build, f"doc_id {kind}, text string, chars array<int>, tokens array<int>")


def recount_edited(counted: DataFrame, rank_file: str) -> DataFrame:
    """Apply ``edits`` to the rows of ``count_tokens`` and correct their trees.

    ``edits`` is an array of ``(start, stop, new)``: each replaces those characters of the
    text as the edits before it left it. Null means none. Places beyond the text's end mean
    its end. ``encoded`` counts the characters that had to be encoded again.
    """
    ranks = _read(rank_file)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = load_counter(ranks)
        for batch in batches:
            rows = []
            for doc, text, chars, tokens, edits in batch.itertuples(index=False):
                tree, encoded = CountTree(list(chars), list(tokens)), 0
                for edit in edits if edits is not None else []:
                    start = min(max(0, edit["start"]), len(text))
                    text, again = tree.edit(text, start, min(max(start, edit["stop"]), len(text)), edit["new"] or "", count)
                    encoded += again
                rows.append((doc, text, tree.chars, tree.tokens, encoded))
            yield pd.DataFrame(rows, columns=["doc_id", "text", "chars", "tokens", "encoded"])

    kind = counted.schema["doc_id"].dataType.simpleString()
    return counted.select("doc_id", "text", "chars", "tokens", "edits") \
        .mapInPandas(apply, f"doc_id {kind}, text string, chars array<int>, tokens array<int>, encoded long")


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()
