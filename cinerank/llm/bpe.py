"""BPE encoding and decoding of whole texts with a stored tokenizer.

Texts are split at spaces and line ends, where tokens of a word-based tokenizer always
end, and each distinct piece is encoded once. A long piece without such a place is
halved into a tree of parts that are encoded side by side; every join is then mended by
encoding a window around it again, growing until the window's tokens agree exactly with
those of both sides.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Characters up to which an unsplit piece is encoded at once.
LEAF = 4096
# Consecutive equal tokens that show that two encodings have met.
AGREE = 4
# Distinct pieces whose tokens a worker remembers.
MEMORY = 300_000
# New pieces encoded as one line.
JOINED = 500
# Texts handled at once.
ROWS = 500


def _tokens(tokenizer: Tokenizer, text: str, parts: list[tuple[int, int]]) -> list[list[tuple[int, int, int]]]:
    """For each part ``(start, end)`` its tokens as ``(id, start, end)``, with places in the whole text."""
    found = tokenizer.encode_batch([text[a:b] for a, b in parts], add_special_tokens=False)
    return [[(i, a + s, a + e) for i, (s, e) in zip(x.ids, x.offsets)] for (a, _), x in zip(parts, found)]


def _meet(one: list, other: list) -> tuple[int, int] | None:
    """First places in ``one`` and ``other`` from which ``AGREE`` tokens are equal."""
    places = {t: i for i, t in reversed(list(enumerate(other)))}
    for i in range(len(one) - AGREE + 1):
        j = places.get(one[i])
        if j is not None and one[i:i + AGREE] == other[j:j + AGREE]:
            return i, j
    return None


def _join(tokenizer: Tokenizer, text: str, left: list, right: list, start: int, cut: int, end: int) -> list:
    """Tokens of ``text[start:end]`` from those of its two parts."""
    reach = 64
    while True:
        low, high = max(start, cut - reach), min(end, cut + reach)
        window = _tokens(tokenizer, text, [(low, high)])[0]
        if (low, high) == (start, end):
            return window
        near_left = next((i for i in range(len(left) - 1, -1, -1) if left[i][1] < low), -1) + 1
        before = (0, 0) if low == start else _meet(window, left[near_left:])
        after = _meet(right, [t for t in window if t[1] >= cut]) if high < end else (len(right), 0)
        if before and after:
            first_right = sum(t[1] < cut for t in window)
            stop = len(window) if high == end else first_right + after[1]
            if before[0] <= stop:
                kept = [] if low == start else left[:near_left + before[1]]
                return kept + window[before[0]:stop] + right[after[0]:]
        reach *= 2


def encode_unsplit(tokenizer: Tokenizer, text: str, leaf: int = LEAF) -> list[int]:
    """Token ids of a long text, equal to those of encoding it at once."""
    bounds = [0, *range(leaf, len(text), leaf), len(text)]
    parts = list(zip(bounds, bounds[1:]))
    level = [(a, b, t) for (a, b), t in zip(parts, _tokens(tokenizer, text, parts))]
    while len(level) > 1:
        pairs = [(level[i], level[i + 1]) for i in range(0, len(level) - 1, 2)]
        rest = level[len(pairs) * 2:]
        level = [(a, c, _join(tokenizer, text, x, y, a, b, c)) for (a, b, x), (_, c, y) in pairs] + rest
    return [t[0] for t in level[0][2]]


class Encoder:
    """Encodes texts piece by piece and remembers the tokens of pieces it has seen, as packed integers."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.known = tokenizer, {"": b""}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        pieces = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > MEMORY:
            self.known = {"": b""}
        known = self.known
        new = [p for p in set(chain.from_iterable(pieces)) if p not in known]
        short = [p for p in new if len(p) <= LEAF]
        lines = [short[i:i + JOINED] for i in range(0, len(short), JOINED)]
        for line, found in zip(lines, self.tokenizer.encode_batch([" ".join(x) for x in lines], add_special_tokens=False)):
            packed = array("i", found.ids).tobytes()
            ends = np.cumsum([len(p) + 1 for p in line])
            stops = 4 * np.searchsorted([start for start, _ in found.offsets], ends)
            for piece, start, stop in zip(line, [0, *stops.tolist()], stops.tolist()):
                known[piece] = packed[start:stop]
        for piece in new:
            if len(piece) > LEAF:
                known[piece] = array("i", encode_unsplit(self.tokenizer, piece)).tobytes()
        return [np.frombuffer(b"".join([known[p] for p in own]), np.int32) for own in pieces]


@lru_cache(maxsize=1)
def worker_encoder(stored: str) -> Encoder:
    """One encoder for each Python worker, whatever the number of its tasks; ``stored`` is a tokenizer file's content."""
    tokenizer = Tokenizer.from_str(stored)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return Encoder(tokenizer)


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, token_ids, decoded`` for every row of ``docs``.

    ``token_ids`` are those of the tokenizer without added special tokens, ``decoded``
    is what it makes of them. Null counts as the empty text, which has no tokens.
    Repeated rows each get a row. The tokenizer must drop white space between words;
    its file is read on the driver and sent along.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        stored = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(stored)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                ids = encoder.encode(rows.column(1).to_pylist())
                places = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                decoded = encoder.tokenizer.decode_batch([x.tolist() for x in ids], skip_special_tokens=False)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.ListArray.from_arrays(places, np.concatenate(ids)),
                     pa.array(decoded, pa.string())],
                    ["doc_id", "token_ids", "decoded"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"doc_id {kind}, token_ids array<int>, decoded string")
