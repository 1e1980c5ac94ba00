"""Fingerprints of documents by consistent weighted sampling.

A text is a set of words weighted by how often they occur. Each of a fingerprint's slots
draws one of the words, with the same random numbers for a word in every text, so that two
texts draw the same value with a probability equal to the generalised Jaccard similarity of
their weights: the sum of the smaller weights over the sum of the larger ones.

For a word of weight S, a slot takes r and c from the gamma distribution of shape 2 and b
from [0, 1). With t = floor(ln S / r + b) and ln y = r (t - b), the word with the smallest
ln c - ln y - r wins, and the slot holds a hash of the word and t.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

SLOTS = 64
# Words and weights whose draws a worker remembers.
MEMORY = 60_000
# Terms of a text that are handled at once.
STEP = 400

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def weighted_terms(text: str) -> Counter:
    """Words in UTF-8, with A-Z lower-cased, and their counts.

    A text of other characters only is one term; the empty text has none.
    """
    own = text.encode().lower()
    return Counter(_WORD.findall(own) or [own] * bool(own))


def _gamma_quantiles(count: int) -> np.ndarray:
    """``count`` evenly spaced quantiles of the gamma distribution of shape 2."""
    x = np.linspace(0, 30, 300_000)
    return np.interp((np.arange(count) + 0.5) / count, 1 - (1 + x) * np.exp(-x), x).astype(np.float32)


GAMMA = _gamma_quantiles(1 << 16)
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every element, in place (the SplitMix64 finaliser)."""
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1 from integers of 24 bits."""
    return (bits.astype(np.float32) + np.float32(0.5)) * np.float32(2.0 ** -24)


def _draws(terms: list[tuple[bytes, int]], slots: int) -> np.ndarray:
    """For each term with its weight and each slot a positive number whose last 16 bits are the hash for the slot."""
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for word, _ in terms], np.uint64)[:, None]
    log_weights = np.log(np.array([weight for _, weight in terms], np.float32))[:, None]
    bits = _mix(hashes + np.arange(1, slots + 1, dtype=np.uint64) * GOLDEN)
    c = -np.log(_uniform(bits >> np.uint64(40)) * _uniform((bits >> np.uint64(16)).astype(np.uint32) & np.uint32(0xFFFFFF)))
    r = GAMMA[bits.astype(np.uint16)]
    bits *= GOLDEN
    shift = _uniform(bits >> np.uint64(40))
    t = np.floor(log_weights / r + shift)
    # Positive floating-point numbers sort like the integers with the same bits.
    order = (c * np.exp(r * (shift - t - 1))).view(np.uint32).astype(np.uint64) << np.uint64(16)
    bits ^= t.astype(np.int64).view(np.uint64)
    bits *= GOLDEN
    return order | bits >> np.uint64(48)


class Sampler:
    """Fingerprints texts and remembers the draws of terms it has met."""

    def __init__(self, slots: int = SLOTS, memory: int = MEMORY):
        self.slots = slots
        self.places: dict[tuple[bytes, int], int] = {}
        self.draws = np.empty((memory, slots), np.uint64)

    def _rows(self, terms: list[tuple[bytes, int]]) -> list[int]:
        """Where the draws of ``terms`` stand; new ones are added, in place of all others if there is no room."""
        new = [t for t in terms if t not in self.places]
        if len(self.places) + len(new) > len(self.draws):
            self.places, new = {}, terms
        if new:
            first = len(self.places)
            self.draws[first:first + len(new)] = _draws(new, self.slots)
            self.places.update(zip(new, range(first, first + len(new))))
        return [self.places[t] for t in terms]

    def sign(self, text: str) -> np.ndarray:
        """The fingerprint of a text; the empty text's slots are all -1."""
        terms = list(weighted_terms(text).items())
        if not terms:
            return np.full(self.slots, -1, np.int32)
        least = [self.draws[self._rows(terms[i:i + STEP])].min(axis=0) for i in range(0, len(terms), STEP)]
        return (np.min(least, axis=0) & np.uint64(0xFFFF)).astype(np.int32)


@cache
def _worker_sampler() -> Sampler:
    """One sampler for each Python worker, whatever the number of its tasks."""
    return Sampler()


@F.pandas_udf(ArrayType(IntegerType()))
def fingerprint(texts: pd.Series) -> pd.Series:
    """``SLOTS`` numbers for each text. Null counts as the empty text; equal texts get equal numbers."""
    sampler = _worker_sampler()
    whole = texts.fillna("")
    signed = {t: sampler.sign(t) for t in whole.unique()}
    return pd.Series([signed[t] for t in whole], dtype=object)


def likeness(one: Column, other: Column) -> Column:
    """Share of equal slots: an estimate of the generalised Jaccard similarity, within 0.12 in 95 of 100 cases."""
    equal = F.aggregate(F.zip_with(one, other, lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, x: n + x)
    return equal / F.size(one)


def fingerprint_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` for every row of ``docs``; repeated rows and null ids are kept."""
    return docs.select(F.col(id_col).alias("doc_id"), fingerprint(text_col).alias("fingerprint"))
