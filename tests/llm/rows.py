"""Small made-up tables with odd rows, and plain-Python statements of what the operators return."""

from __future__ import annotations

import hashlib
import random
import re

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(ASCII_LOWER))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def sentences(seed: int, count: int, length: int = 40, vocabulary: int = 60) -> list[str]:
    """Random word sequences over a small vocabulary, so that chance matches happen."""
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(vocabulary)}" for _ in range(rng.randrange(length))) for _ in range(count)]
