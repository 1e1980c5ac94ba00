"""Language identification by known words, backing off to character n-grams.

Each word scores its log frequency in every language. A word that the model does not
know is scored by its longest known character n-grams, from four characters down to one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# Labelled rows of each language that a model is fitted on at most (expected number), chosen by a hash of their text.
TRAINING_ROWS = 2_500
# Most frequent words, and as many n-grams, that the model keeps of each language.
MODEL_ITEMS = 12_500
LONGEST = 4
UNKNOWN = "und"
# Scored words that a worker remembers.
MEMORY = 1_000_000
# Texts handled at once.
ROWS = 500
LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class LanguageModel:
    """``words`` and ``grams`` name rows of scores, with one log probability for each of ``languages``."""

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    grams: dict[str, int]
    gram_scores: np.ndarray


def grams(word: str, size: int) -> list[str]:
    marked = f" {word} "
    return [marked[i:i + size] for i in range(len(marked) - size + 1)]


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words and n-grams of each batch, counted by language before they are shuffled."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            words = Counter()
            for text in texts:
                words.update(LETTERS.findall(text.lower()))
            parts = Counter()
            for word, count in words.items():
                for size in range(1, LONGEST + 1):
                    for gram in grams(word, size):
                        parts[gram] += count
            for size, found in ((0, words), (1, parts)):
                yield pd.DataFrame({"lang": lang, "gram": bool(size), "item": list(found), "n": list(found.values())})


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit a model on rows with a text and a language; others are ignored.

    Of a language with more than ``TRAINING_ROWS`` rows, a share of them chosen by hash is used.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    shares = rows.groupBy("lang").agg((TRAINING_ROWS / F.count(F.lit(1))).alias("share"))
    rows = rows.join(F.broadcast(shares), "lang") \
        .where(F.pmod(F.xxhash64("text"), F.lit(10**12)) < F.col("share") * 10**12).select("text", "lang")
    place = F.row_number().over(Window.partitionBy("gram", "lang").orderBy(F.desc("n"), "item"))
    counted = rows.mapInPandas(_counts, "lang string, gram boolean, item string, n long") \
        .groupBy("gram", "item", "lang").agg(F.sum("n").alias("n")) \
        .withColumn("place", place) \
        .groupBy("gram", "item").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang"),
                                     F.min("place").alias("place")).where(F.col("place") <= MODEL_ITEMS).checkpoint()
    top = {kind: counted.where(F.col("gram") == kind).orderBy("item").collect() for kind in (False, True)}
    languages = sorted({lang for r in top[True] for lang in r["by_lang"]})
    return LanguageModel(languages, *_log_shares(top[False], languages), *_log_shares(top[True], languages))


def _log_shares(rows: list, languages: list[str]) -> tuple[dict[str, int], np.ndarray]:
    counts = np.array([[r["by_lang"].get(lang, 0) for lang in languages] for r in rows], float)
    counts = counts.reshape(len(rows), len(languages))
    total = np.maximum(counts.sum(0), 1)
    # What a language lacks costs the same in all, so one with few rows does not attract foreign words.
    return {r["item"]: i for i, r in enumerate(rows)}, np.log(counts / total + 0.1 / total.max(initial=1)).astype(np.float32)


class WordScores:
    """Scores words once and remembers them as rows of one matrix."""

    def __init__(self, model: LanguageModel):
        self.words, self.by_word, self.grams = model.words, model.word_scores, model.grams
        self.by_gram = np.concatenate([model.gram_scores, np.zeros((1, len(model.languages)), np.float32)])
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(model.languages)), np.float32)

    def _longest_grams(self, word: str) -> list[int]:
        """Rows of the word's longest known n-grams; the last row, of zeros, if none is known."""
        for size in range(LONGEST, 0, -1):
            if found := [self.grams[g] for g in grams(word, size) if g in self.grams]:
                return found
        return [-1]

    def rows(self, texts: list[list[str]]) -> list[list[int]]:
        """For each text the rows of ``scores`` that its words have."""
        if len(self.known) > MEMORY:
            self.known, self.scores = {}, self.scores[:0]
        new = [w for w in set(chain.from_iterable(texts)) if w not in self.known]
        if new:
            seen = [w for w in new if w in self.words]
            unseen = [w for w in new if w not in self.words]
            backed = [self._longest_grams(w) for w in unseen]
            added = [self.scores, self.by_word[np.array([self.words[w] for w in seen], int)]]
            if unseen:
                sizes = np.array([len(x) for x in backed])
                flat = self.by_gram[np.fromiter(chain.from_iterable(backed), np.int64, sizes.sum())]
                added.append(np.add.reduceat(flat, np.cumsum(sizes) - sizes) / sizes[:, None])
            self.known.update(zip(seen + unseen, range(len(self.scores), len(self.scores) + len(new))))
            self.scores = np.concatenate(added).astype(np.float32)
        known = self.known
        return [[known[w] for w in words] for words in texts]


def add_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with two more columns: ``_lang`` and ``_score``, as ``predict_languages`` has them."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        scores = WordScores(model)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                texts = [LETTERS.findall(text.lower()) if text else [] for text in part.column(text_col).to_pylist()]
                texts = [words if any(c.isalpha() for w in words for c in w) else [] for words in texts]
                found = [(UNKNOWN, 0.0)] * len(texts)
                for i, rows in enumerate(scores.rows(texts) if model.languages else []):
                    if rows:
                        total = scores.scores[rows].sum(0, dtype=np.float64)
                        chance = np.exp(total - total.max())
                        best = int(total.argmax())
                        found[i] = (model.languages[best], float(chance[best] / chance.sum()))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                    names=[*part.schema.names, "_lang", "_score"])

    return docs.mapInArrow(predict, StructType([*docs.schema.fields, StructField("_lang", StringType()), StructField("_score", DoubleType())]))


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``.

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no letter, or
    the model knows no language. Ties go to the language that sorts first; ``score`` is
    the probability of the language. Repeated rows each get a row.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return add_languages(texts, model).select("doc_id", F.col("_lang").alias("lang_pred"), F.col("_score").alias("score"))
