from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from cinerank.llm.bpe import encode_texts, encode_unsplit, worker_encoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


@pytest.mark.parametrize("alphabet", ["abcdefgh", "ab", "Éé́e'sdtl!?1", "中文字符数据", "the<|endoftext|>", "Ωσς \t x 'll"])
def test_joined_parts_equal_encoding_at_once(tokenizer, alphabet):
    rng = random.Random(len(alphabet))
    for length in (1, 50, 400, 3000):
        text = "".join(rng.choice(alphabet) for _ in range(length))
        assert encode_unsplit(tokenizer, text, leaf=150) == tokenizer.encode(text, add_special_tokens=False).ids


def test_whole_rows(spark, tokenizer):
    texts = [None, "", " ", "\n\n", "It's the  END.\r\n\tof<|endoftext|> é x", "a" * 20_000, "word " * 3000, "́ ́a", "\x1c\x85a"]
    rows = encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), FILE).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)
    assert encode_texts(spark.createDataFrame([], "doc_id int, text string"), FILE).count() == 0


def test_tasks_share_one_tokenizer(spark):
    stored = open(FILE, encoding="utf-8").read()
    before = worker_encoder(stored)
    assert worker_encoder(stored[:]) is before

    docs = spark.range(400).selectExpr("id AS doc_id", "concat('word ', id) AS text").repartition(60)

    def peak(batches):
        import resource
        for _ in batches:
            pass
        import pandas as pd
        yield pd.DataFrame({"kb": [resource.getrusage(resource.RUSAGE_SELF).ru_maxrss]})

    # Every worker encodes in many tasks; a tokenizer for each of them would take hundreds of megabytes.
    for _ in range(3):
        assert encode_texts(docs, FILE).count() == 400
    used = encode_texts(docs, FILE).mapInPandas(peak, "kb long").agg({"kb": "max"}).first()[0]
    assert used < 600_000
