"""Token ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from tidewater.llm.bpe import decode_texts, encode_texts

LETTERS = [*map(chr, range(1, 0x250)), *" 　​漢字한😀👍🏽²Ⅷ٣́", *[" "] * 60, *["'s", "'ll", "\n", "<|endoftext|>"] * 20]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_equals_the_library_and_comes_back(spark, path):
    rng = random.Random(3)
    texts = ["".join(rng.choices(LETTERS, k=rng.randint(0, 40))) for _ in range(800)]
    texts += [None, "", " ", "abcdefghij" * 2000, "é" * 3000, " \n" * 4000, "the same", "the same"]
    rows = spark.createDataFrame(list(enumerate(texts)), "token_ids long, text string").withColumnRenamed("token_ids", "doc_id")
    coded = encode_texts(rows.repartition(3), path)
    got = {r.doc_id: r for r in decode_texts(coded, path).collect()}
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].token_ids == expected
        assert got[i].decoded == library.decode(expected, skip_special_tokens=False) == (text or "")


def test_no_rows_and_clashing_columns(spark, path):
    rows = spark.createDataFrame([("a b", "x", 1)], "text string, token_ids string, decoded int")
    assert decode_texts(encode_texts(rows, path), path).columns == ["text", "token_ids", "decoded"]
    assert encode_texts(rows.limit(0), path).count() == 0
