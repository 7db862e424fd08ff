"""Ids and decoded text equal the tokenizers library's on words, scripts and odd characters."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from entitrail.llm.bpe import PrefixEncoder, encoded


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_equal_merges_go_from_the_left():
    spec = {"vocab": {"a": 0, "b": 1, "aa": 2, "ab": 3, "aab": 4}, "merges": ["a a", "a b", "aa b"]}
    encode = PrefixEncoder(spec)
    assert encode("aaa") == [2, 0] and encode("aaab") == [2, 3] and encode("aab") == [4] and encode("") == []


def test_matches_library(spark, path):
    rng = random.Random(6)
    alphabets = ["abcdefghijklmnopqrstuvwxyz", "aeiou", "éüßñçİΣσς", "0123456789", ".,!?'\"#$-_", "漢字かな한국", "🙂👩‍👩‍👧̈́", "thing"]
    texts = [None, "", " \t\n", "İ Σς<|startoftext|>a<|endoftext|><|ENDOFTEXT|>", "x y z\x1f\x85 ̈a é", "I'll don'T we'RE"]
    texts.append(" ".join(f"{a}{b}x{sign}" for a, b, sign in zip(map(chr, range(0xA1, 0x180)), "aÀÿ×ß" * 45, ".,;-'" * 45)))
    texts += [
        " ".join("".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randint(1, 12))) for _ in range(60))
        for _ in range(150)
    ]
    texts += [" ".join("".join(rng.choices("etaoinshr", k=rng.randint(1, 30))) for _ in range(100)) for _ in range(60)]
    docs = list(enumerate(texts)) + [(None, "no id")]
    tokenizer = Tokenizer.from_file(path)
    want = {}
    for i, t in docs:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids
        want[i] = ids, tokenizer.decode(ids, skip_special_tokens=False)
    got = encoded(spark.createDataFrame(docs, "doc_id long, text string"), path).collect()
    assert len(got) == len(docs)
    assert {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in got} == want
