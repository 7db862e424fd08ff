"""Packed sequences give back every document's ids, without gaps or padding."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from entitrail.llm.packing import hilbert_key, packed_sequences


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip(spark, path):
    rng = random.Random(1)
    texts = [None, "", "İt's the <|endoftext|> énd\r\n\x1f 12 Σς", "́x <|endoftext|>́ y", "word " * 6000]
    texts += [" ".join(rng.choice(["Some", "words,", "don't", "élan", "9th"]) for _ in range(rng.randrange(900))) for _ in range(60)]
    docs = list(enumerate(texts)) + [(7, texts[7]), (None, "no id")]
    rows = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, ids string").repartition(3)
    pieces = packed_sequences(rows, path, length=256).collect()

    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id].append((p.start, p.doc_tokens, ids.tolist()))
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] == 256 or ends[-1].bit_count() == 1 and ends[-1] < 256
    tokenizer = Tokenizer.from_file(path)
    for doc, text in docs:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        got = sorted(documents[doc], key=lambda p: p[0])
        if doc == 7:
            assert sum(len(p[2]) for p in got) == 2 * len(want)
        else:
            assert sum((p[2] for p in got), []) == want and {p[1] for p in got} == {len(want)}


def test_curve_visits_neighbours():
    cells = {hilbert_key([x, y, z], 3): (x, y, z) for x in range(8) for y in range(8) for z in range(8)}
    assert sorted(cells) == list(range(512))
    for i in range(511):
        assert sum(abs(a - b) for a, b in zip(cells[i], cells[i + 1])) == 1


def test_empty_table(spark, path):
    assert packed_sequences(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
