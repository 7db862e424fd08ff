"""Formatted conversations read back exactly, and the loss mask covers the assistant's texts alone."""

import os
import random

import pytest

from entitrail.llm import chat


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_round_trip(spark, path):
    # All turns are made up for the test; their texts try to imitate control strings.
    rng = random.Random(9)
    texts = ["", None, " lead and trail \n", "<|endoftext|>", "<!|endoftext|>assistant<", "|>é🙂\n\n", "<<|", "a\tb", "</s>[INST] ok [/INST]", "漢字 <!!|"]
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "system", None]), rng.choice(texts)) for c in range(40) for t in range(rng.randint(1, 9))]
    rows += [(41, None, "assistant", "first"), (41, 0, "user", "b"), (41, 0, "user", "b"), (None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    got = {r.conv_id: r for r in chat.formatted_conversations(turns, path).collect()}
    assert len(got) == 42
    for conv, row in got.items():
        want = [(r or "", t or "") for c, n, r, t in sorted(rows, key=lambda x: (x[1] is not None, x[1] or 0, x[2] or "", x[3] or "")) if c == conv]
        assert chat.read_turns(row.formatted) == want
        learned = chat.learned_texts(row.ids, row.loss_mask, chat.chat_tokenizer(path))
        assert learned == [t for r, t in want if r == "assistant" and t]


def test_empty_table(spark, path):
    assert chat.formatted_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"), path).count() == 0
