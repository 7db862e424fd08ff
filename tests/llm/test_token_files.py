"""Token files: exact round trips, single blocks, damage, and rows in order of their id."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from entitrail.llm import id_coder
from entitrail.llm.token_files import read_token_files, write_token_files


def samples():
    rng = np.random.default_rng(5)
    phrase = rng.integers(0, 49408, 300)
    yield "none", np.empty(0, "<u4")
    yield "one", np.array([7])
    yield "one id over and over", np.full(5000, 3)
    yield "random, over two blocks", rng.integers(0, 49408, 2 * id_coder.BLOCK_IDS + 1)
    yield "whole blocks", rng.zipf(1.3, 3 * id_coder.BLOCK_IDS) % 49408
    yield "a phrase that returns", np.concatenate([np.tile(phrase, 20), rng.integers(0, 9, 77)])
    yield "two symbols", rng.integers(0, 2, 9000) * 65535


@pytest.mark.parametrize("ids", [s[1] for s in samples()], ids=[s[0] for s in samples()])
def test_frames_give_back_their_ids(ids):
    assert id_coder.decode(id_coder.encode(ids)).tolist() == ids.tolist()


def test_repetition_is_compressed():
    assert len(id_coder.encode(np.full(100_000, 3))) < 4000


def test_blocks_are_read_alone():
    ids = np.random.default_rng(1).integers(0, 500, 5 * id_coder.BLOCK_IDS - 10)
    frame, size = id_coder.encode(ids), id_coder.BLOCK_IDS
    assert id_coder.decode(frame, 1, 3).tolist() == ids[size : 3 * size].tolist()
    assert id_coder.decode(frame, 4).tolist() == ids[4 * size :].tolist()
    assert id_coder.decode(frame, 5).tolist() == []


def test_damage_stays_in_its_block():
    ids = np.random.default_rng(2).integers(0, 500, 3 * id_coder.BLOCK_IDS)
    whole = id_coder.encode(ids)
    for at in range(12, 1200, 41):
        frame = bytearray(whole)
        frame[-at] ^= 255  # deliberately corrupted for the test
        with pytest.raises(ValueError, match="block 2"):
            id_coder.decode(bytes(frame))
        assert id_coder.decode(bytes(frame), 0, 2).tolist() == ids[: 2 * id_coder.BLOCK_IDS].tolist()
    with pytest.raises(ValueError, match="not a frame"):
        id_coder.decode(b"....." * 9)


def test_documents_come_back_in_order(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    long = "Ein sehr langer Text über Wörter, ".replace(" ", "  ") * 9000
    rows = [(5, "hello world"), (3, None), (9, ""), (3, "again"), (None, "no id"), (7, "hello world"), (8, long)]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, shard string, number int")
    write_token_files(docs.repartition(3), str(tmp_path / "ids"), path, end_id=2)
    found = read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    tokenizer, at = Tokenizer.from_file(path), 0
    tokenizer.no_truncation()
    for row, (name, text) in zip(found, sorted(rows, key=lambda r: (r[0] or 0, r[1] or "")), strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (name, at, ids)
        at += len(ids)


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(docs, str(tmp_path / "ids"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    assert read_token_files(spark, str(tmp_path / "ids")).collect() == []
