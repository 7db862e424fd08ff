"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

The encoding of a string ends in exactly one token, and what stands before
that token is the encoding of a shorter prefix.  For every prefix the encoder
therefore stores one number, its last token: of all tokens that end there
(found by an Aho-Corasick automaton over the vocabulary), the one that may follow the
last token of the prefix before it.  Two tokens may stand side by side when no
merge across their border would have come first.  Following the stored tokens
back from the end gives the ids.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from entitrail.llm.rows import with_derived
from entitrail.llm.word_ids import Remembered, plain_pieces

_NEVER = 1 << 62


class PrefixEncoder:
    """Encodes single pieces of text with the merges of a ``tokenizers`` BPE file."""

    def __init__(self, model: dict):
        self.ids = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        # The end mark sticks to its character: one letter outside the vocabulary stands for it.
        self.mark = "\U0010fffd" if self.end else ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank = {(self._plain(a), self._plain(b)): r for r, (a, b) in reversed(list(enumerate(pairs)))}
        self.parts = {a + b: (a, b) for a, b in reversed(self.rank)}
        self.tokens = {self._plain(t): i for t, i in self.ids.items()}
        self.ends = ahocorasick.Automaton()
        for token in self.tokens:
            self.ends.add_word(token, token)
        self.ends.make_automaton()
        self.borders = Remembered(self._border)
        self.fits = Remembered(self._may_follow)

    def _plain(self, token: str) -> str:
        return token[: -len(self.end)] + self.mark if self.end and token.endswith(self.end) else token

    def _border(self, side_token: tuple[int, str]) -> list[tuple[str, int]]:
        """The tokens that stood at one side (0 left, 1 right) of a token while it grew, each with the rank that ended it."""
        side, token = side_token
        found, until = [], _NEVER
        while True:
            found.append((token, until))
            if token not in self.parts:
                return found
            until = self.rank[self.parts[token]]
            token = self.parts[token][side]

    def _may_follow(self, pair: tuple[str, str]) -> bool:
        """Whether the encoding of two tokens' joined text is these two tokens.

        It is not if some merge across the border has its turn while both of
        its parts stand there.  Of equal merges the leftmost goes first.
        """
        for left, left_until in self.borders[1, pair[0]]:
            for right, right_until in self.borders[0, pair[1]]:
                rank = self.rank.get((left, right), _NEVER)
                if rank < left_until and rank <= right_until and rank != _NEVER:
                    return False
        return True

    def __call__(self, piece: str) -> list[int]:
        """The ids of one piece; characters that the vocabulary lacks have none."""
        text = piece + self.mark
        last: list[str | None] = [""] + [None] * len(text)
        for end, token in self.ends.iter(text):
            start = end + 1 - len(token)
            before = last[start]
            if before is None or last[end + 1] is not None:
                continue
            if before == "" or self.fits[before, token]:
                last[end + 1] = token
        ids, at = [], len(text)
        while at:
            if last[at] is None:
                raise ValueError(f"the vocabulary has no tokens for {piece!r}")
            ids.append(self.tokens[last[at]])
            at -= len(last[at])
        return ids[::-1]


class WordBpe:
    """A whole tokenizer file: special strings, normaliser and splitter, with the merges done here.

    Only for tokenizers that drop white space, so that words can be encoded
    one by one and remembered.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.pieces = PrefixEncoder(spec["model"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in (self.pieces.ids | self.special).items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        tokenizer = Tokenizer.from_file(path)
        self.normal, self.split, self.plain = tokenizer.normalizer, tokenizer.pre_tokenizer, plain_pieces(tokenizer)
        self.piece_ids = Remembered(self.pieces)
        self.words = Remembered(self._word)

    def _pieces(self, word: str) -> list[str]:
        return [piece for piece, _ in self.split.pre_tokenize_str(self.normal.normalize_str(word))]

    def _word(self, word: bytes) -> tuple[bytes, bytes]:
        pieces = self.plain(word)
        if pieces is not None:
            ids = [i for piece in pieces for i in self.piece_ids[piece]]
        else:
            ids = []
            for part in self.cut.split(word.decode()) if self.special else [word.decode()]:
                special = self.special.get(part)
                ids += [special] if special is not None else [i for p in self._pieces(part) for i in self.piece_ids[p]]
        return np.array(ids, "<u4").tobytes(), "".join(self.names[i] + " " for i in ids).encode()

    def __call__(self, text: str | None) -> tuple[bytes, str]:
        """The ids as little-endian unsigned 32-bit numbers, and the text that they decode to."""
        found = [self.words[w] for w in (text or "").encode().split()]
        return b"".join(x[0] for x in found), b"".join(x[1] for x in found)[:-1].decode()


@lru_cache(2)
def word_bpe(path: str) -> WordBpe:
    """One encoder per Python worker, so that what it remembers serves all of a worker's tasks."""
    return WordBpe(path)


def encoded(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, ``ids`` (little-endian unsigned 32-bit numbers) and ``decoded``, their text.

    Decoding joins the tokens' strings with spaces, as tokenizers without a
    decoder do.  Null and empty texts have no ids and decode to an empty text.
    Rows stand for themselves: ids may be null or repeated.
    """
    return with_derived(docs, [id_col], [text_col], lambda t: word_bpe(tokenizer_path)(t), "ids binary, decoded string")
