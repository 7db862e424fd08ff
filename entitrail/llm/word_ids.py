"""Token ids of a text, encoded word by word and remembered."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

from tokenizers import Tokenizer

#: Words remembered by a worker before the older ones are let go, which bounds its memory.
REMEMBERED = 300_000
#: Letters of Western European languages, then signs that start neither a contraction nor a special string.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!\"#$%&()*+,./:;=>?@^_`{|}~-]*)")


class Remembered(dict):
    """Answers of ``fn`` by word.

    When the memory is full it becomes the older half, and words that are
    still in use move over from there.
    """

    def __init__(self, fn: Callable, limit: int = REMEMBERED):
        self.fn, self.limit, self.older = fn, limit, {}

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        answer = self.older.get(word)
        if answer is None:
            answer = self.fn(word)
        self[word] = answer
        return answer


def plain_pieces(tokenizer: Tokenizer) -> Callable[[bytes], list[str] | None]:
    """A quick way to cut simple words as the tokenizer's own normaliser and splitter do.

    Gives None for any other word.  How the tokenizer spells each letter, and
    whether it keeps letters together and splits signs off them, is tried out once.
    """
    normal, split = tokenizer.normalizer, tokenizer.pre_tokenizer
    if not normal or not split:
        return lambda word: None

    def cut(text: str) -> list[str]:
        return [piece for piece, _ in split.pre_tokenize_str(normal.normalize_str(text))]

    letters = [c for c in map(chr, range(256)) if _PLAIN.fullmatch(c)]
    signs = "!\"#$%&()*+,./:;=>?@^_`{|}~-"
    spelt = str.maketrans({c: "".join(cut(c)) for c in letters})
    if cut("".join(letters) + signs) != ["".join(letters).translate(spelt), signs]:
        return lambda word: None

    def pieces(word: bytes) -> list[str] | None:
        found = _PLAIN.fullmatch(word.decode())
        return [x for x in (found[1].translate(spelt), found[2]) if x] if found else None

    return pieces


@lru_cache(4)
def word_encoder(path: str, width: int = 4) -> Callable[[str | None], bytes]:
    """A function from a text to its ids as little-endian numbers of ``width`` bytes.

    For tokenizers of the ``tokenizers`` library that drop white space: no
    token then crosses a space, so a text's ids are those of its words in a
    row.  Words repeat so often that most are looked up, not encoded.  Each
    Python worker keeps one encoder.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    plain, model = plain_pieces(tokenizer), tokenizer.model

    def of_piece(piece: str) -> bytes:
        return b"".join(t.id.to_bytes(width, "little") for t in model.tokenize(piece))

    def of_word(word: bytes) -> bytes:
        pieces = plain(word)
        if pieces is not None:
            return b"".join(map(known_pieces.__getitem__, pieces))
        ids = tokenizer.encode(word.decode(), add_special_tokens=False).ids
        return b"".join(i.to_bytes(width, "little") for i in ids)

    known_pieces, known = Remembered(of_piece), Remembered(of_word, 3 * REMEMBERED // 2)
    return lambda text: b"".join(map(known.__getitem__, (text or "").encode().split()))
