"""Document fingerprints from locally consistent parsing.

A text is cut into phrases where its own characters say so, phrases are named,
and the sequence of names is cut again, level by level.  Deterministic coin
tossing (Cole and Vishkin, 1986) turns each symbol into a small label that
depends on the symbol and its left neighbours only, and phrases start where
labels peak.  A string therefore gets the same phrases wherever it stands,
except near its ends.  The fingerprint is a min-hash sketch of the names of
the larger phrases, so likeness estimates the share of phrases in common.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitrail.llm.rows import with_derived

#: Times that names are cut into larger phrases.
LEVELS = 4
#: Numbers in a fingerprint, of 16 bits each.
SKETCH = 64
#: Code points parsed at a time; a piece's edges are phrase borders.
_STEP = 1 << 20
_U = np.uint64


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return h ^ (h >> _U(32))


def _toss(symbols: np.ndarray) -> np.ndarray:
    """Twice the place of the lowest bit in which a symbol differs from its left neighbour, plus that bit."""
    one = symbols.dtype.type(1)
    differs = symbols[1:] ^ symbols[:-1]
    below = ~differs & (differs - one)  # ones up to the lowest bit that differs
    labels = np.empty(len(symbols), np.uint8)
    labels[0] = symbols[0] & one
    labels[1:] = np.bitwise_count(below)
    labels[1:] *= 2
    labels[1:] += (symbols[1:] & (below + one)) != 0
    return labels


def _named(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A name for each phrase, from its symbols and which of them stand side by side."""
    before = np.empty_like(symbols)
    before[1:] = symbols[:-1]
    before[starts] = 0
    return _mix(np.add.reduceat(_mix(before * _U(0x9E3779B97F4A7C15) + symbols), starts))


@lru_cache(1)
def _turns() -> np.ndarray:
    return np.random.default_rng(5).integers(0, 1 << 63, SKETCH, dtype=_U) * _U(2) + _U(1)


def parse(symbols: np.ndarray) -> np.ndarray:
    """Names of the phrases that a sequence of symbols is cut into."""
    runs = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
    if len(runs) < len(symbols):
        lengths = np.diff(np.append(runs, len(symbols))).astype(_U)
        symbols, long = symbols[runs], lengths > 1
        symbols[long] = _mix(symbols[long] * _U(3) + lengths[long])
    labels = _toss(_toss(_toss(symbols.astype(np.uint32))))
    peak = np.ones(len(labels), bool)
    peak[1:] = labels[1:] > labels[:-1]
    peak[1:-1] &= labels[1:-1] >= labels[2:]
    return _named(symbols, np.flatnonzero(peak))


def sketch(text: str | None, levels: int = LEVELS) -> str:
    """The fingerprint of a text: ``SKETCH`` min-hash values of its phrases in hexadecimal digits.

    Phrases of the last two levels count.  Texts too short for them have the
    few larger phrases that there are, and at least one for the whole text.
    """
    text = text or ""
    least = np.full(SKETCH, ~_U(0))
    for at in range(0, max(1, len(text)), _STEP):
        names = np.frombuffer(text[at : at + _STEP].encode("utf-32-le", "replace"), np.uint32).astype(_U) + _U(1)
        if not len(names):
            names = np.zeros(1, _U)
        before = names
        for _ in range(levels):
            before, names = names, parse(names)
        names = np.unique(np.append(names, before))
        for i in range(0, len(names), 4096):
            least = np.minimum(least, _mix(names[i : i + 4096, None] * _turns()).min(0))
    return (least & _U(0xFFFF)).astype(">u2").tobytes().hex()


def likeness(a: str, b: str) -> Column:
    """The share of equal values in two fingerprint columns, 0 to 1."""
    equal = [F.substring(a, 4 * i + 1, 4) == F.substring(b, 4 * i + 1, 4) for i in range(SKETCH)]
    return F.size(F.filter(F.array(*equal), lambda x: x)) / F.lit(float(SKETCH))


def fingerprints(docs: DataFrame, keep: list[str], text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """``keep`` columns plus the fingerprint of each row's whole text; null counts as empty."""
    return with_derived(docs, keep, [text_col], lambda t: (sketch(t),), f"{name} string")
