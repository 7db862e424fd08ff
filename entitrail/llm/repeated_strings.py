"""Removal of every byte string of a given length that occurs more than once.

The search follows the suffix array's prefix doubling: positions get a name
for the string that starts there, Spark counts equal names, positions whose
string is unique leave, and the rest are named again by longer strings until
the threshold length is reached.

A position for every byte would be too many rows, so positions move in runs:

* Every window (a string of threshold length) picks as its anchor the
  50-byte string inside it with the smallest hash.  Equal windows pick equal
  anchors at equal offsets.  Neighbouring windows mostly share theirs and form
  one run.
* If an anchor is unique in the corpus, so is every window of its run.  If the
  string that spans the whole run occurs twice, so does every window in it.
* A run for which neither holds is cut into blocks of windows, whose common
  string is longer than the anchor, and finally into single windows.
"""

from __future__ import annotations

from functools import lru_cache, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitrail.llm.packed import packed, unpacked
from entitrail.llm.rows import exploded, with_derived
from entitrail.session import written

#: Bytes of an anchor, the string by which windows are first compared.
ANCHOR = 50
#: Windows per block, and then per cell, when a run has to be cut up.
BLOCKS = (12, 1)
#: Windows named at a time, which bounds the memory that a long text takes.
_STEP = 1 << 20
_U = np.uint64


@lru_cache(1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random odd number per byte value, and powers of a base and of its inverse modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    n = _STEP + 4096
    values = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=_U) * _U(2) + _U(1)
    powers = [np.cumprod(np.append(_U(1), np.full(n, b, _U))) for b in (base, pow(base, -1, 1 << 64))]
    return values, *powers


class _Names:
    """Names for any substring of a piece of text: equal strings have equal 64-bit names."""

    def __init__(self, piece: np.ndarray):
        values, powers, self.inverse = _tables()
        self.sums = np.zeros(len(piece) + 1, _U)
        np.cumsum(values[piece] * powers[: len(piece)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(_U)
        h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
        return h ^ (h >> _U(29))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, by doubling the width looked at."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def _pack(first, last, anchor):
    """Windows ``first`` to ``last`` and their anchor's place, in one number."""
    return (first << 20) | ((last - first) << 10) | (anchor - first)


def _unpack(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    first = cells >> 20
    return first, first + ((cells >> 10) & 1023), first + (cells & 1023)


def _runs(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share an anchor: names of the anchor and of the whole run, and the run."""
    found = []
    for at in range(0, max(0, len(text) - length + 1), _STEP):
        piece = np.frombuffer(text, np.uint8)[at : at + _STEP + length - 1]
        name = _Names(piece)
        place = np.arange(len(piece) - ANCHOR + 1)
        ranked = (name(place, place + ANCHOR) & _U(0xFFFFFFFF00000000)) | place.astype(_U)
        anchors = (_smallest(ranked, length - ANCHOR + 1) & _U(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        last = np.append(first[1:], len(anchors)) - 1
        anchor = anchors[first]
        found.append((name(anchor, anchor + ANCHOR), name(first, last + length), _pack(first + at, last + at, anchor + at)))
    core, span, cell = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    return core.view(np.int64), span.view(np.int64), cell


def _cut(text: bytes, length: int, size: int, cells: list[int], counts: list[int]) -> tuple[np.ndarray, ...]:
    """Cells cut into blocks of ``size`` windows, counted from the anchor so that equal windows meet."""
    first, last, anchor = _unpack(np.array(cells, np.int64))
    low, high = (anchor - last) // size, (anchor - first) // size
    n = high - low + 1
    of = np.repeat(np.arange(len(n)), n)
    block = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n) + low[of]
    end = anchor[of] - size * block  # the last window of a whole block
    a, b = np.maximum(first[of], end - size + 1), np.minimum(last[of], end)
    core, span = np.empty(len(of), _U), np.empty(len(of), _U)
    for at in range(0, len(text), _STEP):
        here = (a >= at) & (a < at + _STEP)
        if here.any():
            name = _Names(np.frombuffer(text, np.uint8)[at : at + _STEP + 2 * length])
            core[here] = name(end[here] - at, end[here] - size + 1 + length - at)
            span[here] = name(a[here] - at, b[here] + length - at)
    return core.view(np.int64), span.view(np.int64), _pack(a, b, anchor[of]), np.array(counts, np.int64)[of]


def _settle(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cells whose windows are all unique, and cells that need a closer look.

    Equal cells are folded into one with their count before they move.  A
    closer look takes in one of each kind of cell that shares its core with an
    undecided one.
    """
    kinds = written(
        cells.groupBy("core", "span").agg(F.sum("n").alias("n"), F.first("key").alias("key"), F.first("cell").alias("cell")).drop("span"),
        "repeated-strings",
    )
    cores = kinds.groupBy("core").agg(F.sum("n").alias("total"), F.min("n").alias("least"))
    judged = written(
        kinds.join(cores.where("total = 1 or least = 1"), "core").select("key", "cell", "n", (F.col("total") == 1).alias("unique")),
        "repeated-strings",
    )
    return judged.where("unique").select("key", "cell"), judged.where("not unique").select("key", "cell", "n")


def _unique_cells(texts: DataFrame, length: int) -> DataFrame:
    """``key``, ``cells``: the runs, blocks and windows of each text whose windows occur once."""
    cells = exploded(texts, ["key"], ["body"], lambda t: _runs(t or b"", length), "core long, span long, cell long")
    unique, rest = _settle(cells.withColumn("n", F.lit(1).cast("long")))
    found = [unique]
    for size in BLOCKS:
        by_text = rest.groupBy("key").agg(F.collect_list("cell").alias("cells"), F.collect_list("n").alias("counts"))
        cells = exploded(
            texts.join(by_text, "key"), ["key"], ["body", "cells", "counts"],
            lambda text, at, n, size=size: _cut(text, length, size, at, n), "core long, span long, cell long, n long",
        )
        unique, rest = _settle(cells)
        found.append(unique)
    return reduce(DataFrame.union, found).groupBy("key").agg(F.collect_list("cell").alias("cells"))


def removed_runs(size: int, cells: list[int] | None, length: int) -> np.ndarray:
    """Starts and ends (rows of two) of the bytes that lie in a repeated window."""
    windows = size - length + 1
    if windows < 1:
        return np.zeros((0, 2), np.int64)
    change = np.zeros(windows + 1, np.int64)
    first, last, _ = _unpack(np.array(cells or [], np.int64))
    np.add.at(change, first, 1)
    np.add.at(change, last + 1, -1)
    repeated = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    if not len(repeated):
        return np.zeros((0, 2), np.int64)
    gap = np.flatnonzero(np.diff(repeated) > length)
    return np.stack([repeated[np.append(0, gap + 1)], repeated[np.append(gap, len(repeated) - 1)] + length], 1)


def _kept(text: bytes | None, cells: list[int] | None, length: int) -> tuple[bytes, int, int]:
    text = text or b""
    runs = removed_runs(len(text), cells, length).tolist()
    ends = [0, *(b for _, b in runs)]
    kept = b"".join(text[a:b] for a, b in zip(ends, [*(a for a, _ in runs), len(text)]))
    return kept, len(text) - len(kept), len(runs)


def _searched(docs: DataFrame, length: int, id_col: str, text_col: str) -> DataFrame:
    if not ANCHOR < length <= 1000:
        raise ValueError(f"length must be over {ANCHOR} and at most 1000 bytes")
    rows = packed(docs, id_col, text_col)
    texts = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).cast("binary").alias("body"))
    return rows.join(_unique_cells(texts, length), "key", "left").withColumn("body", F.col("text").cast("binary"))


def repeated_strings(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, the remaining bytes as ``kept``, ``n_removed`` bytes and ``n_spans`` removed runs.

    A byte is removed if any string of ``length`` bytes over it also starts
    anywhere else in the corpus, in the same text or another.  Texts are taken
    as UTF-8, a null text as an empty one.  All occurrences go, the first
    included.
    """
    return with_derived(
        _searched(docs, length, id_col, text_col), ["id"], ["body", "cells"], lambda t, c: _kept(t, c, length),
        "kept binary, n_removed long, n_spans long",
    ).withColumnRenamed("id", id_col)


def drop_repeated_strings(
    docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """All rows and columns of ``docs``, with every repeated string gone from the text.

    Where a removed run starts or ends inside a character, the rest of that
    character goes too.  A text may end up empty; a null text stays null.
    """

    def text(body, cells):
        return (None if body is None else _kept(body, cells, length)[0].decode(errors="ignore"),)

    rows = with_derived(_searched(docs, length, id_col, text_col), ["row"], ["body", "cells"], text, "text string")
    return unpacked(rows, docs, text_col)
