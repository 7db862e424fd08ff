"""Packing of tokenized documents into training sequences, similar ones together.

Each document becomes a point: its token ids are hashed to random directions,
whose mean gives a few coordinates.  A Hilbert curve visits the points so that
neighbours on the curve are close in space.  Spark range-sorts the documents
by their place on the curve, and each partition fills sequences along it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from entitrail.llm.rows import with_derived
from entitrail.llm.word_ids import word_encoder
from entitrail.session import written

#: Coordinates of a document, and bits for each on the curve.
DIMENSIONS, BITS = 4, 12
#: Directions that token ids are hashed to.
DIRECTIONS = 1 << 16
PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def hilbert_key(point: list[int], bits: int) -> int:
    """The place of a grid point on the Hilbert curve through a cube of side ``2 ** bits``.

    Uses the Gray-code transform of Skilling, "Programming the Hilbert curve" (2004).
    """
    x = list(point)
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for i in range(len(x)):
            if x[i] >> b & 1:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[i]) & low
                x[0] ^= swap
                x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = 0
    for b in range(bits - 1, 0, -1):
        if x[-1] >> b & 1:
            turn ^= (1 << b) - 1
    key = 0
    for b in range(bits - 1, -1, -1):
        for v in x:
            key = key << 1 | ((v ^ turn) >> b & 1)
    return key


@lru_cache(1)
def _directions() -> np.ndarray:
    return np.random.default_rng(11).standard_normal((DIRECTIONS, DIMENSIONS)).astype(np.float32)


def curve_key(ids: np.ndarray) -> int:
    """A document's place on the curve, from the mean direction of its token ids."""
    mean = _directions()[ids % DIRECTIONS].mean(0)
    grid = ((np.tanh(mean) + 1) * (1 << (BITS - 1))).astype(np.int64).clip(0, (1 << BITS) - 1)
    return hilbert_key(grid.tolist(), BITS)


def fill(pieces: Iterable[tuple], sizes: Iterator[int]) -> Iterator[list[tuple]]:
    """Cut pieces (doc, start, ids, doc_tokens) so that they fill sequences of the given sizes.

    Gives each sequence's pieces; the last sequence may stay open.
    """
    held, room = [], next(sizes)
    for doc, start, ids, total in pieces:
        while len(ids):
            part = ids[:room]
            held.append((doc, start, part, total))
            start, ids, room = start + len(part), ids[len(part) :], room - len(part)
            if not room:
                yield held
                held, room = [], next(sizes, 0)
    if held:
        yield held


def powers_of_two(n: int) -> Iterator[int]:
    """The powers of two that add up to ``n``, largest first."""
    return (1 << b for b in range(n.bit_length() - 1, -1, -1) if n >> b & 1)


def _sequences(pieces: Iterable[tuple], length: int) -> Iterator[list[tuple]]:
    """Full sequences, and a rest cut into sequences whose sizes are powers of two."""
    for sequence in fill(pieces, iter(lambda: length, 0)):
        size = sum(len(p[2]) for p in sequence)
        yield from [sequence] if size == length else fill(sequence, powers_of_two(size))


def packed_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document: its token ids and where they lie.

    Every document is encoded, ``end_id`` is added, and the ids are cut freely
    at sequence ends.  ``start`` counts the document's ids before the piece,
    ``offset`` the sequence's.  All sequences are exactly ``length`` ids long
    but for the rest of each partition, which is laid out in sequences with a
    power of two of ids, so nothing is padded.  ``ids`` holds little-endian
    unsigned 32-bit numbers.

    Null and empty texts have the end id alone.  Repeated rows are packed each
    on its own.  Documents at the same place on the curve are ordered by id.
    """

    def encoded(text):
        ids = np.frombuffer(word_encoder(tokenizer_path)(text), "<u4")
        ids = np.append(ids, np.uint32(end_id))
        small = ids.astype("<u2") if ids.max() < 1 << 16 else ids
        return curve_key(ids), small.itemsize, small.tobytes()

    tokens = written(with_derived(docs, [id_col], [text_col], encoded, "_curve long, _width int, _ids binary"), "packing")
    order = ["_curve", id_col]
    kind = tokens.select(id_col).schema

    def pack(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33

        def whole():
            for part in parts:
                for doc, width, ids in zip(part.column(id_col), part.column("_width").to_pylist(), part.column("_ids")):
                    ids = np.frombuffer(ids.as_buffer(), f"<u{width}")
                    yield doc.as_py(), 0, ids, len(ids)

        rows, names = [], [id_col, *(f.split()[0] for f in PIECES.split(", "))]
        for n, sequence in enumerate(_sequences(whole(), length)):
            at = 0
            for doc, start, ids, total in sequence:
                rows.append((doc, start, len(ids), ids.astype("<u4").tobytes(), total, first + n, at))
                at += len(ids)
            if len(rows) >= 5000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    schema = kind.simpleString()[len("struct<") : -1].replace(":", " ") + ", " + PIECES
    return tokens.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, schema)
