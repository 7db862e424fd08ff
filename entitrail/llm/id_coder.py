"""Range coder for token ids that mixes three predictions of the next id.

A frame holds the ids of many documents in a row, cut into blocks of
``BLOCK_IDS``.  Three models predict the next id: the id that last followed the
same two ids (order 2), the one that last followed the same id (order 1), and how
often each id occurs in the frame (order 0).  The mixture gives each of the first
two a share of the range that follows how often it was right of late, and leaves
the rest to order 0.

Every block starts with the models reset and has its own checksum, so any block
can be read alone and damage stays within it.  That also lets numpy code all
blocks of a frame side by side, one id of each per step.

Layout, little-endian: magic, counts of ids, blocks and different ids (u32 each),
their ids and frequencies (u32 each), coded words and CRC-32 of the ids for every
block (u32 each), then the words (u32 each, 31 bits used).
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 1024
MAGIC = b"IDS1"
#: Places per block for ids by their context; contexts that share one cost only compression.
_SLOTS = 1 << 8
#: Bits of a coded word, and of the shares that the predictions get.
_WORD, _SHARE = 31, 12
_MASK = (1 << _WORD) - 1
#: Steps after which the shares follow how often each prediction was right.
_PACE = 16


class _Mixture:
    """The predictions of orders 1 and 2 in every block, and their shares of the range."""

    def __init__(self, blocks: int, n_known: int):
        nothing, kind = n_known, np.min_scalar_type(n_known)  # small numbers keep the tables in the cache
        self.after2 = np.full(blocks * _SLOTS, nothing, kind)
        self.after1 = np.full(blocks * _SLOTS, nothing, kind)
        self.first = np.arange(blocks) * _SLOTS
        self.before = self.last = np.zeros(blocks, np.int64)
        self.right2, self.right1 = np.full(blocks, 1 << _SHARE - 5), np.full(blocks, 1 << _SHARE - 5)
        self.hits2, self.hits1 = np.zeros(blocks, np.int8), np.zeros(blocks, np.int8)
        self.steps = 0
        self._share()

    def _share(self) -> None:
        """Order 2 has the range up to ``end2``, order 1 up to ``end1``, order 0 the rest of 4096."""
        self.end2 = self.right2 + 1
        self.end1 = self.end2 + self.right1 + 1
        self.size1, self.size0 = self.end1 - self.end2, (1 << _SHARE) - self.end1

    def guess(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The symbols that orders 2 and 1 predict in the first ``n`` blocks."""
        first, last = self.first[:n], self.last[:n]
        self.at1 = first + (last & _SLOTS - 1)
        self.at2 = first + ((last << 4 ^ self.before[:n]) & _SLOTS - 1)
        return self.after2.take(self.at2), self.after1.take(self.at1)

    def learn(self, n: int, symbols: np.ndarray, hit2: np.ndarray, hit1: np.ndarray) -> None:
        self.after2[self.at2] = symbols
        self.after1[self.at1] = symbols
        self.before, self.last = self.last, symbols
        self.hits2[:n] += hit2.view(np.int8)
        self.hits1[:n] += hit1.view(np.int8)
        self.steps += 1
        if self.steps % _PACE == 0:
            for right, hits in ((self.right2, self.hits2), (self.right1, self.hits1)):
                right += (hits.astype(np.int64) * ((1 << _SHARE) - 4) // _PACE - right) >> 2
                hits[:] = 0
            self._share()


def _frequencies(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Counts scaled to a power of two, none below 1, and its exponent."""
    bits = max(16, len(counts).bit_length() + 2)
    if bits > 19:
        raise ValueError("a frame may hold at most 131071 different ids")
    scaled = np.maximum(counts * ((1 << bits) - len(counts)) // counts.sum(), 1)
    scaled[scaled.argmax()] += (1 << bits) - scaled.sum()
    return scaled, bits


def _block_sizes(n_ids: int) -> tuple[int, int]:
    """Number of blocks, and ids in the last one."""
    blocks = -(-n_ids // BLOCK_IDS)
    return blocks, n_ids - (blocks - 1) * BLOCK_IDS


def encode(ids: np.ndarray) -> bytes:
    """The frame of a row of ids (unsigned, below 2 ** 32; may be empty)."""
    ids = ids.astype("<u4")
    if not len(ids):
        return struct.pack("<4s3I", MAGIC, 0, 0, 0)
    counts = np.bincount(ids)
    known = np.flatnonzero(counts)
    symbols = (np.cumsum(counts > 0) - 1)[ids]
    freq, bits = _frequencies(counts[known])
    start = np.cumsum(freq) - freq
    blocks, rest = _block_sizes(len(ids))
    steps = np.zeros((blocks, BLOCK_IDS), np.int64)
    steps.reshape(-1)[: len(ids)] = symbols
    steps = np.ascontiguousarray(steps.T)

    mixture = _Mixture(blocks, len(known))
    low, width = np.zeros(blocks, np.int64), np.full(blocks, 1 << 2 * _WORD)
    owners, words = [], []
    for t in range(min(BLOCK_IDS, len(ids))):
        n = blocks if t < rest else blocks - 1
        x = steps[t, :n]
        guess2, guess1 = mixture.guess(n)
        hit2 = x == guess2
        hit1 = (x == guess1) & ~hit2
        unit = width[:n] >> _SHARE
        begin, fine, size = mixture.end1[:n].copy(), unit * mixture.size0[:n] >> bits, freq.take(x)
        inner = start.take(x)
        for hit, begins, sizes in ((hit2, None, mixture.end2), (hit1, mixture.end2, mixture.size1)):
            i = np.flatnonzero(hit)
            begin[i] = 0 if begins is None else begins[i]
            fine[i], inner[i], size[i] = unit[i] * sizes[i], 0, 1
        low[:n] += unit * begin + fine * inner
        width[:n] = fine * size
        full = np.flatnonzero(width[:n] <= _MASK)
        owners.append(full)
        words.append(low[full] >> _WORD)
        low[full] = (low[full] & _MASK) << _WORD
        width[full] <<= _WORD
        mixture.learn(n, x, hit2, hit1)
    everyone = np.arange(blocks)
    owner = np.concatenate([*owners, everyone, everyone])
    coded = np.concatenate([*words, low >> _WORD, low & _MASK])
    order = np.argsort(owner.astype(np.min_scalar_type(blocks)), kind="stable")
    coded = coded[order]
    while (over := np.flatnonzero(coded > _MASK)).size:  # carries go to the word before
        coded[over] &= _MASK
        coded[over - 1] += 1
    raw = ids.tobytes()
    sums = [zlib.crc32(raw[i : i + 4 * BLOCK_IDS]) for i in range(0, len(raw), 4 * BLOCK_IDS)]
    parts = (known, freq, np.bincount(owner, minlength=blocks), sums, coded)
    return struct.pack("<4s3I", MAGIC, len(ids), blocks, len(known)) + b"".join(np.asarray(p).astype("<u4").tobytes() for p in parts)


def decode(frame: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of a frame's blocks ``first`` to ``last`` (left out), by default of all.

    Raises ValueError where a block does not match its checksum.
    """
    magic, n_ids, blocks, n_known = struct.unpack_from("<4s3I", frame)
    if magic != MAGIC:
        raise ValueError("not a frame of token ids")
    numbers = np.frombuffer(frame, "<u4", offset=16)
    known, freq, lengths, sums, coded = np.split(numbers, np.cumsum([n_known, n_known, blocks, blocks]))
    last = blocks if last is None else min(last, blocks)
    if first >= last:
        return np.empty(0, "<u4")
    freq = freq.astype(np.int64)
    start, bits = np.cumsum(freq) - freq, int(freq.sum()).bit_length() - 1
    symbol_at = np.repeat(np.arange(n_known), freq)
    rest = _block_sizes(n_ids)[1] if last == blocks else BLOCK_IDS
    place = (np.cumsum(lengths, dtype=np.int64) - lengths)[first:last]
    coded = coded.astype(np.int64)

    count = last - first
    mixture = _Mixture(count, n_known)
    code, width = coded[place] << _WORD | coded[place + 1], np.full(count, 1 << 2 * _WORD)
    place += 2
    found = np.zeros((BLOCK_IDS if count > 1 else rest, count), np.int64)
    for t in range(len(found)):
        n = count if t < rest else count - 1
        guess2, guess1 = mixture.guess(n)
        unit, c = width[:n] >> _SHARE, code[:n]
        end2, end1 = unit * mixture.end2[:n], unit * mixture.end1[:n]
        hit2, hit1 = c < end2, c < end1
        hit1 ^= hit2
        fine, rest0 = unit * mixture.size0[:n] >> bits, c - end1
        target = (rest0 / fine).astype(np.int64)
        inexact = (rest0 - target * fine).view(np.uint64) >= fine.view(np.uint64)
        i = np.flatnonzero(inexact)  # a quotient that was rounded, or an id that order 1 or 2 predicted
        target[i] = rest0[i] // fine[i]
        x = symbol_at.take(target, mode="clip")
        size = freq.take(x)
        rest0 -= fine * start.take(x)
        fine *= size
        for hit, guess, begin, end in ((hit2, guess2, None, end2), (hit1, guess1, end2, end1)):
            i = np.flatnonzero(hit)
            x[i] = guess[i]
            rest0[i] = c[i] if begin is None else c[i] - begin[i]
            fine[i] = end[i] if begin is None else end[i] - begin[i]
        code[:n], width[:n] = rest0, fine
        short = np.flatnonzero(width[:n] <= _MASK)
        code[short] = code[short] << _WORD | coded.take(place[short], mode="clip")
        place[short] += 1
        width[short] <<= _WORD
        found[t, :n] = x
        mixture.learn(n, x, hit2, hit1)
    ids = known.take(found.T.reshape(-1)[: (count - 1) * BLOCK_IDS + rest], mode="clip")  # damaged ids fail below
    raw = ids.tobytes()
    for i in range(count):
        if zlib.crc32(raw[4 * i * BLOCK_IDS : 4 * (i + 1) * BLOCK_IDS]) != sums[first + i]:
            raise ValueError(f"block {first + i} of the frame is damaged")
    return ids
