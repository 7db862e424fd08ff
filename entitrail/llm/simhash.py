"""SimHash fingerprints and the near-duplicate groups that they form.

Two 64-bit fingerprints that differ in at most three bits differ in at most
one bit of either their upper or their lower half.  Each half is therefore
indexed under its 32 variants with one bit deleted, and under itself.  Equal
variants meet in an equality join, which checks the full distance.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitrail.llm.packed import packed, unpacked
from entitrail.llm.rows import with_derived
from entitrail.operators.components import connected_components
from entitrail.session import written

_SEED = 42
_WHOLE = 32  # where bits 0 to 31 are deleted, this number stands for none


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number.

    A-Z are lower-cased, words end at ASCII white space, and repeated shingles
    count again.  A text with fewer words is one shingle; without words it is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - n + 1].tolist()
    hashes = [xxhash.xxh64_intdigest(joined[a:b], _SEED) for a, b in zip(starts, ends[n - 1 :].tolist())]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        block = np.array(hashes[i : i + (1 << 16)], ">u8").view(np.uint8)
        ones += np.unpackbits(block.reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def near_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """``a``, ``b``: all pairs of the distinct numbers in ``print`` at most ``max_bits`` (0 to 3) apart.

    A variant with bit i deleted joins numbers that have the bit with numbers
    that lack it, so a pair is made once for the bit in which its half
    differs, not once for every bit in which it agrees.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one deleted bit each find distances of 0 to 3 bits")
    variants = []
    for i in (0, 1):
        half = F.shiftright("print", 32 * i).bitwiseAND(F.lit(0xFFFFFFFF))
        whole = F.lit(None).cast("boolean")
        variants.append(F.struct(F.lit(64 * i + _WHOLE).alias("cut"), half.alias("rest"), whole.alias("bit")))
        for b in range(32):
            has = half.bitwiseAND(F.lit(1 << b)) != 0
            rest = half.bitwiseAND(F.lit(0xFFFFFFFF ^ (1 << b)))
            variants.append(F.struct(F.lit(64 * i + b).alias("cut"), rest.alias("rest"), has.alias("bit")))
    index = prints.select("print", F.explode(F.array(*variants)).alias("v")).select("print", "v.*")
    left = index.where("bit is null or bit").select("cut", "rest", F.col("print").alias("a"))
    right = index.where("bit is null or not bit").select("cut", "rest", F.col("print").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    once = (F.col("cut") % 64 != _WHOLE) | (F.col("a") < F.col("b"))
    # The index has 66 rows a number, but Spark takes it to be as small as the numbers and would broadcast it.
    pairs = left.hint("merge").join(right, ["cut", "rest"]).where(near & once)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _grouped(prints: DataFrame, max_bits: int) -> DataFrame:
    """``print``, ``first``: for every fingerprint, the smallest (id, key) reachable over links."""
    own = written(prints.groupBy("print").agg(F.min(F.struct("id", "key")).alias("first")), "near-duplicates")
    groups = connected_components(near_pairs(own, max_bits), "a", "b")
    linked = own.join(groups, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    firsts = linked.groupBy("component").agg(F.min("first").alias("first"))
    return linked.select("print", "component").join(firsts, "component").select("print", "first")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row: the id, its ``fingerprint`` and ``component_id``, the smallest id linked to it.

    Rows are linked when their fingerprints differ in at most ``max_bits``
    bits, and groups are whatever links reach.  Copies share a fingerprint and
    enter the search as one.  Null and empty texts have the fingerprint 0 and
    are linked like any other.  A null id sorts before all others.
    """
    rows = packed(docs, id_col, text_col)
    prints = written(with_derived(rows, ["id", "key"], ["text"], lambda t: (fingerprint(t, shingle_words),), "print long"), "near-duplicates")
    return prints.join(_grouped(prints, max_bits), "print").select(
        F.col("id").alias(id_col), F.col("print").alias("fingerprint"), F.col("first.id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group, the one with the smallest id stays."""
    rows = packed(docs, id_col, text_col)
    prints = written(with_derived(rows, ["id", "key"], ["text"], lambda t: (fingerprint(t, shingle_words),), "print long"), "near-duplicates")
    stay = _grouped(prints, max_bits).select(F.col("first.key").alias("key")).distinct()
    return unpacked(rows.join(stay, "key", "left_semi").dropDuplicates(["key"]), docs, text_col)
