"""Removal of line passages that repeat across a corpus.

A passage is two or more neighbouring lines with words.  Every pair of such
neighbours is looked up by digest, so a repeated passage is found wherever it
stands and whatever surrounds it.  For long passages, texts are also cut into
chunks of whole lines at boundaries chosen by content: a rolling hash over the
hashes of neighbouring lines decides where a chunk ends, so that a passage
copied into many texts is mostly cut the same way in all of them.  A repeated
chunk spares comparing the pairs inside it.  What is found by digest is
compared byte for byte with its first occurrence before it is removed.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitrail.llm.packed import packed, unpacked
from entitrail.llm.rows import exploded, with_derived
from entitrail.session import written

#: A chunk ends after one line in this many, on average.
LINES_PER_CHUNK = 3
#: A very common passage is compared in groups of about this many of its places.
_GROUP = 100


def cut(text: str, lines_per_chunk: int) -> list[str]:
    """The text as chunks of whole lines; joined, they give the text again."""
    lines = text.split("\n")
    lines = [x + "\n" for x in lines[:-1]] + lines[-1:]
    chunks, start, before = [], 0, 0
    for i, line in enumerate(lines):
        now = xxhash.xxh3_64_intdigest(line.rstrip("\n").encode())
        if (before * 0x9E3779B97F4A7C15 + now >> 20) % lines_per_chunk == 0:
            chunks.append("".join(lines[start : i + 1]))
            start = i + 1
        before = now
    return [*chunks, "".join(lines[start:])] if start < len(lines) else chunks


def passages(text: str, lines_per_chunk: int) -> list[tuple[int, int]]:
    """First and last line of every pair of neighbouring lines with words, and of every chunk with more of them.

    White space between two lines with words belongs to the pair.
    """
    worded = [i for i, x in enumerate(text.split("\n")) if x and not x.isspace()]
    found, at = list(zip(worded, worded[1:])), 0
    for chunk in cut(text, lines_per_chunk):
        end = at + chunk.removesuffix("\n").count("\n") + 1
        own = worded[bisect_left(worded, at) : bisect_left(worded, end)]
        if len(own) > 2:
            found.append((own[0], own[-1]))
        at = end
    return found


def covering(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Few of the spans that together hold every line of all of them."""
    chosen: list[tuple[int, int]] = []
    for start, end in sorted(spans, key=lambda x: (x[0], -x[1])):
        if chosen and end <= chosen[-1][1]:
            continue
        if len(chosen) > 1 and start <= chosen[-2][1] + 1:
            chosen.pop()
        chosen.append((start, end))
    return chosen


def _repeats(docs: DataFrame, lines_per_chunk: int) -> DataFrame:
    """``key``, ``drop``: first and last lines of a text's passages that repeat an earlier one byte for byte."""

    def digests(text):
        lines, found = (text or "").split("\n"), passages(text or "", lines_per_chunk)
        return (
            [x[0] for x in found],
            [x[1] for x in found],
            [xxhash.xxh3_128_digest("\n".join(lines[a : b + 1]).encode()) for a, b in found],
        )

    places = written(
        exploded(docs, ["id", "key"], ["text"], digests, "start int, end int, digest binary"), "line-passages"
    )
    place = F.struct("id", "key", "start", "end")
    # Written before the join, so that Spark can split the rows of a very common digest there.
    first = written(
        places.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")).where("n > 1"), "line-firsts"
    )
    # In a run of equal lines, a pair that shares a line with the first pair is no second occurrence.
    apart = (F.col("first.key") != F.col("key")) | (F.col("first.end") < F.col("start"))
    suspects = written(
        places.join(first, "digest")
        .withColumn("is_first", place == F.col("first"))
        .where(F.col("is_first") | apart)
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "end", "digest", "is_first", "n")).alias("found")),
        "line-suspects",
    )

    def texts(text, found):
        lines = text.split("\n")
        later = {(x["start"], x["end"]): x for x in found if not x["is_first"]}
        spans = [later[at] for at in covering(list(later))] + [x for x in found if x["is_first"]]
        columns = [[x[name] for x in spans] for name in ("start", "end", "digest", "is_first", "n")]
        return *columns, ["\n".join(lines[x["start"] : x["end"] + 1]) for x in spans]

    compared = exploded(
        docs.select("key", "text").join(suspects, "key"), ["key"], ["text", "found"], texts,
        "start int, end int, digest binary, is_first boolean, n long, passage string",
    )
    groups = F.ceil(F.col("n") / _GROUP)
    originals = compared.where("is_first").select(
        "digest", F.explode(F.sequence(F.lit(0).cast("long"), groups - 1)).alias("group"), F.col("passage").alias("original")
    ).distinct()
    return (
        compared.where("not is_first")
        .withColumn("group", F.pmod(F.xxhash64("key", "start"), groups))
        .join(originals, ["digest", "group"])
        .where("passage = original")
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "end")).alias("drop"))
    )


def _cleaned(docs: DataFrame, id_col: str, text_col: str, lines_per_chunk: int) -> DataFrame:
    rows = packed(docs, id_col, text_col)

    def rewrite(text, drop):
        if not drop:
            return text, 0
        gone = {i for x in drop for i in range(x["start"], x["end"] + 1)}
        return "".join(x for i, x in enumerate(re.findall(r"[^\n]*\n|[^\n]+", text)) if i not in gone), len(gone)

    return with_derived(
        rows.join(_repeats(rows, lines_per_chunk), "key", "left"), ["id", "row", "text"], ["text", "drop"], rewrite,
        "kept string, n_removed long",
    )


def drop_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """All rows and columns of ``docs``, with repeated passages gone from the text.

    A passage is at least two neighbouring lines with words.  Its occurrence in
    the row with the smallest id stays (nulls first), and the earliest one
    within that text; every other occurrence goes.  A line that ends one
    repeated passage and begins another goes with either, so every removed line
    still stands in an earlier place.  Single lines that repeat stay.  Rows that
    agree in id and text count as one occurrence.  A text may end up empty; a
    null text stays null.  ``lines_per_chunk`` changes only the work, not the
    result.
    """
    return unpacked(_cleaned(docs, id_col, text_col, lines_per_chunk), docs, text_col, "kept")


def passage_report(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Per row: the id, lines removed, characters before and after, and the kept text."""
    return _cleaned(docs, id_col, text_col, lines_per_chunk).select(
        F.col("id").alias(id_col),
        "n_removed",
        F.length("text").cast("long").alias("n_chars"),
        F.length("kept").cast("long").alias("n_kept_chars"),
        "kept",
    )
