"""Language identification by the nearest of several centroids per language.

A text is the TF-IDF vector of its hashed letter n-grams, scaled to length
one.  The vectors of each language are clustered, as one language has texts of
several kinds.  A text gets the language of the centroid with the largest
cosine, and is marked as doubtful if it lies farther from it than that
cluster's own texts do.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitrail.llm.rows import with_derived

#: Buckets that letter n-grams are hashed to.
BUCKETS = 1 << 13
#: Texts per language, about, on which the clusters are fitted.
FITTED = 400
#: Centroids per language.
CLUSTERS = 4
#: A text is doubtful if its cosine is below this share of the smallest in the cluster.
MARGIN = 0.8
#: Characters of a text that are turned into n-grams at a time.
_STEP = 1 << 20


@lru_cache(1)
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter and a space otherwise."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(0x110000)], np.uint32)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def gram_counts(text: str) -> np.ndarray:
    """How often each bucket's n-grams of one to three letters occur in the lower-cased text."""
    counts = np.zeros(BUCKETS, np.int64)
    lower = f" {text} ".lower()
    for at in range(0, len(lower), _STEP):
        points = np.frombuffer(lower[at : at + _STEP + 2].encode("utf-32-le", "replace"), np.uint32)
        c = _letters()[points]
        c = c[np.append(True, (c[1:] != 32) | (c[:-1] != 32))]
        h = c * np.uint32(0x9E3779B1)
        pairs = (h[:-1] ^ (h[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + h[1:]
        triples = (pairs[:-1] ^ (pairs[:-1] >> np.uint32(13))) * np.uint32(0xC2B2AE3D) + h[2:]
        for grams in (h, pairs, triples):
            counts += np.bincount((grams ^ (grams >> np.uint32(16))) % np.uint32(BUCKETS), minlength=BUCKETS)
    return counts


def _vector(text: str, idf: np.ndarray) -> np.ndarray:
    v = np.log1p(gram_counts(text)) * idf
    return v / max(np.linalg.norm(v), 1e-12)


@dataclass
class LanguageModel:
    """Centroids with their languages and least cosines; a few numbers per bucket and centroid."""

    idf: np.ndarray
    langs: list[str]
    centroids: np.ndarray
    least: np.ndarray

    def __call__(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine, and whether the text is too far from all that was learned."""
        if not self.langs or not has_letter(text):
            return "und", 0.0, True
        cosines = self.centroids @ _vector(text, self.idf)
        best = int(cosines.argmax())
        return self.langs[best], float(np.clip(cosines[best], 0, 1)), bool(cosines[best] < MARGIN * self.least[best])


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs.  Tasks add up their texts; only sums are shuffled."""

    def add_up(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for part in parts:
            for text in part.column("text").to_pylist():
                total[:-1] += gram_counts(text) > 0
                total[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(total)], ["bucket", "n"])

    sums = texts.select("text").mapInArrow(add_up, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS + 1, np.int64)
    for bucket, n in sums.collect():
        total[bucket] = n
    return total[:-1], int(total[-1])


def _clusters(vectors: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Unit centroids of k-means by cosine, started from texts far apart, and each one's least cosine."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        centres = np.append(centres, vectors[[(vectors @ centres.T).max(1).argmin()]], 0)
    for _ in range(rounds):
        near = (vectors @ centres.T).argmax(1)
        sums = np.stack([vectors[near == i].sum(0) if (near == i).any() else centres[i] for i in range(len(centres))])
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-12)
    cosines = vectors @ centres.T
    near = cosines.argmax(1)
    return centres, np.array([cosines[near == i, i].min(initial=1) for i in range(len(centres))])


def fit(labelled: DataFrame, fitted: int = FITTED, clusters: int = CLUSTERS) -> LanguageModel:
    """Learn from ``text``, ``lang`` rows; those without a letter or a language teach nothing.

    Document frequencies count every row.  Clusters are fitted on about
    ``fitted`` different texts of each language, chosen by a hash of the text.
    """
    known = labelled.where("lang is not null").where(F.col("text").rlike(r"\p{L}"))
    df, n = _document_frequencies(known)
    idf = np.log((1 + n) / (1 + df))
    # One row per language, so small enough for every task to have.
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("text").alias("size"))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.lit(fitted * (1 << 30)) / F.col("size")

    def cluster(texts: pd.DataFrame) -> pd.DataFrame:
        texts = texts.sort_values("text").head(2 * fitted)
        centres, least = _clusters(np.stack([_vector(t, idf) for t in texts.text]), clusters)
        return pd.DataFrame({"lang": texts.lang.iloc[0], "centre": [c.astype("<f4").tobytes() for c in centres], "least": least})

    rows = (
        known.join(F.broadcast(sizes), "lang").where(chosen).select("text", "lang").distinct().groupBy("lang")
        .applyInPandas(cluster, "lang string, centre binary, least double").collect()
    )
    rows = sorted(rows, key=lambda r: (r.lang, bytes(r.centre)))
    centres = np.stack([np.frombuffer(r.centre, "<f4") for r in rows]) if rows else np.zeros((0, BUCKETS))
    return LanguageModel(idf, [r.lang for r in rows], centres, np.array([r.least for r in rows]))


def predict(docs: DataFrame, model: LanguageModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """``keep`` columns plus ``lang_pred``, ``score`` (cosine, 0 to 1) and ``doubtful``.

    Null texts and texts without a letter are ``und`` with score 0.  Every
    other text gets a learned language; ``doubtful`` marks those beyond the
    distance at which its cluster's texts lie.
    """
    return with_derived(docs, keep, [text_col], model, "lang_pred string, score double, doubtful boolean")
