"""How filters interact: what each removes in every order in which they can run.

A document's fate in every order follows from the set of filters that it fails.
Each such set is therefore mapped to one big integer, whose fields hold what
happens to the document at every step of every order.  Adding up the integers of
many documents adds up all fields at once; fields are 64 bits wide, so none runs
over into the next.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitrail.llm.rows import with_derived
from entitrail.session import written

OUTCOMES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
_SIGNS, _CAPITALS = re.compile(r"[#$%&*|]"), bytes(range(65, 91))
#: The filters of ``failed_filters``, in the order of their bits.
TEXT_FILTERS = "ABCDE"


def text_failures(text: str) -> int:
    """Bits of the filters that a text fails by itself: too short, repetitive, shouting, with signs."""
    raw = text.encode()
    words = raw.split()  # at ASCII white space
    return (
        (len(words) < 50)
        | (100 * len(set(words)) < 65 * len(words)) << 1
        | (100 * (len(raw) - len(raw.translate(None, _CAPITALS))) > 5 * len(text)) << 2
        | bool(_SIGNS.search(text)) << 3
    )


def failed_filters(docs: DataFrame, part_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``part`` and ``failed``: bits of the filters ``TEXT_FILTERS`` that each document fails.

    A: under 50 words.  B: under 65 different words in 100.  C: over 5 capitals
    A to Z in 100 characters.  D: holds one of ``#$%&*|``.  E: its text is also
    that of a document with a smaller id.  Null texts are empty, null parts ''.
    A row without an id never fails E.
    """

    def judge(text):
        text = text or ""
        return text_failures(text), hashlib.sha256(text.encode()).digest()

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), F.col(text_col).alias("text"))
    judged = written(with_derived(rows, ["id", "part"], ["text"], judge, "failed int, digest binary"), "filter-failures")
    first = judged.where("id is not null").groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    # Joined by id as well, so that the copies of a very common text are spread out.
    later = F.col("first").isNull() & F.col("id").isNotNull()
    return judged.join(first, ["id", "digest"], "left").select("id", "part", F.col("failed").bitwiseOR(F.when(later, 16).otherwise(0)).alias("failed"))


@lru_cache(256)
def packed_outcomes(failed: int, good: bool, toxic: bool, n_filters: int) -> int:
    """One document's outcome at every step of every order, a field for each of ``OUTCOMES``."""
    fields = []
    for order in permutations(range(n_filters)):
        gone = False
        for f in order:
            fails = bool(failed >> f & 1)
            removed = fails and not gone
            fields.append((not (fails or gone), removed, fails and gone, failed == 1 << f, removed and good, removed and toxic))
            gone |= fails
    return int.from_bytes(np.array(fields, "<u8").tobytes(), "little")


def filter_interactions(failures: DataFrame, filters: str) -> DataFrame:
    """What each filter does at every step of every order, per part.

    ``failures`` has ``part``, ``failed`` (bit i: fails ``filters[i]``), ``good``
    and ``toxic``; other columns are ignored.  One row per part, ``filter_order``
    and ``step``, with counts of documents: ``kept`` after the step, ``removed`` by
    it, ``redundant`` (failing, but gone before), ``unique_fails`` (failing this
    filter alone), ``good_lost`` and ``toxic_lost`` (removed by it), and ``shapley``
    (removed by the filter at any step, summed over all orders).  Parts without
    documents have no rows.  Rows grow with the factorial of the filters: use few.
    """
    orders = list(permutations(range(len(filters))))
    counts = failures.groupBy("part", "failed", "good", "toxic").count()

    def unpack(group: pa.Table) -> pa.Table:  # at most one row per set of failures and labels
        rows = group.select(["failed", "good", "toxic", "count"]).to_pylist()
        total = sum(r["count"] * packed_outcomes(r["failed"], r["good"], r["toxic"], len(filters)) for r in rows)
        steps = len(orders) * len(filters)
        fields = np.frombuffer(total.to_bytes(8 * steps * len(OUTCOMES), "little"), "<i8").reshape(steps, -1)
        at = np.array(orders).reshape(-1)
        shapley = np.array([fields[at == f, 1].sum() for f in range(len(filters))])
        names = np.repeat(["".join(filters[f] for f in order) for order in orders], len(filters))
        step = np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders))
        part = pa.array([group["part"][0].as_py()] * steps, pa.string())
        return pa.table([part, pa.array(names), pa.array(step), *map(pa.array, fields.T), pa.array(shapley[at])], names=columns)

    columns = ["part", "filter_order", "step", *OUTCOMES, "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in columns[3:])
    return counts.groupBy("part").applyInArrow(unpack, schema)


def audit_text_filters(
    docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``filter_interactions`` of the five ``TEXT_FILTERS`` over all documents.

    ``labels`` has the document's id, ``quality`` and ``toxic``; 1 means good and
    toxic.  Documents without a label are neither; of several labels any 1 counts.
    """
    known = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    marked = failed_filters(docs, part_col, id_col, text_col).join(known, "id", "left")
    return filter_interactions(marked.na.fill(False, ["good", "toxic"]), TEXT_FILTERS)
