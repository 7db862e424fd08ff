"""Type 2 history of staged companies, and checks of its temporal promises.

History holds one row per version of a company with a validity interval
``[valid_from, valid_to)``; the open version has ``valid_to`` NULL and
``is_current`` true.  A merge compares the open versions with staging:

* a company staged as deleted gets its open version closed and none opened;
* a live company whose tracked values differ (NULL folded to '' or false)
  gets its open version closed and a new one opened;
* a live company left without an open version (new, changed or revived)
  gets one;
* everything else, including companies absent from staging, is kept.

All closes and opens share one ``run_ts``.  Running the merge again changes
nothing.  Closed versions never change again, so they pass through without
being joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entitrail import schemas
from entitrail.functions.columns import folded_differs

HISTORY_COLS = [f.name for f in schemas.HISTORY.fields]


def is_open() -> Column:
    return F.coalesce(F.col("is_current"), F.lit(False))


def current(history: DataFrame) -> DataFrame:
    """The open versions; a company with two open versions has two rows."""
    return history.where(is_open())


def _staged(staging: DataFrame) -> DataFrame:
    return staging.select(
        "entity_id",
        F.col("is_deleted").alias("s_deleted"),
        *[F.col(c).alias(f"s_{c}") for c in schemas.TRACKED],
    )


def _changed_columns() -> Column:
    flags = [
        F.when(folded_differs(F.col(c), F.col(f"s_{c}"), c in schemas.TRACKED_FLAGS), F.lit(c))
        for c in schemas.TRACKED
    ]
    return F.array_compact(F.array(*flags))


def _paired(history: DataFrame, staging: DataFrame) -> DataFrame:
    """Open versions with their staged row (left join: absent stays unpaired)."""
    return current(history).join(_staged(staging), "entity_id", "left")


def change_detect(history: DataFrame, staging: DataFrame) -> DataFrame:
    """Open versions whose live staged company differs in a tracked column."""
    p = _paired(history, staging).where(F.col("s_deleted").eqNullSafe(False))
    return (
        p.select("version_id", "entity_id", _changed_columns().alias("changed_columns"))
        .where(F.size("changed_columns") > 0)
    )


def _history_select(extra_overrides: dict[str, Column] | None = None) -> list[Column]:
    o = extra_overrides or {}
    return [o[c].alias(c) if c in o else F.col(c) for c in HISTORY_COLS]


def close_deleted(history: DataFrame, staging: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Open versions of companies staged as deleted, closed at ``run_ts``."""
    p = _paired(history, staging).where(F.col("s_deleted").eqNullSafe(True))
    ts = F.lit(run_ts).cast(T.TimestampType())
    return p.select(_history_select({"valid_to": ts, "is_current": F.lit(False)}))


def close_changed(history: DataFrame, staging: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Open versions of live companies whose tracked values changed, closed at ``run_ts``."""
    p = _paired(history, staging).where(F.col("s_deleted").eqNullSafe(False)).where(
        F.size(_changed_columns()) > 0
    )
    ts = F.lit(run_ts).cast(T.TimestampType())
    return p.select(_history_select({"valid_to": ts, "is_current": F.lit(False)}))


def _differs_sql(v: str, s: str) -> str:
    folds = {c: "false" if c in schemas.TRACKED_FLAGS else "''" for c in schemas.TRACKED}
    return " OR ".join(f"coalesce({v}.{c}, {e}) <> coalesce({s}.{c}, {e})" for c, e in folds.items())


def merge_changes(history: DataFrame, staging: DataFrame, run_ts: dt.datetime, next_id: int | None = None) -> DataFrame:
    """The open versions after one merge, and those it closed; ``opened`` marks the new ones.

    Versions closed before the merge are not touched and not returned, which
    lets a store write only what changes.  A company's open versions (mostly
    one) meet its staged row in a single join.  Tracked values are copied
    unfolded.  New ids are unique and start at ``next_id``, by default above every
    id in ``history``; they are fixed once written.
    """
    columns = ", ".join(HISTORY_COLS)
    values = {c: f"s.{c}" for c in ["entity_id", *schemas.TRACKED]} | {
        "version_id": "_id", "valid_from": "_now", "valid_to": "CAST(NULL AS TIMESTAMP)", "is_current": "true"
    }
    new = ", ".join(f"'{c}', {values[c]}" for c in HISTORY_COLS)
    old = {c: f"v.{c}" for c in HISTORY_COLS} | {"valid_to": "_now", "is_current": "false"}
    ended = ", ".join(f"'{c}', {old[c]}" for c in HISTORY_COLS)
    ends = f"(s.is_deleted <=> true OR (s.is_deleted <=> false AND ({_differs_sql('v', 's')})))"

    versions = current(history).groupBy("entity_id").agg(F.expr(f"collect_list(struct({columns})) AS versions"))
    staged = staging.selectExpr("entity_id", f"struct(entity_id, is_deleted, {', '.join(schemas.TRACKED)}) AS s")
    met = versions.join(staged, "entity_id", "full").select(
        F.coalesce("versions", F.array()).alias("versions"),
        "s",
        (F.lit(next_version_id(history) if next_id is None else next_id) + F.monotonically_increasing_id()).alias("_id"),
        F.lit(run_ts).cast(T.TimestampType()).alias("_now"),
    )
    return (
        met.selectExpr("*", f"transform(versions, v -> if({ends}, named_struct({ended}), v)) AS after")
        .selectExpr(
            "after",
            f"if(s.is_deleted <=> false AND NOT exists(after, v -> v.is_current), array(named_struct({new})), array()) AS fresh",
        )
        .selectExpr("inline(concat(transform(after, v -> struct(v, false AS opened)), transform(fresh, v -> struct(v, true AS opened))))")
        .select("v.*", "opened")
    )


def merge_rows(history: DataFrame, staged: DataFrame, run_ts: dt.datetime, next_id: int | None = None) -> DataFrame:
    """Only the versions that a merge of the ``staged`` companies opens or closes; ids as in :func:`merge_changes`."""
    own = history.join(staged.select("entity_id"), "entity_id", "left_semi")
    changes = merge_changes(own, staged, run_ts, next_version_id(history) if next_id is None else next_id)
    return changes.where("opened OR NOT is_current").drop("opened")


def new_versions(history: DataFrame, staging: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """A new open version for each live staged company left without one."""
    return merge_changes(history, staging, run_ts).where("opened").drop("opened")


def next_version_id(history: DataFrame) -> int:
    top = history.agg(F.max("version_id")).first()[0]
    return 1 if top is None else int(top) + 1


def merge(history: DataFrame, staging: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """History after one type 2 merge of staging at ``run_ts``."""
    return history.where(~is_open()).select(HISTORY_COLS).unionByName(merge_changes(history, staging, run_ts).drop("opened"))


def as_of(history: DataFrame, t: dt.datetime) -> DataFrame:
    """Versions valid at instant ``t`` (processing time of the merges)."""
    ts = F.lit(t).cast(T.TimestampType())
    return history.where(
        (F.col("valid_from") <= ts) & (F.col("valid_to").isNull() | (ts < F.col("valid_to")))
    )


def counts(history: DataFrame) -> DataFrame:
    return history.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(is_open()).alias("current_rows"),
        F.count_distinct("entity_id").alias("entities"),
    )


def integrity(history: DataFrame) -> DataFrame:
    """One row per company and issue: multiple_open, flag_mismatch, empty_interval, overlap.

    Overlaps are found without pairing rows: within a company, sorted by
    start, a version overlaps an earlier one when it starts before the
    latest end seen so far, and a later one when the next start falls
    before its own end.
    """
    h = history.select("entity_id", "valid_from", "valid_to", "is_current")
    per_entity = h.groupBy("entity_id").agg(
        F.count_if(is_open()).alias("open_n"),
        F.count_if(
            (is_open() & F.col("valid_to").isNotNull())
            | (~is_open() & F.col("valid_to").isNull())
        ).alias("flag_n"),
        F.count_if(F.col("valid_to") <= F.col("valid_from")).alias("empty_n"),
    )
    issues = [
        per_entity.where(F.col("open_n") > 1).select("entity_id", F.lit("multiple_open").alias("issue"), F.col("open_n").alias("versions")),
        per_entity.where(F.col("flag_n") > 0).select("entity_id", F.lit("flag_mismatch").alias("issue"), F.col("flag_n").alias("versions")),
        per_entity.where(F.col("empty_n") > 0).select("entity_id", F.lit("empty_interval").alias("issue"), F.col("empty_n").alias("versions")),
    ]
    far = F.lit(dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)).cast(T.TimestampType())
    iv = h.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))).select(
        "entity_id", "valid_from", F.coalesce("valid_to", far).alias("end")
    )
    w = Window.partitionBy("entity_id").orderBy("valid_from", "end")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    flagged = iv.select(
        "entity_id",
        (
            F.coalesce(F.col("valid_from") < F.max("end").over(before), F.lit(False))
            | F.coalesce(F.lead("valid_from").over(w) < F.col("end"), F.lit(False))
        ).alias("hit"),
    )
    overlap = (
        flagged.where("hit")
        .groupBy("entity_id")
        .agg(F.count(F.lit(1)).alias("versions"))
        .select("entity_id", F.lit("overlap").alias("issue"), "versions")
    )
    out = issues[0]
    for part in issues[1:] + [overlap]:
        out = out.unionByName(part)
    return out


def attribute_change_counts(history: DataFrame) -> DataFrame:
    """How often each tracked attribute changed between consecutive versions.

    A transition pairs a version with the one of the same company that
    starts exactly when it ends: an equi-join on (company, time), so no
    company's versions are paired all against all.
    """
    a = history.select("entity_id", F.col("valid_to").alias("t"), *[F.col(c).alias(f"a_{c}") for c in schemas.TRACKED])
    b = history.select("entity_id", F.col("valid_from").alias("t"), *[F.col(c).alias(f"b_{c}") for c in schemas.TRACKED])
    pairs = a.where(F.col("t").isNotNull()).join(b, ["entity_id", "t"])
    sums = pairs.agg(
        *[
            F.count_if(folded_differs(F.col(f"a_{c}"), F.col(f"b_{c}"), c in schemas.TRACKED_FLAGS)).alias(c)
            for c in schemas.TRACKED
        ]
    )
    stacked = ", ".join(f"'{c}', `{c}`" for c in schemas.TRACKED)
    return sums.selectExpr(f"stack({len(schemas.TRACKED)}, {stacked}) as (column_name, changes)")
