"""Key and required-column checks for the stored tables.

Parquet enforces no keys, so every table is checked before it is written:
duplicate or NULL keys, NULL required columns, and more than one open
history version per company.  Pipelines refuse to write a table with any
violation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entitrail import schemas

# Required (NOT NULL) columns of each stored table besides its key.
REQUIRED = {
    "entity_staging": [],
    "entity_history": ["entity_id", "valid_from", "is_current"],
    "group_edges": [],
    "load_cursor": [],
}

VIOLATION_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("key_value", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def _key_text(key: list[str]):
    if len(key) == 1:
        return F.col(key[0]).cast("string")
    return F.concat_ws("|", *[F.col(k).cast("string") for k in key])


def violations(df: DataFrame, table: str) -> DataFrame:
    """Every key, required-column and open-version violation of one table."""
    key = schemas.TABLE_KEYS[table]
    any_null_key = F.lit(False)
    for k in key:
        any_null_key = any_null_key | F.col(k).isNull()
    parts = []
    parts.append(
        df.where(any_null_key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 0)
        .select(
            F.lit(table).alias("table_name"),
            F.lit("null_key").alias("rule"),
            F.lit(None).cast("string").alias("key_value"),
            F.lit(None).cast("string").alias("column_name"),
            "rows",
        )
    )
    parts.append(
        df.where(~any_null_key)
        .groupBy(_key_text(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit("duplicate_key").alias("rule"),
            "key_value",
            F.lit(None).cast("string").alias("column_name"),
            "rows",
        )
    )
    for c in REQUIRED[table]:
        parts.append(
            df.where(F.col(c).isNull())
            .groupBy(_key_text(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(table).alias("table_name"),
                F.lit("null_required").alias("rule"),
                "key_value",
                F.lit(c).alias("column_name"),
                "rows",
            )
        )
    if table == "entity_history":
        parts.append(
            df.where(F.col("is_current"))
            .groupBy(F.col("entity_id").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(
                F.lit(table).alias("table_name"),
                F.lit("multiple_open").alias("rule"),
                "key_value",
                F.lit(None).cast("string").alias("column_name"),
                "rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class ConstraintError(RuntimeError):
    """Raised instead of writing a table that breaks its keys."""


def first_violation(df: DataFrame, table: str):
    """One key or required-column violation of ``df``, or None, in a single pass.

    Groups by the key once: a group with more than one row, a NULL key or a
    NULL required column is a violation.  The open-version rule is left to
    :func:`violations`, since stored history may already break it.
    """
    key = schemas.TABLE_KEYS[table]
    nulls = [F.max(F.col(c).isNull().cast("int")).alias(f"_null_{c}") for c in REQUIRED[table]]
    g = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"), *nulls)
    bad = F.col("_rows") > 1
    for k in key:
        bad = bad | F.col(k).isNull()
    for c in REQUIRED[table]:
        bad = bad | (F.col(f"_null_{c}") == 1)
    rows = g.where(bad).limit(1).collect()
    return rows[0].asDict() if rows else None


def refuse_violations(df: DataFrame, table: str) -> None:
    """Fail before writing ``df`` as ``table`` when it breaks a key or required column."""
    found = first_violation(df, table)
    if found is not None:
        raise ConstraintError(f"{table} violates its constraints: {found}")
