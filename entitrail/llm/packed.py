"""Whole input rows carried through a join, with a key to find them by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``key``, ``id``, ``text`` and the input's other columns as the struct ``row``.

    The key hashes id and text, so it is the same on every read.  Rows that
    agree in both share it and are treated alike.  Packing keeps the input's
    column names out of the way of an operator's own.
    """
    return docs.select(
        F.xxhash64(id_col, text_col).alias("key"),
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.struct(*(c for c in docs.columns if c != text_col)).alias("row"),
    )


def unpacked(rows: DataFrame, like: DataFrame, text_col: str, text: Column | str = "text") -> DataFrame:
    """The columns of the input ``like`` again, with ``text`` as its text.

    A column ``n_chars`` of the input is brought up to date with the new text.
    """
    text = F.col(text) if isinstance(text, str) else text
    columns = {c: F.col("row").getField(c) for c in like.columns if c != text_col} | {text_col: text}
    if "n_chars" in columns:
        columns["n_chars"] = F.length(text).cast(like.schema["n_chars"].dataType)
    return rows.select(*(columns[c].alias(c) for c in like.columns))
