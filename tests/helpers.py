"""Small builders shared by the tests."""

import datetime as dt
import json
from contextlib import contextmanager

from entitrail import schemas

UTC = dt.timezone.utc


def at(s: str) -> dt.datetime:
    """A UTC instant, for building input rows and passing run times."""
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def ts(s: str) -> dt.datetime:
    """A UTC instant as collected rows show it (naive, in the UTC session zone)."""
    return dt.datetime.fromisoformat(s)


def landed(spark, rows):
    """rows: (request_key, status, body, received_at text)."""
    return spark.createDataFrame([(k, s, b, at(t)) for k, s, b, t in rows], schemas.LANDED)


def feed_page(updates):
    """A feed page body; updates: (id, dato or None, number, change type)."""
    items = []
    for uid, dato, num, kind in updates:
        item = {"oppdateringsid": uid, "organisasjonsnummer": num, "endringstype": kind, "_links": {}}
        if dato is not None:
            item["dato"] = dato
        items.append(item)
    return json.dumps({"_embedded": {"oppdaterteEnheter": items}, "page": {"size": 200}})


def rows_of(df, *cols):
    cols = cols or tuple(df.columns)
    return sorted(
        (tuple(r[c] for c in cols) for r in df.collect()),
        key=lambda row: tuple((True, 0) if v is None else (False, v) for v in row),
    )


def data_folder(spark, folder, **tables):
    """A data folder for jobs, with the given DataFrames as tables and the others empty."""
    declared = {t: schemas.LANDED for t in schemas.LANDED_TABLES} | schemas.STORED_TABLES
    for name, schema in declared.items():
        df = tables.get(name, spark.createDataFrame([], schema))
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@contextmanager
def no_broadcasts(spark):
    """Makes every query fail that broadcasts a table."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
