"""Stored tables: reading with declared schemas, versioned writes and keyed upserts.

Parquet files cannot be updated in place, so every write of a table goes to a
new folder ``v=<tag>-<attempt>`` and nothing is ever deleted.  A write is
committed by a ``_COMMITTED`` marker created only after the files are
complete and, for the stored tables, checked against their keys from the
written files.  Readers take the newest committed attempt of the newest tag,
so a write that died half-way or was refused is never read.  Tags are run or
stream batch numbers; writing a tag again (a redone batch) adds a newer
attempt of that tag, which supersedes the older one.  Replayed batches are
therefore idempotent.

A run changes few rows of a large table.  :meth:`TableStore.upsert` therefore
writes only the changed rows as a version of their own; readers lay the versions
since the last whole one over it, the newest row of each key first.  After
``WHOLE_EVERY`` versions the table is written whole again, so that a read never
opens more folders than that.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entitrail import schemas

#: Versions with changes only after which a table is written whole again.
WHOLE_EVERY = 20


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet table with its declared schema."""
    return spark.read.schema(schema).parquet(path)


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one of the landed-response tables (feed, lookups, search, trees)."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", schemas.LANDED)


def read_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one of the stored-state tables that a run starts from."""
    return _read_seed(spark, f"{data_dir}/{name}.parquet", name)


def _read_seed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A stored table from outside, which may lack columns added since it was written."""
    schema = schemas.STORED_TABLES[name]
    if name != "entity_staging":
        return read_parquet(spark, path, schema)
    present = set(spark.read.parquet(path).columns)
    own = T.StructType([f for f in schema.fields if f.name in present])
    return add_columns(read_parquet(spark, path, own), schema, schemas.STAGING_DELETION_DEFAULTS)


def empty(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """A table that has never been written reads as empty, with its schema."""
    return spark.createDataFrame([], schema)


def add_columns(df: DataFrame, schema: T.StructType, defaults: Mapping[str, object]) -> DataFrame:
    """Bring a table of an older layout up to ``schema``.

    Absent columns are added with their default (a typed literal), so rows
    written before a column existed get the default rather than NULL.
    Columns already present are left exactly as they are, NULLs included.
    The result has the column order of ``schema``.
    """
    present = set(df.columns)
    missing = {
        f.name: F.lit(defaults.get(f.name)).cast(f.dataType)
        for f in schema.fields
        if f.name not in present
    }
    if missing:
        df = df.withColumns(missing)
    return df.select([f.name for f in schema.fields])


def upsert(current: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    """Insert or replace whole rows by key.

    ``rows`` must hold at most one row per key.  Stored rows whose key is not
    in ``rows`` are kept unchanged; the others are replaced, NULLs included.
    Applying the same rows twice gives the same table.
    """
    rows = rows.select(current.columns)
    kept = current.join(rows.select(key), on=key, how="left_anti")
    return kept.unionByName(rows)


class TableStore:
    """Versioned Parquet tables under one root folder.

    ``seed`` maps a table name to the path it starts from before its first
    write here (the stored state a run resumes from).
    """

    def __init__(self, spark: SparkSession, root: str, seed: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = dict(seed or {})

    # --- file-system helpers -------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _attempts(self, name: str) -> list[tuple[str, str, bool]]:
        """(tag, attempt, committed) for every version folder of a table."""
        p, fs = self._fs(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        marker = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}/v=*/_COMMITTED")
        committed = {m.getPath().getParent().getName() for m in (fs.globStatus(marker) or [])}
        out = []
        for status in fs.listStatus(p):
            child = status.getPath().getName()
            if child.startswith("v=") and "-" in child:
                tag, attempt = child[2:].rsplit("-", 1)
                out.append((tag, attempt, child in committed))
        return sorted(out)

    def _latest(self, name: str) -> dict[str, str]:
        """Tag -> folder of its newest committed attempt."""
        latest = {}
        for tag, attempt, committed in self._attempts(name):
            if committed:
                latest[tag] = f"{self.root}/{name}/v={tag}-{attempt}"
        return latest

    def versions(self, name: str) -> list[str]:
        """Tags with a committed version, oldest first."""
        return sorted(self._latest(name))

    def _partial(self, name: str) -> set[str]:
        """Folders of the versions that hold changed rows only."""
        p, fs = self._fs(f"{self.root}/{name}/v=*/_CHANGES")
        return {f"{self.root}/{name}/{m.getPath().getParent().getName()}" for m in (fs.globStatus(p) or [])}

    def _mark(self, path: str, marker: str) -> None:
        p, fs = self._fs(f"{path}/{marker}")
        fs.create(p, False).close()

    def _layers(self, name: str, before: str | None) -> tuple[str | None, list[str]]:
        """Folder of the newest whole version (None: the seed), and of the changes since, oldest first."""
        latest, partial = self._latest(name), self._partial(name)
        changes: list[str] = []
        for tag in sorted((t for t in latest if before is None or t < before), reverse=True):
            if latest[tag] not in partial:
                return latest[tag], changes[::-1]
            changes.append(latest[tag])
        return None, changes[::-1]

    # --- reads and writes ----------------------------------------------------
    def read(self, name: str, before: str | None = None) -> DataFrame:
        """A table as of its newest committed version, optionally older than tag ``before``."""
        schema = schemas.STORED_TABLES.get(name) or self._schema_of(name)
        whole, changes = self._layers(name, before)
        if whole:
            table = read_parquet(self.spark, whole, schema)
        elif name in self.seed:
            stored = name in schemas.STORED_TABLES
            table = _read_seed(self.spark, self.seed[name], name) if stored else self.spark.read.parquet(self.seed[name])
        else:
            table = empty(self.spark, schema)
        if not changes:
            return table
        key = schemas.TABLE_KEYS[name]
        if len(changes) == 1:
            return upsert(table, read_parquet(self.spark, changes[0], schema), key)
        version = F.regexp_extract("_metadata.file_path", r"/v=([^/]+)/", 1)
        rows = self.spark.read.schema(schema).parquet(*changes).withColumn("_version", version)
        newest = rows.groupBy(key).agg(F.max_by(F.struct(*schema.names), "_version").alias("_row"))
        return upsert(table, newest.select("_row.*"), key)

    def upsert(self, name: str, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Write a version that inserts or replaces ``rows`` by key, and return the whole table as of it.

        Only the rows are written, and only they are checked.  Writing a tag
        again replaces what that tag wrote, as with :meth:`write`.
        """
        tag = tag or self.next_tag(name)
        if len(self._layers(name, tag)[1]) + 1 >= WHOLE_EVERY:
            return self.write(name, upsert(self.read(name, before=tag), rows, schemas.TABLE_KEYS[name]), tag)
        self._write(name, rows.select(schemas.STORED_TABLES[name].names), tag, changes=True)
        return self.read(name, before=f"{tag}~")

    def read_all(self, name: str, schema: T.StructType | str) -> DataFrame:
        """Union of the newest committed version of every tag (append-style outputs)."""
        latest = self._latest(name)
        if not latest:
            return empty(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*[latest[t] for t in sorted(latest)])

    def next_tag(self, name: str) -> str:
        tags = [t for t, _, _ in self._attempts(name) if t.isdigit()]
        return f"{int(max(tags)) + 1 if tags else 0:010d}"

    def write(self, name: str, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Write ``df`` whole as a new attempt of version ``tag`` and return it.

        Without a tag the next free version number is used.  With a tag, a
        newer attempt of that tag supersedes earlier ones, so a redone batch
        replaces its own earlier output without deleting it.  A stored table
        (staging, history, edges, cursor) is checked against its key and
        required columns from the written files, which computes its lineage
        only once; a table that breaks them is never committed, and the
        write fails.
        """
        return self._write(name, df, tag or self.next_tag(name))

    def _write(self, name: str, df: DataFrame, tag: str, changes: bool = False) -> DataFrame:
        attempt = f"{time.time_ns():020d}{uuid.uuid4().hex[:6]}"
        path = f"{self.root}/{name}/v={tag}-{attempt}"
        df.write.parquet(path)
        schema = schemas.STORED_TABLES.get(name) or df.schema
        written = read_parquet(self.spark, path, schema)
        if name in schemas.STORED_TABLES:
            from entitrail.operators.checks import refuse_violations

            refuse_violations(written, name)
        if changes:
            self._mark(path, "_CHANGES")
        self._mark(path, "_COMMITTED")
        return written

    def _schema_of(self, name: str) -> T.StructType:
        latest = self._latest(name)
        if latest:
            return self.spark.read.parquet(latest[max(latest)]).schema
        raise KeyError(f"table {name} has no declared schema and was never written")
