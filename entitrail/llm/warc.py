"""WARC archives with a two-level capture index.

Each task writes one archive, every record its own gzip member, and reports
where the records lie.  The reports are range-sorted by reversed-host URL key
and written in compressed blocks, each index file with a sparse directory of
its blocks.  A lookup finds the file by its first key, the block by binary
search in the file's directory, and the entry by binary search in the block;
then it reads just the record's bytes.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitrail.session import run_folder, written

#: Payloads below this many bytes are stored again when they recur.
LEAST_SHARED = 1000
#: Index entries in a compressed block.
BLOCK = 1000
#: Compressed bytes of records that one task reads back.
TASK_BYTES = 128 << 20
_GZIP = 31  # window size of zlib that makes it write and read gzip members


def url_key(url: str | None) -> str:
    """The URL with its host reversed, so that a site's pages sort together: ``com,example)/path?query``."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:  # not a URL; it is found under its own text
        return url or ""
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _member(data: bytes) -> bytes:
    squeeze = zlib.compressobj(1, zlib.DEFLATED, _GZIP)
    return squeeze.compress(data) + squeeze.flush()


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC 1.1 record with its HTTP head.  A revisit names the record that has its payload and carries none."""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    else:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def read_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields and payload of one compressed record."""
    head, _, rest = zlib.decompress(data, _GZIP).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("/") else folder.replace("file:", "file://", 1))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``id, url, payload, digest, refers_to`` rows as WARC files; one index entry per record.

    A task that runs again writes a file of its own, and only the entries of
    the run that counts are kept, so a lost executor leaves no double record.
    """

    def write(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        name, at, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for part in parts:
            entries = []
            for row in part.to_pylist():
                if out is None:
                    store.create_dir(root)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                record = _member(warc_record(row["id"], row["url"], row["payload"], row["digest"], row["refers_to"]))
                out.write(record)
                entries.append((url_key(row["url"]), row["id"], name, at, len(record)))
                at += len(record)
            if entries:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*entries), _ENTRY)], list("kifal"))
        if out is not None:
            out.close()

    return written(pages.mapInArrow(write, "k string, i long, f string, a long, l long"), "capture-entries")


_ENTRY = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())


def _order(key: str, page_id: int | None) -> tuple[bytes, int]:
    """The order in which Spark sorts keys and ids (nulls first)."""
    return key.encode(), -(1 << 63) if page_id is None else page_id


def write_index(entries: DataFrame, folder: str) -> list[tuple]:
    """Write the capture index; gives each index file's first entry, name and directory, in order.

    The list has one item per index file, so its size is that of Spark's
    partitioning, not of the data.
    """

    def write(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        rows = (tuple(r.values()) for part in parts for r in part.to_pylist())
        name, at, directory, block = f"{uuid.uuid4().hex}.idx.gz", 0, [], []
        first = next(rows, None)
        if first is None:
            return
        store.create_dir(root)
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:

            def flush():
                data = _member(json.dumps(block).encode())
                directory.append((*block[0][:2], at, len(data)))
                out.write(data)
                return at + len(data)

            block.append(first)
            for row in rows:
                if len(block) == BLOCK:
                    at = flush()
                    block.clear()
                block.append(row)
            at = flush()
            data = _member(json.dumps(directory).encode())
            out.write(data)
        values = [[first[0]], [first[1]], [name], [at], [len(data)]]
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, _ENTRY)], list("kifal"))

    ordered = entries.repartitionByRange("k", "i").sortWithinPartitions("k", "i")
    files = written(ordered.mapInArrow(write, "k string, i long, f string, a long, l long"), "capture-index")
    return sorted((tuple(r) for r in files.collect()), key=lambda r: _order(r[0], r[1]))


class CaptureReader:
    """Finds and reads single records by URL key and page id."""

    def __init__(self, folder: str, files: list[tuple]):
        self.store, self.root = _open(folder)
        self.files, self.starts = files, [_order(f[0], f[1]) for f in files]
        self.json = lru_cache(4)(lambda name, at, size: json.loads(zlib.decompress(self._bytes(name, at, size), _GZIP)))
        self.opened = lru_cache(16)(lambda name: self.store.open_input_file(f"{self.root}/{name}"))

    def _bytes(self, name: str, at: int, size: int) -> bytes:
        return self.opened(name).read_at(size, at)

    def __call__(self, key: str, page_id: int | None) -> tuple[dict[str, str], bytes] | None:
        """The header fields and payload, or None if there is no such record."""
        wanted = _order(key, page_id)
        i = bisect_right(self.starts, wanted) - 1
        if i < 0:
            return None
        _, _, name, at, size = self.files[i]
        directory = self.json(name, at, size)
        b = bisect_right(directory, wanted, key=lambda d: _order(d[0], d[1])) - 1
        block = self.json(name, *directory[b][2:])
        e = bisect_right(block, wanted, key=lambda d: _order(d[0], d[1])) - 1
        if _order(*block[e][:2]) != wanted:
            return None
        return read_record(self._bytes(*block[e][2:]))


def read_captures(wanted: DataFrame, folder: str, files: list[tuple], n_bytes: int) -> DataFrame:
    """Look up ``k`` (URL key), ``i`` (page id) rows and give what their records say.

    ``payload_bytes`` and ``payload_digest`` are taken from the bytes read;
    for a revisit they are null and ``refers_to`` has the id of the response.
    ``n_bytes`` is the size of the wanted records; the rows are far smaller, so
    it decides how many tasks share the work.
    """

    def read(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = CaptureReader(folder, files)
        for part in parts:
            rows = []
            for key, page_id in zip(*(c.to_pylist() for c in part.columns)):
                found = reader(key, page_id)
                if found is None:
                    rows.append((page_id, None, None, None, None))
                elif found[0]["WARC-Type"] == "revisit":
                    rows.append((page_id, "revisit", int(found[0]["WARC-Refers-To"][10:-1]), None, None))
                else:
                    rows.append((page_id, "response", None, len(found[1]), hashlib.sha1(found[1]).hexdigest()))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in enumerate(kinds)], names)

    names = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"]
    tasks = max(wanted.sparkSession.sparkContext.defaultParallelism, -(-n_bytes // TASK_BYTES))
    near = wanted.select("k", "i").repartitionByRange(tasks, "k", "i").sortWithinPartitions("k", "i")
    return near.mapInArrow(read, "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string")


def archived_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Archive every page, then read each one back through the capture index.

    Of pages with equal payloads of at least ``LEAST_SHARED`` bytes, the one
    with the largest id is stored and the others revisit it.  Null payloads
    are stored as empty ones and null URLs under an empty key.  Rows with a
    null id are stored like others but never referred to.  Rows that repeat an
    id and URL have a record each, and a lookup finds the last of them.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    latest = (
        rows.where(F.octet_length("payload") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.max("id").alias("latest"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    refers_to = F.when(F.col("id") != F.col("latest"), F.col("latest")).alias("refers_to")
    folder = run_folder(pages.sparkSession, "archives")
    entries = write_archives(rows.join(latest, "digest", "left").select("id", "url", "payload", "digest", refers_to), folder)
    n_bytes = entries.agg(F.sum("l")).first()[0] or 0
    found = written(read_captures(entries, folder, write_index(entries, folder), n_bytes), "captures")
    stored = found.where("record_type = 'response' and page_id is not null").select(
        F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("b"), F.col("payload_digest").alias("d")
    )
    revisits = found.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to")
    resolved = revisits.join(stored.dropDuplicates(["refers_to"]), "refers_to").select(
        "page_id", F.col("b").alias("payload_bytes"), F.col("d").alias("payload_digest"), "record_type", "refers_to"
    )
    return found.where("record_type = 'response'").select(resolved.columns).union(resolved).withColumnRenamed("page_id", id_col)
