"""Files of token ids: documents in order of their id, coded by ``id_coder``.

Each task writes one shard.  A row of it holds the ids of a few thousand whole
documents, as coded frames beside a directory of the documents.  Spark's Parquet
writer commits the rows, so a task that is run again leaves no second copy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entitrail.llm import id_coder
from entitrail.llm.word_ids import word_encoder

#: Ids after which a row of a shard is complete, and the most in one frame.
ROW_IDS = 1 << 22
#: Documents handed back to Spark at a time.
_BATCH = 1000


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, add ``end_id``, and write the ids in order of the documents' ids.

    For tokenizers that drop white space.  Null and empty texts have the end id
    alone.  A null id comes first; rows that share an id are ordered by text, so
    the files are the same on every run.  Other columns are not stored.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()

    def write(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number, before = TaskContext.get().partitionId(), 0, 0
        names, held, size = [], [], 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            frames = [id_coder.encode(ids[i : i + ROW_IDS]) for i in range(0, len(ids), ROW_IDS)]
            values = (shard, number, before, len(ids), names, [len(x) // 4 for x in held], frames)
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), None, None, pa.list_(pa.binary()))
            directory = pa.ListArray.from_arrays([0, len(names)], pa.array(names, source))
            columns = [directory if v is names else pa.array([v], k) for v, k in zip(values, kinds)]
            return pa.RecordBatch.from_arrays(columns, ["shard", "number", "before", "n_ids", "docs", "lengths", "frames"])

        encode, end = word_encoder(tokenizer_path), end_id.to_bytes(4, "little")
        for part in parts:
            source = part.column("doc").type
            for name, text in zip(part.column("doc").to_pylist(), part.column("text")):
                held.append(encode(text.as_py()) + end)
                names.append(name)
                size += len(held[-1]) // 4
                if size >= ROW_IDS:
                    yield row()
                    number, before = number + 1, before + size
                    names, held, size = [], [], 0
        if held:
            yield row()

    shards = rows.repartitionByRange("doc").sortWithinPartitions("doc", "text").mapInArrow(
        write,
        f"shard int, number int, before long, n_ids long, docs array<{kind}>, lengths array<long>, frames array<binary>",
    )
    shards.write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Every document of the files: its id, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit numbers.  A damaged block fails the job.
    """
    rows = spark.read.parquet(folder)
    shards = rows.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote a shard.
    starts = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    placed = rows.join(F.broadcast(starts), "shard").select((F.col("first") + F.col("before")).alias("first"), "docs", "lengths", "frames")
    kind = rows.schema["docs"].dataType.elementType

    def read(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for i in range(part.num_rows):
                first, docs, lengths, frames = (part.column(n)[i] for n in ("first", "docs", "lengths", "frames"))
                ids = b"".join(id_coder.decode(frame.as_py()).tobytes() for frame in frames)
                ends = np.cumsum(lengths.values.to_numpy())
                starts = ends - lengths.values.to_numpy()
                for j in range(0, len(ends), _BATCH):
                    spans = zip(starts[j : j + _BATCH].tolist(), ends[j : j + _BATCH].tolist())
                    yield pa.RecordBatch.from_arrays(
                        [
                            docs.values[j : j + _BATCH],
                            pa.array(first.as_py() + starts[j : j + _BATCH]),
                            pa.array([ids[4 * a : 4 * b] for a, b in spans], pa.binary()),
                        ],
                        [id_col, "start", "ids"],
                    )

    schema = T.StructType([T.StructField(id_col, kind)]).add("start", "long").add("ids", "binary")
    return placed.mapInArrow(read, schema)
