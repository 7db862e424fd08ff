"""Plain Python functions over texts, run on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def _schema(df: DataFrame, keep: Sequence[str], fields: str) -> T.StructType:
    return T.StructType([df.schema[c] for c in keep] + T.StructType.fromDDL(fields).fields)


def with_derived(df: DataFrame, keep: Sequence[str], inputs: Sequence[str], fn: Callable, fields: str) -> DataFrame:
    """``keep`` columns plus ``fields``: ``fn`` takes one row's inputs and gives one tuple."""
    schema = _schema(df, keep, fields)
    made = list(to_arrow_schema(schema))[len(keep) :]

    def batches(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = [fn(*x) for x in zip(*(part.column(c).to_pylist() for c in inputs))]
            columns = zip(*rows) if rows else [[]] * len(made)
            yield pa.RecordBatch.from_arrays(
                [part.column(c) for c in keep] + [pa.array(c, f.type) for c, f in zip(columns, made)],
                names=schema.names,
            )

    return df.select(*dict.fromkeys([*keep, *inputs])).mapInArrow(batches, schema)


def exploded(df: DataFrame, keep: Sequence[str], inputs: Sequence[str], fn: Callable, fields: str) -> DataFrame:
    """Like ``with_derived``, but ``fn`` gives one sequence per field, all of one length: a row for each item."""
    schema = _schema(df, keep, fields)
    made = list(to_arrow_schema(schema))[len(keep) :]

    def batches(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = [fn(*x) for x in zip(*(part.column(c).to_pylist() for c in inputs))]
            source = pa.array(np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows]))
            columns = [
                pa.concat_arrays([pa.array(r[i], f.type) for r in rows] or [pa.array([], f.type)])
                for i, f in enumerate(made)
            ]
            yield pa.RecordBatch.from_arrays([part.column(c).take(source) for c in keep] + columns, names=schema.names)

    return df.select(*dict.fromkeys([*keep, *inputs])).mapInArrow(batches, schema)
