"""Global row numbering without funnelling all rows through one task.

``row_number()`` over an unpartitioned window sorts every row in a single
task.  Instead the rows are range-partitioned on the ordering, numbered
inside each partition, and shifted by the running count of the partitions
before them.  Only one count per partition reaches the final small join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entitrail.session import written

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_row_number(df: DataFrame, order: list[str | Column], name: str = "rn") -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order`` (which must be a total order).

    The partitioned rows are written once: rows and counts then speak of the
    same partitions, however Spark would deal them out a second time.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    mid = written(ranged.withColumn("_mid", F.monotonically_increasing_id()), "row-numbers")
    mid = mid.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_part"), _LOCAL_BITS)
    )
    counts = mid.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition of the range exchange: bounded by the partition count.
    return (
        mid.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1))
        .drop("_mid", "_part", "_local", "_offset")
    )
