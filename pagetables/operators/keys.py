"""Dense, repeatable surrogate keys: IDs 1..N in the sort order of a key, computed in parallel.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one partition. Here the
rows are range-partitioned and sorted by the key, so partition ``i`` holds the ``i``-th range in
order. Each row gets its position inside its partition from ``monotonically_increasing_id``
(partition index in the upper bits, running position in the lower 33 bits). The staged frame is
checkpointed once, because range boundaries come from a sample and could differ between two
evaluations. Per-partition counts form a table with one row per partition; their running sum
is the offset of each partition, and that table is broadcast back (its size is bounded by the
number of partitions, not by the data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetables.session import materialize

_PART = "__part"
_MID = "__mid"


def dense_ids(df: DataFrame, order_by: list, id_col: str,
              num_partitions: int | None = None) -> DataFrame:
    """Append ``id_col`` numbering the rows 1..N in ascending ``order_by`` order.

    ``order_by`` must be a total order on the rows (for example a unique key); strings compare
    in UTF-8 byte order and NULLs come first. The same rows in any order or partitioning give
    the same IDs.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = (df.repartitionByRange(num_partitions, *cols) if num_partitions
              else df.repartitionByRange(*cols))
    staged = materialize(
        ranged.sortWithinPartitions(*cols)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id()))
    counts = staged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PART,
        (F.sum("__n").over(Window.orderBy(_PART)) - F.col("__n")).alias("__offset"))
    position = F.col(_MID) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (staged.join(F.broadcast(offsets), _PART)
            .withColumn(id_col, (F.col("__offset") + position + 1).cast("long"))
            .drop(_PART, _MID, "__offset"))
