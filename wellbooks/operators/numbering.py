"""Distributed global numbering.

``row_number()`` over a window without a partition moves every row into one task.
Here rows are instead range-partitioned by the sort key and sorted inside each
partition; a reliable checkpoint fixes that layout; each partition's row count gives
its offset; and a row's number is its partition offset plus its position in the
partition. The only data gathered in one place is one count per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_no",
                      partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` 1..n in ``order`` without gaps.

    ``order`` must be a total order (end it with a unique column) for the numbers to
    be reproducible. The sorted layout is checkpointed to the session's checkpoint
    folder, so the counting pass and the numbering pass read the same partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    positioned = (laid_out.withColumn("_pid", F.spark_partition_id())
                  .withColumn("_pos", F.monotonically_increasing_id()))
    counts = positioned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    # One row per partition: its size is bounded by the partition count.
    numbered = positioned.join(F.broadcast(offsets), "_pid")
    local = F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return numbered.withColumn(name, F.col("_offset") + local + 1).drop("_pid", "_pos", "_offset")


def dense_rank_ids(df: DataFrame, column: str, name: str = "rank") -> DataFrame:
    """One rank per distinct non-NULL value of ``column``, 1 for the smallest."""
    distinct = df.select(column).filter(F.col(column).isNotNull()).distinct()
    return global_row_number(distinct, [F.col(column).asc()], name)
