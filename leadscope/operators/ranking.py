"""Exact ranking without gathering the whole frame into one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row to a single
task.  Here the distinct values are range-partitioned instead; equal values
always land in the same range partition.  Each partition ranks its own
values, and a table with one total per partition (as many rows as there are
partitions) supplies the offset of every partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_position_rank(df: DataFrame, order_col: str, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows with a strictly smaller ``order_col``.

    Equal values share a rank and the next rank skips (SQL ``RANK``).  Rows
    with a null ``order_col`` are dropped.  The range-partitioned values are
    checkpointed so that their partition assignment stays fixed while the
    offsets and local ranks are computed, even if a task is retried.
    """
    values = (
        df.where(F.col(order_col).isNotNull())
        .groupBy(order_col)
        .agg(F.count(F.lit(1)).alias("_n"))
        .repartitionByRange(order_col)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    totals = values.groupBy("_part").agg(F.sum("_n").alias("_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    ranked = values.join(F.broadcast(offsets), "_part").select(
        order_col,
        (F.lit(1) + F.col("_offset") + F.coalesce(F.sum("_n").over(local), F.lit(0))).cast("int").alias(rank_col),
    )
    return df.join(ranked, order_col, "inner")
