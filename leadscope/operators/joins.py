"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped to every task.  A city row is
# well under 100 bytes, so this bounds a broadcast to a few tens of MB.
BROADCAST_MAX_ROWS = 250_000

# Over how many tasks the rows of one key are spread where the dimension is larger.
KEY_PARTS = 16


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it is proven to hold at most ``max_rows``.

    The check reads at most ``max_rows + 1`` rows.  Beyond the bound the
    frame is returned unmarked and the join falls back to a shuffle join,
    where adaptive execution still splits skewed partitions.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_dimension(
    rows: DataFrame, dimension: DataFrame, keys: list[str], spread_by: str, max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Inner join of many ``rows`` with a dimension, however unevenly its keys are used.

    A dimension of at most ``max_rows`` is broadcast.  A larger one is joined in
    KEY_PARTS copies, and the rows of each key are dealt to the copies by a hash of
    ``spread_by``, so a key that holds a large part of all rows keeps no task busy alone.
    """
    if dimension.limit(max_rows + 1).count() <= max_rows:
        return rows.join(F.broadcast(dimension), keys)
    part = F.pmod(F.xxhash64(spread_by), F.lit(KEY_PARTS)).cast("int")
    copies = dimension.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1))))
    return rows.withColumn("_part", part).join(copies, [*keys, "_part"]).drop("_part")
