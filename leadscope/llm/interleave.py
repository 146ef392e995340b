"""Shard a corpus so that every shard holds the same mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source.  Sorted by
fractional rank (rank divided by the source's size), the sources are spread
evenly over the whole order, so that equal cuts of it match the mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadscope.llm.chunks import staged


def with_position(df: DataFrame, *order: str, name: str = "position") -> DataFrame:
    """Number the rows from 0 in the given order, without gathering them in one task.

    Rows are dealt out by ranges of ``order`` and numbered within their
    partition; a small table with one row per partition holds the offsets.
    """
    in_partition = F.monotonically_increasing_id()
    rows = staged(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", in_partition), "positions"
    )
    part = F.shiftright("_at", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(part.alias("_part"))
        .count()
        .select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    )
    return (
        rows.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_at").bitwiseAND((1 << 33) - 1))
        .drop("_part", "_offset", "_at")
    )


def interleave_sources(docs: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """Assign ``doc_id, source, size, ...`` rows to ``shards`` shards with the same mixture.

    Adds ``shard`` and ``slot`` (the row's place in the shard, from 0).  Shards'
    row counts differ by one at most, and so do, per source, the counts of its
    rows up to rounding.  Null sources form a source of their own; repeated rows
    are placed once each; with fewer rows than shards, some shards stay empty.
    """
    mixed = docs.withColumn("_mix", F.xxhash64(F.lit(seed), "doc_id"))
    placed = with_position(mixed, "source", "_mix", "doc_id", name="_rank")
    sizes = placed.groupBy("source").agg(F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("_n"))
    sizes = sizes.withColumnRenamed("source", "_source")
    fraction = (F.col("_rank") - F.col("_first") + 0.5) / F.col("_n")
    ranked = placed.join(sizes, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_fraction", fraction)
    ordered = with_position(ranked.drop("_first", "_n", "_source", "_rank"), "_fraction", "_mix", "doc_id")
    total = ordered.agg(F.count(F.lit(1)).alias("_total"))
    shard = F.expr(f"position * {shards} div _total")
    first = F.expr(f"(shard * _total + {shards - 1}) div {shards}")
    return (
        ordered.join(F.broadcast(total))
        .withColumn("shard", shard)
        .withColumn("slot", F.col("position") - first)
        .withColumn("shard", F.col("shard").cast("int"))
        .drop("position", "_total", "_mix", "_fraction")
    )


def mixture_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """All ``documents`` in shards of equal row counts, each with the corpus's mixture of sources.

    ``law`` names what the shards keep equal: their ``rows``.  ``grown_shard``
    is null, since one more shard would move rows between all of them.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    rows = docs.select(
        "doc_id",
        "source",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return interleave_sources(rows, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
