"""Structured Streaming jobs over the raw response archive.

The archive folder (:mod:`leadscope.sources.archive`) is read as a file
stream; every micro-batch is a bounded DataFrame handled with the batch
code.  Progress lives in the checkpoint location, so a stopped or crashed
job resumes where it left off, and each batch is made idempotent on its own:

* facts are merged so that per key the earliest arrival is kept whatever
  the delivery order (new keys are appended, displaced versions replaced),
  tagged with the batch id, so a replayed batch changes nothing;
* the streaming curve is published as a version that names its checkpoint and
  batch, and a batch whose version already exists is not applied again.

There is no watermark: responses that arrive days after their fetch hour
are still loaded, exactly as a batch load would.  ``trigger(availableNow)``
processes everything present and then stops, so a run that finds nothing
new ends at once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadscope.functions.timefns import floor_hour
from leadscope.plans.curve_updates import city_curves, update_curves
from leadscope.plans.loading import load_staged, stage_responses
from leadscope.plans.store import FactStore, VersionedTable, version_of
from leadscope.schemas import RAW_SCHEMA
from leadscope.sources.archive import ARCHIVE_SCHEMA
from leadscope.sources.payloads import decode_responses

MONITOR_SCHEMA = T.StructType(
    [
        T.StructField("fetch_hour", T.TimestampNTZType()),
        T.StructField("responses", T.LongType()),
        T.StructField("failed", T.LongType()),
        T.StructField("loaded", T.LongType()),
        T.StructField("quarantined", T.LongType()),
    ]
)


def archive_stream(spark: SparkSession, archive_path: str, files_per_batch: int | None = None) -> DataFrame:
    """The archive folder as an unbounded stream of raw responses."""
    reader = spark.readStream.schema(ARCHIVE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(archive_path).select(*RAW_SCHEMA.fieldNames())


def batch_load_id(checkpoint: str, batch_id: int) -> str:
    """Names a batch.  Another checkpoint counts its batches from 0 again, so its path is part of the name."""
    return f"stream-{hashlib.sha256(checkpoint.encode()).hexdigest()[:12]}-{batch_id:012d}"


def _run(stream_writer) -> None:
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()


def incremental_ingest(
    spark: SparkSession,
    archive_path: str,
    store: FactStore,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load the archive stream into ``store`` micro-batch by micro-batch.

    Returns the stored facts once every available response has been read.
    """
    store.create_missing()

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load_staged(store, stage_responses(batch), batch_load_id(checkpoint, batch_id), merge=True)

    stream = archive_stream(spark, archive_path, files_per_batch)
    _run(stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint))
    return store.facts_output()


def streaming_error_curve(
    spark: SparkSession,
    archive_path: str,
    store: FactStore,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep every city's curve current while responses stream in.

    Each batch loads its facts and changes the stored sums by the pairs that it
    completes or replaces.  The curve after the last batch equals the curve
    computed from all stored facts at once.
    """
    store.create_missing()

    def update(batch: DataFrame, batch_id: int) -> None:
        load_id = batch_load_id(checkpoint, batch_id)
        load_staged(store, stage_responses(batch), load_id, merge=True)
        update_curves(store, load_id)

    stream = archive_stream(spark, archive_path, files_per_batch)
    _run(stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint))
    return city_curves(store)


def fetch_counts(raw: DataFrame) -> DataFrame:
    """Per-response flags for the fetch monitor: failed, loaded, quarantined."""
    decoded = decode_responses(raw)
    failed = F.col("http_status").isNull() | (F.col("http_status") != 200)
    return decoded.select(
        floor_hour("fetch_time").alias("fetch_hour"),
        failed.cast("bigint").alias("failed"),
        F.col("reason").isNull().cast("bigint").alias("loaded"),
    )


def streaming_fetch_monitor(
    spark: SparkSession,
    root: str,
    archive_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Running counts per fetch hour of responses received, failed, loaded, quarantined.

    A stateful streaming aggregation with no watermark: a late response
    updates its own fetch hour however late it is.  The state holds one row
    per fetch hour.  Each batch publishes the complete counts as a new
    version of a table under ``root``.
    """
    table = VersionedTable(spark, f"{root}/monitor", f"{root}/monitor_manifest", MONITOR_SCHEMA)
    counts = (
        fetch_counts(archive_stream(spark, archive_path, files_per_batch))
        .groupBy("fetch_hour")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.sum("failed").alias("failed"),
            F.sum("loaded").alias("loaded"),
        )
        .select(
            "fetch_hour",
            "responses",
            "failed",
            "loaded",
            (F.col("responses") - F.col("failed") - F.col("loaded")).alias("quarantined"),
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        load_id = batch_load_id(checkpoint, batch_id)
        if not table.has_version_of(load_id):
            table.publish(batch, version_of(load_id))

    _run(
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return table.read()
