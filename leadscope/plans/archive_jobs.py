"""Archive and streaming jobs over a folder of tables.

Each function copies the folder's ``raw_responses`` into a fresh archive
below the session's checkpoint folder (``spark.checkpoint.dir``), runs the
job there and returns its result read back.  Deployments call
:mod:`leadscope.sources.archive` and :mod:`leadscope.streaming.jobs` with
their own long-lived archive, store and checkpoint locations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadscope.plans.store import FactStore
from leadscope.session import new_run_folder
from leadscope.sources.archive import append_to_archive, write_dated_bodies
from leadscope.sources.tables import read_dim_cities, read_raw_responses
from leadscope.streaming import jobs as streams

# Archive files per micro-batch, so that a stream over the archive runs as
# several batches, as it would while responses keep arriving.
FILES_PER_BATCH = 64


def archive_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every response, failures included, partitioned by fetch date."""
    path = f"{new_run_folder(spark, 'archive')}/raw"
    return append_to_archive(spark, read_raw_responses(spark, data_dir), path)


def archive_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep bodies as gzip JSON in year/month/day folders and scan them back."""
    path = f"{new_run_folder(spark, 'dated')}/bodies"
    return write_dated_bodies(spark, read_raw_responses(spark, data_dir), path)


def _prepared(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    root = new_run_folder(spark, name)
    append_to_archive(spark, read_raw_responses(spark, data_dir), f"{root}/archive", in_order=True)
    return root, f"{root}/archive"


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive into empty fact tables; return the stored facts."""
    root, archive = _prepared(spark, data_dir, "stream-ingest")
    store = FactStore(spark, f"{root}/store")
    return streams.incremental_ingest(spark, archive, store, f"{root}/checkpoint", FILES_PER_BATCH)


def streaming_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and keep every city's curve current; return the final curve."""
    root, archive = _prepared(spark, data_dir, "stream-curve")
    store = FactStore(spark, f"{root}/store").create_missing()
    store.replace_dim(read_dim_cities(spark, data_dir))
    return streams.streaming_error_curve(spark, archive, store, f"{root}/checkpoint", FILES_PER_BATCH)


def streaming_fetch_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and keep running per-hour fetch counts; return the final counts."""
    root, archive = _prepared(spark, data_dir, "stream-monitor")
    return streams.streaming_fetch_monitor(spark, root, archive, f"{root}/checkpoint", FILES_PER_BATCH)
