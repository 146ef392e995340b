"""Fetching jobs over a folder of tables, replaying recorded provider replies.

The folder holds ``city_config`` and ``provider_replies``, and ``raw_responses`` and
``dim_cities`` where named.  Each job uses a fresh archive and store below the
session's checkpoint folder and returns its result read back.  Deployments call
:func:`leadscope.plans.runs.run_hours` with their own store, archive and provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadscope.operators.monitoring import corrected_config
from leadscope.plans import loading
from leadscope.plans.runs import retry_failed, run_hours, score_new_actuals
from leadscope.plans.store import FactStore
from leadscope.session import new_run_folder
from leadscope.sources.fetch import request_batches
from leadscope.sources.payloads import echoed_points
from leadscope.sources.replay import recorded_hours, replay_payloads
from leadscope.sources.tables import read_city_config, read_dim_cities, read_provider_replies, read_raw_responses


def fetch_payloads(spark: SparkSession, data_dir: str, batch_size: int = 5) -> DataFrame:
    """Every request for the configured cities at every recorded hour, with its response or failure."""
    replies = read_provider_replies(spark, data_dir)
    requests = request_batches(read_city_config(spark, data_dir), batch_size)
    return replay_payloads(requests, replies, recorded_hours(replies))


def replay_runs(spark: SparkSession, data_dir: str, root: str, batch_size: int = 5) -> FactStore:
    """Make a run for every recorded hour that has none yet, in the store and archive below ``root``.

    All replies are there already, so the outstanding runs are made together.
    """
    store = FactStore(spark, f"{root}/store")
    replies = read_provider_replies(spark, data_dir)
    requests = request_batches(read_city_config(spark, data_dir), batch_size)
    loading.seed_dimension(store, read_city_config(spark, data_dir, with_order=True))
    run_hours(
        store,
        f"{root}/archive",
        recorded_hours(replies),
        lambda *hours: replay_payloads(requests, replies, list(hours)),
        together=None,
    )
    return store


def fetch_and_load(spark: SparkSession, data_dir: str, batch_size: int = 5) -> DataFrame:
    """Fetch, archive and load hour after hour; return both fact tables."""
    return replay_runs(spark, data_dir, new_run_folder(spark, "fetch-and-load"), batch_size).facts_output()


def retry_failed_batches(spark: SparkSession, data_dir: str, batch_size: int = 5) -> DataFrame:
    """Make the runs of :func:`fetch_and_load`, then ask again for each point of the requests that loaded nothing."""
    root = new_run_folder(spark, "retry-failed")
    store = replay_runs(spark, data_dir, root, batch_size)
    replies = read_provider_replies(spark, data_dir)
    requests = request_batches(read_city_config(spark, data_dir), batch_size)
    return retry_failed(
        store,
        f"{root}/archive",
        recorded_hours(replies),
        requests,
        lambda again, *hours: replay_payloads(again, replies, list(hours)),
        together=None,
    )


def repair_city_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the city configuration with its grid points corrected from recorded replies, and read it back.

    The table has the columns of ``city_config`` and can take its place.
    """
    path = f"{new_run_folder(spark, 'city-grid')}/city_config.parquet"
    config, replies = read_city_config(spark, data_dir), read_provider_replies(spark, data_dir)
    corrected_config(config, echoed_points(replies)).write.parquet(path)
    return spark.read.parquet(path)


def live_scoring(spark: SparkSession, data_dir: str, batch_size: int = 5) -> DataFrame:
    """On top of the loaded archive, fetch hour after hour and score what was forecast for each new actual."""
    root = new_run_folder(spark, "live-scoring")
    store = FactStore(spark, f"{root}/store").create_missing()
    loading.load_responses(store, read_raw_responses(spark, data_dir))
    store.replace_dim(read_dim_cities(spark, data_dir))
    replay_runs(spark, data_dir, root, batch_size)
    loading.refresh_curves(store)
    return score_new_actuals(store, recorded_hours(read_provider_replies(spark, data_dir)))
