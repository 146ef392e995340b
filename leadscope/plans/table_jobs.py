"""Loading jobs over a folder of tables, each writing to a fresh store.

Each function takes a session and the folder holding ``raw_responses``,
``dim_cities`` and ``city_config``, runs the job against a new store below
the session's checkpoint folder (``spark.checkpoint.dir``), and returns the
stored result read back.  Deployments call the functions of
:mod:`leadscope.plans.loading` with their own long-lived store instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.functions.timefns import fetch_time_from_name, floor_hour
from leadscope.plans import loading
from leadscope.plans.store import FactStore
from leadscope.session import new_run_folder
from leadscope.sources.tables import read_city_config, read_dim_cities, read_raw_responses

# How many forecasts each fetch date stored per country, and how far ahead they reach.
STORED_FORECASTS = """
WITH placed AS (
  SELECT d.country, to_date(f.fetch_time) AS fetch_date, f.lead_time
  FROM fact_forecast f JOIN dim_cities d USING (latitude, longitude)
)
SELECT country, fetch_date, count(*) AS forecasts, max(lead_time) AS longest_lead
FROM placed WHERE lead_time >= :least_lead
GROUP BY country, fetch_date
"""


def _store(spark: SparkSession, name: str) -> FactStore:
    return FactStore(spark, new_run_folder(spark, name)).create_missing()


def _loaded_store(spark: SparkSession, data_dir: str, name: str) -> FactStore:
    store = _store(spark, name)
    loading.load_responses(store, read_raw_responses(spark, data_dir))
    return store


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole archive into empty tables; return both stored tables."""
    return _loaded_store(spark, data_dir, "ingest").facts_output()


def upsert_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive with the latest arrival winning per key."""
    store = _store(spark, "upsert")
    return loading.upsert_responses(store, read_raw_responses(spark, data_dir))


def materialize_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive, then publish every city's curve as a stored table."""
    store = _loaded_store(spark, data_dir, "curves")
    store.replace_dim(read_dim_cities(spark, data_dir))
    return loading.refresh_curves(store)


def seed_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a copy of the stored dimension from the city configuration."""
    store = _store(spark, "seed")
    return loading.seed_dimension(
        store, read_city_config(spark, data_dir, with_order=True), read_dim_cities(spark, data_dir)
    )


def latest_fetch_hour(raw: DataFrame) -> dt.datetime | None:
    """The most recent whole fetch hour named in the archive."""
    row = raw.agg(F.max(floor_hour(fetch_time_from_name("file_name"))).alias("h")).first()
    return row["h"] if row else None


def hourly_etl(spark: SparkSession, data_dir: str, hour: dt.datetime | None = None) -> DataFrame:
    """Run the scheduled job for one fetch hour (default: the latest in the archive)."""
    raw = read_raw_responses(spark, data_dir)
    when = hour or latest_fetch_hour(raw)
    store = _store(spark, "hourly")
    return loading.run_hour(
        store,
        raw,
        when,
        config_ordered=read_city_config(spark, data_dir, with_order=True),
        seed_dim=read_dim_cities(spark, data_dir),
    )


def register_views(store: FactStore) -> None:
    """Expose the stored tables to SQL as fact_actual, fact_forecast and dim_cities."""
    store.fact_actual().createOrReplaceTempView("fact_actual")
    store.fact_forecast().createOrReplaceTempView("fact_forecast")
    store.dim_cities().createOrReplaceTempView("dim_cities")


def run_statement(store: FactStore, statement: str, args: dict | None = None) -> DataFrame:
    """Run a caller's SQL statement with bound parameters over the stored tables."""
    register_views(store)
    return store.spark.sql(statement, args=args or {})


def query_tables(spark: SparkSession, data_dir: str, statement: str | None = None, args: dict | None = None) -> DataFrame:
    """Load the archive, then run ``statement`` (default: stored forecasts per country and fetch date)."""
    store = _loaded_store(spark, data_dir, "sql")
    dim = read_dim_cities(spark, data_dir)
    store.replace_dim(dim)
    if statement is None:
        statement, args = STORED_FORECASTS, {"least_lead": 1}
    return run_statement(store, statement, args)
