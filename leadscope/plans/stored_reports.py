"""Reports over the stored tables, which stay the same if the archive is removed.

Every operator of :mod:`leadscope.operators.accuracy` takes the pairs of
:func:`stored_pairs`, so each report on the archive has its counterpart here without
any response being parsed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadscope.functions.labels import title_case_upper
from leadscope.operators.accuracy import mae_by_city_lead
from leadscope.operators.joins import broadcast_if_small
from leadscope.operators.pairs import forecast_pairs
from leadscope.plans.loading import load_responses
from leadscope.plans.store import FactStore
from leadscope.schemas import PLACE
from leadscope.session import new_run_folder
from leadscope.sources.tables import read_dim_cities, read_raw_responses


def stored_pairs(store: FactStore, city: str | None = None) -> DataFrame:
    """Every scored forecast in the stored tables, optionally of one city name."""
    return forecast_pairs(store.fact_actual(), store.fact_forecast(), store.dim_cities(), city)


def dashboard_pages(curves: DataFrame, lead: int = 24) -> DataFrame:
    """Each named city's page: title, error at ``lead`` and the whole curve.

    ``curves`` come from :func:`leadscope.operators.accuracy.mae_by_city_lead`.  Cities of one
    name share a page; the sums behind their means are added up.
    """
    by_name = (
        curves.where("city_name is not null")
        .groupBy("city_name", "how_many_hours_before")
        .agg(
            (F.sum("abs_error_sum") / F.nullif(F.sum("valid_count"), F.lit(0))).alias("error"),
            F.sum("samples_count").cast("bigint").alias("samples_count"),
        )
    )
    # A name has at most one row per lead hour.
    page = Window.partitionBy("city_name")
    at_lead = F.col("how_many_hours_before") == F.lit(lead)
    return by_name.select(
        "city_name",
        "how_many_hours_before",
        title_case_upper("city_name").alias("title"),
        F.max(F.when(at_lead, F.col("error"))).over(page).alias("headline_error"),
        F.max(F.when(at_lead, F.col("samples_count"))).over(page).alias("headline_samples"),
        "error",
        "samples_count",
    )


def outlook(store: FactStore) -> DataFrame:
    """The newest forecast of each city's coming hours, with the error to expect at its lead.

    Coming hours are those after the latest fetch of any stored fact.  The expected error is the
    city's own mean at the same lead, null if it has none.
    """
    now = store.facts().agg(F.max("fetch_time")).first()[0]
    newest = (
        store.fact_forecast()
        .where((F.col("lead_time") > 0) & (F.col("time") > F.lit(now)))
        .groupBy("time", *PLACE)
        .agg(F.max_by(F.struct("fetch_time", "lead_time", F.col("temperature_2m").alias("predicted_temp")), "fetch_time").alias("f"))
    )
    expected = mae_by_city_lead(stored_pairs(store)).select(
        "city_id", F.col("how_many_hours_before").alias("lead_time"), F.col("error").alias("expected_error"), F.col("valid_count").alias("samples")
    )
    cities = broadcast_if_small(store.dim_cities().select("city_id", "city_name", "country", *PLACE))
    return (
        newest.join(cities, PLACE)
        .select("city_id", "time", "city_name", "country", "f.*")
        .join(expected, ["city_id", "lead_time"], "left")
        .select(
            "city_id", "time", "city_name", "country", "fetch_time", "lead_time", "predicted_temp",
            "expected_error", F.coalesce("samples", F.lit(0)).cast("bigint").alias("samples"),
        )
    )


def _loaded(spark: SparkSession, data_dir: str, name: str) -> FactStore:
    store = FactStore(spark, new_run_folder(spark, name)).create_missing()
    load_responses(store, read_raw_responses(spark, data_dir))
    store.replace_dim(read_dim_cities(spark, data_dir))
    return store


def dashboard_from_store(spark: SparkSession, data_dir: str, lead: int = 24) -> DataFrame:
    """Load the archive once, then build every city's page from the stored tables."""
    return dashboard_pages(mae_by_city_lead(stored_pairs(_loaded(spark, data_dir, "dashboard"))), lead)


def forecast_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive, then look ahead from its latest fetch."""
    return outlook(_loaded(spark, data_dir, "outlook"))
