"""Accuracy reports over a folder of tables, one function per report.

Each function takes a session and the folder holding ``raw_responses`` and
``dim_cities`` (and ``city_config`` where named), derives the stored facts
from the archive, and returns a lazy DataFrame.  Parameters default to the
dashboard's defaults: lead 24 h and, where one city is shown, the first city
of the dimension (smallest ``city_id``), like the dashboard's first entry.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.operators import accuracy as acc
from leadscope.operators import daily
from leadscope.operators.monitoring import city_coverage as coverage_of
from leadscope.operators.pairs import forecast_error_view as error_view
from leadscope.operators.pairs import forecast_pairs as pairs_of
from leadscope.plans.archive import (
    archive_facts,
    archive_measure_pairs,
    archive_pairs,
    archive_tables,
    sampled_archive_pairs,
)
from leadscope.schemas import MEASURES, SCALAR_SCORED_MEASURES
from leadscope.sources.tables import read_dim_cities

HISTORY_COLUMNS = [
    "time",
    "longitude",
    "latitude",
    "actual_temp",
    "fetch_time",
    "predicted_temp",
    "how_many_hours_before",
    "error",
    "country",
    "city_name",
]


def default_city(spark: SparkSession, data_dir: str) -> str | None:
    """Name of the first city of the dimension, the dashboard's default pick."""
    row = (
        read_dim_cities(spark, data_dir)
        .where(F.col("city_name").isNotNull())
        .orderBy("city_id")
        .select("city_name")
        .first()
    )
    return row[0] if row else None


def _city(spark: SparkSession, data_dir: str, city: str | None) -> str | None:
    return city if city is not None else default_city(spark, data_dir)


def forecast_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored forecast with its actual and city."""
    return archive_pairs(spark, data_dir)


def accuracy_curve(spark: SparkSession, data_dir: str, city: str | None = None) -> DataFrame:
    """Mean absolute temperature error and pair count per lead for one city."""
    name = _city(spark, data_dir, city)
    return acc.accuracy_curve(archive_pairs(spark, data_dir, name))


def _busiest_hour(pairs: DataFrame) -> DataFrame:
    """The target hour with the most scored versions (earliest on ties)."""
    counts = pairs.groupBy("time").agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), "time").limit(1).select("time")


def _history(pairs: DataFrame, hour: dt.datetime | None) -> DataFrame:
    if hour is None:
        return pairs.join(_busiest_hour(pairs), "time", "left_semi")
    return pairs.where(F.col("time") == F.lit(hour).cast("timestamp_ntz"))


def forecast_history(
    spark: SparkSession, data_dir: str, city: str | None = None, hour: dt.datetime | None = None
) -> DataFrame:
    """Every earlier prediction of one target hour in one city, oldest first.

    Without ``hour`` the city's hour with the most scored versions is shown.
    """
    name = _city(spark, data_dir, city)
    pairs = _history(archive_pairs(spark, data_dir, name), hour)
    return pairs.select(
        "time",
        "longitude",
        "latitude",
        "actual_temp",
        "fetch_time",
        "predicted_temp",
        F.col("lead_time").alias("how_many_hours_before"),
        "error",
        "country",
        "city_name",
    ).orderBy(F.col("how_many_hours_before").desc())


def forecast_history_abs(
    spark: SparkSession, data_dir: str, city: str | None = None, hour: dt.datetime | None = None
) -> DataFrame:
    """The detail view: earlier predictions of one hour with absolute error."""
    name = _city(spark, data_dir, city)
    pairs = _history(archive_pairs(spark, data_dir, name), hour)
    return pairs.select(
        "time",
        "longitude",
        "latitude",
        "actual_temp",
        "fetch_time",
        "predicted_temp",
        F.col("lead_time").alias("how_many_hours_before"),
        F.abs("error").alias("error"),
        "country",
        "city_name",
    ).orderBy(F.col("longitude").desc())


def error_at_lead(
    spark: SparkSession, data_dir: str, city: str | None = None, lead: int = 24
) -> DataFrame:
    """One city's error and sample count at exactly ``lead`` hours."""
    name = _city(spark, data_dir, city)
    return acc.error_at_lead(acc.accuracy_curve(archive_pairs(spark, data_dir, name, (lead, lead))), lead)


def mae_by_city_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city's accuracy curve, with the sums behind each mean."""
    return acc.mae_by_city_lead(archive_pairs(spark, data_dir))


def forecast_error_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts matched to actuals by city id and hour, all leads kept."""
    actual, forecast = archive_tables(spark, data_dir)
    return error_view(actual, forecast, read_dim_cities(spark, data_dir))


def mae_by_lead_day(spark: SparkSession, data_dir: str, city: str | None = None) -> DataFrame:
    """Error per whole day of lead, over all cities unless ``city`` is given."""
    return acc.mae_by_lead_day(archive_pairs(spark, data_dir, city))


def kpi_labels(spark: SparkSession, data_dir: str, lead: int = 24) -> DataFrame:
    """Dashboard tiles per city at ``lead``."""
    return acc.kpi_labels(acc.mae_by_city_lead(archive_pairs(spark, data_dir, leads=(lead, lead))), lead)


def country_error(spark: SparkSession, data_dir: str, lead: int = 24) -> DataFrame:
    return acc.country_error(acc.mae_by_city_lead(archive_pairs(spark, data_dir, leads=(lead, lead))), lead)


def city_rank_24h(spark: SparkSession, data_dir: str, lead: int = 24) -> DataFrame:
    return acc.city_rank(acc.mae_by_city_lead(archive_pairs(spark, data_dir, leads=(lead, lead))), lead)


def bias_by_lead(spark: SparkSession, data_dir: str, city: str | None = None) -> DataFrame:
    return acc.bias_by_lead(archive_pairs(spark, data_dir, city))


def rmse_by_lead(spark: SparkSession, data_dir: str, city: str | None = None) -> DataFrame:
    return acc.rmse_by_lead(archive_pairs(spark, data_dir, city))


def error_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.error_by_hour_of_day(archive_pairs(spark, data_dir))


def daily_error_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.daily_error_trend(archive_pairs(spark, data_dir, leads=(1, 24)))


def rolling_mae_7d(spark: SparkSession, data_dir: str, lead: int = 24) -> DataFrame:
    return acc.rolling_mae_7d(archive_pairs(spark, data_dir, leads=(lead, lead)), lead)


def worst_forecasts(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return acc.worst_forecasts(archive_pairs(spark, data_dir), k)


def error_growth_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.error_growth_fit(archive_pairs(spark, data_dir))


def error_quantiles_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.error_quantiles_by_lead(archive_pairs(spark, data_dir))


def approx_distinct_target_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.approx_distinct_target_hours(archive_pairs(spark, data_dir))


def sampled_error_curve(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 7
) -> DataFrame:
    """The all-city curve estimated from a ``fraction`` of the target hours and places."""
    return acc.sampled_error_curve(sampled_archive_pairs(spark, data_dir, fraction, seed), fraction)


def persistence_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = read_dim_cities(spark, data_dir)
    actual, forecast = archive_tables(spark, data_dir)
    return acc.persistence_skill(pairs_of(actual, forecast, dim), actual)


def error_by_measure_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    mp = archive_measure_pairs(spark, data_dir, SCALAR_SCORED_MEASURES)
    return acc.error_by_measure_lead(mp, SCALAR_SCORED_MEASURES)


def error_by_measure_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of all measures per whole day of lead; wind directions around the circle."""
    return acc.error_by_measure_day(archive_measure_pairs(spark, data_dir, MEASURES), MEASURES)


def daily_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and actual highs and lows per city, day and fetch."""
    return daily.daily_high_low(archive_pairs(spark, data_dir))


def frost_warnings(spark: SparkSession, data_dir: str, threshold: float = 0.0) -> DataFrame:
    """How far ahead frost forecasts hold, per whole day of lead."""
    return daily.frost_warnings(archive_pairs(spark, data_dir), threshold)


def city_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many hours and scored pairs each city's curve rests on."""
    dim = read_dim_cities(spark, data_dir)
    return coverage_of(archive_facts(spark, data_dir, places=dim), dim)


def rain_brier_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    mp = archive_measure_pairs(spark, data_dir, ["precipitation_probability", "precipitation"])
    return acc.rain_brier_by_lead(mp)


def rain_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    mp = archive_measure_pairs(spark, data_dir, ["precipitation_probability", "precipitation"])
    return acc.rain_reliability(mp)


def wind_direction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    mp = archive_measure_pairs(spark, data_dir, ["wind_direction_10m"])
    return acc.wind_direction_error(mp)
