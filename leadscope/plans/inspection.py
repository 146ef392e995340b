"""Inspection, series and health reports over a folder of tables.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame.  Stored facts are derived from the archive as the loader
would store them on empty tables (:mod:`leadscope.plans.archive`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from leadscope.functions.timefns import fetch_time_from_name
from leadscope.operators import explore, models, monitoring, series
from leadscope.operators.accuracy import mae_by_city_lead as curves_of
from leadscope.operators.cleaning import clean_hourly as clean_of
from leadscope.operators.cleaning import hourly_rows
from leadscope.operators.cleaning import range_audit as audit_of
from leadscope.operators.facts import split_facts, weather_rows
from leadscope.plans.archive import archive_actuals, archive_pairs, archive_tables, facts_from_raw
from leadscope.sources.payloads import decode_responses
from leadscope.sources.payloads import read_payloads as payloads_of
from leadscope.sources.tables import read_city_config, read_dim_cities, read_raw_responses


def _weather(spark: SparkSession, data_dir: str) -> DataFrame:
    actual, forecast = archive_tables(spark, data_dir)
    return weather_rows(actual, forecast)


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_responses(read_raw_responses(spark, data_dir))


def _stamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive with each response's fetch time, which is in the file name; no body is parsed."""
    return read_raw_responses(spark, data_dir).withColumn("fetch_time", fetch_time_from_name("file_name"))


def clean_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned hourly frame before the actual/forecast split."""
    return clean_of(read_raw_responses(spark, data_dir))


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per decoded location object."""
    return payloads_of(read_raw_responses(spark, data_dir))


def range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values each range check clamps, counted before clamping."""
    return audit_of(read_raw_responses(spark, data_dir))


def location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.location_summary(_weather(spark, data_dir))


def count_rainy_low_pressure(spark: SparkSession, data_dir: str, pressure_limit: float = 1005.0) -> DataFrame:
    return explore.count_rainy_low_pressure(_weather(spark, data_dir), pressure_limit)


def humid_locations(spark: SparkSession, data_dir: str, threshold: float = 75.0) -> DataFrame:
    return explore.humid_locations(_weather(spark, data_dir), threshold)


def warm_hours(spark: SparkSession, data_dir: str, threshold: float = 10.0, n: int = 15) -> DataFrame:
    return explore.warm_hours(_weather(spark, data_dir), threshold, n)


def top_wind(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return explore.top_wind(_weather(spark, data_dir), n)


def limit_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return explore.limit_rows(clean_hourly(spark, data_dir), n)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.profile_columns(clean_hourly(spark, data_dir))


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    actual = archive_actuals(spark, data_dir)
    return series.rain_events(actual)


def interpolate_missing_actuals(spark: SparkSession, data_dir: str, max_gap: int = 6) -> DataFrame:
    actual = archive_actuals(spark, data_dir)
    return series.interpolate_missing_actuals(actual, max_gap)


def missing_actual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    actual = archive_actuals(spark, data_dir)
    return series.missing_actual_hours(actual, read_dim_cities(spark, data_dir))


def actual_jumps(spark: SparkSession, data_dir: str, limit: float = 8.0) -> DataFrame:
    actual = archive_actuals(spark, data_dir)
    return series.actual_jumps(actual, limit)


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    _, forecast = archive_tables(spark, data_dir)
    return series.forecast_revisions(forecast)


def version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    actual, forecast = split_facts(facts_from_raw(read_raw_responses(spark, data_dir)))
    return series.version_counts(actual, forecast)


def handle_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.handle_missing(clean_hourly(spark, data_dir))


def nearest_lead_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.nearest_lead_actual(hourly_rows(_decoded(spark, data_dir)))


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.payload_quarantine(_decoded(spark, data_dir))


def fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.fetch_failures(_stamped(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str, limit: float = 60.0) -> DataFrame:
    return monitoring.late_arrivals(_stamped(spark, data_dir), limit)


def refetch_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.refetch_conflicts(_stamped(spark, data_dir))


def fetch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.fetch_gaps(_decoded(spark, data_dir))


def unmatched_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.unmatched_coordinates(_weather(spark, data_dir), read_dim_cities(spark, data_dir))


def duplicate_grid_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.duplicate_grid_cities(read_city_config(spark, data_dir), read_dim_cities(spark, data_dir))


def enrich_from_config(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.enrich_from_config(
        _weather(spark, data_dir), read_city_config(spark, data_dir, with_order=True)
    )


def bias_correction_model(spark: SparkSession, data_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Per-lead-day linear correction; without ``cutoff`` 70 % of the period trains."""
    # Kept, since the cutoff, the fit and its test each read all pairs.
    pairs = archive_pairs(spark, data_dir).select("time", "lead_time", "actual_temp", "predicted_temp").checkpoint()
    cut = cutoff or models.default_cutoff(pairs)
    return models.bias_correction_model(pairs, cut)


def error_profile_clusters(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return models.error_profile_clusters(curves_of(archive_pairs(spark, data_dir)), k)
