"""Forecast/actual pairs: the unit every accuracy figure is computed from.

A pair is a stored forecast with a positive lead, the stored actual of the
same target hour and grid point, and the city at that grid point.  All
matches are exact equality on doubles and timestamps; nothing is rounded.

The city dimension is joined to the actuals first (the smaller fact table),
so even when the dimension is too large to broadcast, the skew of a busy
city falls on the small side.  The forecast join is on the full
(time, latitude, longitude) key, which spreads a busy city over many
partitions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope.functions.measures import absolute_error, signed_error
from leadscope.operators.joins import broadcast_if_small, join_dimension
from leadscope.schemas import ACTUAL_KEY, PLACE

CITY_COLUMNS = ["city_id", "city_name", "country"]


def city_points(dim: DataFrame, city: str | None = None) -> DataFrame:
    """Dimension rows to score, optionally only those named exactly ``city``."""
    cities = dim.select(*CITY_COLUMNS, *PLACE)
    if city is not None:
        cities = cities.where(F.col("city_name") == F.lit(city))
    return cities


def measure_pairs(
    actual: DataFrame,
    forecast: DataFrame,
    dim: DataFrame,
    measures: Iterable[str] = ("temperature_2m",),
    city: str | None = None,
    min_lead: int = 1,
) -> DataFrame:
    """Pairs with ``actual_<m>`` and ``forecast_<m>`` for each measure.

    Columns: city_id, city_name, country, time, latitude, longitude,
    fetch_time, lead_time and the measure pairs.  ``min_lead`` is the
    smallest lead scored (1: predictions made before the target hour).
    """
    measures = list(measures)
    cities = broadcast_if_small(city_points(dim, city))
    a = actual.select(*ACTUAL_KEY, *[F.col(m).alias(f"actual_{m}") for m in measures])
    f = forecast.where(F.col("lead_time") >= F.lit(min_lead)).select(
        *ACTUAL_KEY, "fetch_time", "lead_time", *[F.col(m).alias(f"forecast_{m}") for m in measures]
    )
    if city is not None:
        f = f.join(cities.select(*PLACE), PLACE, "left_semi")
    scored_actuals = a.join(cities, PLACE, "inner")
    joined = f.join(scored_actuals, ACTUAL_KEY, "inner")
    return joined.select(
        *CITY_COLUMNS,
        *ACTUAL_KEY,
        "fetch_time",
        "lead_time",
        *[c for m in measures for c in (f"actual_{m}", f"forecast_{m}")],
    )


def attach_cities(raw_pairs: DataFrame, dim: DataFrame, city: str | None = None) -> DataFrame:
    """Add the city at each pair's grid point; pairs with no city drop out.

    ``raw_pairs`` comes from :func:`leadscope.operators.facts.pairs_from_rows`.
    """
    joined = join_dimension(raw_pairs, city_points(dim, city), PLACE, spread_by="time")
    rest = [c for c in raw_pairs.columns if c not in (*ACTUAL_KEY, "fetch_time", "lead_time")]
    return joined.select(*CITY_COLUMNS, *ACTUAL_KEY, "fetch_time", "lead_time", *rest)


def temperature_pairs(mpairs: DataFrame) -> DataFrame:
    """Measure pairs reduced to the temperature pair and its signed error."""
    return mpairs.select(
        *CITY_COLUMNS,
        *ACTUAL_KEY,
        "fetch_time",
        "lead_time",
        F.col("actual_temperature_2m").alias("actual_temp"),
        F.col("forecast_temperature_2m").alias("predicted_temp"),
        signed_error("actual_temperature_2m", "forecast_temperature_2m").alias("error"),
    )


def forecast_pairs(
    actual: DataFrame, forecast: DataFrame, dim: DataFrame, city: str | None = None
) -> DataFrame:
    """Temperature pairs with the signed error (actual minus predicted)."""
    p = measure_pairs(actual, forecast, dim, ["temperature_2m"], city=city)
    return p.select(
        *CITY_COLUMNS,
        *ACTUAL_KEY,
        "fetch_time",
        "lead_time",
        F.col("actual_temperature_2m").alias("actual_temp"),
        F.col("forecast_temperature_2m").alias("predicted_temp"),
        signed_error("actual_temperature_2m", "forecast_temperature_2m").alias("error"),
    )


def forecast_error_view(actual: DataFrame, forecast: DataFrame, dim: DataFrame) -> DataFrame:
    """Every forecast matched to its actual by city id and target hour.

    Each fact takes the ``city_id`` of the dimension row at exactly its grid
    point; all leads are kept, negative ones included.  ``error`` is
    predicted minus actual and ``abs_error`` its magnitude.
    """
    ids = dim.select("city_id", *PLACE)
    a = join_dimension(actual, ids, PLACE, spread_by="time").select(
        "city_id", "time", F.col("temperature_2m").alias("actual")
    )
    f = join_dimension(forecast, ids, PLACE, spread_by="time").select(
        "city_id", "time", "fetch_time", "lead_time", F.col("temperature_2m").alias("predicted")
    )
    joined = f.join(a, ["city_id", "time"], "inner")
    err = signed_error("predicted", "actual")
    return joined.select(
        "city_id",
        "time",
        "fetch_time",
        "lead_time",
        "predicted",
        "actual",
        err.alias("error"),
        absolute_error("predicted", "actual").alias("abs_error"),
    )
