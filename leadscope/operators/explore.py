"""Exploration queries over stored weather rows and the cleaned frame.

"Weather rows" are every stored fact row, actuals and each forecast version
alike.  Listings that return the first rows of an ordering are planned as
distributed top-k (each task keeps its best n rows), never as a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope.schemas import FACT_COLUMNS


def location_summary(weather: DataFrame) -> DataFrame:
    """Mean apparent temperature and highest precipitation probability per place."""
    return weather.groupBy("longitude", "latitude").agg(
        F.avg("apparent_temperature").alias("avg_apparent_temperature"),
        F.max("precipitation_probability").alias("max_precipitation_probability"),
    )


def count_rainy_low_pressure(weather: DataFrame, pressure_limit: float = 1005.0) -> DataFrame:
    """Number of rows with rain and pressure below ``pressure_limit`` at once."""
    return weather.agg(
        F.count_if((F.col("rain") > 0) & (F.col("pressure_msl") < F.lit(pressure_limit))).alias("rows")
    )


def humid_locations(weather: DataFrame, threshold: float = 75.0) -> DataFrame:
    """Places whose mean relative humidity is strictly above ``threshold``."""
    means = weather.groupBy("longitude", "latitude").agg(F.avg("relative_humidity_2m").alias("_h"))
    return means.where(F.col("_h") > F.lit(threshold)).select("longitude", "latitude")


def warm_hours(weather: DataFrame, threshold: float = 10.0, n: int = 15) -> DataFrame:
    """The first ``n`` rows above ``threshold`` degrees in (time, place, fetch) order."""
    warm = weather.where(F.col("temperature_2m") > F.lit(threshold))
    return (
        warm.orderBy("time", "latitude", "longitude", "fetch_time")
        .limit(n)
        .select("time", "latitude", "longitude", "fetch_time", "temperature_2m", "wind_speed_10m")
    )


def top_wind(weather: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` windiest rows (10 m wind), ties broken by time, place and fetch."""
    return (
        weather.orderBy(
            F.col("wind_speed_10m").desc_nulls_last(), "time", "latitude", "longitude", "fetch_time"
        )
        .limit(n)
        .select("time", "longitude", "latitude", "fetch_time", "wind_speed_10m")
    )


def limit_rows(clean: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` cleaned rows in (response, time, place) order."""
    return clean.orderBy("response_id", "time", "latitude", "longitude").limit(n)


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: type, position, row count and null counts.

    All counts come from one aggregate pass over the frame.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    per_column = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(i + 1).cast("int").alias("position"),
            F.col("_rows").alias("rows"),
            F.col(f"_nn{i}").alias("non_null"),
            (F.col("_rows") - F.col(f"_nn{i}")).alias("nulls"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*per_column)))


__all__ = [
    "FACT_COLUMNS",
    "count_rainy_low_pressure",
    "humid_locations",
    "limit_rows",
    "location_summary",
    "profile_columns",
    "top_wind",
    "warm_hours",
]
