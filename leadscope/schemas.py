"""Schemas, keys and default bounds shared by every layer.

The data has two time axes: ``time`` is the hour a row describes and
``fetch_time`` is the hour the prediction was collected.  A row fetched at
lead 0 is the "actual" (the model's own nowcast); every other lead is a
"forecast" version of that hour.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven hourly measures requested from the provider, in request order.
MEASURES = [
    "temperature_2m",
    "relative_humidity_2m",
    "apparent_temperature",
    "precipitation",
    "precipitation_probability",
    "rain",
    "pressure_msl",
    "wind_speed_10m",
    "wind_direction_10m",
    "wind_direction_80m",
    "wind_speed_80m",
]

# Range checks applied while cleaning: measure -> (lower, upper).
CLAMP_BOUNDS = {
    "temperature_2m": (-40.0, 60.0),
    "relative_humidity_2m": (0.0, 100.0),
    "precipitation_probability": (0.0, 100.0),
}

# Measures scored by the per-measure error report (wind directions are
# circular and scored separately).
SCALAR_SCORED_MEASURES = [
    "temperature_2m",
    "relative_humidity_2m",
    "apparent_temperature",
    "precipitation",
    "precipitation_probability",
    "rain",
    "pressure_msl",
    "wind_speed_10m",
    "wind_speed_80m",
]

# Measured in degrees around the circle.
DIRECTIONS = ["wind_direction_10m", "wind_direction_80m"]

HOURLY_SCHEMA = T.StructType(
    [T.StructField("time", T.ArrayType(T.StringType()))]
    + [T.StructField(m, T.ArrayType(T.DoubleType())) for m in MEASURES]
)

# One location object of a provider response.  Only the fields the engine
# reads are declared; from_json binds them by name, so key order is free.
LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("hourly", HOURLY_SCHEMA),
    ]
)

# A response body is a list of location objects; from_json also accepts a
# single object for this schema and wraps it in a one-element list.
PAYLOAD_SCHEMA = T.ArrayType(LOCATION_SCHEMA)

RAW_COLUMNS = [
    "response_id",
    "file_name",
    "arrival_time",
    "req_latitude",
    "req_longitude",
    "http_status",
    "error",
    "body",
]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("arrival_time", T.TimestampNTZType()),
        T.StructField("req_latitude", T.DoubleType()),
        T.StructField("req_longitude", T.DoubleType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

FACT_COLUMNS = ["time", *MEASURES, "latitude", "longitude", "fetch_time", "lead_time"]

FACT_SCHEMA = T.StructType(
    [T.StructField("time", T.TimestampNTZType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("fetch_time", T.TimestampNTZType()),
        T.StructField("lead_time", T.LongType()),
    ]
)

# Unique keys of the two fact tables.
ACTUAL_KEY = ["time", "latitude", "longitude"]
FORECAST_KEY = ["time", "latitude", "longitude", "fetch_time"]
PLACE = ["latitude", "longitude"]

CLEAN_COLUMNS = ["response_id", *FACT_COLUMNS]

DIM_COLUMNS = ["city_id", "city_name", "country", "longitude", "latitude"]

DIM_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
    ]
)

CONFIG_COLUMNS = [
    "city_name",
    "country",
    "latitude",
    "longitude",
    "req_latitude",
    "req_longitude",
]

CURVE_COLUMNS = [
    "city_id",
    "city_name",
    "country",
    "how_many_hours_before",
    "error",
    "samples_count",
    "abs_error_sum",
    "valid_count",
]

# Reasons a response loads no rows, in the order they are tested.
QUARANTINE_REASONS = [
    "request_failed",
    "unparseable",
    "no_locations",
    "bad_time",
    "unequal_lengths",
    "bad_stamp",
]
