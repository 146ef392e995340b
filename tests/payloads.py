"""Builders for small raw-response tables.

Every payload built here is made up for the tests: coordinates, stamps and
measure values are invented, shaped like provider responses.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from leadscope.schemas import DIM_SCHEMA, MEASURES, RAW_SCHEMA


def location(lat, lon, times, temps, **measures):
    """One location object; measures not given are 1.0 for every hour."""
    hourly = {"time": list(times), "temperature_2m": list(temps)}
    for m in MEASURES:
        if m == "temperature_2m":
            continue
        if m in measures:
            if measures[m] is not ...:
                hourly[m] = measures[m]
        else:
            hourly[m] = [1.0] * len(times)
    return {"latitude": lat, "longitude": lon, "generationtime_ms": 1.0, "hourly": hourly}


def body(locations) -> str:
    return json.dumps(locations)


def response(rid, stamp, locations=None, arrival=None, status=200, text=None, req=(0.0, 0.0), error=None):
    """One raw_responses row; ``stamp`` is 'YYYY-MM-DD_HH-MM'."""
    fetch = dt.datetime.strptime(stamp, "%Y-%m-%d_%H-%M")
    arrival = arrival or fetch + dt.timedelta(seconds=rid)
    if text is None and locations is not None:
        text = body(locations)
    return (rid, f"raw_weather_{stamp}_{rid:06d}.json", arrival, req[0], req[1], status, error, text)


def raw_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, RAW_SCHEMA)


def dim_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, DIM_SCHEMA)


def hours(day: str, start: int, end: int) -> list[str]:
    return [f"{day}T{h:02d}:00" for h in range(start, end + 1)]


# Golden case: three made-up London snapshots on 2026-07-30 for the hours
# 09:00 to 12:00, fetched at 10:00, 11:00 and 12:00 (temperature only).
LONDON = (51.5, -0.25)
GOLDEN_TEMPS = {
    "2026-07-30_10-00": [14.0, 15.0, 17.0, 20.0],
    "2026-07-30_11-00": [14.0, 15.5, 16.0, 17.5],
    "2026-07-30_12-00": [14.0, 15.5, 16.5, 18.0],
}


def golden_rows(skip=(), temps=None):
    rows = []
    for i, (stamp, values) in enumerate((temps or GOLDEN_TEMPS).items(), start=1):
        if stamp in skip:
            continue
        loc = location(*LONDON, hours("2026-07-30", 9, 12), values)
        rows.append(response(i, stamp, [loc]))
    return rows


def london_dim(spark):
    return dim_frame(spark, [(3, "London", "England", -0.25, 51.5), (1, "Kwidzyn", "Poland", 18.939999, 53.72)])
