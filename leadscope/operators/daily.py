"""Forecasts judged the way people read them: by the day, and by whether it freezes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope.functions.measures import both_present, signed_error
from leadscope.operators.accuracy import lead_day


def daily_high_low(pairs: DataFrame) -> DataFrame:
    """Each fetch's highest and lowest temperature of a day in each city, against the actual ones.

    Only hours with both temperatures count, so forecast and actual extremes are
    taken over the same hours; ``hours`` tells how complete the day is.
    """
    date = F.to_date("time")
    days = (
        pairs.where(both_present("actual_temp", "predicted_temp"))
        .groupBy("city_id", date.alias("date"), "fetch_time", "city_name", "country")
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.max("predicted_temp").alias("forecast_high"),
            F.max("actual_temp").alias("actual_high"),
            F.min("predicted_temp").alias("forecast_low"),
            F.min("actual_temp").alias("actual_low"),
        )
    )
    return days.select(
        "city_id",
        "date",
        "fetch_time",
        "city_name",
        "country",
        F.date_diff("date", F.to_date("fetch_time")).cast("bigint").alias("days_ahead"),
        "hours",
        "forecast_high",
        "actual_high",
        signed_error("actual_high", "forecast_high").alias("high_error"),
        "forecast_low",
        "actual_low",
        signed_error("actual_low", "forecast_low").alias("low_error"),
    )


def frost_warnings(pairs: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Hits, misses and false alarms of frost forecasts per whole day of lead.

    Frost is a temperature below ``threshold``.  A rate without any case is null.
    """
    forecast, actual = F.col("predicted_temp") < F.lit(threshold), F.col("actual_temp") < F.lit(threshold)
    counts = (
        pairs.where(both_present("actual_temp", "predicted_temp"))
        .groupBy(lead_day().alias("lead_day"))
        .agg(
            F.count_if(forecast & actual).alias("hits"),
            F.count_if(~forecast & actual).alias("misses"),
            F.count_if(forecast & ~actual).alias("false_alarms"),
            F.count_if(~forecast & ~actual).alias("correct_negatives"),
        )
    )

    def hits_and(other: str):
        return F.nullif(F.col("hits") + F.col(other), F.lit(0))

    return counts.select(
        "*",
        (F.col("hits") / hits_and("misses")).alias("hit_rate"),
        (F.col("false_alarms") / hits_and("false_alarms")).alias("false_alarm_ratio"),
    )
