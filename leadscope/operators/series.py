"""Time-series views of the facts: runs, gaps, jumps, revisions, fills.

Windows here are partitioned by a place (or a place and target hour, or a
response series).  Facts are unique per place and hour, so a place's window
holds at most one row per hour of its history, however many responses or
forecast versions the archive holds for it; a busy city makes no partition
larger than its number of hours.  Hour-to-hour comparisons are equi-joins on
the full (place, hour) key instead of windows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadscope.functions.timefns import add_hours, epoch_seconds, floor_hour
from leadscope.schemas import MEASURES, PLACE

HOUR_SECONDS = 3600


def rain_events(actual: DataFrame) -> DataFrame:
    """Maximal runs of consecutive wet hours per place, with their totals.

    Rows with precipitation > 0 are numbered in time order per place; in a
    run of consecutive hours, time minus that many hours is constant, which
    names the run.
    """
    wet = actual.where(F.col("precipitation") > 0).select(*PLACE, "time", "precipitation")
    w = Window.partitionBy(*PLACE).orderBy("time")
    runs = wet.withColumn(
        "_run", epoch_seconds("time") - F.row_number().over(w) * F.lit(HOUR_SECONDS)
    )
    return runs.groupBy(*PLACE, "_run").agg(
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
        F.count(F.lit(1)).alias("hours"),
        F.sum("precipitation").alias("total_mm"),
    ).drop("_run")


def interpolate_missing_actuals(actual: DataFrame, max_gap: int = 6) -> DataFrame:
    """Straight-line temperatures for hours between two actuals at a place.

    Only gaps of at most ``max_gap`` hours are filled; each filled hour
    carries the length of its gap.
    """
    known = actual.where(F.col("temperature_2m").isNotNull()).select(*PLACE, "time", "temperature_2m")
    w = Window.partitionBy(*PLACE).orderBy("time")
    spans = known.select(
        *PLACE,
        F.col("time").alias("t0"),
        F.col("temperature_2m").alias("v0"),
        F.lead("time").over(w).alias("t1"),
        F.lead("temperature_2m").over(w).alias("v1"),
    ).where(F.col("t1").isNotNull())
    spans = spans.withColumn("gap_hours", F.timestamp_diff("HOUR", F.col("t0"), F.col("t1")))
    spans = spans.where((F.col("gap_hours") <= F.lit(max_gap)) & (F.col("gap_hours") >= 1))
    first_hour = add_hours(floor_hour("t0"), 1)
    last_hour = F.when(floor_hour("t1") == F.col("t1"), add_hours("t1", -1)).otherwise(floor_hour("t1"))
    filled = spans.where(first_hour <= last_hour).select(
        *PLACE,
        "t0",
        "v0",
        "t1",
        "v1",
        "gap_hours",
        F.explode(F.sequence(first_hour, last_hour, F.expr("INTERVAL 1 HOUR"))).alias("time"),
    )
    span_s = (epoch_seconds("t1") - epoch_seconds("t0")).cast("double")
    frac = (epoch_seconds("time") - epoch_seconds("t0")).cast("double") / span_s
    return filled.select(
        *PLACE,
        F.col("time").cast("timestamp_ntz").alias("time"),
        (F.col("v0") + (F.col("v1") - F.col("v0")) * frac).alias("temperature_2m"),
        F.col("gap_hours").cast("bigint").alias("gap_hours"),
    )


def missing_actual_hours(actual: DataFrame, dim: DataFrame) -> DataFrame:
    """Whole hours without an actual between each city's first and last actual."""
    hours = (
        actual.select(*PLACE, floor_hour("time").alias("hour"))
        .join(dim.select("city_id", *PLACE), PLACE, "inner")
        .select("city_id", "hour")
        .distinct()
    )
    w = Window.partitionBy("city_id").orderBy("hour")
    gaps = hours.select("city_id", "hour", F.lead("hour").over(w).alias("next_hour")).where(
        F.col("next_hour") > add_hours("hour", 1)
    )
    hours_between = F.sequence(add_hours("hour", 1), add_hours("next_hour", -1), F.expr("INTERVAL 1 HOUR"))
    return gaps.select("city_id", F.explode(hours_between).alias("time")).select(
        "city_id", F.col("time").cast("timestamp_ntz").alias("time")
    )


def actual_jumps(actual: DataFrame, limit: float = 8.0) -> DataFrame:
    """Actuals whose temperature differs by more than ``limit`` from one hour before."""
    now = actual.where(F.col("temperature_2m").isNotNull()).select(*PLACE, "time", "temperature_2m")
    before = now.select(
        *PLACE,
        add_hours("time", 1).alias("time"),
        F.col("temperature_2m").alias("previous_temp"),
    )
    joined = now.join(before, [*PLACE, "time"], "inner")
    jump = F.col("temperature_2m") - F.col("previous_temp")
    return joined.where(F.abs(jump) > F.lit(limit)).select(
        "time", *PLACE, "temperature_2m", "previous_temp", jump.alias("jump")
    )


def forecast_revisions(forecast: DataFrame) -> DataFrame:
    """Change of each target hour's forecast from one fetch to the next."""
    f = forecast.where(F.col("lead_time") > 0)
    w = Window.partitionBy("time", *PLACE).orderBy("fetch_time")
    prev_fetch = F.lag("fetch_time").over(w)
    prev_temp = F.lag("temperature_2m").over(w)
    return (
        f.select(
            "time",
            *PLACE,
            "fetch_time",
            prev_fetch.alias("prev_fetch_time"),
            "lead_time",
            (F.col("temperature_2m") - prev_temp).alias("revision"),
        )
        .where(F.col("prev_fetch_time").isNotNull())
    )


def version_counts(actual: DataFrame, forecast: DataFrame) -> DataFrame:
    """Forecast versions per target hour and place, and whether an actual exists."""
    per_hour = (
        forecast.where(F.col("lead_time") > 0)
        .groupBy("time", *PLACE)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("lead_time").alias("min_lead"),
            F.max("lead_time").alias("max_lead"),
        )
    )
    keys = actual.select("time", *PLACE).distinct().withColumn("has_actual", F.lit(True))
    return per_hour.join(keys, ["time", *PLACE], "left").select(
        "time", *PLACE, "versions", "min_lead", "max_lead", F.coalesce("has_actual", F.lit(False)).alias("has_actual")
    )


def beside_gaps(clean: DataFrame, measures: list[str]) -> DataFrame:
    """The rows of each fetched series that lack a value, and those right before and after them.

    The nearest known values around a gap are in the rows next to it, so these rows are all
    that filling it takes.
    """
    series = Window.partitionBy("response_id", *PLACE).orderBy("time")
    lacks = reduce(lambda a, b: a | b, [F.col(m).isNull() for m in measures])
    rows = clean.select("response_id", *PLACE, "time", *measures, lacks.alias("_lacks"))
    rows = rows.select(
        "*", F.lag("_lacks", 1, False).over(series).alias("_after"), F.lead("_lacks", 1, False).over(series).alias("_before")
    )
    return rows.where("_lacks or _after or _before").drop("_lacks", "_after", "_before")


def handle_missing(clean: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Linear fills for null measure values inside each fetched series.

    A series is one response's rows at one place, ordered by time.  Each
    null value gets the straight-line value between the nearest earlier and
    later non-null values of its series (``filled`` true), or null when one
    side is missing (``filled`` false).
    """
    measures = measures or MEASURES
    clean = beside_gaps(clean, measures)
    series = Window.partitionBy("response_id", *PLACE).orderBy("time")
    before = series.rowsBetween(Window.unboundedPreceding, -1)
    # Later values are read backwards: a frame that grows row by row takes linear time, while
    # one that reaches to the end of the series is read anew for every row.
    after = Window.partitionBy("response_id", *PLACE).orderBy(F.desc("time")).rowsBetween(Window.unboundedPreceding, -1)
    t = epoch_seconds("time").cast("double")
    cols = []
    for m in measures:
        point = F.when(F.col(m).isNotNull(), F.struct(t.alias("t"), F.col(m).alias("v")))
        cols += [
            F.last(point, ignorenulls=True).over(before).alias(f"_p_{m}"),
            F.last(point, ignorenulls=True).over(after).alias(f"_n_{m}"),
        ]
    with_sides = clean.select("response_id", *PLACE, "time", t.alias("_t"), *measures, *cols)
    entries = []
    for m in measures:
        p, n = F.col(f"_p_{m}"), F.col(f"_n_{m}")
        value = p["v"] + (n["v"] - p["v"]) * (F.col("_t") - p["t"]) / (n["t"] - p["t"])
        both = p.isNotNull() & n.isNotNull()
        entries.append(
            F.when(
                F.col(m).isNull(),
                F.struct(
                    F.lit(m).alias("measure"),
                    F.when(both, value).alias("value"),
                    both.alias("filled"),
                ),
            )
        )
    nulls = with_sides.select(
        "response_id", *PLACE, "time", F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e")
    )
    return nulls.select("response_id", *PLACE, "time", "e.measure", "e.value", "e.filled")


def nearest_lead_actual(rows: DataFrame) -> DataFrame:
    """Per hour and place, the row of the smallest non-negative lead.

    ``rows`` are cleaned rows carrying ``arrival_time``; ties go to the
    earliest arrival, then the smallest response id, which is the choice of
    the actual table where a lead-0 row exists.
    """
    cand = rows.where(F.col("lead_time") >= 0)
    w = Window.partitionBy("time", *PLACE).orderBy("lead_time", "arrival_time", "response_id")
    best = cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return best.select("time", *PLACE, "lead_time", "fetch_time", "response_id", "temperature_2m")
