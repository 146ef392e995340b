"""Health and data-quality checks on the archive, the facts and the cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadscope.functions.timefns import add_hours, floor_hour, minutes_between
from leadscope.schemas import ACTUAL_KEY, CONFIG_COLUMNS, PLACE


def payload_quarantine(decoded: DataFrame) -> DataFrame:
    """Responses that load no rows, with the first reason that rules them out."""
    return decoded.where(F.col("reason").isNotNull()).select(
        "response_id", "file_name", "http_status", "reason"
    )


def fetch_failures(stamped: DataFrame) -> DataFrame:
    """Failed requests (timeouts included) per fetch date and status."""
    failed = stamped.where(F.col("http_status").isNull() | (F.col("http_status") != 200))
    return failed.groupBy(F.to_date("fetch_time").alias("fetch_date"), "http_status").agg(
        F.count(F.lit(1)).alias("failures")
    )


def late_arrivals(stamped: DataFrame, limit: float = 60.0) -> DataFrame:
    """Responses archived more than ``limit`` minutes after their fetch time."""
    delay = minutes_between("fetch_time", "arrival_time")
    return stamped.select(
        "response_id", "file_name", "fetch_time", "arrival_time", delay.alias("delay_minutes")
    ).where(F.col("delay_minutes") > F.lit(limit))


def refetch_conflicts(stamped: DataFrame) -> DataFrame:
    """Requested points fetched more than once in one fetch hour.

    Bodies are compared by their SHA-256 digest, so only 32-byte digests are
    shuffled, not the bodies themselves.
    """
    ok = stamped.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    grouped = ok.groupBy("req_latitude", "req_longitude", "fetch_time").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct(F.sha2("body", 256)).alias("distinct_bodies"),
        F.min_by("response_id", F.struct("arrival_time", "response_id")).alias("first_response_id"),
    )
    return grouped.where(F.col("responses") >= 2)


def fetch_gaps(decoded: DataFrame) -> DataFrame:
    """Runs of consecutive fetch hours without a usable response, per point."""
    usable = (
        decoded.where(F.col("reason").isNull())
        .select("req_latitude", "req_longitude", floor_hour("fetch_time").alias("hour"))
        .distinct()
    )
    w = Window.partitionBy("req_latitude", "req_longitude").orderBy("hour")
    nxt = usable.select(
        "req_latitude", "req_longitude", "hour", F.lead("hour").over(w).alias("next_hour")
    ).where(F.col("next_hour") > add_hours("hour", 1))
    return nxt.select(
        "req_latitude",
        "req_longitude",
        add_hours("hour", 1).alias("gap_start"),
        add_hours("next_hour", -1).alias("gap_end"),
        (F.timestamp_diff("HOUR", F.col("hour"), F.col("next_hour")) - 1).alias("missing_hours"),
    )


def fact_points(weather: DataFrame) -> DataFrame:
    """Distinct grid points of the stored facts with their row counts."""
    return weather.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("fact_rows"))


def unmatched_coordinates(weather: DataFrame, dim: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Fact grid points with no exact city, and the nearest-id city within ``tolerance``.

    The tolerance search is an equi-join on grid cells of size ``tolerance``:
    each point probes its own and the eight neighbouring cells, then the
    exact distance test is applied.  No pair of points and cities outside
    adjacent cells is ever formed.
    """
    points = fact_points(weather)
    cities = dim.select("city_id", *PLACE)
    unmatched = points.join(cities.select(*PLACE).distinct(), PLACE, "left_anti")

    def cell(c: str):
        return F.floor(F.col(c) / F.lit(tolerance)).cast("bigint")

    city_cells = cities.select(
        "city_id",
        F.col("latitude").alias("c_lat"),
        F.col("longitude").alias("c_lon"),
        cell("latitude").alias("cell_lat"),
        cell("longitude").alias("cell_lon"),
    )
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    probes = (
        unmatched.select(*PLACE, F.explode(offsets).alias("d_lat"))
        .select(*PLACE, "d_lat", F.explode(offsets).alias("d_lon"))
        .select(
            *PLACE,
            (cell("latitude") + F.col("d_lat")).alias("cell_lat"),
            (cell("longitude") + F.col("d_lon")).alias("cell_lon"),
        )
    )
    near = (
        probes.join(city_cells, ["cell_lat", "cell_lon"], "inner")
        .where(
            (F.abs(F.col("latitude") - F.col("c_lat")) <= F.lit(tolerance))
            & (F.abs(F.col("longitude") - F.col("c_lon")) <= F.lit(tolerance))
        )
        .groupBy(*PLACE)
        .agg(F.min("city_id").alias("near_city_id"))
    )
    return unmatched.join(near, PLACE, "left").select(*PLACE, "fact_rows", "near_city_id")


def duplicate_grid_cities(config: DataFrame, dim: DataFrame) -> DataFrame:
    """Grid points that two or more configured names share, and the id kept."""
    named = config.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    shared = (
        named.groupBy(*PLACE)
        .agg(F.array_sort(F.collect_set("city_name")).alias("names"))
        .where(F.size("names") >= 2)
    )
    kept = dim.groupBy(*PLACE).agg(F.min("city_id").alias("kept_city_id"))
    return shared.join(kept, PLACE, "left").select(*PLACE, "names", "kept_city_id")


def enrich_from_config(weather: DataFrame, config_ordered: DataFrame) -> DataFrame:
    """Name each fact grid point from the first config row at exactly that point."""
    first = config_ordered.groupBy(*PLACE).agg(
        F.min_by(F.struct("city_name", "country"), "config_order").alias("_c")
    )
    return fact_points(weather).join(first, PLACE, "left").select(
        *PLACE, F.col("_c.city_name").alias("city_name"), F.col("_c.country").alias("country"), "fact_rows"
    )


def city_coverage(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Per city its hours with an actual, hours with forecasts, and scored pairs.

    ``facts`` hold both kinds, for places of cities only.  Hours after the last fetch
    can't have been scored yet and aren't counted as forecast.  Cities without facts get zeros.
    """
    is_actual = F.col("fact") == "actual"
    is_ahead = ~is_actual & (F.col("lead_time") > 0)
    # One row per place and hour, a small part of the facts, so that they are derived only once.
    hours = (
        facts.groupBy(*ACTUAL_KEY)
        .agg(
            F.max("fetch_time").alias("last_fetch"),
            F.max(is_actual).alias("has_actual"),
            F.max(is_ahead).alias("has_forecast"),
            F.count(F.when(is_actual, F.col("temperature_2m"))).alias("actual_temps"),
            F.count(F.when(is_ahead, F.col("temperature_2m"))).alias("forecast_temps"),
        )
        .checkpoint()
    )
    last_fetch = F.lit(hours.agg(F.max("last_fetch")).first()[0]).cast("timestamp_ntz")
    counts = hours.groupBy(*PLACE).agg(
        F.count_if("has_actual").alias("actual_hours"),
        F.count_if(F.col("has_forecast") & (F.col("time") <= last_fetch)).alias("forecast_hours"),
        F.sum(F.when(F.col("actual_temps") > 0, F.col("forecast_temps"))).alias("scored_pairs"),
    )
    zero_if_none = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("actual_hours", "forecast_hours", "scored_pairs")]
    return dim.join(counts, PLACE, "left").select("city_id", "city_name", "country", *zero_if_none)


def corrected_config(config: DataFrame, echoed: DataFrame) -> DataFrame:
    """The city configuration with the grid points that the provider really answers for.

    ``echoed`` comes from :func:`leadscope.sources.payloads.echoed_points`; of several
    replies for one requested point the latest counts, then the one with the largest id.
    ``status`` is 'right' if the configured point was, 'corrected' if not, and
    'unknown' if no reply tells, in which case the old point stays.  Repeated rows are
    answered once.
    """
    requested = ["req_latitude", "req_longitude"]
    latest = echoed.groupBy(*requested).agg(
        F.max_by(F.struct(*PLACE), F.struct("fetch_time", "reply_id")).alias("echo")
    )
    cities = config.select(*CONFIG_COLUMNS).distinct().withColumnsRenamed({c: f"old_{c}" for c in PLACE})
    same = F.col("old_latitude").eqNullSafe(F.col("echo.latitude")) & F.col("old_longitude").eqNullSafe(F.col("echo.longitude"))
    known = F.col("echo").isNotNull()
    return cities.join(latest, requested, "left").select(
        "city_name",
        "country",
        *requested,
        *[f"old_{c}" for c in PLACE],
        *[F.when(known, F.col(f"echo.{c}")).otherwise(F.col(f"old_{c}")).alias(c) for c in PLACE],
        F.when(~known, "unknown").when(same, "right").otherwise("corrected").alias("status"),
    )
