"""Split cleaned rows into the actual and forecast fact tables.

Lead 0 rows are actuals, keyed (time, latitude, longitude); every other
lead, negative ones included, is a forecast version keyed also by
``fetch_time``.  Per key the row of the earliest ``arrival_time`` wins, then
the smallest ``response_id``.

Both tables come out of one window partitioned by the target hour and place,
(time, latitude, longitude), which every fact key contains, so the hourly
rows are shuffled once.  Inside a partition rows are ordered by fact kind
('actual' sorts before 'forecast'), fetch time and arrival, so the first row
of each (kind, fetch time) run is its winner and the first row of the
partition, when it is an actual, is the actual every forecast of that hour
is scored against.  Pairs therefore need no join when they are derived from
cleaned rows.  A partition holds at most one row per response, so no
partition is hot even when one city dominates the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadscope.schemas import ACTUAL_KEY, FACT_COLUMNS, FORECAST_KEY

FACT_KIND = "fact"


def with_fact_kind(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        FACT_KIND, F.when(F.col("lead_time") == 0, F.lit("actual")).otherwise(F.lit("forecast"))
    )


def rank_versions(
    rows: DataFrame,
    carry_first: list[str] | None = None,
    latest_wins: bool = False,
) -> DataFrame:
    """Mark the winning row of every fact key among cleaned rows.

    ``rows`` carry ``arrival_time`` and ``response_id``.  Adds ``fact``,
    ``_winner`` (the row is its key's winner) and ``_first``, a struct with
    ``fact`` and the ``carry_first`` columns of the partition's first row:
    the winning actual of that hour and place when ``_first.fact`` is
    'actual'.  With ``latest_wins`` the latest arrival wins instead (ties to
    the largest id).
    """
    kinded = with_fact_kind(rows).withColumn(
        "_key_fetch", F.when(F.col(FACT_KIND) == "forecast", F.col("fetch_time"))
    )
    if latest_wins:
        arrival = [F.col("arrival_time").desc_nulls_last(), F.col("response_id").desc_nulls_last()]
    else:
        arrival = [F.col("arrival_time").asc_nulls_last(), F.col("response_id").asc_nulls_last()]
    w = Window.partitionBy(*ACTUAL_KEY).orderBy(F.col(FACT_KIND), F.col("_key_fetch"), *arrival)
    prev_kind = F.lag(FACT_KIND).over(w)
    prev_fetch = F.lag("_key_fetch").over(w)
    winner = prev_kind.isNull() | (prev_kind != F.col(FACT_KIND)) | ~prev_fetch.eqNullSafe(F.col("_key_fetch"))
    first = F.first(F.struct(F.col(FACT_KIND), *[F.col(c) for c in (carry_first or [])])).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return kinded.select("*", winner.alias("_winner"), first.alias("_first"))


def pick_first_arrivals(rows: DataFrame, latest_wins: bool = False) -> DataFrame:
    """One row per fact key, with a ``fact`` column ('actual' or 'forecast')."""
    ranked = rank_versions(rows, latest_wins=latest_wins)
    return ranked.where(F.col("_winner")).drop("_winner", "_first", "_key_fetch")


def pairs_from_rows(
    rows: DataFrame, measures: list[str], min_lead: int = 1, max_lead: int | None = None
) -> DataFrame:
    """Forecast/actual pairs straight from cleaned rows, without a join.

    Returns one row per winning forecast with a lead from ``min_lead`` to
    ``max_lead`` (unlimited if None) whose hour and place has a winning actual.
    Other leads are dropped before the rows are shuffled.  There are ``actual_<m>`` and
    ``forecast_<m>`` columns for each measure.
    """
    lead = F.col("lead_time")
    wanted = lead >= F.lit(min_lead) if max_lead is None else lead.between(min_lead, max_lead)
    ranked = rank_versions(rows.where((lead == 0) | wanted), carry_first=measures)
    scored = ranked.where(
        F.col("_winner")
        & (F.col(FACT_KIND) == "forecast")
        & (F.col("lead_time") >= F.lit(min_lead))
        & (F.col("_first")[FACT_KIND] == "actual")
    )
    return scored.select(
        *ACTUAL_KEY,
        "fetch_time",
        "lead_time",
        *[
            c
            for m in measures
            for c in (F.col("_first")[m].alias(f"actual_{m}"), F.col(m).alias(f"forecast_{m}"))
        ],
    )


def sample_hours(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """The rows of about ``fraction`` of all target hours and places, the same ones for a ``seed``.

    An hour's actual and all its forecasts stay together, so pairs made from the
    sample are a sample of all pairs.
    """
    steps = 1_000_000
    return rows.where(F.pmod(F.xxhash64(*ACTUAL_KEY, F.lit(seed)), F.lit(steps)) < F.lit(round(fraction * steps)))


def facts_output(facts: DataFrame) -> DataFrame:
    """Facts in the published column order, with the ``fact`` name first."""
    return facts.select(FACT_KIND, *FACT_COLUMNS)


def split_facts(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The actual and forecast tables from a frame with a ``fact`` column."""
    actual = facts.where(F.col(FACT_KIND) == "actual").select(*FACT_COLUMNS)
    forecast = facts.where(F.col(FACT_KIND) == "forecast").select(*FACT_COLUMNS)
    return actual, forecast


def weather_rows(actual: DataFrame, forecast: DataFrame) -> DataFrame:
    """All stored weather rows: actuals and every forecast version together."""
    return actual.select(*FACT_COLUMNS).unionByName(forecast.select(*FACT_COLUMNS))


__all__ = [
    "ACTUAL_KEY",
    "FORECAST_KEY",
    "facts_output",
    "pairs_from_rows",
    "pick_first_arrivals",
    "rank_versions",
    "sample_hours",
    "split_facts",
    "weather_rows",
    "with_fact_kind",
]
