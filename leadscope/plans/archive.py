"""Facts and pairs derived straight from the response archive.

These plans compute, in one lazy Spark plan, what the loader would store on
empty tables: decode, clean, and keep the first arrival per fact key.  The
reports build on them, so every figure is reproducible from the archive
alone; a deployment that keeps stored tables passes those to the operators
in :mod:`leadscope.operators.pairs` instead.

Derived this way, the archive is parsed once and the hourly rows are
shuffled once, on (time, latitude, longitude); pairs are read off that same
partitioning without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.operators.cleaning import hourly_rows
from leadscope.operators.facts import pairs_from_rows, pick_first_arrivals, sample_hours, split_facts
from leadscope.operators.joins import broadcast_if_small
from leadscope.operators.pairs import attach_cities, city_points, temperature_pairs
from leadscope.schemas import PLACE
from leadscope.sources.payloads import decode_responses
from leadscope.sources.tables import read_dim_cities, read_raw_responses


def _rows(raw: DataFrame, places: DataFrame | None) -> DataFrame:
    rows = hourly_rows(decode_responses(raw))
    if places is not None:
        rows = rows.join(broadcast_if_small(places.select(*PLACE).distinct()), PLACE, "left_semi")
    return rows


def facts_from_raw(raw: DataFrame, places: DataFrame | None = None, latest_wins: bool = False) -> DataFrame:
    """Both fact tables from raw responses, as one frame with a ``fact`` column.

    ``places`` (latitude, longitude) restricts the work to those grid points
    before the shuffle; the first-arrival rule is per grid point, so the
    result for those points is unchanged.
    """
    return pick_first_arrivals(_rows(raw, places), latest_wins=latest_wins)


def archive_facts(spark: SparkSession, data_dir: str, places: DataFrame | None = None) -> DataFrame:
    return facts_from_raw(read_raw_responses(spark, data_dir), places)


def archive_tables(
    spark: SparkSession, data_dir: str, places: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """(fact_actual, fact_forecast) derived from the archive."""
    return split_facts(archive_facts(spark, data_dir, places))


def pairs_from_raw(
    raw: DataFrame,
    dim: DataFrame,
    measures: list[str],
    city: str | None = None,
    leads: tuple[int, int | None] = (1, None),
) -> DataFrame:
    """Measure pairs with their city, from raw responses; ``leads`` are the first and last scored."""
    places = city_points(dim, city) if city is not None else None
    raw_pairs = pairs_from_rows(_rows(raw, places), measures, *leads)
    return attach_cities(raw_pairs, dim, city)


def archive_measure_pairs(
    spark: SparkSession,
    data_dir: str,
    measures: list[str],
    city: str | None = None,
    leads: tuple[int, int | None] = (1, None),
) -> DataFrame:
    raw, dim = read_raw_responses(spark, data_dir), read_dim_cities(spark, data_dir)
    return pairs_from_raw(raw, dim, measures, city, leads)


def archive_pairs(
    spark: SparkSession, data_dir: str, city: str | None = None, leads: tuple[int, int | None] = (1, None)
) -> DataFrame:
    """Temperature pairs over the archive, optionally for one city name and some leads."""
    return temperature_pairs(archive_measure_pairs(spark, data_dir, ["temperature_2m"], city, leads))


def sampled_archive_pairs(spark: SparkSession, data_dir: str, fraction: float, seed: int) -> DataFrame:
    """Temperature pairs of a sample of target hours and places, chosen before anything is shuffled."""
    rows = sample_hours(_rows(read_raw_responses(spark, data_dir), None), fraction, seed)
    raw_pairs = pairs_from_rows(rows, ["temperature_2m"])
    return temperature_pairs(attach_cities(raw_pairs, read_dim_cities(spark, data_dir)))


def archive_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The actual table alone; only rows at lead 0 are shuffled."""
    rows = _rows(read_raw_responses(spark, data_dir), None).where(F.col("lead_time") == 0)
    return split_facts(pick_first_arrivals(rows))[0]
