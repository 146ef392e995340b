"""Hourly runs from end to end: fetch all configured cities, archive the responses, load them.

A run is named by its fetch hour and has two steps, which are noted in a log once
they are complete.  A run that was stopped is taken up where it ended: responses
that are in the archive aren't asked for again, and both steps skip what is
already written.  A finished run is never repeated.

Where many runs are outstanding, as in a replay, several can be made together: their
hours are fetched, archived and loaded in one pass, which costs about as much as one
hour by itself.  Runs of different hours don't compete for a forecast's key, and for
an actual's key the response that arrived first wins, so the tables come out the same.

A provider rejects a whole request for one bad point.  :func:`retry_failed` asks again
for each point of such requests by itself.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadscope.functions.timefns import format_fetch_stamp
from leadscope.operators.joins import broadcast_if_small
from leadscope.plans.loading import deal_out_few, load_staged, stage_responses
from leadscope.plans.store import FactStore
from leadscope.schemas import PLACE, RAW_COLUMNS
from leadscope.sources.archive import append_to_archive, read_archive
from leadscope.sources.fetch import BATCH_IDS, response_rows, single_requests

ARCHIVED, LOADED, RETRIED = "archived", "loaded", "retried"

RUN_LOG_SCHEMA = T.StructType([T.StructField("hour", T.TimestampNTZType()), T.StructField("step", T.StringType())])

# Fetches the hours that it is called with; the rows are those of leadscope.sources.fetch.fetch_payloads.
Fetch = Callable[..., DataFrame]
# The same for given requests, as of leadscope.sources.fetch.single_requests, each for its own fetch_time.
Ask = Callable[..., DataFrame]


class RunLog:
    """Which steps of which hourly runs are complete."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def steps(self, hours: list[dt.datetime]) -> set[tuple[dt.datetime, str]]:
        try:
            log = self.spark.read.schema(RUN_LOG_SCHEMA).parquet(self.path)
            return {(row["hour"], row["step"]) for row in log.where(F.col("hour").isin(hours)).collect()}
        except AnalysisException:  # no run yet
            return set()

    def add(self, hours: list[dt.datetime], step: str) -> None:
        entries = self.spark.createDataFrame([(hour, step) for hour in hours], RUN_LOG_SCHEMA)
        entries.coalesce(1).write.mode("append").parquet(self.path)


def run_load_id(hour: dt.datetime) -> str:
    """Tags the facts that the run of ``hour`` stored."""
    return f"run-{hour:%Y%m%dT%H%M}"


def run_of_row() -> F.Column:
    """:func:`run_load_id` of a fact's own fetch hour."""
    return F.concat(F.lit("run-"), F.translate(format_fetch_stamp("fetch_time"), "_-", "T"))


def archived_hours(spark: SparkSession, archive: str, hours: list[dt.datetime]) -> DataFrame:
    """The archived responses of some fetch hours, with their ``fetch_time``; only the partitions of these days are read."""
    rows = read_archive(spark, archive).where(F.col("fetch_date").isin(sorted({hour.date() for hour in hours})))
    in_hours = F.col("fetch_time").isin([F.lit(hour).cast("timestamp_ntz") for hour in hours])
    return rows.where(in_hours).select(*RAW_COLUMNS, "fetch_time")


def _passes(hours: list[dt.datetime], together: int | None) -> list[list[dt.datetime]]:
    """The hours in order, up to ``together`` at a time."""
    hours, size = sorted(hours), together or max(1, len(hours))
    return [hours[first : first + size] for first in range(0, len(hours), size)]


def _load(store: FactStore, raw: DataFrame, hours: list[dt.datetime], suffix: str = "") -> None:
    """Load the responses of one pass; every fact is tagged with the run of its own hour."""
    staged, load_id = stage_responses(deal_out_few(raw)), run_load_id(hours[0])
    if len(hours) > 1:
        load_id += f"-to-{run_load_id(hours[-1])}"
        staged.tag = F.concat(run_of_row(), F.lit(suffix))
    load_staged(store, staged, load_id + suffix)


def run_hours(
    store: FactStore, archive: str, hours: list[dt.datetime], fetch: Fetch, together: int | None = 1
) -> list[dt.datetime]:
    """Make the runs of ``hours`` that aren't finished, earliest first; return the hours worked on.

    Up to ``together`` runs (None: all) are made in one pass; ``fetch`` is called with their hours.
    """
    log = RunLog(store.spark, f"{store.root}/runs_log")
    store.create_missing()
    done = log.steps(hours)
    worked_on = [hour for hour in sorted(hours) if (hour, LOADED) not in done]
    for some in _passes(worked_on, together):
        if missing := [hour for hour in some if (hour, ARCHIVED) not in done]:
            append_to_archive(store.spark, response_rows(fetch(*missing)), archive)
            log.add(missing, ARCHIVED)
        _load(store, archived_hours(store.spark, archive, some), some)
        log.add(some, LOADED)
    return worked_on


def retry_failed(
    store: FactStore, archive: str, hours: list[dt.datetime], requests: DataFrame, ask: Ask, together: int | None = 1
) -> DataFrame:
    """Ask again, point by point, for the ``requests`` of finished runs that loaded nothing.

    The second answers are archived beside the first and loaded by the same rules.
    Hours that were retried already aren't asked for again.  Up to ``together`` hours (None:
    all) are worked on in one pass: ``ask`` is called with the requests, which name their own
    ``fetch_time``, and the hours.  Returns a row per hour and point asked again: whether its answer gives rows (``recovered``), else the ``reason``.
    """
    log = RunLog(store.spark, f"{store.root}/runs_log")
    done = log.steps(hours)
    singles = single_requests(requests).checkpoint()
    first_ids = singles.select(F.col("first_batch_id").alias("batch")).distinct()
    batch = F.pmod("response_id", F.lit(BATCH_IDS)).alias("batch")
    outstanding = [hour for hour in hours if (hour, LOADED) in done and (hour, RETRIED) not in done]
    for some in _passes(outstanding, together):
        answers = archived_hours(store.spark, archive, some).select("response_id", "fetch_time", batch)
        lost = answers.join(store.quarantine(), "response_id", "left_semi").join(first_ids, "batch", "left_semi")
        lost = lost.select("fetch_time", F.col("batch").alias("first_batch_id"))
        again = singles.join(lost, "first_batch_id").drop("first_batch_id").checkpoint()
        if not again.isEmpty():
            append_to_archive(store.spark, response_rows(ask(again, *some)), archive)
            second = archived_hours(store.spark, archive, some).withColumn("batch", batch)
            _load(store, second.join(first_ids, "batch", "left_anti"), some, "-again")
        log.add(some, RETRIED)
    asked_again = archived_hours(store.spark, archive, hours).withColumn("batch", batch)
    return (
        asked_again.join(singles.select(F.col("batch_id").alias("batch")), "batch", "left_semi")
        .join(store.quarantine().select("response_id", "reason"), "response_id", "left")
        .select(
            "fetch_time",
            F.col("req_latitude").alias("latitude"),
            F.col("req_longitude").alias("longitude"),
            "http_status",
            F.col("reason").isNull().alias("recovered"),
            "reason",
        )
    )


def score_new_actuals(store: FactStore, hours: list[dt.datetime]) -> DataFrame:
    """Score all earlier forecasts of each hour whose actual one of the runs stored.

    One row per city and new actual, with the number of earlier forecasts (``versions``), of
    those with both temperatures (``valid_count``) and their mean absolute error.
    """
    facts = store.facts()
    stored_by_runs = F.col("load_id").isin([run_load_id(hour) for hour in hours])
    cities = broadcast_if_small(store.dim_cities().select("city_id", "city_name", "country", *PLACE))
    actuals = facts.where((F.col("fact") == "actual") & stored_by_runs).select(
        "time", *PLACE, "fetch_time", F.col("temperature_2m").alias("actual_temp")
    )
    forecasts = facts.where((F.col("fact") == "forecast") & (F.col("lead_time") > 0)).select(
        "time", *PLACE, F.col("temperature_2m").alias("predicted"), F.lit(1).alias("version")
    )
    error = F.abs(F.col("actual_temp") - F.col("predicted"))
    return (
        actuals.join(cities, PLACE)
        .join(forecasts, ["time", *PLACE], "left")
        .groupBy("city_id", "time", "city_name", "country", "fetch_time", "actual_temp")
        .agg(F.count("version").alias("versions"), F.count(error).alias("valid_count"), F.avg(error).alias("error"))
    )
