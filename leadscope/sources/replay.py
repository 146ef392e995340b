"""Answer forecast requests from recorded replies instead of the provider.

A replay repeats the hourly runs of a past period, for example to rebuild a lost
archive or to rehearse a change, without asking the provider again.  Replies are
kept per requested point and fetch hour; a request for several points is answered by
putting their bodies together, as the provider does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope.functions.timefns import format_fetch_stamp
from leadscope.sources.fetch import FETCH_SCHEMA


def replay_payloads(requests: DataFrame, replies: DataFrame, hours: list[dt.datetime]) -> DataFrame:
    """One row per request and each of ``hours``, failures included.

    ``requests`` come from :func:`leadscope.sources.fetch.request_batches`.  Those that name
    their own ``fetch_time`` are answered for that hour only.

    The columns are those of :func:`leadscope.sources.fetch.fetch_payloads`.  ``replies``
    have reply_id, fetch_time, req_latitude, req_longitude, http_status, error and
    body; of several for one point and hour the smallest reply_id answers.  If a point's
    reply failed, so does its request, with the status, error and body of the first
    such point.  A point without a reply counts as a timeout.  A request arrives at
    its fetch hour.
    """
    fetch_times = F.array(*[F.lit(hour).cast("timestamp_ntz") for hour in hours])
    if "fetch_time" in requests.columns:
        timed = requests.where(F.array_contains(fetch_times, F.col("fetch_time")))
    else:
        timed = requests.withColumn("fetch_time", F.explode(fetch_times))
    points = timed.select(
        "batch_id", "fetch_time", F.inline(F.arrays_zip("req_latitudes", "req_longitudes"))
    ).withColumnsRenamed({"req_latitudes": "req_latitude", "req_longitudes": "req_longitude"})
    key = ["fetch_time", "req_latitude", "req_longitude"]
    answers = (
        replies.where(F.col("fetch_time").isin(hours))
        .groupBy(*key)
        .agg(F.min_by(F.struct("http_status", "error", "body"), "reply_id").alias("answer"))
    )
    missing = F.struct(F.lit(None).cast("int").alias("http_status"), F.lit("no recorded reply").alias("error"), F.lit(None).cast("string").alias("body"))
    answer = F.struct("req_latitude", "req_longitude", F.coalesce("answer", missing).alias("answer"))
    # A request is for a few points only.
    answered = points.join(answers, key, "left").groupBy("batch_id", "fetch_time").agg(F.array_sort(F.collect_list(answer)).alias("points"))
    failed = F.get(F.filter("points.answer", lambda a: ~a["http_status"].eqNullSafe(F.lit(200))), F.lit(0))
    return answered.select("*", failed.alias("failed")).select(
        "batch_id",
        F.concat(F.lit("raw_weather_"), format_fetch_stamp("fetch_time"), F.lit("_"), F.lpad(F.col("batch_id").cast("string"), 6, "0"), F.lit(".json")).alias("file_name"),
        "fetch_time",
        F.col("fetch_time").alias("arrival_time"),
        F.size("points").cast("long").alias("points"),
        F.col("points.req_latitude").alias("req_latitudes"),
        F.col("points.req_longitude").alias("req_longitudes"),
        F.when(F.col("failed").isNull(), 200).otherwise(F.col("failed.http_status")).alias("http_status"),
        F.col("failed.error").alias("error"),
        F.when(F.col("failed").isNull(), F.concat(F.lit("["), F.array_join("points.answer.body", ","), F.lit("]")))
        .otherwise(F.col("failed.body"))
        .alias("body"),
    ).select(*FETCH_SCHEMA.fieldNames())


def recorded_hours(replies: DataFrame) -> list[dt.datetime]:
    """The distinct fetch hours of the replies, earliest first."""
    return [row["fetch_time"] for row in replies.select("fetch_time").distinct().orderBy("fetch_time").collect()]
