"""Requesting forecasts for the configured cities from the provider.

Configured request points are grouped into batches of about ``batch_size``
points (one request each), the batches are spread over at most
``max_parallel`` tasks to respect the provider, and each task calls the
transport for its batches inside ``mapInPandas``.  Every request gives one
row, failures included, stamped with the job's single fetch hour and the
arrival time.  Because Spark may re-run a task, the rows should be written
to the archive (:mod:`leadscope.sources.archive`) before any other use.
"""

from __future__ import annotations

import datetime as dt
import math
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadscope.functions.timefns import epoch_micros
from leadscope.schemas import MEASURES

# transport(latitudes, longitudes) -> (http_status or None, body or None, error or None)
Transport = Callable[[list[float], list[float]], tuple[int | None, str | None, str | None]]

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("fetch_time", T.TimestampNTZType()),
        T.StructField("arrival_time", T.TimestampNTZType()),
        T.StructField("points", T.LongType()),
        T.StructField("req_latitudes", T.ArrayType(T.DoubleType())),
        T.StructField("req_longitudes", T.ArrayType(T.DoubleType())),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)


# Ids that the requests of one fetch hour can have.
BATCH_IDS = 1 << 24


class HttpTransport:
    """Plain HTTP GET against a forecast endpoint, with a timeout and no retries.

    ``url`` is the endpoint; the request asks for the hourly measures over
    ``forecast_days`` days for all points of a batch at once.
    """

    def __init__(self, url: str, forecast_days: int = 16, timeout: float = 30.0):
        self.url = url
        self.forecast_days = forecast_days
        self.timeout = timeout

    def __call__(self, lats: list[float], lons: list[float]):
        query = urllib.parse.urlencode(
            {
                "latitude": ",".join(str(x) for x in lats),
                "longitude": ",".join(str(x) for x in lons),
                "hourly": ",".join(MEASURES),
                "forecast_days": self.forecast_days,
            }
        )
        try:
            with urllib.request.urlopen(f"{self.url}?{query}", timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8"), None
        except urllib.error.HTTPError as exc:
            text = exc.read().decode("utf-8", "replace") if exc.fp else None
            return exc.code, text, f"HTTPError: {exc.code} {exc.reason}"
        except (urllib.error.URLError, TimeoutError, OSError) as exc:
            return None, None, f"{type(exc).__name__}: {exc}"


def _caller(transport: Transport, fetch_time: dt.datetime, stamp: str):
    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                lats, lons = list(row.req_latitudes), list(row.req_longitudes)
                status, body, error = transport(lats, lons)
                arrival = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                out.append(
                    {
                        "batch_id": int(row.batch_id),
                        "file_name": f"raw_weather_{stamp}_{int(row.batch_id):06d}.json",
                        "fetch_time": fetch_time,
                        "arrival_time": arrival,
                        "points": len(lats),
                        "req_latitudes": lats,
                        "req_longitudes": lons,
                        "http_status": status,
                        "error": error,
                        "body": body,
                    }
                )
            yield pd.DataFrame(out, columns=FETCH_SCHEMA.fieldNames())

    return call


def request_batches(cities: DataFrame, batch_size: int = 50) -> DataFrame:
    """Distinct configured request points grouped into numbered batches.

    Points go to batches by a hash of their coordinates, so batch sizes are
    about ``batch_size`` and the assignment is stable across runs.
    """
    points = (
        cities.select("req_latitude", "req_longitude")
        .where(F.col("req_latitude").isNotNull() & F.col("req_longitude").isNotNull())
        .distinct()
    )
    n_batches = max(1, math.ceil(points.count() / batch_size))
    batch_id = F.pmod(F.xxhash64("req_latitude", "req_longitude"), F.lit(n_batches)).cast("bigint")
    sorted_points = F.array_sort(F.collect_list(F.struct("req_latitude", "req_longitude")))
    return (
        points.groupBy(batch_id.alias("batch_id"))
        .agg(sorted_points.alias("p"))
        .select(
            "batch_id",
            F.col("p.req_latitude").alias("req_latitudes"),
            F.col("p.req_longitude").alias("req_longitudes"),
        )
    )


def single_requests(batches: DataFrame) -> DataFrame:
    """A request of its own for every point of ``batches``.

    ``first_batch_id`` names the batch.  The new ids come after those of all
    batches, so answers of both kinds can be told apart and archived together.
    """
    count = (batches.agg(F.max("batch_id")).first()[0] or 0) + 1
    points = batches.select(
        F.col("batch_id").alias("first_batch_id"), F.posexplode(F.arrays_zip("req_latitudes", "req_longitudes")).alias("place", "point")
    )
    return points.select(
        "first_batch_id",
        (F.col("first_batch_id") + count * (F.col("place") + 1)).cast("bigint").alias("batch_id"),
        F.array("point.req_latitudes").alias("req_latitudes"),
        F.array("point.req_longitudes").alias("req_longitudes"),
    )


def fetch_payloads(
    cities: DataFrame,
    transport: Transport,
    fetch_time: dt.datetime,
    batch_size: int = 50,
    max_parallel: int = 4,
) -> DataFrame:
    """One row per provider request for the configured cities, failures included.

    ``fetch_time`` is fixed once for the whole job (a whole UTC hour), as is
    the stamp written into each file name.
    """
    return send_requests(request_batches(cities, batch_size), transport, fetch_time, max_parallel)


def send_requests(requests: DataFrame, transport: Transport, fetch_time: dt.datetime, max_parallel: int = 4) -> DataFrame:
    """One row per request of :func:`request_batches` or :func:`single_requests`, failures included."""
    stamp = fetch_time.strftime("%Y-%m-%d_%H-%M")
    spread = requests.repartition(max_parallel, "batch_id")
    return spread.mapInPandas(_caller(transport, fetch_time, stamp), FETCH_SCHEMA)


def response_rows(fetched: DataFrame) -> DataFrame:
    """Fetched requests in the shape of the raw response archive.

    The id joins the fetch hour with the batch, so every hour's responses have
    ids of their own and repeating a fetch gives the same ones.  A batch's
    request point is recorded as its first point.
    """
    hour = F.floor(epoch_micros("fetch_time") / 3_600_000_000)
    return fetched.select(
        (hour * BATCH_IDS + F.col("batch_id")).cast("bigint").alias("response_id"),
        "file_name",
        "arrival_time",
        F.col("req_latitudes")[0].alias("req_latitude"),
        F.col("req_longitudes")[0].alias("req_longitude"),
        "http_status",
        "error",
        "body",
    )


__all__ = ["FETCH_SCHEMA", "HttpTransport", "fetch_payloads", "request_batches", "response_rows", "send_requests", "single_requests"]
