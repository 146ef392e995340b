"""The raw response archive: append-only storage of every provider response.

Two layouts are supported:

* :func:`append_to_archive` keeps every response row, failures included, in
  a Parquet dataset partitioned by ``fetch_date``; it is the source the
  streaming jobs read.
* :func:`write_dated_bodies` keeps non-null bodies as gzip-compressed JSON
  lines in year / month / day folders of the fetch date, read back with a
  recursive scan.

Both are idempotent: a response id already archived is not written again.
The duplicate check only reads the partitions (dates) the batch writes to.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadscope.functions.timefns import STAMP_PATTERN, fetch_time_from_name
from leadscope.schemas import RAW_SCHEMA

ARCHIVE_COLUMNS = [
    "response_id",
    "file_name",
    "fetch_time",
    "fetch_date",
    "arrival_time",
    "req_latitude",
    "req_longitude",
    "http_status",
    "error",
    "body",
]

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("fetch_time", T.TimestampNTZType()),
        T.StructField("arrival_time", T.TimestampNTZType()),
        T.StructField("req_latitude", T.DoubleType()),
        T.StructField("req_longitude", T.DoubleType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetch_date", T.DateType()),
    ]
)

DATED_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)


def archive_rows(raw: DataFrame) -> DataFrame:
    """Raw responses with the fetch time (minutes kept) and date from the file name."""
    fetch_time = fetch_time_from_name("file_name")
    return raw.select(
        "response_id",
        "file_name",
        fetch_time.alias("fetch_time"),
        F.to_date(fetch_time).alias("fetch_date"),
        "arrival_time",
        "req_latitude",
        "req_longitude",
        "http_status",
        "error",
        "body",
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive as stored, in the archive column order."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path).select(*ARCHIVE_COLUMNS)


def read_archive_as_raw(spark: SparkSession, path: str) -> DataFrame:
    """The archive in the shape of the raw response table."""
    return read_archive(spark, path).select(*RAW_SCHEMA.fieldNames())


def _existing(spark: SparkSession, path: str, schema: T.StructType, reader: str = "parquet") -> DataFrame | None:
    try:
        df = getattr(spark.read.schema(schema), reader)(path)
        df.limit(0).collect()
        return df
    except AnalysisException:
        return None


def append_to_archive(spark: SparkSession, raw: DataFrame, path: str, in_order: bool = False) -> DataFrame:
    """Append responses not archived yet, partitioned by fetch date; return the archive.

    Bodies and error texts are stored unchanged, whatever their status or
    shape.  A response keeps its file name, so a re-delivered row falls in
    the same fetch-date partition; only those partitions are read for the
    duplicate check.

    With ``in_order`` files follow each other in fetch time, and all answers for one point
    and fetch time share a file.  A stream then meets rival responses in one batch and
    seldom has to replace facts that it stored before.  This computes ``raw`` twice, so it is
    for stored responses, not for requests still to be sent.
    """
    rows = archive_rows(raw)
    existing = _existing(spark, path, ARCHIVE_SCHEMA)
    if existing is not None:
        dates = rows.select("fetch_date").distinct()
        same_date = existing["fetch_date"].eqNullSafe(dates["fetch_date"])
        known = existing.join(F.broadcast(dates), same_date, "left_semi").select("fetch_date", "response_id")
        cond = [rows["fetch_date"].eqNullSafe(known["fetch_date"]), rows["response_id"] == known["response_id"]]
        rows = rows.join(known, cond, "left_anti")
    # A few files per date, however many tasks read the responses: a stream over the archive then
    # gets whole dates, so each of its batches changes few partitions of the tables it keeps.
    if in_order:
        rows = rows.repartitionByRange("fetch_time", "req_latitude", "req_longitude")
    else:
        rows = rows.hint("rebalance", F.col("fetch_date"))
    rows.write.mode("append").partitionBy("fetch_date").parquet(path)
    return read_archive(spark, path)


def _stamp_part(i: int) -> F.Column:
    return F.regexp_extract("file_name", STAMP_PATTERN, i).try_cast("int")


def write_dated_bodies(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Write non-null bodies as gzip JSON lines in year/month/day folders; read back.

    Folders are ``year=YYYY/month=M/day=D`` of the fetch stamp.  The output
    is the recursive scan of all files below ``path``, with year, month and
    day taken from each file name's stamp.
    """
    rows = raw.where(F.col("body").isNotNull()).select(
        "response_id",
        "file_name",
        "body",
        _stamp_part(1).alias("year"),
        _stamp_part(2).alias("month"),
        _stamp_part(3).alias("day"),
    )
    part_schema = T.StructType(
        list(DATED_SCHEMA.fields)
        + [T.StructField(c, T.IntegerType()) for c in ("year", "month", "day")]
    )
    existing = _existing(spark, path, part_schema, reader="json")
    if existing is not None:
        days = rows.select("year", "month", "day").distinct()
        same_day = [existing[part].eqNullSafe(days[part]) for part in ("year", "month", "day")]
        known = existing.join(F.broadcast(days), same_day, "left_semi").select("response_id")
        rows = rows.join(known, "response_id", "left_anti")
    rows.write.mode("append").partitionBy("year", "month", "day").option("compression", "gzip").json(path)
    return read_dated_bodies(spark, path)


def read_dated_bodies(spark: SparkSession, path: str) -> DataFrame:
    """Every archived body below ``path``, found by a recursive scan."""
    files = spark.read.schema(DATED_SCHEMA).option("recursiveFileLookup", "true").json(path)
    return files.select(
        "response_id",
        _stamp_part(1).alias("year"),
        _stamp_part(2).alias("month"),
        _stamp_part(3).alias("day"),
        "file_name",
        "body",
    )
