"""Readers for the archive of provider responses and the city tables.

Every reader takes the folder that holds the Parquet tables as an argument.
Schemas are declared, never inferred, so a file with extra or reordered
columns still binds by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.schemas import CONFIG_COLUMNS, DIM_COLUMNS, RAW_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Session setting: into how many partitions the archive is dealt before bodies are
# parsed.  Unset, the scan's own splits are kept and nothing is shuffled.  It
# helps where a small archive is one file that a single task would parse.
DECODE_PARTITIONS = "spark.leadscope.decodePartitions"


def read_raw_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive: one row per request made to the forecast provider."""
    df = spark.read.parquet(table_path(data_dir, "raw_responses"))
    partitions = spark.conf.get(DECODE_PARTITIONS, None)
    if partitions:
        df = df.repartition(int(partitions))
    return df.select(
        F.col("response_id").cast("bigint"),
        F.col("file_name").cast("string"),
        F.col("arrival_time").cast("timestamp_ntz"),
        F.col("req_latitude").cast("double"),
        F.col("req_longitude").cast("double"),
        F.col("http_status").cast("int"),
        F.col("error").cast("string"),
        F.col("body").cast("string"),
    ).select(*RAW_COLUMNS)


def read_city_config(spark: SparkSession, data_dir: str, with_order: bool = False) -> DataFrame:
    """The configured cities.

    With ``with_order`` a ``config_order`` column numbers rows in file order
    (file, then row within the file), which first-row rules depend on.
    """
    df = spark.read.parquet(table_path(data_dir, "city_config"))
    if with_order:
        df = with_file_order(df, "config_order")
    cols = [
        F.col("city_name").cast("string"),
        F.col("country").cast("string"),
        F.col("latitude").cast("double"),
        F.col("longitude").cast("double"),
        F.col("req_latitude").cast("double"),
        F.col("req_longitude").cast("double"),
    ]
    if with_order:
        cols.append(F.col("config_order"))
    return df.select(*cols)


def with_file_order(df: DataFrame, name: str) -> DataFrame:
    """Add a column that orders rows as they are stored in their files.

    The order is (file path, row index inside the file), read from the
    file-source metadata, so it does not depend on how tasks are scheduled.
    """
    return df.select(
        "*",
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ).alias(name),
    )


def read_dim_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored city dimension."""
    df = spark.read.parquet(table_path(data_dir, "dim_cities"))
    return df.select(
        F.col("city_id").cast("bigint"),
        F.col("city_name").cast("string"),
        F.col("country").cast("string"),
        F.col("longitude").cast("double"),
        F.col("latitude").cast("double"),
    ).select(*DIM_COLUMNS)


def read_provider_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded answers of the provider, one per requested point and fetch hour."""
    df = spark.read.parquet(table_path(data_dir, "provider_replies"))
    return df.select(
        F.col("reply_id").cast("bigint"),
        F.col("fetch_time").cast("timestamp_ntz"),
        F.col("req_latitude").cast("double"),
        F.col("req_longitude").cast("double"),
        F.col("http_status").cast("int"),
        F.col("error").cast("string"),
        F.col("body").cast("string"),
    )
