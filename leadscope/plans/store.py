"""The stored tables: facts, city dimension, quarantine and accuracy curves.

Layout below one root folder (any path every executor can reach):

``facts/``
    Both fact tables in one Parquet dataset partitioned by ``fact``
    ('actual' or 'forecast') and ``part_date``: the target date for actuals
    and the fetch date for forecasts.  Either way the partition is a
    function of the row's key, so a key lives in exactly one partition, and
    a load appends both tables in a single write job.
``merges/`` and ``merges_log/``
    The new content of partitions that a merge replaces, and which merges have
    begun and ended.  One that was stopped half-way is finished from its copy.
``displaced/<load>/``
    The stored rows that a merge replaced, as they were before it.
``loads_log/``
    One row per begun load and range-checked measure: how many values were clamped,
    and the place curves that were current when the load began.
``place_curves/<version>/`` and ``place_curves_manifest/``
    Error sums per grid point and lead, kept current load by load
    (:mod:`leadscope.plans.curve_updates`).
``dim_cities/<version>/`` and ``dim_cities_manifest/``
    The city dimension, in complete versions like the curves.
``quarantine/``
    Responses that loaded nothing, with their reason.
``curves/<version>/`` and ``curves_manifest/``
    Each refresh writes a complete new version folder and then appends one
    row naming it to the manifest; readers take the newest version listed,
    so they see either the old or the new curves, never a mix.

Keys are upheld by the loaders (anti-join before append), since Parquet has
no unique constraints.  One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadscope.operators.facts import FACT_KIND
from leadscope.schemas import (
    ACTUAL_KEY,
    CURVE_COLUMNS,
    DIM_COLUMNS,
    DIM_SCHEMA,
    FACT_COLUMNS,
    FACT_SCHEMA,
)

PART_DATE = "part_date"
LOAD_ID = "load_id"

# Facts are stored with their provenance (the response they came from and
# when it arrived), so that a later load can tell which version arrived first.
PROVENANCE = ["arrival_time", "response_id"]

STORED_FACT_SCHEMA = T.StructType(
    list(FACT_SCHEMA.fields)
    + [
        T.StructField("arrival_time", T.TimestampNTZType()),
        T.StructField("response_id", T.LongType()),
        T.StructField(LOAD_ID, T.StringType()),
        T.StructField(FACT_KIND, T.StringType()),
        T.StructField(PART_DATE, T.DateType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)

CURVE_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("how_many_hours_before", T.LongType()),
        T.StructField("error", T.DoubleType()),
        T.StructField("samples_count", T.LongType()),
        T.StructField("abs_error_sum", T.DoubleType()),
        T.StructField("valid_count", T.LongType()),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [T.StructField("version", T.StringType()), T.StructField("written_at", T.TimestampNTZType())]
)


PLACE_CURVE_SCHEMA = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("how_many_hours_before", T.LongType()),
        T.StructField("samples_count", T.LongType()),
        T.StructField("abs_error_sum", T.DoubleType()),
        T.StructField("valid_count", T.LongType()),
    ]
)

LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField(LOAD_ID, T.StringType()),
        T.StructField("curve_version", T.StringType()),
        T.StructField("measure", T.StringType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("below", T.LongType()),
        T.StructField("above", T.LongType()),
        T.StructField("nulls", T.LongType()),
        T.StructField("total", T.LongType()),
    ]
)

MERGE_LOG_SCHEMA = T.StructType([T.StructField("merge", T.StringType()), T.StructField("ended", T.BooleanType())])


def part_date() -> F.Column:
    """Partition date of a fact row: target date for actuals, fetch date for forecasts."""
    return F.when(F.col(FACT_KIND) == "actual", F.to_date("time")).otherwise(F.to_date("fetch_time"))


def key_fetch() -> F.Column:
    """The fetch-time part of a fact key (null for actuals, whose key omits it)."""
    return F.when(F.col(FACT_KIND) == "forecast", F.col("fetch_time"))


def _by_partition(facts: DataFrame) -> DataFrame:
    """Bring each partition's rows together, so that a load writes about one file per partition.

    Adaptive execution still splits partitions that are too large for a task.
    """
    return facts.hint("rebalance", F.col(FACT_KIND), F.col(PART_DATE))


class FactStore:
    """Paths and read/write helpers for the stored tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # paths -----------------------------------------------------------------
    @property
    def facts_path(self) -> str:
        return f"{self.root}/facts"

    @property
    def dim_path(self) -> str:
        return f"{self.root}/dim_cities"

    @property
    def merge_log_path(self) -> str:
        return f"{self.root}/merges_log"

    @property
    def load_log_path(self) -> str:
        return f"{self.root}/loads_log"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def curves_path(self) -> str:
        return f"{self.root}/curves"

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/curves_manifest"

    # creation ----------------------------------------------------------------
    def _exists(self, path: str, schema: T.StructType) -> bool:
        try:
            self.spark.read.schema(schema).parquet(path).limit(0).collect()
            return True
        except AnalysisException:
            return False

    def _create_empty(self, path: str, schema: T.StructType, partition_by: list[str] | None = None) -> None:
        # Without rows by definition, so no task has to find that out.
        empty = self.spark.createDataFrame([], schema).limit(0)
        writer = empty.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)

    def create_missing(self) -> "FactStore":
        """Create every table that does not exist yet, and finish merges that were interrupted.

        Every job calls this before it reads or writes the store.
        """
        tables = [
            (self.facts_path, STORED_FACT_SCHEMA, [FACT_KIND, PART_DATE]),
            (self.merge_log_path, MERGE_LOG_SCHEMA, None),
            (self.load_log_path, LOAD_LOG_SCHEMA, None),
            (self.quarantine_path, QUARANTINE_SCHEMA, None),
            (self.manifest_path, MANIFEST_SCHEMA, None),
        ]
        for path, schema, parts in tables:
            if not self._exists(path, schema):
                self._create_empty(path, schema, parts)
        self.finish_merges()
        return self

    # reads -----------------------------------------------------------------
    def facts(self) -> DataFrame:
        """All stored facts with ``fact`` and ``part_date`` columns."""
        return self.spark.read.schema(STORED_FACT_SCHEMA).parquet(self.facts_path)

    def fact_actual(self) -> DataFrame:
        return self.facts().where(F.col(FACT_KIND) == "actual").select(*FACT_COLUMNS)

    def fact_forecast(self) -> DataFrame:
        return self.facts().where(F.col(FACT_KIND) == "forecast").select(*FACT_COLUMNS)

    def facts_output(self) -> DataFrame:
        return self.facts().select(FACT_KIND, *FACT_COLUMNS)

    def dim_cities(self) -> DataFrame:
        return self.dim_table.read().select(*DIM_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(self.quarantine_path)

    @property
    def dim_table(self) -> "VersionedTable":
        return VersionedTable(self.spark, self.dim_path, f"{self.root}/dim_cities_manifest", DIM_SCHEMA)

    @property
    def curve_table(self) -> "VersionedTable":
        return VersionedTable(self.spark, self.curves_path, self.manifest_path, CURVE_SCHEMA)

    @property
    def place_curve_table(self) -> "VersionedTable":
        return VersionedTable(self.spark, f"{self.root}/place_curves", f"{self.root}/place_curves_manifest", PLACE_CURVE_SCHEMA)

    def load_log(self) -> DataFrame:
        return self.spark.read.schema(LOAD_LOG_SCHEMA).parquet(self.load_log_path)

    def load_checks(self) -> DataFrame:
        """How many values each load clamped, per measure; a load that was repeated is listed once."""
        return self.load_log().drop("curve_version").dropDuplicates([LOAD_ID, "measure"])

    def displaced_by(self, load_id: str) -> DataFrame:
        """The stored rows that one merge replaced, as they were before it."""
        try:
            rows = self.spark.read.schema(STORED_FACT_SCHEMA).parquet(f"{self.root}/displaced/{load_id}")
            rows.limit(0).collect()
            return rows
        except AnalysisException:  # nothing was displaced
            return self.spark.createDataFrame([], STORED_FACT_SCHEMA)

    def curves(self) -> DataFrame:
        """The newest complete curves version (empty before the first refresh)."""
        return self.curve_table.read()

    # writes ------------------------------------------------------------------
    def stored_keys_in(self, parts: DataFrame) -> DataFrame:
        """Stored fact keys, with their provenance, in the given (fact, part_date) partitions.

        The semi-join on the partition columns lets Spark prune the stored
        dataset to those partitions before any key is compared.
        """
        stored = self.facts().join(F.broadcast(parts), [FACT_KIND, PART_DATE], "left_semi")
        return stored.select(FACT_KIND, PART_DATE, *ACTUAL_KEY, key_fetch().alias("_key_fetch"), *PROVENANCE)

    def _in_held_partitions(self, parts: DataFrame) -> Column | None:
        """Whether a row belongs to one of ``parts`` that has rows already; None if none of them has any.

        Only partition names are read.  Rows of other partitions can't be stored yet.
        """
        held = self.facts().select(FACT_KIND, PART_DATE).distinct()
        if held.isEmpty():
            return None
        dates: dict[str, list[dt.date]] = {}
        for row in held.join(F.broadcast(parts), [FACT_KIND, PART_DATE], "left_semi").collect():
            dates.setdefault(row[FACT_KIND], []).append(row[PART_DATE])
        conditions = [(F.col(FACT_KIND) == kind) & F.col(PART_DATE).isin(days) for kind, days in dates.items()]
        return F.coalesce(reduce(or_, conditions), F.lit(False)) if conditions else None

    def append_new_facts(self, winners: DataFrame, parts: DataFrame, load_id: str | Column) -> DataFrame:
        """Append batch winners whose key is not stored yet; return the rows of ``load_id``.

        ``winners`` has one row per key with a ``fact`` column; ``parts``
        lists the (fact, part_date) partitions the batch can touch, which is
        bounded by two kinds times the days in the batch.  Keys compare with
        null-safe equality, so a reload of the same rows adds nothing.  Both
        fact kinds are written in one job, tagged with ``load_id``, which can be an
        expression over the row.
        """
        batch = winners.select(FACT_KIND, *FACT_COLUMNS, *PROVENANCE).withColumn(PART_DATE, part_date())
        batch = batch.withColumn("_key_fetch", key_fetch())
        new_rows, held = batch, self._in_held_partitions(parts)
        if held is not None:
            stored, rivals = self.stored_keys_in(parts), batch.where(held)
            cond = [rivals[c].eqNullSafe(stored[c]) for c in (FACT_KIND, PART_DATE, *ACTUAL_KEY, "_key_fetch")]
            new_rows = rivals.join(stored, cond, "left_anti").unionByName(batch.where(~held))
        new_rows = new_rows.withColumn(LOAD_ID, F.lit(load_id))
        new_rows = _by_partition(new_rows.select(*STORED_FACT_SCHEMA.fieldNames()))
        new_rows.write.mode("append").partitionBy(FACT_KIND, PART_DATE).parquet(self.facts_path)
        return self.loaded(load_id)

    def loaded(self, load_id: str | Column) -> DataFrame:
        """The fact rows stored by one load, in the published column order."""
        return self.facts().where(F.col(LOAD_ID) == F.lit(load_id)).select(FACT_KIND, *FACT_COLUMNS)

    def merge_facts(self, winners: DataFrame, parts: DataFrame, load_id: str, latest_wins: bool = False) -> bool:
        """Merge batch winners so that per key the earliest (or latest) arrival is kept.

        A stored row is displaced if the batch row of its key has an earlier (or later)
        arrival time, or an equal one and a smaller (or larger) response id.  Only
        partitions with displaced rows are rewritten; new keys are appended, so a batch of
        repeats writes nothing.  Displaced rows stay readable under :meth:`displaced_by`.
        The new content of rewritten partitions goes to a folder of its own first,
        from which an interrupted merge can be finished.  Rows the batch supplies are
        tagged with ``load_id``.  Returns whether stored rows were replaced.
        """
        batch = winners.select(FACT_KIND, *FACT_COLUMNS, *PROVENANCE).withColumn(PART_DATE, part_date())
        batch = batch.withColumn(LOAD_ID, F.lit(load_id)).withColumn("_key_fetch", key_fetch())
        key = [FACT_KIND, PART_DATE, *ACTUAL_KEY, "_key_fetch"]
        held = self._in_held_partitions(parts)
        if held is None:
            self.append_new_facts(winners, parts, load_id)
            return False
        batch = batch.where(held)

        def same_key(left: DataFrame, right: DataFrame) -> list[F.Column]:
            return [left[c].eqNullSafe(right[c]) for c in key]

        stored_keys = self.stored_keys_in(parts)
        incoming, kept = (F.struct(*[rows[c] for c in PROVENANCE]) for rows in (batch, stored_keys))
        wins = incoming > kept if latest_wins else incoming < kept
        displaced = stored_keys.join(batch, [*same_key(stored_keys, batch), wins], "left_semi").select(*key).checkpoint()
        if displaced.isEmpty():
            self.append_new_facts(winners, parts, load_id)
            return False
        touched = F.broadcast(displaced.select(FACT_KIND, PART_DATE).distinct())
        stored = self.facts().join(touched, [FACT_KIND, PART_DATE], "left_semi").withColumn("_key_fetch", key_fetch())
        columns = STORED_FACT_SCHEMA.fieldNames()
        before = stored.join(displaced, same_key(stored, displaced), "left_semi").select(*columns)
        before.write.mode("overwrite").parquet(f"{self.root}/displaced/{load_id}")
        staying = stored.join(displaced, same_key(stored, displaced), "left_anti").select(*columns)
        content = staying.unionByName(batch.join(displaced, same_key(batch, displaced), "left_semi").select(*columns))
        merge = f"{load_id}-{uuid.uuid4().hex[:8]}"
        _by_partition(content).write.mode("errorifexists").partitionBy(FACT_KIND, PART_DATE).parquet(f"{self.root}/merges/{merge}")
        self._log_merge(merge, ended=False)
        self._apply_merge(merge)
        self.append_new_facts(winners, parts, load_id)
        return True

    def log_load(self, load_id: str, checks: list[tuple]) -> None:
        """Note that a load begins, with its range checks: (measure, lower, upper, below, above, nulls, total)."""
        current = self.place_curve_table.current_version()
        rows = self.spark.createDataFrame([(load_id, current, *check) for check in checks], LOAD_LOG_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(self.load_log_path)

    def _log_merge(self, merge: str, ended: bool) -> None:
        entry = self.spark.createDataFrame([(merge, ended)], MERGE_LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.merge_log_path)

    def _replace_partitions(self, content: DataFrame) -> None:
        """Replace the partitions that occur in ``content``.  A stop half-way can leave some of them without rows."""
        writer = _by_partition(content).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(FACT_KIND, PART_DATE).parquet(self.facts_path)

    def _apply_merge(self, merge: str) -> None:
        self._replace_partitions(self.spark.read.schema(STORED_FACT_SCHEMA).parquet(f"{self.root}/merges/{merge}"))
        self._log_merge(merge, ended=True)

    def finish_merges(self) -> None:
        """Replace the partitions of merges that began and didn't end; at most one, with one writer at a time."""
        log = self.spark.read.schema(MERGE_LOG_SCHEMA).parquet(self.merge_log_path)
        begun = log.groupBy("merge").agg(F.max("ended").alias("ended")).where(~F.col("ended"))
        for row in begun.collect():
            self._apply_merge(row["merge"])

    def append_quarantine(self, rows: DataFrame) -> None:
        """Append quarantined responses not listed yet."""
        known = self.quarantine().select("response_id")
        new = rows.select(*QUARANTINE_SCHEMA.fieldNames()).join(known, "response_id", "left_anti")
        new.write.mode("append").parquet(self.quarantine_path)

    def replace_dim(self, dim: DataFrame) -> None:
        """Publish a new version of the dimension; readers see the old one until it is complete."""
        self.dim_table.publish(dim.select(*DIM_COLUMNS))

    def publish_curves(self, curves: DataFrame, version: str | None = None) -> str:
        """Write a complete new curves version, then list it in the manifest."""
        return self.curve_table.publish(curves.select(*CURVE_COLUMNS), version)


def time_version() -> str:
    """A version name that sorts after every earlier one."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"v{now:%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def version_of(load_id: str) -> str:
    """A version name that sorts after every earlier one and ends with the load it holds."""
    return f"{time_version()}-{load_id}"


class VersionedTable:
    """A table replaced as a whole: complete versions plus a manifest naming them.

    A writer writes a new version folder, and only after that job has
    committed appends one manifest row naming it.  Readers take the greatest
    listed version, so they see the old or the new content, never a mix.
    """

    def __init__(self, spark: SparkSession, data_path: str, manifest_path: str, schema: T.StructType):
        self.spark = spark
        self.data_path = data_path.rstrip("/")
        self.manifest_path = manifest_path.rstrip("/")
        self.schema = schema

    def _manifest(self) -> DataFrame | None:
        try:
            m = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
            m.limit(0).collect()
            return m
        except AnalysisException:
            return None

    def current_version(self) -> str | None:
        m = self._manifest()
        if m is None:
            return None
        row = m.agg(F.max("version").alias("v")).first()
        return row["v"] if row else None

    def has_version_of(self, load_id: str) -> bool:
        m = self._manifest()
        return m is not None and not m.where(F.col("version").endswith(f"-{load_id}")).isEmpty()

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.data_path}/{version}")

    def publish(self, df: DataFrame, version: str | None = None) -> str:
        version = version or time_version()
        df.write.mode("overwrite").parquet(f"{self.data_path}/{version}")
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        entry = self.spark.createDataFrame([(version, now)], MANIFEST_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.manifest_path)
        return version
