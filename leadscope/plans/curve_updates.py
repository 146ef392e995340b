"""Accuracy curves that follow the stored facts load by load.

The store keeps, per grid point and lead, the sum of absolute errors and the number of
pairs behind it.  A load changes these sums by what it did to the pairs: it adds those
that its new facts complete and takes away those of the facts it displaced.  Nothing else
is counted again, so an hourly load costs what the hour's own pairs cost.

Sums are kept by grid point, not by city, so the dimension may change at any time; cities
are joined when curves are read.  Taking errors away leaves rounding errors of the size
of a double's last digits in a sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope.functions.measures import absolute_error
from leadscope.operators.facts import FACT_KIND
from leadscope.operators.joins import broadcast_if_small
from leadscope.plans.store import LOAD_ID, PART_DATE, FactStore, version_of
from leadscope.schemas import ACTUAL_KEY, CURVE_COLUMNS, PLACE

SUMS = ["samples_count", "abs_error_sum", "valid_count"]


def _actuals(facts: DataFrame) -> DataFrame:
    return facts.where(F.col(FACT_KIND) == "actual").select(*ACTUAL_KEY, F.col("temperature_2m").alias("actual_temp"))


def _forecasts(facts: DataFrame) -> DataFrame:
    earlier = facts.where((F.col(FACT_KIND) == "forecast") & (F.col("lead_time") > 0))
    return earlier.select(
        *ACTUAL_KEY, F.col("lead_time").alias("how_many_hours_before"), F.col("temperature_2m").alias("predicted_temp")
    )


def _error_sums(actuals: DataFrame, forecasts: DataFrame, sign: int = 1) -> DataFrame:
    """Sums per grid point and lead over the pairs of both frames, negative with ``sign`` -1."""
    error = absolute_error("actual_temp", "predicted_temp")
    return (
        forecasts.join(actuals, ACTUAL_KEY)
        .groupBy(*PLACE, "how_many_hours_before")
        .agg(
            (F.count(F.lit(1)) * sign).alias("samples_count"),
            (F.sum(error) * sign).alias("abs_error_sum"),
            (F.count(error) * sign).alias("valid_count"),
        )
    )


def _in_hours_of(facts: DataFrame, changed: DataFrame) -> DataFrame:
    """Actuals and earlier forecasts of the hours from the first to the last of ``changed``.

    The bounds are literals, so the scan skips partitions, files and row groups outside them.
    """
    first, last = changed.agg(F.min("time"), F.max("time")).first()
    first, last = (F.lit(hour).cast("timestamp_ntz") for hour in (first, last))
    # Actuals lie under their own date, forecasts under the date of their earlier fetch.
    in_parts = (F.col(PART_DATE) <= F.to_date(last)) & (
        (F.col(FACT_KIND) == "forecast") | (F.col(PART_DATE) >= F.to_date(first))
    )
    return facts.where(in_parts & F.col("time").between(first, last))


def load_changes(store: FactStore, load_id: str) -> DataFrame:
    """What the latest load changed in the sums; a grid point and lead can have several rows."""
    facts = store.facts()
    by_load = F.col(LOAD_ID).eqNullSafe(F.lit(load_id))
    new, unchanged, displaced = facts.where(by_load), facts.where(~by_load), store.displaced_by(load_id)

    def pairs_of(changed: DataFrame, sign: int) -> DataFrame:
        """Sums over the pairs that ``changed`` facts form with each other and with unchanged ones."""
        actuals = _actuals(changed)
        all_actuals = _actuals(_in_hours_of(unchanged, changed)).unionByName(actuals)
        older_forecasts = _forecasts(_in_hours_of(unchanged, changed.where(F.col(FACT_KIND) == "actual")))
        return _error_sums(all_actuals, _forecasts(changed), sign).unionByName(_error_sums(actuals, older_forecasts, sign))

    changes = pairs_of(new, 1)
    return changes if displaced.isEmpty() else changes.unionByName(pairs_of(displaced, -1))


def _only_load_since(store: FactStore, version: str | None, load_id: str) -> bool:
    """Whether the sums of ``version`` lack just this load, and the load began after them."""
    if version is None:
        return False
    log = store.load_log()
    since = log.where(F.col("curve_version") == F.lit(version)).select(LOAD_ID)
    earlier = log.where((F.col(LOAD_ID) == F.lit(load_id)) & ~F.col("curve_version").eqNullSafe(F.lit(version)))
    return earlier.isEmpty() and since.where(F.col(LOAD_ID) != F.lit(load_id)).isEmpty()


def update_curves(store: FactStore, load_id: str) -> DataFrame:
    """Bring the stored sums up to date after one load; return every city's curve.

    If another load came in between, or this one had begun before the sums were last
    written, all pairs are counted anew.  Repeating the call changes nothing.
    """
    table = store.place_curve_table
    if not table.has_version_of(load_id):
        if _only_load_since(store, table.current_version(), load_id):
            sums = table.read().unionByName(load_changes(store, load_id))
        else:
            sums = _error_sums(_actuals(store.facts()), _forecasts(store.facts()))
        total = sums.groupBy(*PLACE, "how_many_hours_before").agg(*[F.sum(c).alias(c) for c in SUMS])
        # A sum without a pair of two temperatures is null, as a plain sum would be.
        total = total.withColumn("abs_error_sum", F.when(F.col("valid_count") > 0, F.col("abs_error_sum")))
        table.publish(total.where("samples_count > 0"), version_of(load_id))
    return city_curves(store)


def city_curves(store: FactStore) -> DataFrame:
    """The stored sums as one curve per city; grid points without a city are left out."""
    cities = broadcast_if_small(store.dim_cities().select("city_id", "city_name", "country", *PLACE))
    error = F.col("abs_error_sum") / F.nullif(F.col("valid_count"), F.lit(0))
    return store.place_curve_table.read().join(cities, PLACE).withColumn("error", error).select(*CURVE_COLUMNS)
