"""Loading jobs: archive responses into the stored tables and keep curves fresh.

The load of a batch of responses:

1. decode and explode every response once, keeping one marker row for each
   response that loads nothing, and stage the result as a checkpoint in the
   cluster's checkpoint folder (the lineage back to the JSON parse is cut, so
   a lost executor never forces a re-parse of the whole batch);
2. pick the winner of every fact key inside the batch (one shuffle on
   target hour and place, only of rows that another response may compete with);
3. anti-join the winners with the stored keys of only the partitions the
   batch touches, and append both fact kinds in one write;
4. append the quarantined responses with their reason.

Staging also counts the values that the range checks clamp, and the load log keeps the counts.

Loading the same responses again stores nothing new.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from leadscope.functions.timefns import fetch_time_from_name, floor_hour
from leadscope.operators.accuracy import mae_by_city_lead
from leadscope.operators.cleaning import check_rows, hourly_rows
from leadscope.operators.facts import FACT_KIND, pick_first_arrivals, with_fact_kind
from leadscope.operators.joins import BROADCAST_MAX_ROWS
from leadscope.operators.pairs import forecast_pairs
from leadscope.operators.ranking import dense_position_rank
from leadscope.plans.curve_updates import update_curves
from leadscope.plans.store import PART_DATE, FactStore, part_date
from leadscope.schemas import ACTUAL_KEY, DIM_COLUMNS, FACT_COLUMNS, PLACE
from leadscope.sources.payloads import decode_responses


# Numbers the responses of a batch; one that is delivered twice gets two numbers.
DELIVERY = "delivery"


def new_load_id(prefix: str = "load") -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return f"{prefix}-{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


# Largest load, in responses, that is dealt out before parsing.  More come in enough splits of their own.
SMALL_LOAD = 10_000


def deal_out_few(raw: DataFrame) -> DataFrame:
    """Spread a small load over all cores before its bodies are parsed.

    A few responses mostly lie in one file, which a single task would parse.  Larger loads
    stay where they are, so at most ``SMALL_LOAD`` bodies are ever moved.
    """
    if raw.limit(SMALL_LOAD + 1).count() > SMALL_LOAD:
        return raw
    return raw.repartition(raw.sparkSession.sparkContext.defaultParallelism, "response_id")


@dataclass
class StagedBatch:
    """Cleaned hourly rows, one marker row per response that loads nothing, and the range checks' counts.

    ``tag`` is what the stored facts are tagged with where that isn't the load's own id.
    """

    rows: DataFrame
    checks: list[tuple]
    tag: Column | None = None


def stage_responses(raw: DataFrame) -> StagedBatch:
    """Decode and clean a batch once.

    Checkpointed, so both the fact load and the quarantine read the staged
    rows instead of parsing the bodies again.
    """
    counts = Observation()
    decoded = decode_responses(raw).withColumn(DELIVERY, F.monotonically_increasing_id())
    staged = hourly_rows(
        decoded, keep=["file_name", "http_status", "reason", DELIVERY], keep_markers=True, checks=counts
    ).checkpoint()
    return StagedBatch(staged, check_rows(counts.get))


def staged_winners(rows: DataFrame, latest_wins: bool = False) -> DataFrame:
    """:func:`pick_first_arrivals` over staged rows, without moving those that have no rival.

    The forecasts of one fetch hour and place compete only if several responses brought
    them, which a few refetches did.  Where there are too many of these to
    broadcast, all rows are shuffled.
    """
    series = ["fetch_time", *PLACE]
    several = rows.groupBy(*series).agg((F.min(DELIVERY) < F.max(DELIVERY)).alias("several"))
    refetched = several.where("several").select(*series).checkpoint()
    if refetched.count() > BROADCAST_MAX_ROWS:
        return pick_first_arrivals(rows, latest_wins=latest_wins)
    actuals, forecasts = rows.where(F.col("lead_time") == 0), rows.where(F.col("lead_time") != 0)
    same_series = [forecasts[c].eqNullSafe(refetched[c]) for c in series]
    rivals = forecasts.join(F.broadcast(refetched), same_series, "left_semi")
    alone = forecasts.join(F.broadcast(refetched), same_series, "left_anti")
    return pick_first_arrivals(actuals.unionByName(rivals), latest_wins=latest_wins).unionByName(with_fact_kind(alone))


def load_staged(
    store: FactStore, staged: StagedBatch, load_id: str, merge: bool = False, latest_wins: bool = False
) -> bool:
    """Load a staged batch; return whether stored rows were replaced.

    Without ``merge`` stored keys are skipped (the first stored write wins).
    With ``merge`` stored and incoming versions compete on arrival, so the
    result does not depend on the order batches are loaded in.
    """
    store.log_load(load_id, staged.checks)
    rows = staged.rows.where(F.col("position").isNotNull())
    parts = with_fact_kind(rows).select(FACT_KIND, part_date().alias(PART_DATE)).distinct()
    winners = staged_winners(rows, latest_wins)
    if merge:
        replaced = store.merge_facts(winners, parts, load_id, latest_wins=latest_wins)
    else:
        store.append_new_facts(winners, parts, load_id if staged.tag is None else staged.tag)
        replaced = False
    markers = staged.rows.where(F.col("reason").isNotNull())
    store.append_quarantine(markers.select("response_id", "file_name", "http_status", "reason"))
    return replaced


def load_responses(store: FactStore, raw: DataFrame, load_id: str | None = None) -> DataFrame:
    """Load raw responses into ``store``, skipping stored keys; return the rows stored."""
    store.create_missing()
    load_id = load_id or new_load_id()
    load_staged(store, stage_responses(deal_out_few(raw)), load_id)
    return store.loaded(load_id)


def refresh_curves(store: FactStore) -> DataFrame:
    """Recompute every city's curve from the stored facts and publish it."""
    pairs = forecast_pairs(store.fact_actual(), store.fact_forecast(), store.dim_cities())
    store.publish_curves(mae_by_city_lead(pairs))
    return store.curves()


def upsert_responses(store: FactStore, raw: DataFrame) -> DataFrame:
    """Load raw responses so that the latest arrival replaces stored values.

    Per key the version of the latest arrival wins (ties to the largest
    id), whether it is stored or in the batch; keys the batch does not touch
    keep their rows, and only partitions the batch touches are rewritten.
    Loading the same responses twice gives the same tables.
    """
    store.create_missing()
    load_staged(store, stage_responses(raw), new_load_id("upsert"), merge=True, latest_wins=True)
    return store.facts_output()


def seed_dimension(store: FactStore, config_ordered: DataFrame, seed_dim: DataFrame | None = None) -> DataFrame:
    """Add configured cities at grid points the dimension does not know yet.

    ``config_ordered`` carries ``config_order`` (file order).  Rows with a
    null coordinate are dropped, the first row per exact grid point is
    kept, known grid points are skipped, and new cities are numbered after
    the current maximum id in file order.  ``seed_dim`` (optional) is the
    dimension to start from when the store has none yet.  Returns the whole
    dimension after seeding; running it again adds nothing.
    """
    store.create_missing()
    current = store.dim_cities()
    if seed_dim is not None and current.limit(1).count() == 0:
        current = seed_dim.select(*DIM_COLUMNS)
    located = config_ordered.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    first = located.groupBy(*PLACE).agg(
        F.min_by(F.struct("city_name", "country", "config_order"), "config_order").alias("c")
    )
    known = current.select(*PLACE).distinct()
    added = first.join(known, PLACE, "left_anti").select(
        *PLACE,
        F.col("c.city_name").alias("city_name"),
        F.col("c.country").alias("country"),
        F.col("c.config_order").alias("config_order"),
    )
    max_row = current.agg(F.max("city_id").alias("m")).first()
    max_id = (max_row["m"] if max_row else None) or 0
    ranked = dense_position_rank(added, "config_order", "_rank")
    new_rows = ranked.select(
        (F.lit(max_id) + F.col("_rank")).cast("bigint").alias("city_id"),
        "city_name",
        "country",
        "longitude",
        "latitude",
    )
    seeded = current.unionByName(new_rows)
    store.replace_dim(seeded)
    return store.dim_cities()


def fetch_hour_rows(raw: DataFrame, hour: dt.datetime) -> DataFrame:
    """Responses whose fetch stamp, floored to the hour, equals ``hour``."""
    stamp_hour = floor_hour(fetch_time_from_name("file_name"))
    return raw.where(stamp_hour == F.lit(hour).cast("timestamp_ntz"))


def run_hour(
    store: FactStore,
    raw: DataFrame,
    hour: dt.datetime,
    config_ordered: DataFrame | None = None,
    seed_dim: DataFrame | None = None,
) -> DataFrame:
    """The scheduled job: seed cities if needed, load one fetch hour, bring the curves up to date.

    Only pairs that the hour completes are counted.  Returns the fact rows this run stored.
    """
    store.create_missing()
    if config_ordered is not None:
        seed_dimension(store, config_ordered, seed_dim)
    load_id = new_load_id("hour")
    stored = load_responses(store, fetch_hour_rows(raw, hour), load_id)
    store.publish_curves(update_curves(store, load_id))
    return stored
