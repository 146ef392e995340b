"""From decoded responses to cleaned hourly rows.

Each loadable response becomes one row per location object and time entry:
the target ``time``, the eleven measures (NaN as null, three of them
clamped), the echoed grid point, the ``fetch_time`` and the signed
``lead_time``.  Within one response only the first row per
(time, latitude, longitude), in payload order, is kept.

That rule is applied inside each response's own array of entries: only
responses whose payload can hold a repeat (a grid point listed twice, or a
repeated time entry) are sorted and scanned, and no shuffle is needed since
all rows of a response come from one input row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from leadscope.functions.measures import clamp, nan_to_null
from leadscope.functions.timefns import lead_hours
from leadscope.schemas import CLAMP_BOUNDS, CLEAN_COLUMNS, MEASURES
from leadscope.sources.payloads import decode_responses


def _entries(located: Column) -> Column:
    """All hourly entries of a response as one array of structs.

    Struct fields start with the within-response key and payload order, so
    sorting the array groups repeats with the first one in front.
    """
    per_location = F.transform(
        located,
        lambda o: F.transform(
            o["hourly"]["time"],
            lambda t, i: F.struct(
                t.alias("time"),
                o["latitude"].alias("latitude"),
                o["longitude"].alias("longitude"),
                o["position"].alias("position"),
                i.alias("hour_index"),
                *[F.get(o["hourly"][m], i).alias(m) for m in MEASURES],
            ),
        ),
    )
    return F.flatten(per_location)


def _may_repeat(located: Column) -> Column:
    """True when a payload lists a grid point twice or repeats a time entry."""
    points = F.transform(located, lambda o: F.struct(o["latitude"], o["longitude"]))
    repeated_point = F.size(F.array_distinct(points)) < F.size(located)
    repeated_time = F.exists(
        located, lambda o: F.size(F.array_distinct(o["hourly"]["time"])) < F.size(o["hourly"]["time"])
    )
    return repeated_point | repeated_time


def _same_key(a: Column, b: Column) -> Column:
    return reduce(
        lambda x, y: x & y,
        [a[k].eqNullSafe(b[k]) for k in ("time", "latitude", "longitude")],
    )


def _without_repeats(located: Column) -> Column:
    """The first entry per key of a response, each as a location object with this one hour."""
    ordered = F.array_sort(_entries(located))
    # The entry before each one is looked up by its place, so the sorted array is bound once.
    first_only = F.flatten(
        F.transform(
            F.array(ordered),
            lambda entries: F.filter(entries, lambda x, i: (i == 0) | ~_same_key(F.get(entries, i - 1), x)),
        )
    )
    return F.transform(
        first_only,
        lambda x: F.struct(
            x["position"].alias("position"),
            x["latitude"].alias("latitude"),
            x["longitude"].alias("longitude"),
            F.struct(*[F.array(x[c]).alias(c) for c in ("time", *MEASURES)]).alias("hourly"),
        ),
    )


def first_entries(decoded: DataFrame, carry: list[str], keep_markers: bool = False) -> DataFrame:
    """Explode loadable responses to raw entries, first per key within each response.

    Values are as delivered (NaN kept); ``carry`` lists response columns to
    keep.  With ``keep_markers`` every response that loads nothing also
    gives one row whose entry fields (``position`` among them) are null, so
    a single pass over the archive yields both the rows and the responses to
    quarantine.
    """
    # Responses that load nothing get no entries.  This is not written as a
    # filter: a filter on a parsed column would be pushed below the parse and
    # make every body be parsed twice.
    located = F.filter("locations", lambda o: F.size(o["hourly"]["time"]) > 0)
    loadable = F.when(
        F.col("reason").isNull(),
        F.when(_may_repeat(F.col("locations")), _without_repeats(F.col("locations"))).otherwise(located),
    )
    # inline_outer: a plain inline would make the optimizer add a
    # size(...) > 0 filter below it, recomputing the array there.
    places = decoded.select(*carry, loadable.alias("loadable")).select(*carry, F.inline_outer("loadable"))
    # A measure that is absent has no array; an empty one gives nulls.
    values = [F.coalesce(F.col("hourly")[m], F.array().cast("array<double>")).alias(m) for m in MEASURES]
    hours = places.select(*carry, "position", "latitude", "longitude", F.col("hourly")["time"].alias("time"), *values)
    exploded = hours.select(
        *carry, "position", "latitude", "longitude", F.inline_outer(F.arrays_zip("time", *MEASURES))
    )
    if keep_markers:
        return exploded
    return exploded.where(F.col("position").isNotNull())


def hourly_rows(
    decoded: DataFrame, keep: list[str] | None = None, keep_markers: bool = False, checks: Observation | None = None
) -> DataFrame:
    """Explode loadable responses to deduplicated, typed and clamped rows.

    ``decoded`` comes from :func:`decode_responses`.  ``keep`` lists extra
    response columns to carry (``arrival_time`` is always carried, since
    first-arrival rules order by it).  ``keep_markers`` is as for
    :func:`first_entries`.  ``checks`` receives the counts of :func:`check_rows` from
    whatever action first runs over the rows.
    """
    carry = ["response_id", "arrival_time", "fetch_time"] + [
        c for c in (keep or []) if c not in ("response_id", "arrival_time", "fetch_time")
    ]
    rows = first_entries(decoded, carry, keep_markers)
    if checks is not None:
        rows = rows.observe(checks, *_range_counts(F.col("position").isNotNull()))
    measures = []
    for m in MEASURES:
        value = nan_to_null(F.col(m))
        if m in CLAMP_BOUNDS:
            lo, hi = CLAMP_BOUNDS[m]
            value = clamp(value, lo, hi)
        measures.append(value.alias(m))
    return rows.select(
        *carry,
        "position",
        "time",
        *measures,
        "latitude",
        "longitude",
        lead_hours("fetch_time", "time").alias("lead_time"),
    )


def clean_hourly(raw: DataFrame) -> DataFrame:
    """The cleaned hourly frame: one row per loaded location and time entry.

    Rows are not deduplicated across responses: a refetch or a file archived
    twice gives rows under each ``response_id``.
    """
    return hourly_rows(decode_responses(raw)).select(*CLEAN_COLUMNS)


def unclamped_rows(raw: DataFrame) -> DataFrame:
    """Rows of the cleaned frame with measure values before clamping.

    NaN counts as null.  Used to report what the range checks would change.
    """
    rows = first_entries(decode_responses(raw), ["response_id"])
    return rows.select("response_id", *[nan_to_null(F.col(m)).alias(m) for m in MEASURES])


def _range_counts(is_entry: Column) -> list[Column]:
    """Counts of out-of-range and missing values, before clamping, over rows where ``is_entry`` holds."""
    counts = [F.count_if(is_entry).alias("total")]
    for m, (lo, hi) in CLAMP_BOUNDS.items():
        value = nan_to_null(F.col(m))
        counts += [
            F.count_if(is_entry & (value < F.lit(lo))).alias(f"{m}__below"),
            F.count_if(is_entry & (value > F.lit(hi))).alias(f"{m}__above"),
            F.count_if(is_entry & value.isNull()).alias(f"{m}__nulls"),
        ]
    return counts


def check_rows(counts: dict[str, int]) -> list[tuple]:
    """One (measure, lower, upper, below, above, nulls, total) per range check."""
    return [
        (m, lo, hi, *[counts[f"{m}__{part}"] for part in ("below", "above", "nulls")], counts["total"])
        for m, (lo, hi) in CLAMP_BOUNDS.items()
    ]


def range_audit(raw: DataFrame) -> DataFrame:
    """Count how many values each range check would clamp, before clamping.

    One row per checked measure with its bounds, the values below and above
    them, the nulls and the row total; values on a bound are in range.  A
    single pass with conditional counts: partial aggregation keeps the
    shuffle to one row per task.
    """
    counts = unclamped_rows(raw).agg(*_range_counts(F.lit(True)))
    per_measure = [
        F.struct(
            F.lit(m).alias("measure"),
            F.lit(lo).alias("lower"),
            F.lit(hi).alias("upper"),
            F.col(f"{m}__below").alias("below"),
            F.col(f"{m}__above").alias("above"),
            F.col(f"{m}__nulls").alias("nulls"),
            F.col("total").alias("total"),
        )
        for m, (lo, hi) in CLAMP_BOUNDS.items()
    ]
    return counts.select(F.inline(F.array(*per_measure)))
