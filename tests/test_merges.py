"""What a merge writes: nothing for repeats, and only the partitions in which a stored row is displaced."""

from __future__ import annotations

import datetime as dt

from leadscope.plans.loading import load_staged, stage_responses
from leadscope.plans.store import FactStore

from payloads import hours, location, raw_frame, response


def snapshot(rid, day, temps, arrival):
    """Six hours from midnight, fetched at midnight: one actual and five forecasts."""
    return response(rid, f"{day}_00-00", [location(1.0, 2.0, hours(day, 0, 5), temps)], arrival=arrival)


def test_only_displaced_partitions_are_rewritten(spark, tmp_path):
    store = FactStore(spark, str(tmp_path)).create_missing()

    def merge(load_id, *rows):
        replaced = load_staged(store, stage_responses(raw_frame(spark, rows)), load_id, merge=True)
        return replaced, set(store.facts().inputFiles())

    noon = dt.datetime(2026, 3, 9, 12)
    days = ["2026-03-05", "2026-03-06"]
    first = [snapshot(n, day, [float(n)] * 6, noon) for n, day in enumerate(days, 1)]
    replaced, files = merge("a", *first)
    # One file for each of two kinds and two days.
    with_rows = {row[0] for row in store.facts().selectExpr("_metadata.file_path").distinct().collect()}
    assert not replaced and len(with_rows) == 4

    # Later arrivals of the same keys lose, so no row is written.
    late = [snapshot(n + 10, day, [99.0] * 6, noon + dt.timedelta(hours=1)) for n, day in enumerate(days)]
    replaced, _ = merge("b", *first, *late)
    assert not replaced
    assert {row[0] for row in store.facts().selectExpr("_metadata.file_path").distinct().collect()} == with_rows

    # An earlier arrival displaces the second day's rows; the third day is new.
    early = snapshot(20, days[1], [7.0] * 6, noon - dt.timedelta(hours=1))
    replaced, _ = merge("c", early, snapshot(21, "2026-03-07", [8.0] * 6, noon))
    assert replaced
    now = {row[0] for row in store.facts().selectExpr("_metadata.file_path").distinct().collect()}
    assert {path for path in with_rows if days[0] in path} == {path for path in now if days[0] in path}
    temps = {(str(row.part_date), row.temperature_2m): row["count"] for row in store.facts().groupBy("part_date", "temperature_2m").count().collect()}
    assert temps == {(days[0], 1.0): 6, (days[1], 7.0): 6, ("2026-03-07", 8.0): 6}
