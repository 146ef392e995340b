"""Curves that follow the stored facts load by load.  All responses here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from payloads import dim_frame, hours, location, raw_frame, response

from leadscope.operators.accuracy import mae_by_city_lead
from leadscope.operators.pairs import forecast_pairs
from leadscope.plans import curve_updates
from leadscope.plans.curve_updates import update_curves
from leadscope.plans.loading import load_staged, stage_responses
from leadscope.plans.store import FactStore

DAY = "2026-03-05"
NOON = dt.datetime(2026, 3, 9, 12)


def rounded(curves) -> list[tuple]:
    columns = ["city_id", "how_many_hours_before", "samples_count", "valid_count", "abs_error_sum", "error"]
    return sorted(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in curves.select(*columns).collect()
    )


def recount(store: FactStore) -> list[tuple]:
    pairs = forecast_pairs(store.fact_actual(), store.fact_forecast(), store.dim_cities())
    return rounded(mae_by_city_lead(pairs))


def fetched(rid, hour, temps, place=(1.0, 2.0), arrival=NOON):
    """A response fetched at ``hour`` with one temperature for each hour from then on."""
    return response(rid, f"{DAY}_{hour:02d}-00", [location(*place, hours(DAY, hour, hour + len(temps) - 1), temps)], arrival=arrival)


@pytest.fixture()
def store(spark, tmp_path):
    store = FactStore(spark, str(tmp_path)).create_missing()
    store.replace_dim(dim_frame(spark, [(1, "A", "X", 2.0, 1.0), (2, "B", "X", 6.0, 5.0)]))
    return store


def load(store, load_id, *rows):
    batch = stage_responses(raw_frame(store.spark, list(rows)))
    return load_staged(store, batch, load_id, merge=True)


def test_each_load_changes_only_its_own_pairs(store, monkeypatch):
    load(store, "a", fetched(1, 0, [1.0, 2.0, 3.0, 4.5]), fetched(2, 0, [5.0, 5.0], place=(5.0, 6.0)))
    assert rounded(update_curves(store, "a")) == recount(store) == []

    # From here on, nothing may be counted from all stored facts.
    monkeypatch.setattr(curve_updates, "_only_load_since", only_load_since := OnlyLoadSince())
    early = NOON - dt.timedelta(hours=1)
    steps = {
        # An actual for an old forecast, and new forecasts.
        "b": [fetched(3, 1, [2.5, None, 4.0])],
        # Late forecasts for stored actuals, and an actual at the other place.
        "c": [fetched(4, 2, [3.5, 9.0]), fetched(5, 1, [7.0], place=(5.0, 6.0))],
        # An earlier arrival displaces an actual and two forecasts; one forecast is new.
        "d": [fetched(6, 1, [8.0, 1.0, 1.5, 1.0], arrival=early), fetched(7, 3, [2.0])],
        # Repeats change nothing.
        "e": [fetched(4, 2, [3.5, 9.0]), fetched(7, 3, [2.0])],
        # A displaced pair loses its temperature.
        "f": [fetched(8, 3, [None], arrival=early)],
    }
    for load_id, rows in steps.items():
        replaced = load(store, load_id, *rows)
        assert replaced == (load_id in "df")
        expected = recount(store)
        assert rounded(update_curves(store, load_id)) == expected and expected
        assert rounded(update_curves(store, load_id)) == expected
    assert only_load_since.answers == [True] * len(steps)


class OnlyLoadSince:
    """Notes what the check it stands for answers."""

    def __init__(self):
        self.check, self.answers = curve_updates._only_load_since, []

    def __call__(self, *args):
        self.answers.append(self.check(*args))
        return self.answers[-1]


def test_a_load_without_an_update_leads_to_a_recount(store):
    load(store, "a", fetched(1, 0, [1.0, 2.0, 3.0]))
    update_curves(store, "a")
    load(store, "b", fetched(2, 1, [2.5, 4.0]))
    load(store, "c", fetched(3, 2, [9.0]))
    assert rounded(update_curves(store, "c")) == recount(store)
    # The stopped load is repeated after its facts were counted.
    load(store, "b", fetched(2, 1, [2.5, 4.0]))
    assert rounded(update_curves(store, "b")) == recount(store)


def test_a_city_added_later_gets_its_whole_curve(spark, store):
    load(store, "a", fetched(1, 0, [1.0, 2.0], place=(8.0, 8.0)), fetched(2, 1, [4.0], place=(8.0, 8.0)))
    assert rounded(update_curves(store, "a")) == []
    store.replace_dim(dim_frame(spark, [(9, "C", "X", 8.0, 8.0)]))
    assert rounded(curve_updates.city_curves(store)) == [(9, 1, 1, 1, 2.0, 2.0)]


def test_every_load_keeps_its_range_checks(store):
    load(store, "a", fetched(1, 0, [-41.0, 70.0, None, float("nan"), 60.0]), response(2, f"{DAY}_00-00", status=500))
    load(store, "a", fetched(1, 0, [-41.0, 70.0, None, float("nan"), 60.0]))
    load(store, "b", response(3, f"{DAY}_00-00", status=500))
    checks = {(row.load_id, row.measure): (row.below, row.above, row.nulls, row.total) for row in store.load_checks().collect()}
    assert checks["a", "temperature_2m"] == (1, 1, 2, 5)
    assert checks["a", "relative_humidity_2m"] == (0, 0, 0, 5)
    assert checks["b", "temperature_2m"] == (0, 0, 0, 0)
    assert len(checks) == 6
