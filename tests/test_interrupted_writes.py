"""Writes to the store that stop half-way.  All responses here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from payloads import LONDON, golden_rows, hours, location, london_dim, raw_frame, response

from leadscope.operators.accuracy import mae_by_city_lead
from leadscope.operators.pairs import forecast_pairs
from leadscope.plans.loading import load_responses, upsert_responses
from leadscope.plans.store import FactStore
from leadscope.session import new_run_folder
from leadscope.sources.archive import append_to_archive
from leadscope.streaming.jobs import streaming_error_curve


def stored(store: FactStore) -> list[tuple]:
    return sorted(map(tuple, store.facts_output().collect()), key=str)


def test_a_merge_stopped_half_way_is_finished(spark, monkeypatch):
    later = location(*LONDON, hours("2026-07-30", 9, 12), [0.0] * 4)
    refetch = raw_frame(spark, [response(11, "2026-07-30_10-00", [later], arrival=dt.datetime(2026, 7, 31))])
    whole, broken = (FactStore(spark, new_run_folder(spark, name)) for name in ("whole-merge", "broken-merge"))
    for store in (whole, broken):
        load_responses(store, raw_frame(spark, golden_rows()))
    upsert_responses(whole, refetch)

    replace = FactStore._replace_partitions

    def stop_half_way(self, content):
        replace(self, content.where("hour(time) % 2 = 0"))
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(FactStore, "_replace_partitions", stop_half_way)
        with pytest.raises(RuntimeError, match="stopped"):
            upsert_responses(broken, refetch)
    assert len(stored(broken)) < len(stored(whole))

    restarted = FactStore(spark, broken.root).create_missing()
    assert stored(restarted) == stored(whole)
    upsert_responses(restarted, refetch)
    assert stored(restarted) == stored(whole)


def test_readers_keep_the_old_dimension_until_the_new_one_is_listed(spark):
    store = FactStore(spark, new_run_folder(spark, "dimension")).create_missing()
    assert store.dim_cities().isEmpty()
    dim = london_dim(spark)
    store.replace_dim(dim)

    # A version whose files are written but that no manifest row names.
    dim.limit(0).write.parquet(f"{store.dim_path}/v9")
    assert store.dim_cities().count() == dim.count()
    store.replace_dim(store.dim_cities().where("city_name = 'London'"))
    assert [row["city_name"] for row in store.dim_cities().collect()] == ["London"]


def test_a_new_checkpoint_on_an_old_store_still_updates_the_curve(spark):
    root = new_run_folder(spark, "new-checkpoint")
    store = FactStore(spark, f"{root}/store").create_missing()
    store.replace_dim(london_dim(spark))
    rows = golden_rows()
    append_to_archive(spark, raw_frame(spark, rows[:1]), f"{root}/archive")
    first = streaming_error_curve(spark, f"{root}/archive", store, f"{root}/checkpoint-1")
    before = first.where("city_name = 'London'").count()
    append_to_archive(spark, raw_frame(spark, rows), f"{root}/archive")
    streaming_error_curve(spark, f"{root}/archive", store, f"{root}/checkpoint-2")
    curve = store_curve(spark, store)
    assert len(curve) > before
    again = streaming_error_curve(spark, f"{root}/archive", store, f"{root}/checkpoint-2")
    found = {(row["city_name"], row["how_many_hours_before"]): row["samples_count"] for row in again.collect()}
    assert found == curve


def store_curve(spark, store: FactStore) -> dict[tuple, int]:
    """Pairs per city and lead, counted from all stored facts at once."""
    pairs = forecast_pairs(store.fact_actual(), store.fact_forecast(), store.dim_cities())
    return {
        (row["city_name"], row["how_many_hours_before"]): row["samples_count"]
        for row in mae_by_city_lead(pairs).collect()
    }
