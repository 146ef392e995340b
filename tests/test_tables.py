"""Queries over the table folders: reference SQL, invariants and brute-force checks."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from frames import canonical_rows, same_rows
from leadscope.operators import accuracy as acc
from leadscope.operators.pairs import forecast_pairs
from leadscope.plans import archive_jobs, inspection, reports, table_jobs
from leadscope.plans.archive import archive_facts, archive_pairs, archive_tables
from leadscope.plans.loading import load_responses
from leadscope.plans.sql import all_reference_sql
from leadscope.plans.store import FactStore
from leadscope.session import new_run_folder
from leadscope.sources.tables import read_dim_cities, read_raw_responses

MODULES = [reports, inspection, table_jobs, archive_jobs]


def query(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ("raw_responses", "dim_cities", "city_config"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(all_reference_sql()))
def test_query_matches_reference_sql(spark, data_root, folder_name, name):
    folder = str(data_root / folder_name)
    ref = duck(folder).execute(all_reference_sql()[name]).df()
    got = query(name)(spark, folder).toPandas()
    assert list(ref.columns) == list(got.columns)
    assert canonical_rows(ref) == canonical_rows(got)


def test_stored_load_equals_derived_facts_and_reload_adds_nothing(spark, odd):
    store = FactStore(spark, new_run_folder(spark, "test-load"))
    raw = read_raw_responses(spark, odd)
    load_responses(store, raw)
    derived = archive_facts(spark, odd).select(*store.facts_output().columns)
    assert store.facts_output().exceptAll(derived).count() == 0
    assert derived.exceptAll(store.facts_output()).count() == 0
    assert load_responses(store, raw).count() == 0
    quarantined = store.quarantine().count()
    load_responses(store, raw)
    assert store.quarantine().count() == quarantined


def test_stream_equals_batch_and_restart_adds_nothing(spark, odd):
    from leadscope.sources.archive import append_to_archive
    from leadscope.streaming import jobs as streams

    root = new_run_folder(spark, "test-stream")
    append_to_archive(spark, read_raw_responses(spark, odd), f"{root}/archive")
    store = FactStore(spark, f"{root}/store")
    streamed = streams.incremental_ingest(spark, f"{root}/archive", store, f"{root}/cp", files_per_batch=2)
    rows = sorted(map(tuple, streamed.collect()), key=str)
    batch = sorted(map(tuple, archive_facts(spark, odd).select(*streamed.columns).collect()), key=str)
    assert rows == batch
    # Deliver everything again as new files and restart from the checkpoint.
    append_to_archive(spark, read_raw_responses(spark, odd), f"{root}/archive")
    again = streams.incremental_ingest(spark, f"{root}/archive", store, f"{root}/cp", files_per_batch=2)
    assert sorted(map(tuple, again.collect()), key=str) == rows


def test_streaming_curve_equals_batch_curve(spark, odd):
    curve = archive_jobs.streaming_error_curve(spark, odd).toPandas()
    batch = reports.mae_by_city_lead(spark, odd).toPandas()
    assert same_rows(curve[batch.columns], batch)


def test_fetch_monitor_counts(spark, odd):
    got = archive_jobs.streaming_fetch_monitor(spark, odd).toPandas()
    raw = read_raw_responses(spark, odd)
    assert got["responses"].sum() == raw.count()
    quarantined = inspection.payload_quarantine(spark, odd).toPandas()
    failed = quarantined[quarantined["reason"] == "request_failed"]
    assert got["failed"].sum() == len(failed)
    assert got["quarantined"].sum() == len(quarantined) - len(failed)


def test_curves_table_equals_all_city_curve(spark, sf001):
    stored = table_jobs.materialize_curves(spark, sf001).toPandas()
    assert same_rows(stored, reports.mae_by_city_lead(spark, sf001).toPandas())


def test_rank_is_sql_rank(spark, odd):
    got = reports.city_rank_24h(spark, odd).toPandas()
    expected = got["error"].rank(method="min").astype(int)
    assert list(got["rank"]) == list(expected)


def test_rolling_mae_against_brute_force(spark, odd):
    pairs = archive_pairs(spark, odd).where("lead_time = 24 AND actual_temp IS NOT NULL AND predicted_temp IS NOT NULL")
    p = pairs.select("city_id", F.to_date("time").alias("d"), F.abs(F.col("actual_temp") - F.col("predicted_temp")).alias("e")).toPandas()
    got = {(r.city_id, r.target_date): (r.mae_7d, r.n_7d) for r in reports.rolling_mae_7d(spark, odd).collect()}
    for (city, day), (mae, n) in got.items():
        window = p[(p.city_id == city) & (p.d <= day) & (p.d > day - pd.Timedelta(days=7))]
        assert n == len(window) and math.isclose(mae, window.e.mean())
    assert set(got) == set(zip(p.city_id, p.d))


def test_rain_events_against_brute_force(spark, odd):
    actual, _ = archive_tables(spark, odd)
    wet = actual.where("precipitation > 0").select("latitude", "longitude", "time", "precipitation").toPandas()
    expected = []
    for (lat, lon), g in wet.sort_values("time").groupby(["latitude", "longitude"]):
        run = []
        for row in g.itertuples():
            if run and row.time - run[-1].time != pd.Timedelta(hours=1):
                expected.append((lat, lon, run[0].time, run[-1].time, len(run), sum(r.precipitation for r in run)))
                run = []
            run.append(row)
        if run:
            expected.append((lat, lon, run[0].time, run[-1].time, len(run), sum(r.precipitation for r in run)))
    got = inspection.rain_events(spark, odd).toPandas()
    assert canonical_rows(got) == canonical_rows(pd.DataFrame(expected, columns=got.columns))


def test_missing_actual_hours_against_brute_force(spark, odd):
    actual, _ = archive_tables(spark, odd)
    dim = read_dim_cities(spark, odd)
    hours = actual.join(dim, ["latitude", "longitude"]).select("city_id", F.date_trunc("hour", "time").alias("h")).toPandas()
    expected = []
    for city, g in hours.groupby("city_id"):
        have = set(g.h)
        for h in pd.date_range(min(have), max(have), freq="h"):
            if h not in have:
                expected.append((city, h))
    got = inspection.missing_actual_hours(spark, odd).toPandas()
    assert canonical_rows(got) == canonical_rows(pd.DataFrame(expected, columns=got.columns))


def test_quantiles_are_close_to_exact_ranks(spark, odd):
    pairs = archive_pairs(spark, odd).where("actual_temp IS NOT NULL AND predicted_temp IS NOT NULL")
    x = pairs.select("lead_time", F.abs(F.col("actual_temp") - F.col("predicted_temp")).alias("x")).toPandas()
    got = reports.error_quantiles_by_lead(spark, odd).toPandas()
    for row in got.itertuples():
        values = sorted(x[x.lead_time == row.lead_time].x)
        assert row.n == len(values)
        assert row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact = math.ceil(q * len(values))
            ranks = [i + 1 for i, y in enumerate(values) if math.isclose(y, v)]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * len(values) + 1


def test_approx_distinct_hours_within_five_percent(spark, odd):
    exact = archive_pairs(spark, odd).groupBy("city_id").agg(F.countDistinct("time").alias("n")).toPandas()
    got = reports.approx_distinct_target_hours(spark, odd).toPandas().merge(exact, on="city_id")
    assert len(got) == len(exact)
    assert all(abs(r.hours - r.n) <= math.ceil(0.05 * r.n) for r in got.itertuples())


def test_growth_fit_against_numpy(spark, odd):
    import numpy as np

    pairs = archive_pairs(spark, odd).where("actual_temp IS NOT NULL AND predicted_temp IS NOT NULL")
    p = pairs.select("city_id", "lead_time", F.abs(F.col("actual_temp") - F.col("predicted_temp")).alias("y")).toPandas()
    for row in reports.error_growth_fit(spark, odd).collect():
        g = p[p.city_id == row.city_id]
        slope, intercept = np.polyfit(g.lead_time.astype(float), g.y, 1)
        assert math.isclose(row.slope, slope, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(row.intercept, intercept, rel_tol=1e-6, abs_tol=1e-9)


def test_handle_missing_against_brute_force(spark, odd):
    clean = inspection.clean_hourly(spark, odd).select("response_id", "latitude", "longitude", "time", "rain").toPandas()
    got = inspection.handle_missing(spark, odd).where("measure = 'rain'").toPandas()
    expected = []
    for _, g in clean.sort_values("time").groupby(["response_id", "latitude", "longitude"]):
        known = g[g.rain.notna()]
        for row in g[g.rain.isna()].itertuples():
            before, after = known[known.time < row.time], known[known.time > row.time]
            if len(before) and len(after):
                b, a = before.iloc[-1], after.iloc[0]
                frac = (row.time - b.time) / (a.time - b.time)
                expected.append((row.response_id, row.latitude, row.longitude, row.time, "rain", b.rain + (a.rain - b.rain) * frac, True))
            else:
                expected.append((row.response_id, row.latitude, row.longitude, row.time, "rain", None, False))
    assert canonical_rows(got) == canonical_rows(pd.DataFrame(expected, columns=got.columns))


def test_seed_is_idempotent(spark, odd):
    from leadscope.plans.loading import seed_dimension
    from leadscope.sources.tables import read_city_config

    store = FactStore(spark, new_run_folder(spark, "test-seed"))
    config = read_city_config(spark, odd, with_order=True)
    first = seed_dimension(store, config, read_dim_cities(spark, odd)).toPandas()
    second = seed_dimension(store, config).toPandas()
    assert canonical_rows(first) == canonical_rows(second)
    assert first.city_id.is_unique
    base = read_dim_cities(spark, odd).toPandas()
    assert set(first.city_id) >= set(base.city_id)
    assert sorted(set(first.city_id) - set(base.city_id)) == list(range(base.city_id.max() + 1, first.city_id.max() + 1))


def test_archive_writes_are_idempotent(spark, odd):
    from leadscope.sources.archive import append_to_archive, write_dated_bodies

    root = new_run_folder(spark, "test-archive")
    raw = read_raw_responses(spark, odd)
    once = append_to_archive(spark, raw, f"{root}/raw").count()
    assert once == raw.count() == append_to_archive(spark, raw, f"{root}/raw").count()
    dated = write_dated_bodies(spark, raw, f"{root}/dated").count()
    assert dated == raw.where("body IS NOT NULL").count() == write_dated_bodies(spark, raw, f"{root}/dated").count()


def test_all_city_curve_rolls_up_to_country(spark, odd):
    curves = reports.mae_by_city_lead(spark, odd)
    got = acc.country_error(curves, 24).toPandas()
    at = curves.where("how_many_hours_before = 24").toPandas()
    for row in got.itertuples():
        sub = at[(at.country == row.country) if row.country is not None else at.country.isna()]
        assert row.valid_count == sub.valid_count.sum()


def test_pairs_from_stored_tables_equal_pairs_from_archive(spark, odd):
    actual, forecast = archive_tables(spark, odd)
    joined = forecast_pairs(actual, forecast, read_dim_cities(spark, odd))
    direct = archive_pairs(spark, odd)
    assert joined.exceptAll(direct).count() == 0 and direct.exceptAll(joined).count() == 0
