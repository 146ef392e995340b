"""Golden case and edge cases of the cleaning, loading and scoring rules."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from leadscope.functions.labels import degrees_label
from leadscope.operators import accuracy as acc
from leadscope.operators.cleaning import clean_hourly, hourly_rows, range_audit
from leadscope.operators.facts import pairs_from_rows, split_facts
from leadscope.operators.monitoring import payload_quarantine
from leadscope.operators.pairs import attach_cities, forecast_pairs, temperature_pairs
from leadscope.plans.archive import facts_from_raw, pairs_from_raw
from leadscope.plans.loading import load_responses, upsert_responses
from leadscope.plans.store import FactStore
from leadscope.session import new_run_folder
from leadscope.sources.payloads import decode_responses
from payloads import (
    GOLDEN_TEMPS,
    LONDON,
    golden_rows,
    hours,
    location,
    london_dim,
    raw_frame,
    response,
)


def T(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def curve_rows(spark, raw, dim, city="London"):
    pairs = temperature_pairs(pairs_from_raw(raw, dim, ["temperature_2m"], city))
    return [tuple(r) for r in acc.accuracy_curve(pairs).collect()]


def test_golden_facts(spark):
    facts = facts_from_raw(raw_frame(spark, golden_rows()))
    actual, forecast = split_facts(facts)
    assert actual.count() == 3
    assert forecast.count() == 9
    assert forecast.where("lead_time < 0").count() == 6
    got = {(r.time, r.temperature_2m) for r in actual.collect()}
    assert got == {(T("2026-07-30 10:00"), 15.0), (T("2026-07-30 11:00"), 16.0), (T("2026-07-30 12:00"), 18.0)}


def test_golden_curve(spark):
    rows = curve_rows(spark, raw_frame(spark, golden_rows()), london_dim(spark))
    assert rows == [(1, pytest.approx(0.75), 2), (2, pytest.approx(2.0), 1)]


def test_golden_curve_without_middle_snapshot(spark):
    raw = raw_frame(spark, golden_rows(skip=("2026-07-30_11-00",)))
    assert curve_rows(spark, raw, london_dim(spark)) == [(2, pytest.approx(2.0), 1)]


def test_null_prediction_counts_in_samples_but_not_in_mean(spark):
    temps = dict(GOLDEN_TEMPS)
    temps["2026-07-30_11-00"] = [14.0, 15.5, 16.0, None]
    raw = raw_frame(spark, golden_rows(temps=temps))
    rows = curve_rows(spark, raw, london_dim(spark))
    assert rows[0] == (1, pytest.approx(1.0), 2)


def test_golden_history(spark):
    raw = raw_frame(spark, golden_rows())
    pairs = temperature_pairs(pairs_from_raw(raw, london_dim(spark), ["temperature_2m"], "London"))
    at_noon = pairs.where(F.col("time") == F.lit(T("2026-07-30 12:00")).cast("timestamp_ntz"))
    got = sorted((r.fetch_time.hour, r.actual_temp, r.predicted_temp, r.lead_time, r.error) for r in at_noon.collect())
    assert got == [(10, 18.0, 20.0, 2, pytest.approx(-2.0)), (11, 18.0, 17.5, 1, pytest.approx(0.5))]


def test_join_free_pairs_equal_joined_pairs(spark):
    raw = raw_frame(spark, golden_rows())
    dim = london_dim(spark)
    actual, forecast = split_facts(facts_from_raw(raw))
    joined = forecast_pairs(actual, forecast, dim)
    direct = temperature_pairs(pairs_from_raw(raw, dim, ["temperature_2m"]))
    assert joined.exceptAll(direct).count() == 0 and direct.exceptAll(joined).count() == 0


def test_unknown_city_gives_no_rows(spark):
    raw = raw_frame(spark, golden_rows())
    assert curve_rows(spark, raw, london_dim(spark), city="london") == []
    assert curve_rows(spark, raw, london_dim(spark), city="Lon'don") == []


def test_facts_at_requested_point_are_stored_but_not_scored(spark):
    rows = golden_rows()
    loc = location(51.5085, -0.1257, hours("2026-07-30", 9, 12), [1.0, 2.0, 3.0, 4.0])
    rows.append(response(9, "2026-07-30_10-00", [loc]))
    raw = raw_frame(spark, rows)
    actual, _ = split_facts(facts_from_raw(raw))
    assert actual.where("latitude = 51.5085").count() == 1
    assert curve_rows(spark, raw, london_dim(spark)) == [(1, pytest.approx(0.75), 2), (2, pytest.approx(2.0), 1)]


def test_clamping_keeps_nulls_and_maps_nan(spark):
    temps = [-55.0, -40.0, 60.0, 75.0, None, float("nan")]
    times = hours("2026-07-30", 0, 5)
    humidity = [-5.0, 105.0, 50.0, 50.0, 50.0, 50.0]
    apparent = [75.0] * 6
    loc = location(*LONDON, times, temps, relative_humidity_2m=humidity, apparent_temperature=apparent)
    clean = clean_hourly(raw_frame(spark, [response(1, "2026-07-30_00-00", [loc])])).orderBy("time")
    rows = clean.collect()
    assert [r.temperature_2m for r in rows] == [-40.0, -40.0, 60.0, 60.0, None, None]
    assert [r.relative_humidity_2m for r in rows][:2] == [0.0, 100.0]
    assert {r.apparent_temperature for r in rows} == {75.0}


def test_range_audit_counts_before_clamping(spark):
    temps = [-55.0, -40.0, 60.0, 75.0, None, float("nan")]
    loc = location(*LONDON, hours("2026-07-30", 0, 5), temps)
    audit = {r.measure: r for r in range_audit(raw_frame(spark, [response(1, "2026-07-30_00-00", [loc])])).collect()}
    t = audit["temperature_2m"]
    assert (t.below, t.above, t.nulls, t.total) == (1, 1, 2, 6)


def test_lead_truncates_toward_zero(spark):
    times = ["2026-07-30T06:00", "2026-07-30T07:00", "2026-07-30T08:00", "2026-07-30T09:00"]
    loc = location(*LONDON, times, [1.0, 2.0, 3.0, 4.0])
    clean = clean_hourly(raw_frame(spark, [response(1, "2026-07-30_07-30", [loc])])).orderBy("time")
    assert [r.lead_time for r in clean.collect()] == [-1, 0, 0, 1]


def test_first_location_wins_within_a_snapshot(spark):
    times = hours("2026-07-30", 9, 11)
    first = location(*LONDON, times, [1.0, 2.0, 3.0])
    second = location(*LONDON, times, [7.0, 8.0, 9.0])
    raw = raw_frame(spark, [response(1, "2026-07-30_10-00", [first, second])])
    clean = clean_hourly(raw).orderBy("time")
    assert [r.temperature_2m for r in clean.collect()] == [1.0, 2.0, 3.0]
    actual, _ = split_facts(facts_from_raw(raw))
    assert [r.temperature_2m for r in actual.collect()] == [2.0]


def test_versions_from_two_snapshots_are_both_kept(spark):
    a = location(*LONDON, hours("2026-07-30", 12, 12), [1.0])
    b = location(*LONDON, hours("2026-07-30", 12, 12), [2.0])
    raw = raw_frame(spark, [response(1, "2026-07-30_10-00", [a]), response(2, "2026-07-30_11-00", [b])])
    _, forecast = split_facts(facts_from_raw(raw))
    assert sorted(r.temperature_2m for r in forecast.collect()) == [1.0, 2.0]


def test_earliest_arrival_wins_a_refetch(spark):
    times = hours("2026-07-30", 10, 10)
    late = response(1, "2026-07-30_10-00", [location(*LONDON, times, [5.0])], arrival=T("2026-07-30 12:00"))
    early = response(2, "2026-07-30_10-00", [location(*LONDON, times, [6.0])], arrival=T("2026-07-30 10:01"))
    actual, _ = split_facts(facts_from_raw(raw_frame(spark, [late, early])))
    assert [r.temperature_2m for r in actual.collect()] == [6.0]


def test_bad_payloads_are_quarantined_with_the_first_reason(spark):
    times = hours("2026-07-30", 9, 10)
    good = location(*LONDON, times, [1.0, 2.0])
    rows = [
        response(1, "2026-07-30_10-00", [good]),
        response(2, "2026-07-30_10-00", status=503, text=None),
        response(3, "2026-07-30_10-00", text='[{"latitude": 1.0, "hourly": {"time": ["2026-07-30T09:00"'),
        response(4, "2026-07-30_10-00", text="[]"),
        response(5, "2026-07-30_10-00", [location(*LONDON, ["2026-07-30T24:00"], [1.0])]),
        response(6, "2026-07-30_10-00", [location(*LONDON, times, [1.0])]),
        response(7, "2026-07-30_10-00", text='{"error": true, "reason": "bad"}', status=400),
        response(8, "2026-07-30_10-00", text=None, status=None),
        response(9, "2026-07-30_10-00", [location(*LONDON, [None, "2026-07-30T10:00"], [1.0, 2.0])]),
    ]
    got = {r.response_id: r.reason for r in payload_quarantine(decode_responses(raw_frame(spark, rows))).collect()}
    assert got == {
        2: "request_failed",
        3: "unparseable",
        4: "no_locations",
        5: "bad_time",
        6: "unequal_lengths",
        7: "request_failed",
        8: "request_failed",
        9: "bad_time",
    }


def test_single_object_and_missing_measure(spark):
    loc = location(*LONDON, hours("2026-07-30", 9, 10), [1.0, 2.0], rain=...)
    raw = raw_frame(spark, [response(1, "2026-07-30_10-00", text=json.dumps(loc))])
    rows = clean_hourly(raw).collect()
    assert len(rows) == 2 and all(r.rain is None for r in rows)


def test_error_at_lead_zero_has_no_rows(spark):
    pairs = temperature_pairs(pairs_from_raw(raw_frame(spark, golden_rows()), london_dim(spark), ["temperature_2m"]))
    curve = acc.accuracy_curve(pairs)
    assert acc.error_at_lead(curve, 0).count() == 0
    assert acc.error_at_lead(curve, 100).count() == 0
    assert acc.error_at_lead(curve, 2).count() == 1


def test_degree_labels_round_the_binary_value_half_to_even(spark):
    df = spark.createDataFrame([(0.25,), (0.35,), (0.15,), (2.0,), (None,)], "e double")
    got = [r[0] for r in df.select(degrees_label("e")).collect()]
    assert got == ["0.2°C", "0.3°C", "0.1°C", "2.0°C", None]


def test_loading_twice_adds_nothing_and_first_write_wins(spark):
    store = FactStore(spark, new_run_folder(spark, "test-store"))
    raw = raw_frame(spark, golden_rows())
    first = load_responses(store, raw).count()
    assert first == 12
    assert load_responses(store, raw).count() == 0
    changed = dict(GOLDEN_TEMPS)
    changed["2026-07-30_10-00"] = [0.0, 0.0, 0.0, 0.0]
    refetch = raw_frame(spark, [response(11, "2026-07-30_10-00", [location(*LONDON, hours("2026-07-30", 9, 12), [0.0] * 4)])])
    assert load_responses(store, refetch).count() == 0
    assert store.facts().count() == 12
    assert store.fact_actual().where("temperature_2m = 0").count() == 0


def test_upsert_replaces_stored_values(spark):
    store = FactStore(spark, new_run_folder(spark, "test-upsert"))
    load_responses(store, raw_frame(spark, golden_rows()))
    refetch = raw_frame(
        spark,
        [response(11, "2026-07-30_10-00", [location(*LONDON, hours("2026-07-30", 9, 12), [0.0] * 4)], arrival=T("2026-07-31 00:00"))],
    )
    upsert_responses(store, refetch)
    facts = store.facts_output()
    assert facts.count() == 12
    assert facts.where("fact = 'actual' AND time = timestamp_ntz'2026-07-30 10:00:00'").first().temperature_2m == 0.0
    assert facts.where("fact = 'actual' AND time = timestamp_ntz'2026-07-30 11:00:00'").first().temperature_2m == 16.0
    before = sorted(map(tuple, facts.collect()), key=str)
    upsert_responses(store, refetch)
    assert sorted(map(tuple, store.facts_output().collect()), key=str) == before


def test_attach_cities_drops_unknown_points(spark):
    raw = raw_frame(spark, golden_rows())
    raw_pairs = pairs_from_rows(hourly_rows(decode_responses(raw)), ["temperature_2m"])
    empty_dim = london_dim(spark).where("city_name = 'Kwidzyn'")
    assert attach_cities(raw_pairs, empty_dim).count() == 0


def test_fetcher_records_every_request_and_failure(spark):
    from leadscope.sources.fetch import fetch_payloads, response_rows

    # A made-up transport standing in for the provider: fails batches whose
    # first latitude is negative, answers the others with a one-hour body.
    def transport(lats, lons):
        if lats[0] < 0:
            return None, None, "ReadTimeout: made up for the test"
        objs = [
            {"latitude": a, "longitude": b, "hourly": {"time": ["2026-07-30T10:00"], "temperature_2m": [1.0]}}
            for a, b in zip(lats, lons)
        ]
        return 200, json.dumps(objs), None

    cities = spark.createDataFrame(
        [(float(i) - 3.0, float(i)) for i in range(7)] + [(None, 1.0), (0.0, 3.0)],
        "req_latitude double, req_longitude double",
    )
    fetched = fetch_payloads(cities, transport, dt.datetime(2026, 7, 30, 10), batch_size=2).collect()
    points = sorted((a, b) for r in fetched for a, b in zip(r.req_latitudes, r.req_longitudes))
    assert points == sorted({(float(i) - 3.0, float(i)) for i in range(7)})
    assert all(r.file_name.startswith("raw_weather_2026-07-30_10-00_") for r in fetched)
    failed = [r for r in fetched if r.http_status is None]
    assert all(r.req_latitudes[0] < 0 and r.error for r in failed)
    raw = response_rows(fetch_payloads(cities, transport, dt.datetime(2026, 7, 30, 10), batch_size=2))
    clean = clean_hourly(raw).collect()
    assert len(clean) == sum(r.points for r in fetched if r.http_status == 200)
