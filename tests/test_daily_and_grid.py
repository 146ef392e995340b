"""Days, frost, coverage, corrected grid points and repeated requests, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from leadscope.operators.accuracy import error_by_measure_lead, sampled_error_curve
from leadscope.operators.daily import frost_warnings
from leadscope.operators.monitoring import corrected_config
from leadscope.plans import runs
from leadscope.plans.archive import archive_pairs, sampled_archive_pairs
from leadscope.plans.runs import retry_failed, run_hours
from leadscope.plans.store import FactStore
from leadscope.sources.archive import read_archive
from leadscope.sources.fetch import single_requests
from leadscope.sources.payloads import echoed_points
from leadscope.sources.replay import replay_payloads

from payloads import location

HOUR = dt.datetime(2026, 3, 16, 5)
REPLIES = "reply_id long, fetch_time timestamp_ntz, req_latitude double, req_longitude double, http_status int, error string, body string"


def test_frost_rates_are_null_without_cases(spark):
    rows = [(1, -1.0, -2.0), (23, -1.0, 0.0), (24, 1.0, 0.0), (30, 3.0, None), (50, 2.0, -1.0)]
    pairs = spark.createDataFrame(rows, "lead_time long, actual_temp double, predicted_temp double")
    assert {tuple(r) for r in frost_warnings(pairs).collect()} == {
        (0, 1, 1, 0, 0, 0.5, 0.0),
        (1, 0, 0, 0, 1, None, None),
        (2, 0, 0, 1, 0, None, 1.0),
    }


def test_measures_are_scored_side_by_side(spark):
    columns = "lead_time long, actual_rain double, forecast_rain double, actual_wind_direction_10m double, forecast_wind_direction_10m double"
    pairs = spark.createDataFrame([(1, 1.0, 3.0, 350.0, 10.0), (1, None, 3.0, 0.0, 180.0), (2, None, 1.0, 5.0, 5.0)], columns)
    rows = {tuple(r) for r in error_by_measure_lead(pairs, ["rain", "wind_direction_10m"]).collect()}
    assert rows == {("rain", 1, 2.0, 1), ("rain", 2, None, 0), ("wind_direction_10m", 1, 100.0, 2), ("wind_direction_10m", 2, 0.0, 1)}


def test_a_sample_holds_whole_hours_and_all_of_them_at_fraction_one(spark, odd):
    key = ["time", "latitude", "longitude", "fetch_time", "actual_temp", "predicted_temp"]
    pairs = archive_pairs(spark, odd).select(*key).toPandas()
    whole = sampled_archive_pairs(spark, odd, 1.0, 7).select(*key)
    assert whole.count() == len(pairs)
    sample = sampled_archive_pairs(spark, odd, 0.3, 7).select(*key, "lead_time").checkpoint()
    some = sample.toPandas()
    hours = set(zip(some.time, some.latitude, some.longitude))
    assert sum(k in hours for k in zip(pairs.time, pairs.latitude, pairs.longitude)) == len(some)
    assert 0.15 < len(some) / len(pairs) < 0.45
    curve = sampled_error_curve(sample, 0.3).toPandas()
    assert curve.samples_count.sum() == len(some) and (curve.fraction == 0.3).all()


def test_grid_points_are_corrected_from_the_latest_reply(spark):
    later = HOUR + dt.timedelta(hours=1)

    def echo(lat, lon):
        return f'{{"latitude": {lat}, "longitude": {lon}, "elevation": NaN}}'

    replies = spark.createDataFrame(
        [
            (1, HOUR, 1.0, 1.0, 200, None, echo(1.1, 1.2)),
            (2, later, 1.0, 1.0, 200, None, echo(1.3, 1.4)),
            (3, later, 1.0, 1.0, 200, None, echo(1.5, 1.6)),
            (4, later + dt.timedelta(hours=1), 1.0, 1.0, 500, None, echo(9, 9)),
            (5, later + dt.timedelta(hours=1), 1.0, 1.0, 200, None, echo(9, 9)[:-1]),
            (6, later + dt.timedelta(hours=1), 1.0, 1.0, 200, None, f"[{echo(9, 9)}]"),
            (7, later + dt.timedelta(hours=1), 1.0, 1.0, 200, None, echo(9, "null")),
            (8, HOUR, 2.0, 2.0, 200, None, echo(2.5, 2.5)),
        ],
        REPLIES,
    )
    config = spark.createDataFrame(
        [
            ("A", "X", 1.5, 1.6, 1.0, 1.0),
            ("A", "X", 1.5, 1.6, 1.0, 1.0),
            ("a", "X", None, 1.6, 1.0, 1.0),
            ("B", None, 2.51, 2.5, 2.0, 2.0),
            ("C", "X", 3.0, 3.0, None, 3.0),
        ],
        "city_name string, country string, latitude double, longitude double, req_latitude double, req_longitude double",
    )
    rows = {r.city_name: (r.old_latitude, r.latitude, r.longitude, r.status) for r in corrected_config(config, echoed_points(replies)).collect()}
    assert rows == {
        "A": (1.5, 1.5, 1.6, "right"),
        "a": (None, 1.5, 1.6, "corrected"),
        "B": (2.51, 2.5, 2.5, "corrected"),
        "C": (3.0, 3.0, 3.0, "unknown"),
    }
    assert corrected_config(config, echoed_points(replies)).count() == 4


def test_points_of_failed_requests_are_asked_again_once(spark, tmp_path):
    times = [HOUR.strftime("%Y-%m-%dT%H:%M")]
    texts = {p: json.dumps(location(p, p, times, [p])) for p in (1.0, 2.0, 3.0, 4.0)}
    rows = [(int(p), HOUR, p, p, 200, None, text) for p, text in texts.items()]
    rows[1] = (2, HOUR, 2.0, 2.0, 503, "made up: unavailable", None)
    replies = spark.createDataFrame(rows, REPLIES)
    requests = spark.createDataFrame(
        [(0, [1.0, 2.0, 3.0], [1.0, 2.0, 3.0]), (2, [4.0], [4.0])],
        "batch_id long, req_latitudes array<double>, req_longitudes array<double>",
    )
    ids = [r.batch_id for r in single_requests(requests).collect()]
    assert len(set(ids)) == 4 and min(ids) > 2
    store, archive, asked = FactStore(spark, str(tmp_path / "store")), str(tmp_path / "archive"), []

    def ask(again, hour):
        asked.append(hour)
        return replay_payloads(again, replies, [hour])

    assert retry_failed_rows(store, archive, requests, ask, replies) == {
        (1.0, 200, True, None), (2.0, 503, False, "request_failed"), (3.0, 200, True, None),
    }
    assert {r.latitude for r in store.fact_actual().collect()} == {1.0, 3.0, 4.0}
    assert read_archive(spark, archive).count() == 5
    again = retry_failed(store, archive, [HOUR], requests, ask)
    assert again.count() == 3 and asked == [HOUR]
    assert store.fact_actual().count() == 3 and read_archive(spark, archive).count() == 5
    assert (HOUR, runs.RETRIED) in runs.RunLog(spark, f"{store.root}/runs_log").steps([HOUR])


def test_failed_requests_of_several_hours_are_asked_again_together(spark, tmp_path):
    """Each hour's own failed request is asked again, and no other."""
    hours = [HOUR + dt.timedelta(hours=n) for n in range(3)]
    rows = []
    for n, hour in enumerate(hours):
        for p in (1.0, 2.0, 3.0):
            text = json.dumps(location(p, p, [hour.strftime("%Y-%m-%dT%H:%M")], [p]))
            failed = (n, p) in {(0, 1.0), (1, 3.0)}
            rows.append((10 * n + int(p), hour, p, p, 503 if failed else 200, "made up: busy" if failed else None, None if failed else text))
    replies = spark.createDataFrame(rows, REPLIES)
    requests = spark.createDataFrame(
        [(0, [1.0, 2.0], [1.0, 2.0]), (1, [3.0], [3.0])],
        "batch_id long, req_latitudes array<double>, req_longitudes array<double>",
    )
    store, archive, asked = FactStore(spark, str(tmp_path / "store")), str(tmp_path / "archive"), []

    def ask(again, *some):
        asked.append(some)
        return replay_payloads(again, replies, list(some))

    run_hours(store, archive, hours, lambda *some: replay_payloads(requests, replies, list(some)), together=None)
    found = retry_failed(store, archive, hours, requests, ask, together=None)
    assert sorted((r.fetch_time, r.latitude, r.recovered) for r in found.collect()) == [
        (hours[0], 1.0, False), (hours[0], 2.0, True), (hours[1], 3.0, False),
    ]
    assert asked == [tuple(hours)] and read_archive(spark, archive).count() == 9
    assert store.fact_actual().count() == 7


def retry_failed_rows(store, archive, requests, ask, replies):
    run_hours(store, archive, [HOUR], lambda hour: replay_payloads(requests, replies, [hour]))
    found = retry_failed(store, archive, [HOUR], requests, ask).collect()
    assert all(r.fetch_time == HOUR and r.latitude == r.longitude for r in found)
    return {(r.latitude, r.http_status, r.recovered, r.reason) for r in found}
