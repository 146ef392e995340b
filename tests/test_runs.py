"""Hourly runs over made-up provider replies: whole, stopped, repeated, and failing."""

from __future__ import annotations

import datetime as dt
import io
import json
import urllib.error

import pandas as pd
import pytest
from leadscope.plans import runs
from leadscope.plans.loading import seed_dimension
from leadscope.plans.runs import run_hours, score_new_actuals
from leadscope.plans.store import FactStore
from leadscope.sources.archive import read_archive
from leadscope.sources.fetch import HttpTransport
from leadscope.sources.replay import recorded_hours, replay_payloads
from leadscope.sources.tables import with_file_order

from payloads import location

HOURS = [dt.datetime(2026, 3, 16, hour) for hour in range(3)]


def reply(reply_id, hour, point, temps, status=200, error=None, text=None):
    times = [(HOURS[0] + dt.timedelta(hours=n)).strftime("%Y-%m-%dT%H:%M") for n in range(len(temps))]
    text = text or (json.dumps(location(point, point, times, temps)) if status == 200 else None)
    return (reply_id, HOURS[hour], point, point, status, error, text)


@pytest.fixture(scope="module")
def recorded(spark):
    """Two requests, points 1 and 2 together and 3 alone; at the second hour the first request fails."""
    rows = [reply(10 * hour + int(p), hour, p, [p, p + 1, p + 2 + hour]) for hour in range(3) for p in (1.0, 2.0, 3.0)]
    rows[4] = reply(12, 1, 2.0, [], status=503, error="made up: unavailable")
    rows.append(reply(99, 2, 3.0, [50.0] * 3))  # a second answer for the same request
    schema = "reply_id long, fetch_time timestamp_ntz, req_latitude double, req_longitude double, http_status int, error string, body string"
    requests = spark.createDataFrame(
        [(0, [1.0, 2.0], [1.0, 2.0]), (1, [3.0], [3.0])], "batch_id long, req_latitudes array<double>, req_longitudes array<double>"
    )
    return requests, spark.createDataFrame(rows, schema)


def test_replies_are_put_together_per_request(recorded):
    requests, replies = recorded
    assert recorded_hours(replies) == HOURS
    rows = {(r.fetch_time.hour, r.batch_id): r for r in replay_payloads(requests, replies, HOURS).collect()}
    assert len(rows) == 6
    assert [o["latitude"] for o in json.loads(rows[0, 0].body)] == [1.0, 2.0]
    assert (rows[1, 0].http_status, rows[1, 0].error, rows[1, 0].body) == (503, "made up: unavailable", None)
    assert "50.0" not in rows[2, 1].body and rows[2, 1].file_name == "raw_weather_2026-03-16_02-00_000001.json"
    lost = replay_payloads(requests, replies.where("req_latitude < 3"), HOURS[:1]).where("batch_id = 1").first()
    assert lost.http_status is None and lost.error == "no recorded reply"


def test_a_stopped_run_is_completed_and_none_is_repeated(spark, recorded, tmp_path, monkeypatch):
    requests, replies = recorded
    asked = []

    def fetch(hour):
        asked.append(hour)
        return replay_payloads(requests, replies, [hour])

    def content(store, archive):
        facts = store.facts_output().toPandas().sort_values(["fact", "time", "latitude", "fetch_time"])
        return facts.reset_index(drop=True), sorted(tuple(r) for r in read_archive(spark, archive).select("response_id", "body").collect())

    whole = FactStore(spark, str(tmp_path / "whole"))
    assert run_hours(whole, str(tmp_path / "archive1"), HOURS, fetch) == HOURS
    expected = content(whole, str(tmp_path / "archive1"))
    # Actuals: three at hour 0, only point 3 at hour 1, three at hour 2.
    assert (expected[0]["fact"] == "actual").sum() == 7 and len(expected[1]) == 6
    assert whole.quarantine().count() == 1

    asked.clear()
    store, archive = FactStore(spark, str(tmp_path / "stopped")), str(tmp_path / "archive2")
    load = runs.load_staged

    def stops_at_second(store, staged, load_id):
        if load_id == runs.run_load_id(HOURS[1]):
            raise RuntimeError("made up: stopped")
        return load(store, staged, load_id)

    monkeypatch.setattr(runs, "load_staged", stops_at_second)
    with pytest.raises(RuntimeError, match="stopped"):
        run_hours(store, archive, HOURS, fetch)
    monkeypatch.setattr(runs, "load_staged", load)
    assert run_hours(store, archive, HOURS, fetch) == HOURS[1:]
    assert asked == HOURS  # the archived hour isn't fetched again
    assert run_hours(store, archive, HOURS, fetch) == []
    got = content(store, archive)
    pd.testing.assert_frame_equal(got[0], expected[0])
    assert got[1] == expected[1]


def test_outstanding_runs_are_made_in_one_pass(spark, recorded, tmp_path):
    """Three hours at once give the tables of three runs in turn, each fact tagged with its own run."""
    requests, replies = recorded
    asked, contents = [], []

    def fetch(*hours):
        asked.append(hours)
        return replay_payloads(requests, replies, list(hours))

    for together in (1, None):
        store, archive = FactStore(spark, str(tmp_path / f"store-{together}")), str(tmp_path / f"archive-{together}")
        assert run_hours(store, archive, HOURS, fetch, together) == HOURS
        assert run_hours(store, archive, HOURS, fetch, together) == []
        facts = sorted(map(tuple, store.facts().drop("part_date").collect()), key=str)
        bodies = sorted(tuple(r) for r in read_archive(spark, archive).select("response_id", "body").collect())
        contents.append((facts, bodies, store.quarantine().collect()))
    assert contents[0] == contents[1] and len(contents[0][1]) == 6
    assert asked == [(hour,) for hour in HOURS] + [tuple(HOURS)]


def test_new_actuals_are_scored_by_all_earlier_forecasts(spark, recorded, tmp_path):
    requests, replies = recorded
    config = [("A", "X", 1.0, 1.0, 1.0, 1.0), ("C", "X", 3.0, 3.0, 3.0, 3.0)]
    columns = "city_name string, country string, latitude double, longitude double, req_latitude double, req_longitude double"
    spark.createDataFrame(config, columns).coalesce(1).write.parquet(str(tmp_path / "config"))
    store = FactStore(spark, str(tmp_path / "store"))
    seed_dimension(store, with_file_order(spark.read.parquet(str(tmp_path / "config")), "config_order"))
    run_hours(store, str(tmp_path / "archive"), HOURS, lambda hour: replay_payloads(requests, replies, [hour]))
    rows = {(r.city_name, r.time.hour): (r.versions, r.valid_count, r.error) for r in score_new_actuals(store, HOURS).collect()}
    assert rows == {
        ("A", 0): (0, 0, None),
        ("A", 2): (1, 1, 2.0),
        ("C", 0): (0, 0, None),
        ("C", 1): (1, 1, 0.0),
        ("C", 2): (2, 2, 1.5),
    }


def test_actuals_of_runs_made_together_are_scored(spark, recorded, tmp_path):
    requests, replies = recorded
    scores = []
    for together in (1, None):
        store = FactStore(spark, str(tmp_path / f"store-{together}")).create_missing()
        store.replace_dim(spark.createDataFrame([(1, "C", "X", 3.0, 3.0)], store.dim_cities().schema))
        run_hours(
            store, str(tmp_path / f"archive-{together}"), HOURS, lambda *hours: replay_payloads(requests, replies, list(hours)), together
        )
        scores.append(sorted((r.time.hour, r.versions, r.error) for r in score_new_actuals(store, HOURS).collect()))
    assert scores[0] == scores[1] == [(0, 0, None), (1, 1, 0.0), (2, 2, 1.5)]


def test_http_transport_reports_answers_and_failures(monkeypatch):
    asked = []

    class Answer(io.BytesIO):
        status = 200

    def urlopen(url, timeout):
        asked.append((url, timeout))
        if "latitude=1.0" in url:
            return Answer(b'[{"latitude": 1.0}]')
        if "latitude=2.0" in url:
            raise urllib.error.HTTPError(url, 429, "Too Many Requests", {}, io.BytesIO(b'{"error": true}'))
        raise TimeoutError("made up: timed out")

    monkeypatch.setattr("urllib.request.urlopen", urlopen)
    transport = HttpTransport("https://provider.invalid/forecast", forecast_days=7, timeout=5)
    assert transport([1.0, 4.0], [2.0, 3.0]) == (200, '[{"latitude": 1.0}]', None)
    assert transport([2.0], [2.0]) == (429, '{"error": true}', "HTTPError: 429 Too Many Requests")
    assert transport([3.0], [2.0]) == (None, None, "TimeoutError: made up: timed out")
    url, timeout = asked[0]
    assert timeout == 5 and "latitude=1.0%2C4.0" in url and "forecast_days=7" in url and "temperature_2m" in url
