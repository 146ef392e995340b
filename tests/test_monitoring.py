"""Checks on the archive.  All responses here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from payloads import hours, location, raw_frame, response

from leadscope.plans import inspection

STAMP = "2026-03-05_06-00"


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("archive"))
    body = [location(1.0, 2.0, hours("2026-03-05", 6, 7), [1.0, 2.0])]
    other = [location(1.0, 2.0, hours("2026-03-05", 6, 7), [1.0, 3.0])]
    late = dt.datetime(2026, 3, 5, 9, 30)
    rows = [
        response(1, STAMP, body),
        response(2, STAMP, other, arrival=late),
        response(3, STAMP, body, req=(5.0, 5.0)),
        response(4, STAMP, status=502, req=(5.0, 5.0)),
        response(5, STAMP, status=None, error="timeout"),
    ]
    raw_frame(spark, rows).write.parquet(f"{folder}/raw_responses.parquet")
    return folder


def test_failures_delays_and_refetches(spark, archive):
    day = dt.date(2026, 3, 5)
    assert set(map(tuple, inspection.fetch_failures(spark, archive).collect())) == {(day, 502, 1), (day, None, 1)}
    (late,) = inspection.late_arrivals(spark, archive).collect()
    assert (late.response_id, late.delay_minutes) == (2, 210)
    (refetched,) = inspection.refetch_conflicts(spark, archive).collect()
    assert (refetched.req_latitude, refetched.responses, refetched.distinct_bodies, refetched.first_response_id) == (0.0, 2, 2, 1)


@pytest.mark.parametrize("query", [inspection.fetch_failures, inspection.late_arrivals])
def test_bodies_are_not_read_for_their_stamps(spark, archive, query):
    plan = query(spark, archive)._jdf.queryExecution().executedPlan().toString()
    assert "from_json" not in plan and "body" not in plan.split("ReadSchema:")[1].split(">")[0]
