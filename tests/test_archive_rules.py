"""Time arithmetic in any session zone, whole-body JSON, repeatable archives and fetch ids.

All responses and stamps here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from payloads import body, dim_frame, location, raw_frame, response
from pyspark.sql import functions as F

from leadscope.functions import timefns
from leadscope.operators.accuracy import error_growth_fit
from leadscope.plans.archive import facts_from_raw, pairs_from_raw
from leadscope.sources.archive import append_to_archive, write_dated_bodies
from leadscope.sources.fetch import fetch_payloads, response_rows
from leadscope.sources.payloads import decode_responses


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Europe/Warsaw"])
def test_time_functions_ignore_the_session_zone(spark, zone):
    # Both zones change their clocks in the night of one of these dates.
    rows = [
        (dt.datetime(2026, 3, 8, 1, 30), dt.datetime(2026, 3, 8, 4)),
        (dt.datetime(2026, 3, 29, 3), dt.datetime(2026, 3, 29, 2)),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
        got = times.select(
            timefns.lead_hours("a", "b"),
            timefns.floor_hour("a").cast("string"),
            timefns.add_hours("a", 1).cast("string"),
            timefns.minutes_between("a", "b"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(row) for row in got] == [
        (2, "2026-03-08 01:00:00", "2026-03-08 02:30:00", 150.0),
        (-1, "2026-03-29 03:00:00", "2026-03-29 04:00:00", -60.0),
    ]


def test_a_body_must_be_json_as_a_whole(spark):
    good = body([location(1.0, 2.0, ["2026-03-05T07:00"], [1.0])])
    texts = {
        good: None,
        good[1:-1]: None,
        f" {good}\n": None,
        f"{good}<html>cut": "unparseable",
        good + "}": "unparseable",
        good[:50]: "unparseable",
        f"{good[1:-1]},{good[1:-1]}": "unparseable",
        f'{good},"x":1': "unparseable",
        f'{good},"x":[1]': "unparseable",
        f'{good[1:-1]}],"x":[1': "unparseable",
        f'{good[1:-1]}],"x":[{{}}': "unparseable",
        good.replace("1.0]", "NaN]"): None,
        "[1,2]": "no_locations",
        "[]": "no_locations",
    }
    raw = raw_frame(spark, [response(n, "2026-03-05_07-00", text=text) for n, text in enumerate(texts)])
    reasons = decode_responses(raw).orderBy("response_id").select("reason").collect()
    assert [row[0] for row in reasons] == list(texts.values())


def test_archiving_twice_equals_once_without_a_stamp(spark, tmp_path):
    row = response(1, "2026-03-05_07-00", text="[]")
    raw = raw_frame(spark, [row, (2, "no_stamp.json", *row[2:])])
    for _ in range(2):
        archived = append_to_archive(spark, raw, str(tmp_path / "raw"))
        dated = write_dated_bodies(spark, raw, str(tmp_path / "dated"))
    assert archived.count() == 2
    assert dated.count() == 2


def test_every_fetched_hour_reaches_the_archive_and_the_facts(spark, tmp_path):
    cities = spark.createDataFrame([(1.0, 2.0)], "req_latitude double, req_longitude double")
    answer = body([location(1.0, 2.0, [f"2026-03-05T0{hour}:00" for hour in (7, 8, 9)], [1.0, 2.0, 3.0])])

    def provider(latitudes, longitudes):
        return 200, answer, None

    for hour in (7, 8, 9):
        fetched = fetch_payloads(cities, provider, dt.datetime(2026, 3, 5, hour))
        archived = append_to_archive(spark, response_rows(fetched), str(tmp_path / "hours"))
    assert archived.count() == archived.select("response_id").distinct().count() == 3
    facts = facts_from_raw(archived.drop("fetch_date"))
    assert {row["fact"]: row["count"] for row in facts.groupBy("fact").count().collect()} == {"actual": 3, "forecast": 6}


def test_wanted_leads_only_narrow_the_pairs(spark):
    times = [f"2026-03-05T{hour:02d}:00" for hour in range(7, 12)]
    rows = [
        response(n, f"2026-03-05_{hour:02d}-00", [location(1.0, 2.0, times, [float(n + t) for t in range(5)])])
        for n, hour in enumerate(range(7, 12))
    ]
    raw, dim = raw_frame(spark, rows), dim_frame(spark, [(1, "Oslo", "Norway", 2.0, 1.0)])
    every = pairs_from_raw(raw, dim, ["temperature_2m"])
    some = pairs_from_raw(raw, dim, ["temperature_2m"], leads=(2, 3))
    assert some.count() == 5
    assert some.exceptAll(every.where("lead_time between 2 and 3")).isEmpty()


def test_a_city_with_one_lead_has_no_slope(spark):
    pairs = spark.range(7).select(
        F.lit(1).alias("city_id"), F.lit(1).alias("lead_time"), (F.col("id") / 10).alias("actual_temp"), F.lit(0.3).alias("predicted_temp")
    )
    assert error_growth_fit(pairs).isEmpty()
