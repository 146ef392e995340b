"""Reports over the stored tables against those over the archive."""

from __future__ import annotations

import datetime as dt

from leadscope.plans import reports, stored_reports
from leadscope.plans.loading import load_responses
from leadscope.plans.store import FactStore
from leadscope.sources.tables import read_dim_cities

from payloads import dim_frame, hours, location, raw_frame, response


def test_pages_show_the_curves_of_the_archive(spark, odd):
    pages = stored_reports.dashboard_from_store(spark, odd, lead=6).collect()
    names = {row.city_name for row in pages}
    assert names and all(row.title == row.city_name.upper() for row in pages)
    for name in sorted(names)[:2]:
        curve = {row.how_many_hours_before: (row.error, row.samples_count) for row in reports.accuracy_curve(spark, odd, name).collect()}
        page = {row.how_many_hours_before: row for row in pages if row.city_name == name}
        assert page.keys() == curve.keys()
        for lead, (error, samples) in curve.items():
            assert page[lead].samples_count == samples
            assert page[lead].error == error or abs(page[lead].error - error) < 1e-9
        headline = curve.get(6, (None, None))
        assert {row.headline_samples for row in page.values()} == {headline[1]}
    named = read_dim_cities(spark, odd).where("city_name is not null").select("city_name").distinct().count()
    assert len(names) <= named


def test_outlook_takes_the_newest_forecast_and_the_record_at_its_lead(spark, tmp_path):
    day = "2026-03-05"
    rows = [
        response(n + 1, f"{day}_0{n}-00", [location(1.0, 2.0, hours(day, n, 4), [10.0 + n * n] * (5 - n))]) for n in range(3)
    ]
    # Another place was last fetched at 00:00, so its forecasts have longer leads and no record.
    rows.append(response(9, f"{day}_00-00", [location(5.0, 6.0, hours(day, 0, 3), [1.0, 2.0, 3.0, None])]))
    store = FactStore(spark, str(tmp_path))
    load_responses(store, raw_frame(spark, rows))
    store.replace_dim(dim_frame(spark, [(1, "A", "X", 2.0, 1.0), (2, "B", "X", 6.0, 5.0), (3, "C", "X", 7.0, 7.0)]))
    at = [dt.datetime(2026, 3, 5, hour) for hour in range(5)]
    # Errors of A at lead 1: |11-10| and |14-11|; at lead 2: |14-10|.
    assert sorted(map(tuple, stored_reports.outlook(store).collect())) == [
        (1, at[3], "A", "X", at[2], 1, 14.0, 2.0, 2),
        (1, at[4], "A", "X", at[2], 2, 14.0, 4.0, 1),
        (2, at[3], "B", "X", at[0], 3, None, None, 0),
    ]
