"""Work that is done once, or only for the rows that need it.  All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from payloads import dim_frame, hours, location, raw_frame, response
from pyspark.sql import functions as F

from leadscope.operators import series
from leadscope.operators.facts import pick_first_arrivals
from leadscope.operators.cleaning import hourly_rows
from leadscope.plans import archive_jobs, inspection, loading
from leadscope.plans.store import FactStore
from leadscope.schemas import FACT_COLUMNS, MEASURES
from leadscope.sources.archive import append_to_archive
from leadscope.sources.payloads import decode_responses
from leadscope.streaming.jobs import streaming_error_curve

NOON = dt.datetime(2026, 3, 9, 12)


def fetched(rid, place, temps, day="2026-03-05", arrival=NOON):
    return response(rid, f"{day}_00-00", [location(*place, hours(day, 0, len(temps) - 1), temps)], arrival=arrival)


def counted(df, column, seen):
    """``df``, with every row noted in ``seen`` each time it is computed."""

    def note(value):
        seen.add(1)
        return value

    return df.withColumn(column, F.udf(note, "double")(column))


def test_only_forecasts_that_were_fetched_again_compete(spark, monkeypatch):
    raw = raw_frame(spark, [
        fetched(1, (1.0, 2.0), [1.0, 2.0, 3.0]), fetched(2, (1.0, 2.0), [4.0, 5.0], arrival=NOON - dt.timedelta(hours=1)),
        fetched(3, (5.0, 6.0), [7.0] * 6), fetched(4, (8.0, 9.0), [8.0] * 6, day="2026-03-06"),
    ])
    rows = loading.stage_responses(raw).rows.where("position is not null")
    competing = []
    monkeypatch.setattr(loading, "pick_first_arrivals", lambda some, **how: competing.append(some.count()) or pick_first_arrivals(some, **how))
    for latest in (False, True):
        found, expected = (
            sorted(map(tuple, df.select("fact", *FACT_COLUMNS, "response_id").collect()), key=str)
            for df in (loading.staged_winners(rows, latest), pick_first_arrivals(rows, latest_wins=latest))
        )
        assert found == expected and len(found) == 15
    # Four actuals, and three forecasts of the place that was fetched twice.
    assert competing == [7, 7]


def test_a_response_delivered_twice_in_a_batch_is_stored_once(spark, tmp_path, monkeypatch):
    row = fetched(1, (1.0, 2.0), [1.0, 2.0, 3.0])
    store = FactStore(spark, str(tmp_path))
    competing = []
    monkeypatch.setattr(loading, "pick_first_arrivals", lambda some, **how: competing.append(some.count()) or pick_first_arrivals(some, **how))
    loading.load_responses(store, raw_frame(spark, [row, row, fetched(2, (5.0, 6.0), [1.0] * 9)]))
    assert store.facts().count() == 12 and competing == [7]


def test_the_archive_has_few_files_per_date(spark, tmp_path):
    raw = raw_frame(spark, [fetched(n, (1.0, n), [1.0], day=f"2026-03-{5 + n % 2:02d}") for n in range(40)])
    archive = append_to_archive(spark, raw.repartition(8), str(tmp_path))
    assert archive.count() == 40 and len(archive.inputFiles()) == 2


def test_a_stream_over_one_delivery_updates_the_curve_once(spark, tmp_path):
    # All describe the second day; every other response was fetched a day before.
    target = hours("2026-03-06", 0, 3)
    rows = [response(n, f"2026-03-{6 - n % 2:02d}_00-00", [location(1.0, 2.0, target, [float(n)] * 4)], arrival=NOON) for n in range(16)]
    append_to_archive(spark, raw_frame(spark, rows).repartition(8), f"{tmp_path}/archive")
    store = FactStore(spark, f"{tmp_path}/store").create_missing()
    store.replace_dim(dim_frame(spark, [(1, "A", "X", 2.0, 1.0)]))
    curve = streaming_error_curve(spark, f"{tmp_path}/archive", store, f"{tmp_path}/checkpoint", files_per_batch=2)
    assert [(r.how_many_hours_before, r.samples_count, r.error) for r in curve.collect()] == [(24, 1, 1.0)]
    assert store.place_curve_table._manifest().count() == 1


def test_bias_correction_computes_pairs_once(spark, monkeypatch):
    start = dt.datetime(2026, 3, 1)
    pairs = spark.createDataFrame(
        [(start + dt.timedelta(hours=n), n % 40 + 1, 2.0 * n, float(n)) for n in range(100)],
        "time timestamp_ntz, lead_time long, actual_temp double, predicted_temp double",
    )
    seen = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(inspection, "archive_pairs", lambda *_: counted(pairs, "predicted_temp", seen))
    rows = inspection.bias_correction_model(spark, "made-up").collect()
    assert {round(r.b, 9) for r in rows} == {2.0} and sum(r.n_train + r.n_test for r in rows) == 100
    assert seen.value == 100


def test_gaps_are_filled_from_the_rows_beside_them(spark):
    temps = [1.0, 2.0, None, None, 5.0, 6.0, 7.0, 8.0, None]
    rows = [(1, 1.0, 2.0, NOON + dt.timedelta(hours=n), t, 0.0) for n, t in enumerate(temps)]
    clean = spark.createDataFrame(
        rows, f"response_id long, latitude double, longitude double, time timestamp_ntz, {MEASURES[0]} double, {MEASURES[1]} double"
    )
    needed = series.beside_gaps(clean, MEASURES[:2])
    assert sorted(r.time.hour - 12 for r in needed.collect()) == [1, 2, 3, 4, 7, 8]
    filled = {r.time.hour - 12: (r.value, r.filled) for r in series.handle_missing(clean, MEASURES[:2]).collect()}
    assert filled == {2: (3.0, True), 3: (4.0, True), 8: (None, False)}


def test_small_load_is_parsed_by_several_tasks(spark, tmp_path, monkeypatch):
    raw = raw_frame(spark, [fetched(rid, (float(rid), 2.0), [1.0, 2.0]) for rid in range(20)]).coalesce(1)
    tasks, stage = [], loading.stage_responses
    monkeypatch.setattr(
        loading, "stage_responses", lambda some: tasks.append(some.select(F.spark_partition_id()).distinct().count()) or stage(some)
    )
    assert loading.load_responses(FactStore(spark, f"{tmp_path}/few"), raw).count() == 40
    monkeypatch.setattr(loading, "SMALL_LOAD", 19)
    assert loading.load_responses(FactStore(spark, f"{tmp_path}/many"), raw).count() == 40
    assert tasks[0] > 1 and tasks[1] == 1


def test_time_entries_are_parsed_once(spark):
    twice = [
        location(1.0, 2.0, hours("2026-03-05", 0, 2), [1.0, 2.0, 3.0], rain=...),
        location(5.0, 6.0, [], []),
        location(1.0, 2.0, hours("2026-03-05", 1, 3), [7.0, 8.0, 9.0]),
    ]
    rows = hourly_rows(decode_responses(raw_frame(spark, [response(1, "2026-03-05_00-00", twice), fetched(2, (3.0, 4.0), [5.0])])))
    found = [(r.response_id, r.latitude, r.time.hour, r.temperature_2m, r.rain, r.lead_time) for r in rows.collect()]
    assert sorted(found, key=lambda r: r[:3]) == [
        (1, 1.0, 0, 1.0, None, 0), (1, 1.0, 1, 2.0, None, 1), (1, 1.0, 2, 3.0, None, 2), (1, 1.0, 3, 9.0, 1.0, 3), (2, 3.0, 0, 5.0, 1.0, 0),
    ]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("as timestamp_ntz)") == 1


def test_streamed_archive_keeps_rival_responses_in_one_file(spark, tmp_path, monkeypatch):
    rows = [fetched(rid, (float(rid % 10), 2.0), [float(rid)] * 24) for rid in range(40)]
    raw = raw_frame(spark, rows).withColumn("req_latitude", F.pmod("response_id", F.lit(10)).cast("double")).repartition(4, "response_id")
    monkeypatch.setattr(archive_jobs, "read_raw_responses", lambda *_: raw)
    # Small enough for this archive to be split as a large one would be.
    sizes = {f"spark.sql.adaptive.{name}": "1k" for name in ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")}
    before = {name: spark.conf.get(name) for name in sizes}
    try:
        for name, size in sizes.items():
            spark.conf.set(name, size)
        _, archive = archive_jobs._prepared(spark, str(tmp_path), "rivals")
    finally:
        for name, size in before.items():
            spark.conf.set(name, size)
    files = spark.read.parquet(archive).withColumn("file", F.input_file_name())
    assert files.count() == 40 and files.select("file").distinct().count() > 1
    assert files.groupBy("req_latitude").agg(F.countDistinct("file").alias("n")).where("n > 1").isEmpty()


def test_rows_of_new_days_are_not_compared_with_stored_ones(spark, tmp_path, monkeypatch):
    store, compared, keys_in = FactStore(spark, f"{tmp_path}/store").create_missing(), [], FactStore.stored_keys_in
    monkeypatch.setattr(FactStore, "stored_keys_in", lambda self, parts: compared.append(1) or keys_in(self, parts))
    first, second = fetched(1, (1.0, 2.0), [1.0, 2.0]), fetched(2, (1.0, 2.0), [3.0, 4.0, 5.0], day="2026-03-06")
    again = fetched(3, (1.0, 2.0), [6.0, 7.0, 8.0], arrival=NOON + dt.timedelta(hours=1))
    third = fetched(4, (1.0, 2.0), [9.0], day="2026-03-07")
    for load, (rows, merge) in enumerate([([first], False), ([second], True), ([again, third], True)]):
        assert not compared
        loading.load_staged(store, loading.stage_responses(raw_frame(spark, rows)), f"load-{load}", merge=merge)
    assert compared
    assert sorted(r.temperature_2m for r in store.facts().collect()) == [1.0, 2.0, 3.0, 4.0, 5.0, 8.0, 9.0]
