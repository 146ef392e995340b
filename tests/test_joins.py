"""Joins with a dimension, one key of which holds most of the rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from leadscope.operators.joins import join_dimension


def test_a_busy_key_is_spread_over_tasks_beyond_the_broadcast_bound(spark, monkeypatch):
    rows = spark.range(5000).select(F.when(F.col("id") % 10 == 0, F.col("id") % 7).otherwise(3).alias("place"), F.col("id").alias("time"))
    names = spark.createDataFrame([(n, f"n{n}") for n in range(6)] + [(3, "same place"), (None, "nowhere")], "place long, name string")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        small = join_dimension(rows, names, ["place"], "time")
        large = join_dimension(rows, names, ["place"], "time", max_rows=0)
        assert large.columns == small.columns
        assert large.count() == small.count() and large.exceptAll(small).isEmpty()
        per_task = [r["count"] for r in large.where("name = 'n3'").groupBy(F.spark_partition_id()).count().collect()]
        assert len(per_task) > 1 and max(per_task) < 0.75 * sum(per_task)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
