"""Accuracy reports over forecast pairs.

Every report is a grouped aggregate over pairs and is planned as a partial
aggregate per task, one shuffle of the partial rows, and a final aggregate;
the shuffled volume is bounded by (tasks x groups), not by the pair count.

Means skip pairs with a null temperature while ``samples_count`` counts
every pair, so the count is not the mean's denominator.  Curves carry the
error sum and the count of scored pairs so they can be rolled up exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadscope.functions.labels import degrees_label, title_case_upper
from leadscope.functions.measures import absolute_error, angular_error
from leadscope.operators.ranking import dense_position_rank
from leadscope.schemas import DIRECTIONS


def _abs() -> Column:
    """|actual_temp - predicted_temp|, null when either is null."""
    return absolute_error("actual_temp", "predicted_temp")


def _both() -> Column:
    return F.col("actual_temp").isNotNull() & F.col("predicted_temp").isNotNull()


def lead_day() -> Column:
    """Whole days of lead time: leads 1 to 23 are day 0."""
    return F.floor(F.col("lead_time") / F.lit(24)).cast("bigint")


def _curve_aggs() -> list[Column]:
    return [
        F.avg(_abs()).alias("error"),
        F.count(F.lit(1)).alias("samples_count"),
        F.sum(_abs()).alias("abs_error_sum"),
        F.count(_abs()).alias("valid_count"),
    ]


def accuracy_curve(pairs: DataFrame) -> DataFrame:
    """Mean absolute error and pair count per lead hour, shortest lead first."""
    return (
        pairs.groupBy(F.col("lead_time").alias("how_many_hours_before"))
        .agg(F.avg(_abs()).alias("error"), F.count(F.lit(1)).alias("samples_count"))
        .orderBy("how_many_hours_before")
    )


def mae_by_city_lead(pairs: DataFrame) -> DataFrame:
    """The accuracy curve of every city, with the sums behind each mean."""
    return pairs.groupBy(
        "city_id", "city_name", "country", F.col("lead_time").alias("how_many_hours_before")
    ).agg(*_curve_aggs())


def error_at_lead(curve: DataFrame, lead: int = 24) -> DataFrame:
    """The curve row at exactly ``lead`` hours: zero or one row."""
    return curve.where(F.col("how_many_hours_before") == F.lit(lead))


def mae_by_lead_day(pairs: DataFrame) -> DataFrame:
    """Mean absolute error per whole day of lead (leads 1-23 are day 0)."""
    return (
        pairs.groupBy(lead_day().alias("lead_day"))
        .agg(F.avg(_abs()).alias("error"), F.count(F.lit(1)).alias("samples_count"))
        .orderBy("lead_day")
    )


def kpi_labels(curves: DataFrame, lead: int = 24) -> DataFrame:
    """Dashboard tiles: upper-case name and the error at ``lead`` as text."""
    return curves.where(F.col("how_many_hours_before") == F.lit(lead)).select(
        "city_id",
        title_case_upper("city_name").alias("title"),
        degrees_label("error").alias("error_label"),
        "samples_count",
    )


def country_error(curves: DataFrame, lead: int = 24) -> DataFrame:
    """Error per country at ``lead``, rolled up exactly from city curves."""
    at = curves.where(F.col("how_many_hours_before") == F.lit(lead))
    return at.groupBy("country").agg(
        (F.sum("abs_error_sum") / F.nullif(F.sum("valid_count"), F.lit(0))).alias("error"),
        F.sum("valid_count").cast("bigint").alias("valid_count"),
        F.count("city_id").alias("cities"),
    )


def city_rank(curves: DataFrame, lead: int = 24) -> DataFrame:
    """Cities ranked by error at ``lead``, best first; ties share a rank."""
    at = curves.where(
        (F.col("how_many_hours_before") == F.lit(lead)) & F.col("error").isNotNull()
    ).select("city_id", "city_name", "country", "error", "valid_count")
    # Ranks are joined back by the exact error, so each mean must be computed once.
    ranked = dense_position_rank(at.checkpoint(), "error", "rank")
    return ranked.select("city_id", "city_name", "country", "error", "valid_count", "rank")


def bias_by_lead(pairs: DataFrame) -> DataFrame:
    """Mean signed error (actual minus predicted) per lead hour."""
    signed = F.when(_both(), F.col("actual_temp") - F.col("predicted_temp"))
    return pairs.groupBy("lead_time").agg(
        F.avg(signed).alias("bias"),
        F.count(signed).alias("valid_count"),
        F.count(F.lit(1)).alias("samples_count"),
    )


def rmse_by_lead(pairs: DataFrame) -> DataFrame:
    """Root mean squared error per lead hour."""
    sq = F.pow(F.col("actual_temp") - F.col("predicted_temp"), 2)
    return pairs.groupBy("lead_time").agg(
        F.sqrt(F.avg(sq)).alias("rmse"), F.count(sq).alias("valid_count")
    )


def error_by_hour_of_day(pairs: DataFrame) -> DataFrame:
    """Mean absolute error by UTC hour of day of the target time."""
    return pairs.groupBy(F.hour("time").cast("int").alias("hour")).agg(
        F.avg(_abs()).alias("mae"), F.count(F.lit(1)).alias("samples_count")
    )


def daily_error_trend(pairs: DataFrame) -> DataFrame:
    """Day-ahead (leads 1 to 24) error per target date across all cities."""
    day_ahead = pairs.where((F.col("lead_time") >= 1) & (F.col("lead_time") <= 24) & _both())
    return day_ahead.groupBy(F.to_date("time").alias("target_date")).agg(
        F.avg(_abs()).alias("mae"),
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("city_id").alias("cities"),
    )


def rolling_mae_7d(pairs: DataFrame, lead: int = 24) -> DataFrame:
    """Seven-day trailing error at ``lead`` per city and target date.

    Pairs are first reduced to one row per (city, date) with the error sum
    and count; the trailing window then runs over dates, so a window
    partition holds one row per day of a city's history however many pairs
    the city has.
    """
    scored = pairs.where((F.col("lead_time") == F.lit(lead)) & _both())
    daily = scored.groupBy("city_id", F.to_date("time").alias("target_date")).agg(
        F.sum(_abs()).alias("s"), F.count(F.lit(1)).alias("c")
    )
    day_number = F.unix_date("target_date")
    w = Window.partitionBy("city_id").orderBy(day_number).rangeBetween(-6, 0)
    return daily.select(
        "city_id",
        "target_date",
        (F.sum("s").over(w) / F.sum("c").over(w)).alias("mae_7d"),
        F.sum("c").over(w).cast("bigint").alias("n_7d"),
    )


def worst_forecasts(pairs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest single misses; a distributed top-k, not a full sort."""
    scored = pairs.where(_both()).withColumn("abs_error", _abs())
    return scored.orderBy(
        F.col("abs_error").desc(), "time", "latitude", "longitude", "fetch_time"
    ).limit(k).select(
        "city_id",
        "city_name",
        "time",
        "latitude",
        "longitude",
        "fetch_time",
        "lead_time",
        "actual_temp",
        "predicted_temp",
        "abs_error",
    )


def error_growth_fit(pairs: DataFrame) -> DataFrame:
    """Least-squares line of absolute error against lead hours per city.

    Uses the sufficient statistics (count, means, covariance and variance),
    so each city is one aggregate row however many pairs it has.
    """
    pts = pairs.where(_both()).select("city_id", F.col("lead_time").cast("double").alias("x"), _abs().alias("y"))
    stats = pts.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        (F.min("x") < F.max("x")).alias("spread"),
    )
    # With one distinct lead the variance may still round to just above zero.
    fitted = stats.where("spread")
    slope = F.col("cxy") / F.col("vx")
    return fitted.select(
        "city_id",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        "n",
    )


def error_quantiles_by_lead(pairs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of absolute error per lead.

    ``percentile_approx`` keeps a bounded summary per group (rank error at
    most n / accuracy) and returns values that occur in the data.
    """
    x = _abs()
    scored = pairs.where(_both())
    q = F.percentile_approx(x, [0.5, 0.9, 0.99], accuracy)
    return scored.groupBy("lead_time").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "lead_time",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_distinct_target_hours(pairs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate count of distinct scored target hours per city (HyperLogLog++)."""
    return pairs.groupBy("city_id").agg(
        F.approx_count_distinct("time", rsd).cast("bigint").alias("hours")
    )


def sampled_error_curve(sample: DataFrame, fraction: float) -> DataFrame:
    """Estimate the all-city curve from pairs that are a ``fraction`` of all.

    ``samples_count`` is the number of sampled pairs and ``estimated_pairs``
    scales it back by the fraction.
    """
    return sample.groupBy(F.col("lead_time").alias("how_many_hours_before")).agg(
        F.avg(_abs()).alias("error"),
        F.count(F.lit(1)).alias("samples_count"),
        (F.count(F.lit(1)) / F.lit(fraction)).alias("estimated_pairs"),
        F.lit(fraction).alias("fraction"),
    )


def persistence_skill(pairs: DataFrame, actual: DataFrame) -> DataFrame:
    """Forecast error against a persistence baseline, per lead hour.

    The baseline predicts the actual stored at the pair's place at its
    fetch time.  Skill is 1 - forecast error / baseline error.
    """
    base = actual.select(
        F.col("time").alias("fetch_time"),
        "latitude",
        "longitude",
        F.col("temperature_2m").alias("persistence"),
    )
    joined = pairs.join(base, ["fetch_time", "latitude", "longitude"], "inner").where(
        _both() & F.col("persistence").isNotNull()
    )
    out = joined.groupBy("lead_time").agg(
        F.avg(_abs()).alias("mae_forecast"),
        F.avg(absolute_error("actual_temp", "persistence")).alias("mae_persistence"),
        F.count(F.lit(1)).alias("n"),
    )
    return out.select(
        "lead_time",
        "mae_forecast",
        "mae_persistence",
        F.when(F.col("mae_persistence") != 0, F.lit(1.0) - F.col("mae_forecast") / F.col("mae_persistence")).alias(
            "skill"
        ),
        "n",
    )


def _error_by_measure(mpairs: DataFrame, measures: list[str], group: Column) -> DataFrame:
    """Mean absolute error per measure and ``group``, around the circle for directions.

    All measures are aggregated side by side and made into rows afterwards, so
    pairs aren't multiplied by the number of measures.
    """

    def score(measure: str) -> Column:
        difference = angular_error if measure in DIRECTIONS else absolute_error
        error = difference(f"actual_{measure}", f"forecast_{measure}")
        return F.struct(F.lit(measure).alias("measure"), F.avg(error).alias("mae"), F.count(error).alias("valid_count"))

    name = "_group"
    scores = mpairs.groupBy(group.alias(name)).agg(F.array(*[score(m) for m in measures]).alias("scores"))
    return scores.select(name, F.inline("scores"))


def error_by_measure_lead(mpairs: DataFrame, measures: list[str]) -> DataFrame:
    """Mean absolute error per measure and lead hour over ``measure_pairs`` output."""
    scores = _error_by_measure(mpairs, measures, F.col("lead_time"))
    return scores.select("measure", F.col("_group").alias("lead_time"), "mae", "valid_count")


def error_by_measure_day(mpairs: DataFrame, measures: list[str]) -> DataFrame:
    """Mean absolute error per measure and whole day of lead (leads 1-23 are day 0)."""
    scores = _error_by_measure(mpairs, measures, lead_day())
    return scores.select("measure", F.col("_group").alias("lead_day"), "mae", "valid_count")


def rain_brier_by_lead(mpairs: DataFrame) -> DataFrame:
    """Brier score of precipitation probability per lead hour."""
    p = F.col("forecast_precipitation_probability")
    wet = F.col("actual_precipitation")
    scored = mpairs.where(p.isNotNull() & wet.isNotNull()).select(
        "lead_time", (p / F.lit(100.0)).alias("p"), (wet > 0).cast("double").alias("o")
    )
    return scored.groupBy("lead_time").agg(
        F.avg(F.pow(F.col("p") - F.col("o"), 2)).alias("brier"),
        F.count(F.lit(1)).alias("n"),
        F.avg("o").alias("observed_rate"),
    )


def rain_reliability(mpairs: DataFrame) -> DataFrame:
    """Observed precipitation frequency per forecast probability band of 10 %."""
    p = F.col("forecast_precipitation_probability")
    wet = F.col("actual_precipitation")
    band = F.least(F.floor(p / F.lit(10.0)), F.lit(9)).cast("int")
    scored = mpairs.where(p.isNotNull() & wet.isNotNull()).select(
        band.alias("band"), (p / F.lit(100.0)).alias("p"), (wet > 0).cast("double").alias("o")
    )
    return scored.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("p").alias("mean_forecast"),
        F.avg("o").alias("observed_freq"),
    )


def wind_direction_error(mpairs: DataFrame) -> DataFrame:
    """Mean angular error of the 10 m wind direction per lead hour."""
    a, f = F.col("actual_wind_direction_10m"), F.col("forecast_wind_direction_10m")
    scored = mpairs.where(a.isNotNull() & f.isNotNull())
    return scored.groupBy("lead_time").agg(
        F.avg(angular_error(a, f)).alias("mean_angle_error"), F.count(F.lit(1)).alias("n")
    )
