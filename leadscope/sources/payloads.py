"""Decoding of archived provider responses.

A response body is parsed once, per row, with a declared schema bound by
field name (``from_json``); a single location object is accepted as a list
of one.  All per-response checks are array expressions on that one row, so
decoding never shuffles: its cost grows linearly with the archive and each
task only holds the responses of its own split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadscope.functions.timefns import fetch_time_from_name, parse_target_time
from leadscope.schemas import MEASURES, PAYLOAD_SCHEMA, RAW_COLUMNS


BODY_SCHEMA = T.StructType([T.StructField("all", PAYLOAD_SCHEMA), T.StructField("end", T.IntegerType())])


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def _with_times(hourly: Column) -> Column:
    """The ``hourly`` field with its time entries parsed; an invalid entry is null."""
    return hourly.withField("time", F.transform(hourly["time"], parse_target_time))


def _located(parsed: Column) -> Column:
    """Location objects that carry an ``hourly`` field, with their list index."""
    indexed = F.transform(
        parsed,
        lambda o, i: F.struct(
            i.alias("position"),
            o["latitude"].alias("latitude"),
            o["longitude"].alias("longitude"),
            _with_times(o["hourly"]).alias("hourly"),
        ),
    )
    return F.filter(indexed, lambda o: o["hourly"].isNotNull())


def _bad_time(located: Column) -> Column:
    return F.exists(
        located,
        lambda o: o["hourly"]["time"].isNull() | F.exists(o["hourly"]["time"], lambda t: t.isNull()),
    )


def _unequal_lengths(located: Column) -> Column:
    return F.exists(
        located,
        lambda o: _any(
            [
                o["hourly"][m].isNotNull() & (F.size(o["hourly"][m]) != F.size(o["hourly"]["time"]))
                for m in MEASURES
            ]
        ),
    )


def _hour_count(located: Column) -> Column:
    return F.aggregate(located, F.lit(0), lambda acc, o: acc + F.size(o["hourly"]["time"]))


def _is_object() -> Column:
    return F.ltrim("body", F.lit(" \t\n\x0b\f\r")).startswith("{")


def _whole_body() -> Column:
    """The body as a field of an object, always as a list, with a field after it.

    A parser stops after the first value of a text.  Here it must reach ``end``,
    so a body that is cut off or has other text after its value is invalid.
    """
    return F.when(_is_object(), F.concat(F.lit('{"all":['), "body", F.lit('],"end":0}'))).otherwise(
        F.concat(F.lit('{"all":'), "body", F.lit(',"end":0}'))
    )


def _is_one_value(parsed: Column) -> Column:
    """Whether a body that is valid inside :func:`_whole_body` is a single value by itself.

    Several values after each other can close the list or add fields to the
    object around them.  Only bodies that end or go on after a list like that are
    parsed again, as the first of two values in a list.
    """
    end = F.when(_is_object(), F.lit("}")).otherwise(F.lit("]"))
    doubtful = ~F.rtrim("body").endswith(end) | F.col("body").rlike(r"[}\[\]]\s*\]\s*,")
    alone = F.size(F.from_json(F.concat(F.lit("["), "body", F.lit(",0]")), "array<variant>")) == 2
    return (~_is_object() | (F.size(parsed) == 1)) & F.when(doubtful, F.coalesce(alone, F.lit(False))).otherwise(True)


def decode_responses(raw: DataFrame) -> DataFrame:
    """Parse each response and decide whether it loads.

    Adds ``fetch_time`` (from the stamp in ``file_name``), ``locations``
    (location objects with an ``hourly`` field and their 0-based list
    ``position``) and ``reason``: null when the response loads rows, else
    the first of request_failed, unparseable, no_locations, bad_time,
    unequal_lengths, bad_stamp that applies.
    """
    status_ok = F.col("http_status") == 200
    # The body is parsed inside a one-row generator.  Its output is a new
    # column, so filters on parsed fields stop above it instead of being
    # pushed into the scan with the parse copied into every condition.
    parsed_once = F.inline(
        F.array(F.struct(F.when(status_ok, F.from_json(_whole_body(), BODY_SCHEMA)).alias("_body")))
    )
    parsed = F.when(F.col("_body.end").isNotNull(), F.col("_body.all"))
    step = raw.select(
        *RAW_COLUMNS,
        fetch_time_from_name("file_name").alias("fetch_time"),
        parsed_once,
    ).select(
        *RAW_COLUMNS,
        "fetch_time",
        parsed.isNotNull().alias("_is_parsed"),
        F.when(parsed.isNotNull(), ~_is_one_value(parsed)).alias("_is_more"),
        _located(parsed).alias("locations"),
    )
    loc = F.col("locations")
    # Valid JSON that isn't made of location objects; looked at only where the schema found nothing.
    other_json = F.try_variant_get(F.try_parse_json(_whole_body()), "$.end", "int")
    reason = (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("request_failed"))
        .when(F.col("_is_more"), F.lit("unparseable"))
        .when(~F.col("_is_parsed") & other_json.isNotNull(), F.lit("no_locations"))
        .when(~F.col("_is_parsed"), F.lit("unparseable"))
        .when(F.size(loc) == 0, F.lit("no_locations"))
        .when(_bad_time(loc), F.lit("bad_time"))
        .when(_unequal_lengths(loc), F.lit("unequal_lengths"))
        .when(_hour_count(loc) == 0, F.lit("no_locations"))
        .when(F.col("fetch_time").isNull(), F.lit("bad_stamp"))
    )
    return step.select(*RAW_COLUMNS, "fetch_time", "locations", reason.alias("reason"))


def echoed_points(replies: DataFrame) -> DataFrame:
    """The grid point that each successful reply says it is for.

    Adds ``latitude`` and ``longitude`` to replies whose body is a single location object
    that has both; other replies drop out.
    """
    point = "struct<all: array<struct<latitude: double, longitude: double>>, end: int>"
    answered = replies.where((F.col("http_status") == 200) & _is_object())
    parsed = answered.select("*", F.inline(F.array(F.struct(F.from_json(_whole_body(), point).alias("_body")))))
    alone = parsed.where(F.col("_body.end").isNotNull() & _is_one_value(F.col("_body.all")))
    echo = F.col("_body.all")[0]
    found = alone.select(*replies.columns, echo["latitude"].alias("latitude"), echo["longitude"].alias("longitude"))
    return found.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def read_payloads(raw: DataFrame) -> DataFrame:
    """One row per decoded location object with an ``hourly`` field.

    Covers responses with status 200 whose body is a list of objects or one
    object; empty lists, unparseable bodies and other statuses give no rows.
    ``n_hours`` counts the entries of ``hourly.time`` and
    ``measures_present`` the measure fields present and not null.
    """
    reason = F.coalesce("reason", F.lit(""))
    decoded = decode_responses(raw).where((F.col("http_status") == 200) & (reason != "unparseable"))
    objs = decoded.select("response_id", "fetch_time", F.inline("locations"))
    present = reduce(
        lambda a, b: a + b,
        [F.col(f"hourly.{m}").isNotNull().cast("int") for m in MEASURES],
    )
    return objs.select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        "fetch_time",
        "latitude",
        "longitude",
        F.coalesce(F.size("hourly.time"), F.lit(0)).cast("int").alias("n_hours"),
        present.cast("int").alias("measures_present"),
    )
