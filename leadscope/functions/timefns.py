"""Column functions for the two time axes.

All timestamps are zone-less UTC wall-clock hours (``timestamp_ntz``).  They are
never cast to a zoned timestamp, so nothing here depends on the session's time
zone or its clock changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fetch stamp written into archived file names: YYYY-MM-DD_HH-MM.
STAMP_PATTERN = r"(\d{4})-(\d{2})-(\d{2})_(\d{2})-(\d{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fetch_time_from_name(name: Column | str) -> Column:
    """Fetch time parsed from the first YYYY-MM-DD_HH-MM stamp in a file name.

    Minutes are kept.  Names without a valid stamp give null.
    """
    name = _col(name)
    parts = [F.regexp_extract(name, STAMP_PATTERN, i).try_cast("int") for i in range(1, 6)]
    return F.try_make_timestamp_ntz(*parts, F.lit(0))


def floor_hour(ts: Column | str) -> Column:
    """Truncate a zone-less timestamp to its whole hour, staying zone-less."""
    ts = _col(ts)
    past = F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), F.date_part(F.lit("SECOND"), ts))
    return ts - past


def format_fetch_stamp(ts: Column | str) -> Column:
    """Render a fetch hour as the YYYY-MM-DD_HH-MM stamp used in file names."""
    return F.translate(F.substring(_col(ts).cast("string"), 1, 16), " :", "_-")


def parse_target_time(text: Column | str) -> Column:
    """Parse a provider time entry such as ``2026-03-05T07:00``; invalid gives null."""
    return _col(text).try_cast("timestamp_ntz")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 on the same zone-less clock."""
    ts = _col(ts)
    minutes = F.unix_date(ts.cast("date")).cast("bigint") * 1440 + F.hour(ts) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00 on the same zone-less clock."""
    return F.floor(epoch_micros(ts) / 1_000_000)


def lead_hours(fetch_time: Column | str, time: Column | str) -> Column:
    """Signed whole hours from fetch to target, truncated toward zero."""
    return (_col(time) - _col(fetch_time)).cast("interval hour").cast("bigint")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Fractional minutes from ``start`` to ``end``."""
    return (epoch_micros(end) - epoch_micros(start)).cast("double") / F.lit(60_000_000.0)


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    """Shift a zone-less timestamp by a whole number of hours."""
    h = hours if isinstance(hours, Column) else F.lit(hours)
    return _col(ts) + F.make_dt_interval(F.lit(0), h.cast("int"))
