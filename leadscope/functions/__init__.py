"""Scalar column functions: time axes, measures, errors and labels."""

from leadscope.functions.labels import degrees_label, title_case_upper
from leadscope.functions.measures import (
    absolute_error,
    angular_error,
    both_present,
    clamp,
    nan_to_null,
    signed_error,
)
from leadscope.functions.timefns import (
    add_hours,
    fetch_time_from_name,
    floor_hour,
    format_fetch_stamp,
    lead_hours,
    minutes_between,
    parse_target_time,
)

__all__ = [
    "absolute_error",
    "add_hours",
    "angular_error",
    "both_present",
    "clamp",
    "degrees_label",
    "fetch_time_from_name",
    "floor_hour",
    "format_fetch_stamp",
    "lead_hours",
    "minutes_between",
    "nan_to_null",
    "parse_target_time",
    "signed_error",
    "title_case_upper",
]
