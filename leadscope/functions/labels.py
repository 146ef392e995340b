"""Display formatting for dashboard tiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def degrees_label(error: Column | str) -> Column:
    """Error written to one decimal with the degree unit, e.g. ``0.2°C``.

    ``format_number`` rounds the exact binary value of the double half to
    even, so 0.25 gives 0.2 and 0.35 (stored as 0.34999...) gives 0.3.
    Grouping separators are removed for values of a thousand or more.
    Null stays null.
    """
    text = F.regexp_replace(F.format_number(_col(error).cast("double"), 1), ",", "")
    return F.concat(text, F.lit("°C"))


def title_case_upper(name: Column | str) -> Column:
    """City name in upper case (full Unicode case mapping)."""
    return F.upper(_col(name))
