"""Column functions on measure values and prediction errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Treat NaN as a missing value."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def clamp(c: Column | str, lower: float, upper: float) -> Column:
    """Clamp into [lower, upper]; null stays null (no row is dropped)."""
    c = _col(c)
    return (
        F.when(c < F.lit(lower), F.lit(lower))
        .when(c > F.lit(upper), F.lit(upper))
        .otherwise(c)
    )


def signed_error(actual: Column | str, predicted: Column | str) -> Column:
    """Actual minus predicted: positive when the forecast was too cold."""
    return _col(actual) - _col(predicted)


def absolute_error(actual: Column | str, predicted: Column | str) -> Column:
    return F.abs(_col(actual) - _col(predicted))


def angular_error(a: Column | str, f: Column | str) -> Column:
    """Smallest angle between two directions in degrees, 0 to 180."""
    d = F.abs(_col(a) - _col(f)) % F.lit(360.0)
    return F.least(d, F.lit(360.0) - d)


def both_present(a: Column | str, b: Column | str) -> Column:
    return _col(a).isNotNull() & _col(b).isNotNull()
