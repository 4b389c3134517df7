"""Rounding and percentage helpers shared by the audit metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMALS = 4


def round4(c: Column) -> Column:
    """Round half away from zero to four decimals."""
    return F.round(c, DECIMALS)


def pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator rounded to four decimals; 0.0 when the denominator is 0."""
    return F.coalesce(round4(F.try_divide(numerator.cast("double"), denominator) * 100.0), F.lit(0.0))



def zero_or_null(c: Column) -> Column:
    """True when a value is 0 or missing."""
    return F.coalesce(c, F.lit(0)) == 0


def exact_p95(c: Column) -> Column:
    """Exact 95th percentile, interpolating linearly at 0.95 * (n - 1)."""
    return F.percentile(c, F.lit(0.95))
