"""Totals that skip missing values, in arrays and across rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(values: Column) -> Column:
    """Left-to-right sum of an array, skipping nulls (only nulls give 0)."""
    return F.aggregate(values, F.lit(-0.0), lambda total, value: total + F.coalesce(value, F.lit(0.0)))


def sum_skip_nan(column: Column) -> Column:
    """Aggregate sum skipping NaN values; an empty sum is 0."""
    return F.coalesce(F.sum(F.nanvl(column, F.lit(0.0))), F.lit(0.0))
