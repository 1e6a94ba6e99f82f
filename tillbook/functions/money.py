"""Arithmetic on monetary amounts, which the tills store as doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

CURRENCY = "IDR"

# Absolute tolerance within which two amounts are considered equal.
TOLERANCE = 0.001

# A sum this small relative to the magnitude of its terms is floating-point error.
_CANCELLATION_EPSILON = 1e-13


def coalesce_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the column, returning 0 instead of null when there are no non-null values."""
    return coalesce_zero(F.sum(amount))


def net_sum(weight: Column | str) -> Column:
    """Sum the column, returning exactly 0 when the terms cancel out.

    A sale and its reversal may leave a residual such as 1e-12, depending on summation order.
    Dividing by that residual would massively inflate the allocated shares.
    """
    nets_to_zero = F.abs(F.sum(weight)) <= F.sum(F.abs(weight)) * _CANCELLATION_EPSILON
    return when(nets_to_zero, 0.0).otherwise(F.sum(weight))


def is_material(difference: Column | str) -> Column:
    """Return whether the absolute difference exceeds ``TOLERANCE``."""
    return F.abs(difference) > TOLERANCE


def round_to_cents(amount: Column | str) -> Column:
    """Round to two decimal places, with ties rounded away from zero.

    The inner rounding removes floating-point summation error, so half cents round the same way
    regardless of partitioning.
    """
    return F.round(F.round(amount, 8), 2)
