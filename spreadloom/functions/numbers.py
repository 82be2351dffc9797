"""Numeric helpers for missing values, floating-point error and display rounding."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when

EPSILON = 1e-9


def null_if_not_finite(value: Column) -> Column:
    """Replace NaN and infinities with null. Spark sorts NaN highest, so ``max`` would return it."""
    return when(F.abs(value) < math.inf, value)


def snap_to_zero(value: Column) -> Column:
    """Set values within ``EPSILON`` of zero to zero, to remove floating-point noise."""
    return when(F.abs(value) <= EPSILON, 0.0).otherwise(value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide, treating operands within ``EPSILON`` of zero as zero; division by zero gives null."""
    return when(F.abs(denominator) > EPSILON, snap_to_zero(numerator) / denominator)


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def to_basis_points(percent: Column) -> Column:
    """Convert a percentage to whole basis points, rounding half to even.

    The double is scaled before it is rounded, so 1.015 gives 101 where ``bround`` would give 102.
    Adding zero normalizes negative zero.
    """
    return rint(percent * 100.0) + 0.0
