"""Exact arithmetic on counts that are too large for doubles, or whose products overflow."""

from __future__ import annotations

from pyspark.sql import Column


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two 64-bit counts as decimals to avoid overflow."""
    return left.cast("decimal(19,0)") * right.cast("decimal(19,0)")


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Return a sort key that exactly orders fractions of counts below 10**12.

    Distinct fractions differ by more than 10**-24, and the quotient has 25 decimal places.
    """
    return numerator.cast("decimal(24,12)") / denominator.cast("decimal(12,0)")
