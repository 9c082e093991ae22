"""Arithmetic on counts. Cutoffs and buckets use integers to avoid floating-point error."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Integer-divide by a positive divisor, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def floor_fraction(count: Column, fraction: float) -> Column:
    """Compute ``floor(count * fraction)`` using rational arithmetic, so 0.29 of 100 is 29."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be between 0 and 1, not {fraction}")
    rational = Fraction(fraction).limit_denominator(1_000_000)
    return floor_div(count.cast("long") * rational.numerator, rational.denominator)


def smoothed_ratio(observed: Column, expected: Column, prior: float) -> Column:
    """Compute ``observed / expected``, shrunk towards 1 for counts small relative to ``prior``."""
    return (observed + prior) / (expected + prior)
