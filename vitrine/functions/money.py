"""Exact money arithmetic.

Money is a 2-place decimal. Ratios that must be rounded half away from zero are
computed on whole cents, in decimals wide enough for any 64-bit amount, so no
intermediate limit can overflow or round a value twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c, precision: int = 20) -> Column:
    """A number as a 2-place decimal; null when it does not fit."""
    return _col(c).try_cast(f"decimal({precision},2)")


def to_cents(c) -> Column:
    """A 2-place decimal as a whole number of cents (long)."""
    return (_col(c) * 100).try_cast("long")


def rounded_ratio(numerator_cents, denominator_cents, multiplier: int, precision: int = 20) -> Column:
    """round_half_away(numerator * multiplier / denominator) / 100 as a 2-place decimal.

    Inputs are whole numbers (cents or counts). The result is null when the
    denominator is null or 0, or when it does not fit. With both inputs in cents, ``multiplier=100``
    gives a fraction to 2 places and ``multiplier=10000`` a percentage to 2
    places.
    """
    n, d = _col(numerator_cents), F.nullif(_col(denominator_cents), F.lit(0))
    small = 2**61 // (2 * multiplier)
    fits = n.between(-small, small) & d.between(-(2**61), 2**61)
    ln, ld = F.abs(n.try_cast("long")), F.abs(d.try_cast("long"))
    # Most amounts fit a 64-bit product; decimals are several times slower.
    hundredths = F.when(fits, F.call_function("div", ln * (2 * multiplier) + ld, ld * 2).cast("decimal(36,0)")).otherwise(
        _wide_ratio(n, d, multiplier))
    signed = F.when((n < 0) != (d < 0), -hundredths).otherwise(hundredths)
    return (signed * F.lit(0.01).cast("decimal(2,2)")).try_cast(f"decimal({precision},2)")


def _wide_ratio(n: Column, d: Column, multiplier: int) -> Column:
    """round(abs(n) * multiplier / abs(d)) for any 64-bit amounts."""
    n, d = F.abs(n.cast("decimal(20,0)")), F.abs(d.cast("decimal(20,0)"))
    scaled = (n * F.lit(2 * multiplier) + d).cast("decimal(38,0)")
    twice = (d * 2).cast("decimal(22,0)")
    return ((scaled - scaled % twice) / twice).cast("decimal(36,0)")  # a whole number, so nothing is rounded


def rounded_mean(sum_cents, count) -> Column:
    """Mean of 2-place values from their sum in cents and their count, to 2 places."""
    return rounded_ratio(sum_cents, count, 1, precision=7)
