"""Arithmetic and comparisons for peso amounts.

Amounts are doubles because a cell may contain any finite number, and no decimal type covers that
range. Totals are rounded to a millionth of a peso so that a sale and its refund cancel exactly,
regardless of summation order across tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_CENT = 0.005

_PARTS_PER_PESO = 1e6
_RELATIVE_TOLERANCE = 1e-13


def round_float_noise(amount: Column) -> Column:
    """Round to six decimal places to remove floating-point noise without costly decimal math."""
    pesos = F.rint(amount) + 0.0  # Adding zero turns -0.0 into 0.0.
    return F.nanvl(
        pesos + F.rint((amount - pesos) * _PARTS_PER_PESO) / _PARTS_PER_PESO, amount
    )


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return round_float_noise(F.coalesce(F.sum(amount), F.lit(0.0)))


def round_to_cents(amount: Column | str) -> Column:
    """Round the amount to two decimal places for ranking."""
    return F.round(amount, 2)


def exceeds(amount: Column, threshold: Column) -> Column:
    """Check whether ``amount`` exceeds ``threshold`` by more than the floating-point tolerance."""
    return (
        amount - threshold
        > F.least(F.abs(amount), F.abs(threshold)) * _RELATIVE_TOLERANCE
    )


def has_amount_changed(before: Column, after: Column) -> Column:
    """Check whether two amounts differ by more than half a cent, enough to show on a statement."""
    return F.abs(after - before) > HALF_CENT


def is_finite(amount: Column) -> Column:
    """Check that the amount is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(amount) < math.inf


def positive_or_null(amount: Column) -> Column:
    """Return the amount if finite and positive, otherwise null, for use as a safe denominator."""
    return F.when((amount > 0) & is_finite(amount), amount)
