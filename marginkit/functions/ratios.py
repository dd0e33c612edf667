"""Guarded arithmetic.  ANSI mode raises on division by zero, so every ratio
goes through ``try_divide`` and yields null instead of infinity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """num / den as a double; null on a zero or null divisor."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def guarded_ratio(amount, qty) -> Column:
    """amount / qty only when both are strictly positive, else null."""
    amount, qty = _col(amount), _col(qty)
    return F.when((amount > 0) & (qty > 0), ratio(amount, qty))


def zero_if_null(c) -> Column:
    return F.coalesce(_col(c), F.lit(0))


def sum0(c) -> Column:
    """Sum skipping nulls, 0 (not null) when every value is null, as a double."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast("double")
