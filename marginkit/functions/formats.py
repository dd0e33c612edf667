"""Report text: whole amounts with thousands separators and one-decimal percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, scale: int = 0) -> Column:
    return F.bround(_col(c).cast("double"), scale)


def format_amount(c) -> Column:
    """Whole number, halves to even, comma separators; '' for null.

    Rounding goes through a long so that -0.4 prints '0', not '-0'.
    """
    rounded = round_half_even(c).cast("long")
    return F.coalesce(F.format_number(rounded, 0), F.lit(""))


def format_percent(c, null_text: str = "N/A") -> Column:
    """Ratio times 100 with one decimal and '%', e.g. 0.347 -> '34.7%'."""
    text = F.call_function("format_number", _col(c).cast("double") * 100, F.lit("0.0"))
    return F.coalesce(F.concat(text, F.lit("%")), F.lit(null_text))


def format_rate(c) -> Column:
    """Exchange rate as a whole number with separators; null stays null."""
    return F.format_number(round_half_even(c).cast("long"), 0)
