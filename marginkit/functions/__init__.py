"""Column expressions shared by the operators: parsing, codes, dates, ratios, text formats."""

from marginkit.functions.dates import day_start, month_index, month_label, month_start, period_of
from marginkit.functions.formats import format_amount, format_percent, format_rate, round_half_even
from marginkit.functions.ratios import guarded_ratio, ratio, sum0, zero_if_null
from marginkit.functions.text import (
    NUMERAL,
    WHITESPACE,
    clean_code,
    description_key,
    is_numeral,
    is_unparsable,
    parse_decimal,
    parse_double,
)

__all__ = [
    "NUMERAL", "WHITESPACE", "clean_code", "day_start", "description_key", "format_amount",
    "format_percent", "format_rate", "guarded_ratio", "is_numeral", "is_unparsable", "month_index",
    "month_label", "month_start", "parse_decimal", "parse_double", "period_of", "ratio",
    "round_half_even", "sum0", "zero_if_null",
]
