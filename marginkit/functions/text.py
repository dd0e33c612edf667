"""Text parsing and code cleaning.

Ledger and override measures arrive as cell text.  Only a plain decimal
numeral is a number: thousands separators, dashes, blanks and words are
"unknown", never zero.  Item codes are typed by hand and may carry spaces,
tabs or no-break spaces at either end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space: ASCII white space (\s plus vertical tab), NEL and the
# space, line and paragraph separators (\p{Z}, which includes no-break spaces).
WHITESPACE = r"[\s\p{Z}\x{0085}\x{000B}]"

# A plain decimal numeral: optional minus, digits, optional point and digits.
NUMERAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_code(c) -> Column:
    """Strip Unicode white space at both ends; case and inner text are kept."""
    return F.regexp_replace(_col(c), rf"^{WHITESPACE}+|{WHITESPACE}+\z", "")


def is_numeral(c) -> Column:
    return _col(c).rlike(NUMERAL)


def parse_decimal(c, data_type: str = "decimal(24,6)") -> Column:
    """Cell text to a decimal; anything but a plain numeral becomes null."""
    c = _col(c)
    return F.when(is_numeral(c), c.try_cast(data_type))


def parse_double(c) -> Column:
    """Cell text to a double; anything but a plain numeral becomes null."""
    c = _col(c)
    return F.when(is_numeral(c), c.try_cast("double"))


def is_unparsable(c) -> Column:
    """True for a non-empty cell that is not a plain numeral ('-', '1,234', 'n/a')."""
    c = _col(c)
    return c.isNotNull() & (c != "") & ~is_numeral(c)


def description_key(c) -> Column:
    """Description compared loosely: trimmed of white space and lower-cased."""
    return F.lower(clean_code(c))
