"""Strict decimal-number parsing for DNS text fields.

Captured times and frame lengths arrive as text.  Only a plain decimal
number counts: an optional sign, digits and an optional fraction
('12', '-3.5', '.5', '7.').  Spaces, exponents, 'NaN', 'Infinity', '' and
'-' do not, so such rows are treated as corrupt instead of being silently
parsed by a lenient cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then digits with an optional fraction, or a bare fraction.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c) -> Column:
    """True when the text is a plain decimal number, false otherwise (never null)."""
    return F.coalesce(_col(c).rlike(NUMBER_PATTERN), F.lit(False))


def as_double(c) -> Column:
    """The text read as a double when it is a plain decimal number, else null."""
    col = _col(c)
    return F.when(is_number(col), col.try_cast("double"))
