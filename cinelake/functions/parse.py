"""Typed values from delivered text.

The film feed carries numbers and dates as text, with junk such as ``n/a``,
``12,500,000`` or ``02/05/2019``.  A value converts only when its text, with
surrounding white space removed, has the expected shape; anything else,
including empty text, becomes NULL and the row is kept.  Every expression is a
JVM-side built-in, so the conversion stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of convertible text: a plain decimal number (sign, digits, optional
# fraction, optional exponent), a plain integer, and an ISO calendar date.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: str | Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_double(c: str | Column) -> Column:
    """DOUBLE when the text is a plain decimal number, else NULL."""
    t = trim_space(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_int(c: str | Column) -> Column:
    """INT when the text is an optional sign and digits within range, else NULL."""
    t = trim_space(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_date(c: str | Column) -> Column:
    """DATE when the text is ``yyyy-MM-dd`` naming a real day, else NULL."""
    t = trim_space(c)
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))


def fails_parse(raw: str | Column, parsed: Column) -> Column:
    """True when non-empty text did not convert (empty or NULL text is not a failure)."""
    raw = _col(raw)
    return raw.isNotNull() & (raw != F.lit("")) & parsed.isNull()
