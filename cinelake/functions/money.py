"""Money and report-date columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"


def round_money(c: str | Column) -> Column:
    """A double rounded half-up to two places, as ``decimal(18,2)``; null where it does not fit."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast(MONEY_TYPE)


def report_date() -> Column:
    """The run date as ``yyyy-MM-dd``, the same on every row of a query."""
    return F.date_format(F.current_date(), "yyyy-MM-dd")
