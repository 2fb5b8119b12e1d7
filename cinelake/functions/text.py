"""Text columns: people's names and film labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(forename: str | Column, surname: str | Column) -> Column:
    """Forename, one space, surname, exactly as delivered.

    ``concat`` (not ``concat_ws``) so the name is NULL when either part is.
    """
    return F.concat(_col(forename), F.lit(" "), _col(surname))


def name_token(name: str | Column, index: int) -> Column:
    """The zero-based ``index``-th piece of the name split on each single space.

    Empty pieces count; NULL when there are too few pieces or the name is NULL.
    ``get`` returns NULL out of range instead of failing under ANSI mode.
    """
    return F.get(F.split(_col(name), " ", -1), index)


def title_label(title: str | Column, day: str | Column) -> Column:
    """``title-yyyy-MM-dd``; NULL when either part is NULL."""
    return F.concat(_col(title), F.lit("-"), F.date_format(_col(day), "yyyy-MM-dd"))
