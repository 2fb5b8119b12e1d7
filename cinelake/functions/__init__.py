"""Column expressions used by the jobs; all built from ``pyspark.sql.functions``."""

from cinelake.functions.parse import parse_date, parse_double, parse_int, trim_space
from cinelake.functions.text import full_name, name_token, title_label
from cinelake.functions.money import report_date, round_money

__all__ = [
    "parse_date",
    "parse_double",
    "parse_int",
    "trim_space",
    "full_name",
    "name_token",
    "title_label",
    "report_date",
    "round_money",
]
