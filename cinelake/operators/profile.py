"""What the columns of a table of delivered text hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.parse import parse_date, parse_double


def profile_columns(rows: DataFrame, group: str) -> DataFrame:
    """One row per value of ``group`` and text column, all columns counted in one pass.

    Every row is turned from wide to long, so the number of columns changes
    neither the plan nor the number of passes.  NULL and empty text are not
    filled; white space is.  Different values are counted by their digest, so
    that long texts do not travel.
    """
    names = [c for c in rows.columns if c != group]
    quoted = lambda name: F.col("`" + name.replace("`", "``") + "`")
    cells = [F.struct(F.lit(i).alias("position"), F.lit(n).alias("column_name"), quoted(n).alias("value")) for i, n in enumerate(names, start=1)]
    long = rows.select(group, F.explode(F.array(*cells)).alias("cell")).select(group, "cell.*")
    filled = F.when(F.col("value") != "", F.col("value"))
    return long.groupBy(group, "position", "column_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(filled).alias("filled"),
        F.count_distinct(F.unhex(F.sha2(filled.cast("binary"), 256))).alias("distinct_values"),
        F.max(F.length(filled)).alias("longest"),
        F.count(parse_double(filled)).alias("numbers"),
        F.count(parse_date(filled)).alias("dates"),
    )
