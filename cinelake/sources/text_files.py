"""Delivered files whose layout or condition is not known beforehand.

The readers here keep every value as the text that was delivered, so that a
badly typed value is told from a broken record, and NULL from empty text.
Broken records do not become rows of NULLs: each comes back as its own text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.sources.feeds import CSV_OPTIONS

#: Nothing between two commas is NULL, and "" is empty text: no delivered value is the null marker.
EXACT_CSV = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}
BROKEN = "_broken_record"


def read_headed_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file (or folder of parts) with no declared schema: text columns named by the header."""
    return spark.read.options(**EXACT_CSV).csv(path)


def by_header(rows: DataFrame, columns: Sequence[str], spellings: Mapping[str, str]) -> DataFrame:
    """``columns`` of a file whose headers differ in order, case and spelling; a column that it lacks is NULL.

    ``spellings`` maps a header, in lower case, to the column that it means.
    Two headers for one column are refused, as either could be meant.
    """
    known = {c.lower(): c for c in columns}
    found: dict[str, str] = {}
    for header in rows.columns:
        column = known.get(header.lower()) or spellings.get(header.lower())
        if column in found:
            raise ValueError(f"headers {found[column]!r} and {header!r} both name {column}")
        if column:
            found[column] = header
    quoted = lambda name: F.col("`" + name.replace("`", "``") + "`")
    return rows.select(*[(quoted(found[c]) if c in found else F.lit(None).cast("string")).alias(c) for c in columns])


def _text_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in [*columns, BROKEN]])


def csv_records(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Text ``columns`` of every record, and in ``_broken_record`` the text of records with too few or too many fields."""
    options = {**EXACT_CSV, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN}
    return spark.read.schema(_text_schema(columns)).options(**options).csv(path)


def json_line_records(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """As :func:`csv_records`, for one JSON object a line."""
    return spark.read.schema(_text_schema(columns)).json(path, mode="PERMISSIVE", columnNameOfCorruptRecord=BROKEN)


_BETWEEN = re.compile(r"[\s,\[]*")
_DECODER = json.JSONDecoder()


def array_elements(text: str) -> Iterator[tuple[str, bool]]:
    """``(text, whether it is whole)`` of each element of a JSON array, up to the place where it breaks off."""
    at = _BETWEEN.match(text).end()
    while at < len(text) and text[at] != "]":
        try:
            end = _DECODER.raw_decode(text, at)[1]
        except ValueError:
            yield text[at:], False
            return
        yield text[at:end], True
        at = _BETWEEN.match(text, end).end()


def json_array_records(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """As :func:`csv_records`, for files that hold one JSON array each, or a part of one.

    Spark's own reader gives a single row of NULLs for an array that breaks off;
    here every record before the break is kept.  Like that reader, this one
    takes a file at a time; a large array can come in several files, cut between
    records, which are read side by side.
    """
    def elements(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["value"]:
                yield pd.DataFrame(array_elements(text), columns=["value", "whole"])

    records = spark.read.text(path, wholetext=True).select("value").mapInPandas(elements, "value string, whole boolean")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    parsed = records.withColumn("record", F.from_json(F.when(F.col("whole"), F.col("value")), schema))
    return parsed.select(*[F.col("record")[c].alias(c) for c in columns], F.when(~F.col("whole"), F.col("value")).alias(BROKEN))
