"""Personal data in texts: patterns, checksums and nearby words.

Patterns propose spans, Luhn and mod-97 checksums and plausibility checks
confirm them, and words just before a span raise its score.  Everything runs in
Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.storage import documents

#: Characters before a span in which context words count.
CONTEXT_CHARS = 48
#: Spans below this score are dropped.
LEAST_SCORE = 0.5


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _in_range(span: Column) -> Column:
    """No part of a dotted address is over 255."""
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return span.rlike(f"^{part}(?:\\.{part}){{3}}$")


def _luhn(span: Column) -> Column:
    digits = F.split(F.reverse(_digits(span)), "")
    value = lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.pmod(d.cast("int") * 2, F.lit(10)) + F.when(d.cast("int") > 4, 1).otherwise(0))
    return F.aggregate(F.transform(digits, value), F.lit(0), lambda a, b: a + b) % 10 == 0


def _dialled(span: Column) -> Column:
    return F.length(_digits(span)).between(8, 15)


def _mod97(span: Column) -> Column:
    plain = F.replace(span, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
    step = lambda a, c: F.when(c.between("0", "9"), (a * 10 + F.ascii(c) - 48) % 97).otherwise((a * 100 + F.ascii(c) - 55) % 97)
    return F.aggregate(turned, F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """How spans of one kind are proposed, confirmed and scored."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column] | None
    score: float
    context: str
    needs: str | None = None


#: Quantifiers are possessive and spans start where a run of their characters does, so long runs take linear time.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", None, 0.9, "mail|contact", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _in_range, 0.6, "address|host|server|login"),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])", _luhn, 0.8, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _dialled, 0.7, "phone|call|mobile|tel|fax", "+"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}+|(?: [A-Z0-9]{4}){2,7}+(?: [A-Z0-9]{1,3})?+)(?![A-Za-z0-9])", _mod97, 0.8, "iban|account|bank"),
    Kind("social_security", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", None, 0.3, "social security|ssn"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _spans(text: Column, kind: Kind) -> Column:
    """``array<struct<start,end,span>>`` of a pattern's matches, from their lengths and those of the text between."""
    pattern = F.lit(kind.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    pairs = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), found.alias("span"))
    empty = F.expr("cast(array() as array<struct<start:int,end:int,span:string>>)")

    def step(done: Column, pair: Column) -> Column:
        start = done["upto"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["span"]), F.lit(0))
        return F.struct(end.alias("upto"), F.concat(done["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), pair["span"].alias("span")))).alias("spans"))

    located = F.aggregate(pairs, F.struct(F.lit(0).alias("upto"), empty.alias("spans")), step, lambda done: done["spans"])
    return F.when(text.rlike(kind.pattern), F.filter(located, lambda s: s["span"].isNotNull()))


def _findings(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind with their scores."""

    def scored(s: Column) -> Column:
        first = F.greatest(F.lit(1), s["start"] + 1 - CONTEXT_CHARS)
        before = F.lower(F.substring(text, first, s["start"] + 1 - first))
        score = F.when(before.rlike(kind.context), F.lit(min(1.0, kind.score + 0.3))).otherwise(F.lit(kind.score))
        return F.struct(F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["span"].alias("span"), score.alias("score"))

    spans = _spans(text, kind)
    if kind.confirm:
        spans = F.filter(spans, lambda s: kind.confirm(s["span"]))
    found = F.filter(F.transform(spans, scored), lambda s: s["score"] >= LEAST_SCORE)
    if kind.needs:
        found = F.when(F.contains(text, F.lit(kind.needs)), found)
    return F.coalesce(found, F.expr("cast(array() as array<struct<kind:string,start:int,end:int,span:string,score:double>>)"))


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """One row per document: ``doc_id, findings``.

    ``findings`` is an array of ``kind, start, end, span, score`` in the order
    of ``kinds``, then of position; positions count code points from 0 and
    ``end`` is exclusive.  Null and empty texts have no findings, repeated rows
    each give a row, and other columns are ignored.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.select("doc_id", F.concat(*[_findings(F.col("text"), kind) for kind in kinds]).alias("findings"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_report(findings: DataFrame) -> DataFrame:
    """Counts of the four common kinds, a digest of their spans, and all spans as text."""
    spans = F.col("findings")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in BASE_KINDS]
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return findings.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"))


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    return personal_data_report(find_personal_data(documents(spark, folder)))
