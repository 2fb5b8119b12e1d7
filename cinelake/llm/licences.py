"""Licence notices in documents: a paragraph classifier, confirmed by templates.

A sparse logistic regression over one- and two-word features names the licence
family of each paragraph.  It learns from declarations of each family, from
declarations of licences outside these families, which make up a class of their
own, and from all ordinary paragraphs of the corpus.  Features are the words and
pairs that declarations use, so paragraphs alike in these count as one with a
weight.  A prediction counts if it is surer than nearly all predictions for
ordinary paragraphs, each made by a model that was not trained on any like it.
The paragraph must also name the family, and no longer name of
another one ("Lesser General Public" is not "General Public"); a declaration
that fails this is reported as ``unknown``.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.storage import Workspace, documents

#: The names of each family; a number at the end is the version.
NAMES = {
    "Apache-2.0": ["Apache License 2.0", "Apache-2.0"],
    "MIT": ["MIT License"],
    "BSD": ["BSD License", "BSD-2-Clause", "BSD-3-Clause"],
    "GPL-2.0": ["GNU General Public License 2", "GNU GPL 2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License 3", "GNU GPL 3", "GPL-3.0"],
    "LGPL-2.1": ["GNU Lesser General Public License 2.1", "GNU Lesser GPL 2.1", "GNU LGPL 2.1", "LGPL-2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License 3", "GNU Lesser GPL 3", "GNU LGPL 3", "LGPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License 3", "GNU Affero GPL 3", "GNU AGPL 3", "AGPL-3.0"],
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL-2.0"],
    "EUPL-1.2": ["European Union Public License 1.2", "EUPL 1.2", "EUPL-1.2"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC0-1.0": ["CC0 1.0"],
    "proprietary": ["All rights reserved"],
}
#: Licences outside these families; they teach what an unknown licence looks like.
OTHER_NAMES = [
    "Academic Free License 3.0", "Artistic License 2.0", "Boost Software License 1.0", "CeCILL License 2.1", "Common Development and Distribution License 1.0",
    "Educational Community License 2.0", "ISC License", "Microsoft Public License", "Open Software License 3.0", "PostgreSQL License", "SIL Open Font License 1.1", "zlib License",
]
#: How a licence is declared by its name.
DECLARATIONS = ["Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}.", "Distributed under the terms of the {}.", "SPDX-License-Identifier: {}"]
#: The usual header of the GNU licences, with name and version apart.
HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by"
    " the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
#: Texts that stand for a family without its name.
TEXTS = {
    "Apache-2.0": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "proprietary": ["No part may be reproduced without permission."],
}
UNKNOWN = "unknown"
CLASSES = ["none", *NAMES, UNKNOWN]
#: The least part of a text's words that a paragraph must hold, and of ordinary paragraphs that must be less sure.
LEAST_ALIKE, CALIBRATION = 0.7, 0.999
#: A line break within a sentence: after a line of usual width, before a small letter, digit or bracket, or between two capitalised words.
WRAP = r"\n(?:(?=[\p{Ll}\p{N}(])|(?=\p{Lu})(?<=\p{Lu}\p{L}{0,20}\n))(?<=(?:^|\n)[^\n]{40,100}(?<![.!?:;])\n)"


def _words(text: Column) -> Column:
    """Words in small letters; "v3" and "3.0" are "3", and both spellings of "license" are one."""
    plain = F.regexp_replace(F.replace(F.lower(text), F.lit("licence"), F.lit("license")), r"v\.? ?(?=[0-9])|(?<=[0-9])\.0(?![0-9]|\.[0-9])", " ")
    return F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{N}]++(?:[.-][\p{L}\p{N}]++)*+"), F.lit(0))


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph, text, words``: the lines of each text that hold a word; lines that wrap are one."""
    unwrapped = F.regexp_replace(F.coalesce("text", F.lit("")), WRAP, " ")
    lines = docs.select("doc_id", F.posexplode(F.split(unwrapped, "\n")).alias("paragraph", "text"))
    return lines.where(F.col("text").rlike(r"[\p{L}\p{N}]")).withColumn("words", _words(F.col("text")))


def _templates() -> list[tuple[str, str, bool]]:
    """``(family, text, whether it is a name)`` of all names and texts."""
    return [(family, text, True) for family, names in NAMES.items() for text in names] + [(family, text, False) for family, texts in TEXTS.items() for text in texts]


def _held(words: Column) -> Column:
    """Which templates a paragraph holds, as structs ``size, family``: whole names with their number of words, and most of a text with 0."""
    templates = _templates()
    known = F.array(*[F.struct(F.lit(f).alias("family"), F.array_distinct(_words(F.lit(t))).alias("words"), F.lit(n).alias("named")) for f, t, n in templates])
    asked = lambda t: F.size(t["words"]) * F.when(t["named"], F.lit(1.0)).otherwise(F.lit(LEAST_ALIKE))
    found = F.filter(known, lambda t: F.size(F.array_intersect(t["words"], words)) >= asked(t))
    return F.transform(found, lambda t: F.struct(F.when(t["named"], F.size(t["words"])).otherwise(F.lit(0)).alias("size"), t["family"].alias("family")))


def _declares(words: Column) -> Column:
    """Whether the words are those of a declaration, whatever the licence's name."""
    has = lambda *asked: F.size(F.array_intersect(words, F.array(*map(F.lit, asked)))) == len(asked)
    return has("licensed", "under") | has("license", "under") | has("spdx-license-identifier")


def _declared(name: str) -> list[str]:
    """Declarations of one licence name, with its version written in several ways."""
    versioned = re.fullmatch(r"(.+) ([0-9.]+)", name)
    written = [name, re.sub(r" (?=[0-9.]+$)", ", version ", name)] if versioned else [name]
    texts = [d.format(n) for d in DECLARATIONS for n in written]
    return texts + [HEADER.format(*versioned.groups())] if versioned and "GNU" in name else texts


def examples() -> list[tuple[float, str]]:
    """Labelled declarations of every class but ``none``; texts without a name also with one word left out."""
    known = []
    for label, family in enumerate(CLASSES[1:], 1):
        names = NAMES.get(family, OTHER_NAMES)
        own = names if family == "proprietary" else [text for name in names for text in _declared(name)]
        known += [(float(label), text) for text in own for _ in range(4)]
        for text in TEXTS.get(family, []):
            parts = text.split()
            known += [(float(label), text)] * len(parts) + [(float(label), " ".join(parts[:i] + parts[i + 1 :])) for i in range(len(parts))]
    return known


def _terms(words: Column) -> Column:
    """Each word and each pair of neighbours."""
    pairs = F.greatest(F.size(words) - 1, F.lit(0))
    return F.concat(words, F.zip_with(F.slice(words, 1, pairs), F.slice(words, 2, pairs), lambda a, b: F.concat_ws(" ", a, b)))


def _vocabulary(declared: DataFrame) -> list[str]:
    """The terms of the declarations, but for those of common English words alone."""
    common = set(StopWordsRemover.loadDefaultStopWords("english"))
    terms = declared.select(F.explode(_terms(F.col("words"))).alias("term")).distinct().collect()
    return sorted(r.term for r in terms if not common.issuperset(r.term.split(" ")))


def _described(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``doc_id, paragraph, terms, held, declares`` of every paragraph: its terms in the vocabulary, its templates, and whether it is a declaration."""
    asked = docs.sparkSession.range(1).select(F.explode(F.array_distinct(F.flatten(F.array(*[_words(F.lit(text)) for _, text, _ in _templates()])))))
    of_templates = [r[0] for r in asked.collect()]
    rows = paragraphs(docs).withColumn("terms", F.sort_array(F.array_distinct(F.filter(_terms(F.col("words")), lambda t: t.isin(vocabulary)))))
    # Every name and declaration has a term in the vocabulary, and so has most of any text.
    some = F.size("terms") > 0
    held = F.when(some, _held(F.filter("words", lambda w: w.isin(of_templates))))
    return rows.select("doc_id", "paragraph", "terms", held.alias("held"), (some & _declares(F.col("words"))).alias("declares"))


def _ordinary(described: DataFrame) -> DataFrame:
    """``terms, count, half``: all paragraphs without a licence, those with the same terms as one row of one half."""
    plain = described.where((F.coalesce(F.size("held"), F.lit(0)) <= 0) & ~F.col("declares"))
    return plain.groupBy("terms").count().withColumn("half", F.pmod(F.xxhash64("terms"), F.lit(2)))


def train(docs: DataFrame, work: Workspace) -> tuple[DataFrame, PipelineModel, float]:
    """All paragraphs as described, the classifier, and how sure it must be."""
    declared = docs.sparkSession.createDataFrame(examples(), "label double, text string").select("label", _words(F.col("text")).alias("words"))
    vocabulary = _vocabulary(declared)
    described = work.store(_described(docs, vocabulary), "paragraphs")
    ordinary = work.store(_ordinary(described), "ordinary")
    known = declared.select("label", F.array_distinct(_terms(F.col("words"))).alias("terms"), F.lit(1.0).alias("weight")).coalesce(1)
    stages = [
        CountVectorizerModel.from_vocabulary(vocabulary, "terms", "features"),
        LogisticRegression(family="multinomial", regParam=1e-4, maxIter=30, standardization=False, weightCol="weight"),
    ]

    def fit(plain: DataFrame) -> PipelineModel:
        # Ordinary paragraphs weigh as much as all declarations, however many there are.
        total = plain.agg(F.sum("count")).first()[0] or 1
        return Pipeline(stages=stages).fit(known.union(plain.select(F.lit(0.0), "terms", F.col("count") * (len(examples()) / total))))

    # A paragraph without any term is never a licence: both halves learn that, and it needs no prediction.
    some = F.size("terms") > 0
    unseen = reduce(DataFrame.union, [_predicted(fit(ordinary.where((F.col("half") != half) | ~some)), ordinary.where(F.col("half") == half)) for half in (0, 1)])
    # Rounded, so that few values are counted however large the corpus is.
    sure = F.when(some & (F.col("label_id") > 0), F.round("sure", 4)).otherwise(F.lit(0.0))
    sureness = unseen.agg(F.percentile(sure, CALIBRATION, F.col("count"))).first()[0]
    model = fit(ordinary)
    work.discard("ordinary")
    return described, model, max(0.5, sureness or 0.0)


def _predicted(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the likeliest class, its probability, and ``sure``: the probability that there is a licence at all."""
    scored = model.transform(rows).withColumn("all", vector_to_array("probability"))
    best = scored.withColumn("probability", F.array_max("all")).withColumn("label_id", F.array_position("all", F.array_max("all")) - 1)
    return best.withColumn("sure", 1 - F.col("all")[0]).drop("all", "features", "rawPrediction", "prediction")


def find_licences(docs: DataFrame) -> DataFrame:
    """One row per paragraph that declares a licence: ``doc_id, paragraph, licence, probability``.

    ``licence`` is a family of ``NAMES`` or ``unknown``; ``probability`` is that of
    the predicted class.  Paragraphs are lines, and count from 0; lines that wrap
    within a sentence are one.  Null and empty texts have none, repeated rows each
    give their rows, other columns are ignored, and an empty table gives an
    empty result.
    """
    described, model, sureness = train(docs, Workspace(docs.sparkSession, "licences"))
    likely = _predicted(model, described).where((F.col("label_id") > 0) & (F.col("sure") >= sureness))
    likely = likely.withColumn("licence", F.array(*map(F.lit, CLASSES))[F.col("label_id").cast("int")])
    # Of the names that are there, a shorter one may be part of a longer one.
    confirmed = F.exists("held", lambda t: (t["family"] == F.col("licence")) & (t["size"] == F.array_max("held")["size"]))
    named = F.when(confirmed, F.col("licence")).when((F.size("held") > 0) | F.col("declares"), F.lit(UNKNOWN))
    return likely.select("doc_id", "paragraph", named.alias("licence"), "probability").where("licence IS NOT NULL")


def run_licences(spark: SparkSession, folder: str) -> DataFrame:
    return find_licences(documents(spark, folder))
