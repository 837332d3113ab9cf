"""Find licence notices in documents and name their family.

A logistic regression over word pairs and triples names the family.  Its
vocabulary is that of the notices it knows, so other text hardly weighs.  It
learns from stretches of those notices against all ordinary paragraphs of the corpus,
which also set how sure it must be.  It reads every stretch of words, across line
breaks, that holds most of a notice, so wrapped notices count like others.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.staging import staged

UNKNOWN = "unknown"
#: Usual wordings of licence notices, by family.
NOTICES = {
    "Apache": ("Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License."),
    "BSD": ("Released under the BSD License.", "Use of this source code is governed by a BSD-style license.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted."),
    "CC-BY": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-NC": ("Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC-BY-NC-SA": ("Licensed under CC BY-NC-SA 4.0.",
                    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    "CC-BY-NC-ND": ("Licensed under CC BY-NC-ND 4.0.",
                    "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    "CC-BY-ND": ("Licensed under CC BY-ND 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    "CC-BY-SA": ("Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC0": ("This work is dedicated to the public domain under CC0 1.0.", "Released into the public domain."),
    "AGPL": ("This program is licensed under the GNU Affero General Public License, version 3.",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
             "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    "EPL": ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",),
    "GPL": ("This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it under the terms of the GNU General Public License.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
            "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    "ISC": ("Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    "LGPL": ("This library is licensed under the GNU Lesser General Public License, version 3.",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
             "as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."),
    "MPL": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "proprietary": ("All rights reserved.", "All rights reserved. Unauthorized copying of this file is strictly prohibited.",),
}
#: Licence identifiers as source files name them, by family.
IDENTIFIERS = {"AGPL": "AGPL-3.0", "Apache": "Apache-2.0", "BSD": "BSD-3-Clause", "CC0": "CC0-1.0", "EPL": "EPL-2.0", "GPL": "GPL-3.0",
               "ISC": "ISC", "LGPL": "LGPL-3.0", "MIT": "MIT", "MPL": "MPL-2.0"}
NOTICES |= {family: (*NOTICES[family], f"SPDX-License-Identifier: {name}") for family, name in IDENTIFIERS.items()}
#: Notices of licences without a family of their own, which teach what a known one does not look like.
OTHER_NOTICES = (
    "Distributed under the Boost Software License, Version 1.0.", "Licensed under the European Union Public Licence, version 1.2.",
    "This program is free software. You can redistribute it under the terms of the Artistic License 2.0.",
    "This software is provided under the Microsoft Public License.", "Licensed under the Open Software License version 3.0.",
    "This work is licensed under the GNU Free Documentation License, version 1.3.", "SPDX-License-Identifier: Zlib",
    "SPDX-License-Identifier: BSL-1.0", "SPDX-License-Identifier: Unlicense", "This program is licensed under the Sleepycat License.")
FAMILIES = [UNKNOWN, *NOTICES]


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^a-z0-9]+"), lambda w: w != "")


def word_groups(text: Column) -> Column:
    """Lower-case word pairs and triples of a text."""
    words = words_of(text)
    joined = lambda groups, skip: F.array_compact(F.zip_with(
        groups, F.slice(words, skip, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b)))
    pairs = joined(words, 2)
    return F.concat(pairs, joined(pairs, 3))


def known_groups(text: Column, vocabulary: list[str]) -> Column:
    """Per line of a text, the word pairs and triples of ``vocabulary`` in it, sorted; null for a null text."""
    pairs, triples = ({term for term in vocabulary if term.count(" ") == n} for n in (1, 2))
    beginnings = {term.rpartition(" ")[0] for term in triples}
    firsts, seconds = (sorted({pair.split()[i] for pair in pairs | beginnings}) for i in (0, 1))
    blank = F.lit(" ")

    def named(value: Column, use: Callable[[Column], Column]) -> Column:
        """``use`` of a value that is worked out once."""
        return F.get(F.transform(F.array(value), use), F.lit(0))

    def in_words(words: Column) -> Column:
        # Few words are in any notice, so hardly any pair is put together, and most lines are left after the pairs.
        pair = lambda a, b: F.concat(a, blank, b)
        twos = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.when(
            a.isin(firsts) & b.isin(seconds) & pair(a, b).isin(sorted(pairs | beginnings)), pair(a, b)))
        threes = lambda found: F.zip_with(found, F.slice(words, 3, F.size(words)), lambda two, c: F.when(two.isin(sorted(beginnings)), pair(two, c)))
        return named(twos, lambda found: F.when(F.array_max(found).isNotNull(), F.concat(found, threes(found))).otherwise(
            F.array().cast("array<string>")))

    def in_line(line: Column) -> Column:
        groups = named(F.split(line, "[^a-z0-9]+"), in_words)
        return F.sort_array(F.array_distinct(F.filter(groups, lambda group: group.isin(sorted(vocabulary)))))

    return F.transform(F.split(F.lower(text), "\n"), in_line)


@dataclass
class LicenseModel:
    stages: PipelineModel
    #: Probability that a family must reach.
    least: float


def fit_license_model(docs: DataFrame, key: str = "doc_id", text: str = "text", ordinary_weight: float = 2000,
                      false_alarms: float = 0.001) -> LicenseModel:
    """Learn the families of NOTICES against OTHER_NOTICES and every paragraph of ``docs`` without a known notice.

    To the model, paragraphs are the word groups of NOTICES in them, so they are
    counted by these and learned from with their counts.  Together they weigh at most
    as much as ``ordinary_weight`` stretches of notices, however large the corpus is.
    ``false_alarms`` is the share of them that may reach the probability asked for.
    """
    spark, body = docs.sparkSession, F.col(f"`{text}`").cast("string")

    def stretches(notice: str, label: int) -> list[tuple[float, str]]:
        words = notice.split()
        least = min(len(words), max(4, len(words) * 2 // 3))
        return [(float(label), " ".join(words[a:a + n])) for n in range(least, len(words) + 1) for a in range(len(words) - n + 1)]

    wordings = [(n, label) for label, family in enumerate(FAMILIES[1:], 1) for n in NOTICES[family]]
    known = spark.createDataFrame([x for n, label in wordings for x in stretches(n, label)], "label double, body string").withColumn(
        "terms", word_groups(F.col("body")))
    others = spark.createDataFrame([x for n in OTHER_NOTICES for x in stretches(n, 0)], "label double, body string").withColumn(
        "terms", word_groups(F.col("body")))
    vocabulary = sorted(r[0] for r in known.select(F.explode("terms")).distinct().collect())  # of NOTICES alone
    marks = F.array(*(F.lit(t) for t in vocabulary if len(t.split()) == 3))
    ordinary = staged(docs.select(F.explode(known_groups(body, vocabulary)).alias("terms")).groupBy("terms").count()
                      .where(~F.arrays_overlap("terms", marks)).repartitionByRange(4, "terms").sortWithinPartitions("terms"), "license-ordinary")
    each = min(1.0, ordinary_weight / (ordinary.agg(F.sum("count")).first()[0] or 1))
    counts = CountVectorizerModel.from_vocabulary(vocabulary, "terms", "features").setBinary(True)
    notices = known.unionByName(others).select("label", "terms", F.lit(1.0).alias("weight"))
    rows = counts.transform(notices.unionByName(ordinary.select(F.lit(0.0).alias("label"), "terms", (F.col("count") * each).alias("weight"))))
    regression = LogisticRegression(maxIter=40, regParam=1e-3, probabilityCol="probability", weightCol="weight").fit(rows)
    model = PipelineModel([counts, regression])
    # No family needs less than one half, so lower chances need not be told apart.
    surest = model.transform(ordinary).select("count", F.greatest(F.lit(0.5), 1 - vector_to_array("probability")[0]).alias("p")).agg(
        F.percentile("p", 1 - false_alarms, F.col("count"))).first()[0]
    return LicenseModel(model, surest or 0.5)


def notice_terms(docs: DataFrame, key: str, text: str, vocabulary: DataFrame) -> DataFrame:
    """The word groups of ``vocabulary`` in each text: (row, id, line, at, stop, term), at and stop counting words.

    Texts without a triple of the vocabulary hold no notice and are left out early.
    """
    body = F.col(f"`{text}`").cast("string")
    triples = [r[0] for r in vocabulary.where(F.size(F.split("term", " ")) == 3).collect()]  # of NOTICES alone
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{key}`").alias("id"), body.alias("body"))
    lines = rows.where(F.size(known_groups(F.replace("body", F.lit("\n"), F.lit(" ")), triples)[0]) > 0).select(
        "row", "id", F.posexplode(F.split("body", "\n")).alias("line", "body"))
    order = Window.partitionBy("row").orderBy("line", "place")
    words = lines.select("row", "id", "line", F.posexplode(words_of(F.col("body"))).alias("place", "word")).select(
        "row", "id", "line", F.row_number().over(order).alias("at"), "word", F.lead("word", 1).over(order).alias("second"),
        F.lead("word", 2).over(order).alias("third"))
    blank = F.lit(" ")
    groups = F.array(F.struct((F.col("at") + 2).alias("stop"), F.concat("word", blank, "second").alias("term")),
                     F.struct((F.col("at") + 3).alias("stop"), F.concat("word", blank, "second", blank, "third").alias("term")))
    return words.select("row", "id", "line", "at", F.inline(groups)).join(F.broadcast(vocabulary), "term")


def license_notices(docs: DataFrame, model: LicenseModel, key: str = "doc_id", text: str = "text", covered: float = 0.6) -> DataFrame:
    """One row per notice found: key, paragraph (the line it begins in, from 0), family, probability and coverage.

    ``coverage`` is the share of the family's best-matching notice that the
    stretch holds; at least ``covered`` confirms it.  A stretch is as long as the
    notice, or twice as long for notices with words put in.  Null and empty texts
    hold no notice; repeated rows and null keys are read row by row.
    """
    notices = docs.sparkSession.createDataFrame([(label, notice) for label, family in enumerate(FAMILIES[1:], 1) for notice in NOTICES[family]],
                                                "label int, notice string")
    known = notices.select("label", F.size(words_of(F.col("notice"))).alias("length"), F.array_distinct(word_groups(F.col("notice"))).alias("wanted"))
    starts = known.select("*", F.explode("wanted").alias("term")).select("*", F.explode(F.array(F.col("length"), 2 * F.col("length"))).alias("reach"))
    longest = 2 * known.agg(F.max("length")).first()[0]
    ahead = Window.partitionBy("row").orderBy("at").rangeBetween(0, longest)
    found = notice_terms(docs, key, text, starts.select("term").distinct()).withColumn("ahead", F.collect_list(F.struct("stop", "term")).over(ahead))
    placed = found.join(F.broadcast(starts), "term").withColumn("end", F.col("at") + F.col("reach"))
    terms = F.array_distinct(F.transform(F.filter("ahead", lambda g: g["stop"] <= F.col("end")), lambda g: g["term"]))
    stretches = placed.select("row", "id", "line", "at", "end", "label", "wanted", terms.alias("terms")).withColumn(
        "coverage", F.size(F.array_intersect("terms", "wanted")) / F.size("wanted")).where(F.col("coverage") >= covered)
    scored = model.stages.transform(stretches).withColumn("chances", vector_to_array("probability")).where(
        (F.col("prediction") == F.col("label")) & (1 - F.col("chances")[0] >= model.least))
    around = Window.partitionBy("row").orderBy("at").rangeBetween(-longest, longest)
    best = scored.select("row", "id", "line", "at", "end", "label", "coverage", F.col("chances")[F.col("label")].alias("chance")).withColumn(
        "others", F.collect_list(F.struct("at", "end", "coverage")).over(around))
    better = lambda o: (o["at"] < F.col("end")) & (F.col("at") < o["end"]) & (
        (o["coverage"] > F.col("coverage")) | ((o["coverage"] == F.col("coverage")) & (o["at"] > F.col("at")) & (o["end"] <= F.col("end"))))
    return best.where(~F.exists("others", better)).groupBy("row", "id", "line", "label").agg(
        F.max("chance").alias("probability"), F.max("coverage").alias("coverage")).select(
        F.col("id").alias(key), F.col("line").alias("paragraph"), F.array(*map(F.lit, FAMILIES))[F.col("label")].alias("family"),
        "probability", "coverage")
