"""Licence families named in a document's paragraphs.

Paragraphs are cut into sentences, and long sentences into overlapping windows of words, so that
the text around a statement has no say.  A window that holds one of ``CUES``, or a name that only
one family's examples repeat, is classified by sparse logistic regression over its words and word
pairs, trained on ``EXAMPLES``.  A prediction
stands if its probability reaches a threshold calibrated on examples left out of the training,
and if the window shares enough word triples with that family's examples.  A sentence with a cue
in which no prediction stands has the licence ``unknown``; a name alone, which can be a common word
of another language, states nothing.

Everything runs as DataFrame expressions and Spark ML transformers inside the JVM.  Null and
empty texts have no licence.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.runtime import new_run_dir, stage

#: Parts of words (in lower case) that speak of licences in general.
CUES = ("licen", "copyright", "warrant", "permission", "redistribut", "public domain", "spdx", "all rights reserved", "creative commons")
NONE, UNKNOWN = "none", "unknown"
#: Share of a window's word triples that its family's examples must hold.
SHARED_TRIPLES = 0.3
#: Words of a window, and from one start to the next; any seven neighbouring words share a window.
WINDOW, STEP = 12, 6

#: Statements by licence family, as they commonly stand in documents.
EXAMPLES = {
    "mit": (
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "This work is released under the MIT License, see the file LICENSE.",
        "Distributed under the MIT License.",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License.",
        "Released under the Apache License 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "This project is licensed under the Apache License, Version 2.0.",
        "This work is distributed under the Apache License, Version 2.0.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND.",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 2 or later.",
        "Released under the GNU General Public License.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "This project is licensed under the GNU General Public License, version 3.",
        "Distributed under the GNU Lesser General Public License.",
        "Released under GPLv3.",
        "Licensed under GPLv2 or later.",
        "The code is released under GPLv3.",
    ),
    "bsd": (
        "Released under the BSD 3-Clause License.",
        "Licensed under the BSD license.",
        "This project is licensed under the BSD 2-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "This work is distributed under the BSD 3-Clause License.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products without specific prior written permission.",
    ),
    "creative-commons": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Released under CC BY-SA 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
        "This work is licensed under CC BY-NC-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "Released under the Creative Commons CC0 1.0 public domain dedication.",
    ),
    UNKNOWN: (
        "All rights reserved.",
        "Use of this software is subject to the vendor's licence agreement.",
        "Copyright 2019 by the publisher. No part may be reproduced without written permission.",
        "Licensed under the terms of our own licence.",
        "This text is in the public domain.",
        "Licensed for use by the customer only.",
        "Copyright held by the authors, all rights reserved.",
        "Distributed under a proprietary license.",
    ),
    NONE: (
        "She lost her driving licence on the way home.",
        "The court issued a warrant for his arrest.",
        "He asked for permission to leave early.",
        "The city issued fifty fishing licences last year.",
        "The debate about copyright law went on for hours.",
        "The car comes with a warranty of two years.",
        "Taxi drivers need a license in most towns.",
        "Without permission nobody may enter the building.",
    ),
}


def _names() -> list[str]:
    """Words with a letter that several examples of one licence family hold, and those of no other."""
    used = {family: Counter(w for text in texts for w in set(re.findall(r"[^\W_]+", text.lower()))) for family, texts in EXAMPLES.items()}
    families = [f for f in EXAMPLES if f not in (NONE, UNKNOWN)]
    return sorted(w for f in families for w, n in used[f].items() if n > 1 and not w.isdigit() and not any(w in used[other] for other in EXAMPLES if other != f))


#: Finds a cue, or a family's own word standing alone, in lower-case text.
HINT = "|".join(CUES) + r"|(?<![\p{L}\p{N}])(?:" + "|".join(_names()) + r")(?![\p{L}\p{N}])"


def has_cue(text: Column) -> Column:
    return F.greatest(*[F.lower(text).contains(cue) for cue in CUES])


def words(text: Column) -> Column:
    """Lower-case words; signs part them, dots inside numbers too."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def grams(tokens: Column, n: int) -> Column:
    """Every run of ``n`` neighbouring words, joined by spaces."""
    starts = F.when(F.size(tokens) >= n, F.sequence(F.lit(1), F.size(tokens) - n + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.array_join(F.slice(tokens, i, n), " "))


def windows(sentence: Column) -> Column:
    """The sentence's words in overlapping windows, as texts; a short sentence is one window."""
    tokens = words(sentence)
    starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - WINDOW + STEP, F.lit(1)), F.lit(STEP))
    return F.transform(starts, lambda i: F.array_join(F.slice(tokens, i, WINDOW), " "))


def _features(paragraphs: DataFrame) -> DataFrame:
    tokens = paragraphs.withColumn("words", words(F.col("paragraph")))
    return tokens.withColumn("grams", F.concat("words", grams(F.col("words"), 2))).withColumn("triples", grams(F.col("words"), 3))


def _examples(spark: SparkSession) -> DataFrame:
    rows = [F.struct(F.lit(family).alias("family"), F.lit(i).alias("i"), F.lit(text).alias("paragraph")) for family, texts in EXAMPLES.items() for i, text in enumerate(texts)]
    return _features(spark.range(1, numPartitions=1).select(F.inline(F.array(*rows))))


class LicenseClassifier:
    """Predicts the licence family of short texts."""

    def __init__(self, spark: SparkSession):
        families = list(EXAMPLES)
        label = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double") - 1
        examples = _examples(spark).withColumn("label", label).cache()
        self.families = F.array(*map(F.lit, families))
        self.vocabulary = CountVectorizer(inputCol="grams", outputCol="features", binary=True).fit(examples)
        regression = LogisticRegression(regParam=0.01, elasticNetParam=0.1, maxIter=40, family="multinomial")
        left_out = F.col("i") % 4 == 3
        self.model = regression.fit(self.vocabulary.transform(examples.where(~left_out)))
        judged = self._judge(examples.where(left_out)).select("predicted", "probability", "family").collect()
        self.threshold = self._calibrate([(r["probability"], r["predicted"] == r["family"]) for r in judged if r["family"] not in (NONE, UNKNOWN)])
        self.model = regression.fit(self.vocabulary.transform(examples))
        self.templates = examples.groupBy("family").agg(F.flatten(F.collect_set("triples")).alias("template"))
        examples.unpersist()

    @staticmethod
    def _calibrate(judged: list[tuple[float, bool]]) -> float:
        """The probability that keeps the most right predictions less the wrong ones, at most 0.5."""
        gain = lambda at: sum(1 if right else -1 for p, right in judged if p >= at)
        return min(0.5, max((p for p, _ in judged), key=lambda p: (gain(p), -p), default=0.5))

    def _judge(self, rows: DataFrame) -> DataFrame:
        scored = self.model.transform(self.vocabulary.transform(rows)).withColumn("p", vector_to_array("probability"))
        best = F.array_max("p")
        return scored.drop("probability").withColumn("probability", best).withColumn("predicted", F.element_at(self.families, F.array_position("p", best).cast("int")))

    def classify(self, paragraphs: DataFrame) -> DataFrame:
        """``paragraphs`` (with a column paragraph) that state a licence, with license and probability."""
        judged = self._judge(_features(paragraphs)).where(F.col("predicted") != NONE)
        compared = judged.join(F.broadcast(self.templates), F.col("predicted") == F.col("family"))  # one row per family
        shared, cue = F.size(F.array_intersect("triples", "template")), has_cue(F.col("paragraph"))
        enough = (shared >= SHARED_TRIPLES * F.size(F.array_distinct("triples"))) & (cue | (shared > 0))
        sure = (F.col("probability") >= self.threshold) & enough
        return compared.where(sure | cue).withColumn("license", F.when(sure, F.col("predicted")).otherwise(F.lit(UNKNOWN))).select(*paragraphs.columns, "license", "probability")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, licenses (sorted), n_paragraphs and probability.

    ``n_paragraphs`` counts the paragraphs that state a licence; ``probability`` is that of the
    surest one, null without any.
    """
    spark = docs.sparkSession
    hinted = lambda text: F.lower(text).rlike(HINT)
    paragraphs = docs.where(hinted(F.col("text"))).select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "whole")).where(hinted(F.col("whole")))
    sentences = paragraphs.select("doc_id", "place", F.posexplode(F.split("whole", r"(?<=[.!?])\s+")).alias("sentence", "words")).where(hinted(F.col("words")))
    pieces = sentences.select("doc_id", "place", "sentence", F.explode(windows(F.col("words"))).alias("paragraph")).where(hinted(F.col("paragraph")))
    run_dir = new_run_dir(spark, "licenses")
    stated = LicenseClassifier(spark).classify(stage(pieces, f"{run_dir}/pieces"))
    known = F.collect_set(F.when(F.col("license") != UNKNOWN, F.col("license")))
    by_sentence = stated.groupBy("doc_id", "place", "sentence").agg(known.alias("known"), F.max("probability").alias("probability"))
    by_sentence = by_sentence.withColumn("licenses", F.when(F.size("known") > 0, F.col("known")).otherwise(F.array(F.lit(UNKNOWN))))
    licenses = F.sort_array(F.array_distinct(F.flatten(F.collect_set("licenses"))))
    by_document = by_sentence.groupBy("doc_id").agg(licenses.alias("licenses"), F.count_distinct("place").alias("n_paragraphs"), F.max("probability").alias("probability"))
    found = docs.select("doc_id").join(stage(by_document, f"{run_dir}/found"), "doc_id", "left")
    return found.select("doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"), F.coalesce("n_paragraphs", F.lit(0)).alias("n_paragraphs"), "probability")
