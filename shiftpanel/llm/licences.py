"""Licence notices in whole documents, by a trained paragraph classifier in DataFrame functions.

Texts are cut into sentences of paragraphs: comment marks go, and wrapped lines are joined. A
logistic regression on word n-grams, trained on the usual notices of each family and on other
sentences with the same words, tells the family. Its threshold comes from sentences kept apart
from training. A family is reported if the sentence also contains most of one of the family's
own notices; what else passes as a notice and speaks of rights is unknown.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftpanel.llm.storage import stored

#: Usual notices by licence family, one sentence each; the last family is of sentences that name no licence.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
        "See the License for the specific language governing permissions and limitations under the License",
    ],
    "mit": [
        "Released under the MIT License",
        "This project is licensed under the MIT License",
        "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    ],
    "gpl-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
        "See the GNU General Public License for more details",
        "You should have received a copy of the GNU General Public License along with this program",
        "If not, see http://www.gnu.org/licenses",
    ],
    "bsd": [
        "Distributed under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License, version 2.0",
        "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0",
    ],
    "cc-by-nc-4.0": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "cc-by-4.0": [
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "all-rights-reserved": ["All rights reserved", "Copyright holder, all rights reserved"],
    "": [
        "",
        "the driver has a license and the permission of the owner",
        "my driving licence was renewed last week",
        "he lost his fishing license and had to pay for a new one",
        "the restaurant applied for a licence to sell wine",
        "the council will grant a license to the new taxi company",
        "this work is under way and will be finished in version 3",
        "the rights and duties of the general public",
        "all people have the same rights under the law",
        "a new version of the program is free for students",
        "you can obtain a copy of the book at the library",
        "she asked for permission to use the file",
        "the source of the river was found by the foundation",
        "the table is reserved for all of us",
        "tickets are free of charge for any person under ten",
        "the terms of the contract are subject to change",
        "see the next page for more details",
        "you should have received a letter from the school",
        "the software is distributed to all offices",
        "copyright law protects the authors of books",
        "if not, see your doctor",
        "the following conditions are common in winter",
        "goods come with a warranty of two years",
        "the apache helicopter landed near the village",
        "students at mit built a robot",
    ],
}
#: Sentences kept apart from training, by whether they are notices; the threshold comes from them.
APART = {
    True: [
        "This file is licensed under the Apache License, Version 2.0",
        "Code is available under the MIT License",
        "It is released under the terms of the GNU General Public License, version 3",
        "The library is distributed under the BSD License",
        "This file is subject to the Mozilla Public License, version 2.0",
        "Text is licensed under CC BY-NC 4.0",
        "The photos are licensed under a Creative Commons Attribution 4.0 International License",
        "Copyright 2020 by the authors, all rights reserved",
    ],
    False: [
        "my driving licence expired yesterday",
        "the police asked to see her license",
        "a licence to fish in this lake costs ten euros",
        "we need the permission of the city to build here",
        "the general public was free to enter the building",
        "civil rights are at the centre of the novel",
        "the copyright of the song belongs to the band",
        "the program is subject to the approval of the board",
    ],
}
#: A text that names a licence or keeps its rights has one of these; others are not cut into sentences.
SPEAKS_OF_RIGHTS = r"(?i)licen[sc]e|rights reserved|permission|redistribution|copyright"
WORD = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
#: What comments put before and after the text of a line.
MARKS = r"(?m)^[ \t]*(?:<!--|/\*+|\*+/?|//+|#+|;+|--+|%+)[ \t]*|[ \t\r]*(?:\*+/|-->)?[ \t\r]*$"
#: Blank lines end a paragraph; a sentence ends before a capital letter, whatever the line breaks.
ENDS = r"\n\s*\n|(?<=[.!?][\"')]?)\s+(?=[\"'(]?\p{Lu})"
#: Share of the n-grams by which a notice differs from other families that a sentence has to contain.
CONFIRMED = 0.6


def _grams(text: str) -> set[str]:
    found = re.findall(WORD, text.lower())
    return {*found, *map(" ".join, zip(found, found[1:]))}


def templates() -> list[tuple[str, set[str], set[str]]]:
    """Family, n-grams and those that no other family uses, of every notice that names a licence."""
    return [(family, _grams(notice), _grams(notice).difference(*(_grams(n) for f, some in NOTICES.items() if f != family for n in some)))
            for family, notices in NOTICES.items() if family for notice in notices]


def trained(steps: int = 1500, rate: float = 2.0) -> tuple[list[str], list[str], np.ndarray, float]:
    """Families, n-grams, their weights (with a bias at the end), and the probability from which a sentence is a notice.

    The threshold lies halfway between the likeliest other sentence and the least likely notice kept apart.
    """
    families, texts = list(NOTICES), [(f, _grams(t)) for f, notices in NOTICES.items() for t in notices]
    grams = sorted(set().union(*(g for _, g in texts)))

    def features(sentences: list[set[str]]) -> np.ndarray:
        x = np.array([[g in own for g in grams] + [True] for own in sentences], float)
        x[:, :-1] /= np.sqrt(np.maximum(x[:, :-1].sum(1, keepdims=True), 1))
        return x

    def probabilities(x: np.ndarray) -> np.ndarray:
        p = np.exp(x @ w)
        return p / p.sum(1, keepdims=True)

    x, y = features([g for _, g in texts]), np.array([[f == g for g in families] for f, _ in texts], float)
    w = np.zeros((x.shape[1], len(families)))
    for _ in range(steps):
        w += rate * (x.T @ (y - probabilities(x)) / len(texts) - 1e-4 * w)
    notice = {kind: 1 - probabilities(features(list(map(_grams, some))))[:, -1] for kind, some in APART.items()}
    return families, grams, w, float((notice[True].min() + notice[False].max()) / 2)


def sentences(text: Column) -> Column:
    """The sentences of a text without comment marks; wrapped lines are joined."""
    return F.split(F.regexp_replace(text, MARKS, ""), ENDS)


def notices_found(docs: DataFrame) -> DataFrame:
    """(doc_id, family, probability, n_paragraphs) of the licence families that documents name.

    ``n_paragraphs`` counts the sentences that say so. One that passes as a notice and speaks of
    rights but fits no family counts as unknown. Documents without notices, null and empty texts give no row; documents
    that repeat a doc_id are taken together; an empty table gives an empty result.
    """
    spark, (families, grams, weights, threshold) = docs.sparkSession, trained()
    known = [(g, [float(v) for v in w]) for g, w in zip(grams, weights)]
    table = F.broadcast(spark.createDataFrame(known, "gram string, weights array<double>"))
    named = families[:-1]
    compared = [(f, sorted(own), float(len(own))) for f, _, own in templates()]
    text = F.col("text").cast("string")
    paragraphs = docs.where(text.rlike(SPEAKS_OF_RIGHTS)).select("doc_id", F.explode(sentences(text)).alias("paragraph"))
    counted = stored(paragraphs.groupBy("doc_id", "paragraph").agg(F.count(F.lit(1)).alias("n")), "licence_sentences")
    distinct = counted.select("paragraph").distinct()
    found = distinct.select("paragraph", F.regexp_extract_all(F.lower("paragraph"), F.lit(WORD), F.lit(0)).alias("w"))
    pairs = F.zip_with(F.slice("w", 1, F.greatest(F.size("w") - 1, F.lit(0))), F.slice("w", 2, F.greatest(F.size("w") - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    own = found.select("paragraph", F.array_distinct(F.concat("w", pairs)).alias("own"))
    sums = [F.sum(F.col("weights")[i]).alias(f"s{i}") for i in range(len(families))]
    scored = own.select("paragraph", F.explode("own").alias("gram")).join(table, "gram").groupBy("paragraph").agg(F.collect_set("gram").alias("own"), F.count(F.lit(1)).alias("hits"), *sums)
    odds = [F.exp(F.col(f"s{i}") / F.sqrt("hits") + float(weights[-1][i])) for i in range(len(families))]
    total = sum(odds[1:], odds[0])
    best = F.array_max(F.array(*(F.struct((o / total).alias("probability"), F.lit(f).alias("family")) for o, f in zip(odds, named))))
    judged = scored.withColumn("notice", 1 - odds[-1] / total).where(F.col("notice") >= threshold).select("paragraph", "own", "notice", best.alias("best"))
    shares = {f: F.greatest(F.lit(0.0), *(F.size(F.array_intersect("own", F.array(*map(F.lit, g)))) / F.lit(n) for t, g, n in compared if t == f)) for f in named}
    share = F.coalesce(*(F.when(F.col("best.family") == f, s) for f, s in shares.items()))
    family = F.when((F.col("best.probability") >= F.col("notice") / 2) & (share >= CONFIRMED), F.col("best.family")).when(F.col("paragraph").rlike(SPEAKS_OF_RIGHTS), "unknown")
    result = counted.join(judged.select("paragraph", family.alias("family"), F.col("best.probability").alias("probability")).where("family IS NOT NULL"), "paragraph")
    return result.groupBy("doc_id", "family").agg(F.max("probability").alias("probability"), F.sum("n").alias("n_paragraphs"))
