"""Licence notices in documents, found by a trained paragraph classifier.

Each line of a text is a paragraph, read in overlapping passages, so that a
notice counts the same wherever it stands. Every passage is scored: a sparse
logistic regression over single words and word pairs tells licence notices from
other text; one more for each licence family says which it is. Its probability is calibrated on held-out
notices, also of licences that no family covers, and a prediction counts only
if the paragraph has the words of one of the family's templates.

The models are small and fitted on the driver; documents are scored in
DataFrame functions only, by looking weights up at the hashes of words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add, and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagefold.llm.toxicity import fit_logistic

#: Places in the weight table that finds notices, and in those of the families.
PLACES = 1 << 18
FAMILY_PLACES = 1 << 12

#: Names that notices give each licence family.
FAMILIES: dict[str, tuple[str, ...]] = {
    "agpl": ("GNU Affero General Public License", "AGPL"),
    "apache": ("Apache License", "Apache Software License"),
    "bsd": ("BSD License", "3-Clause BSD License", "2-Clause BSD License", "BSD"),
    "cc-by": ("CC BY", "CC-BY", "Creative Commons Attribution License", "Creative Commons Attribution International"),
    "cc-by-nc": ("CC BY-NC", "CC-BY-NC", "Creative Commons Attribution-NonCommercial License"),
    "cc-by-sa": ("CC BY-SA", "CC-BY-SA", "Creative Commons Attribution-ShareAlike License"),
    "gpl": ("GNU General Public License", "GNU GPL", "GPL"),
    "lgpl": ("GNU Lesser General Public License", "LGPL"),
    "mit": ("MIT License", "MIT"),
    "mpl": ("Mozilla Public License", "MPL"),
    "public-domain": ("public domain", "CC0", "Unlicense"),
    "proprietary": ("All rights reserved",),
}

#: Names that mean a licence only where the notice speaks of one.
SHORT_NAMES = ("BSD", "MIT")

#: Parts of sentences that only one family's texts have, for texts that don't name themselves.
SENTENCES: dict[str, tuple[str, ...]] = {
    "agpl": ("interacting with it remotely through a computer network",),
    "apache": (
        "perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable",
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms",
        "Redistributions of source code must retain",
        "Redistributions in binary form must reproduce",
    ),
    "cc-by": ("You must give appropriate credit",),
    "cc-by-nc": ("You may not use the material for commercial purposes",),
    "cc-by-sa": ("your contributions under the same license as the original",),
    "gpl": ("This program is free software: you can redistribute it",),
    "lgpl": ("This library is free software; you can redistribute it",),
    "mit": (
        "Permission is hereby granted, free of charge",
        "The above copyright notice and this permission notice shall",
    ),
    "mpl": ("This Source Code Form is subject to the terms",),
    "public-domain": ("free and unencumbered software released into the public domain",),
    "proprietary": ("No part of this publication may be reproduced",),
}

#: Surroundings of such a sentence in its text.
SURROUNDINGS = ("{}", "{}.", "# {}", "{}, and", "* {}", "1. {}", "{} as follows", "{} by the")

#: Words of a passage, and from one passage to the next; a notice of nine words is whole in one of them.
PASSAGE, STEP = 12, 4

#: A passage's weights are divided by its words and pairs, but by no more than this:
#: as many as the shortest notices have, so that other words around them don't count.
MOST_SHARES = 8

#: Ways to name a licence in a notice, and versions that may follow its name.
NOTICES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This work is licensed under {}",
    "This file is distributed under the terms of the {}.",
    "Published under the {} by its authors.",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "{}-licensed code.",
    "Copyright (c) 2020 the authors. {}.",
    "{}.",
    "{}",
)
VERSIONS = ("", " 2.0", " 3.0", " 4.0", ", version 2", ", version 3", ", Version 2.0", " v3 or later", "v3", "v2.1")

#: Licences of no family, for notices that must stay unknown.
OTHERS = (
    "Artistic License", "Boost Software License", "Eclipse Public License", "ISC License", "Open Font License",
    "Python Software Foundation License", "SIL License", "Sleepycat License", "W3C Software Notice", "Zlib License",
)

#: Permissions in words of their own, which belong to no family either.
GRANTS = (
    "You may copy, change and share this text",
    "You are free to use, copy and distribute this document",
    "Permission to use, copy, modify, and distribute this software",
    "May be reproduced without the permission of the authors",
)

#: Text that has words of notices but is none; made up.
ORDINARY = (
    "The right to work is a general right of the public.",
    "Work under the bridge was released in the second version of the plan.",
    "She lost her driving license on the way home.",
    "The files of the authors are in the domain of the museum.",
    "They attribute the common name of the bird to its creative song.",
    "By and by, all the terms of this work are distributed.",
    "The Apache people lived in the south west.",
    "He studied at MIT and published under his own name.",
    "Researchers at MIT released a study.",
    "You may change trains and share a taxi.",
)

#: Penalty on squared weights; features are shares of a paragraph, so weights are large.
RIDGE = 0.003


@dataclass
class Classifier:
    """Weights by place: ``notice`` against other text, then ``families``, each after its bias.

    ``scale``: bias and slope that turn a family's score into a probability.
    """

    notice: tuple[float, np.ndarray]
    families: dict[str, tuple[float, np.ndarray]]
    scale: tuple[float, float]


#: Where a word begins inside a text; a version such as the v3 of GPLv3 is a word of its own.
BEGINS = "(?<=[^A-Za-z0-9])(?=[A-Za-z0-9])|(?<=[A-Za-z])(?=[vV][0-9])"


def _words(text: Column) -> Column:
    """Runs of ASCII letters and digits in lower case, cut as at ``BEGINS``; one empty word if there are none."""
    spaced = F.regexp_replace(text, "[^A-Za-z0-9]+|(?<=[A-Za-z])(?=[vV][0-9])", " ")
    return F.split(F.trim(F.lower(spaced)), " ")


def _place(*words: Column) -> Column:
    return F.xxhash64(*words).bitwiseAND(F.lit(PLACES - 1)).cast("int")


def _before(words: Column, k: Column) -> Column:
    return F.coalesce(F.get(words, k - 1), F.lit(""))


def _places(words: Column) -> Column:
    """Places in the weight tables of each word, and of its pair with the word before it."""

    def both(word: Column, k: Column) -> Column:
        return F.array(_place(word), _place(_before(words, k), word))

    return F.flatten(F.transform(words, both))


def _table(weights: np.ndarray) -> Column:
    """The weights as one constant array; Spark reads the JSON once, when it optimises the plan."""
    return F.from_json(F.lit("[" + ",".join(f"{w:.5g}" for w in weights) + "]"), "array<double>")


def _word_weights(words: Column, weights: np.ndarray) -> Column:
    """The weight of each word together with that of its pair with the word before it; none for a word said again."""
    table = _table(weights)

    def weight(word: Column, k: Column) -> Column:
        own = F.get(table, _place(word)) + F.get(table, _place(_before(words, k), word))
        return F.when(F.get(words, k - 1) == word, 0.0).otherwise(own)

    return F.transform(words, weight)


def _family_score(places: Column, model: tuple[float, np.ndarray]) -> Column:
    bias, weights = model
    table = _table(weights)
    total = F.aggregate(places, F.lit(0.0), lambda t, place: t + F.get(table, place % FAMILY_PLACES))
    return F.lit(bias) + total / F.size(places)


def _examples() -> list[tuple[str, str, bool]]:
    """Training paragraphs: family, ``unknown`` or, for other text, empty; text; whether it is just a name."""
    named = [(family, name) for family, names in FAMILIES.items() for name in names]
    named += [("unknown", name) for name in OTHERS]
    rows = [
        (family, notice.format(name + version), notice == "{}")
        for family, name in named
        for k, notice in enumerate(NOTICES)
        if name not in SHORT_NAMES or "icense" in notice
        for version in (("",) if family == "proprietary" else VERSIONS[k % 2 :: 2])
    ]
    rows += [
        (family, around.format(part), True) for family, parts in SENTENCES.items() for part in parts for around in SURROUNDINGS
    ]
    rows += [("unknown", around.format(part), True) for part in GRANTS for around in SURROUNDINGS]
    return rows + [("", text, False) for text in ORDINARY]


def train(docs: DataFrame, background: int = 4_000, folds: int = 4) -> Classifier:
    """Fit the classifier on notices built from the tables above and on ordinary paragraphs.

    These are one passage each of the ``background`` documents whose ids hash
    lowest, without those that have all words of a template.
    """
    templates = sum([*FAMILIES.values(), *SENTENCES.values()], OTHERS + GRANTS)
    order = F.xxhash64("doc_id", "text")
    share = min(1.0, 2 * background / max(docs.count(), 1))  # so that no task sorts the corpus
    line = F.get(F.split("text", "\n"), F.pmod(order, F.size(F.split("text", "\n"))).cast("int"))
    begin = F.pmod(F.shiftright("order", 16), F.greatest(F.size("words") - PASSAGE, F.lit(0)) + 1).cast("int")
    sample = (
        docs.where("text IS NOT NULL")
        .where(F.pmod(order, F.lit(1 << 32)) <= int(share * (1 << 32)))
        .select(order.alias("order"), _words(line).alias("words"))
        .orderBy("order")
        .limit(background)
        .select(F.slice("words", begin + 1, PASSAGE).alias("words"))
        .where(_template_share(F.col("words"), templates) < 1)
        .select(F.lit("").alias("family"), F.lit(False).alias("name_only"), "words")
    )
    examples = docs.sparkSession.createDataFrame(_examples(), "family string, text string, name_only boolean")
    examples = examples.select("family", "name_only", _words(F.col("text")).alias("words")).union(sample)
    rows = examples.select("family", "name_only", _places(F.col("words")).alias("places")).collect()
    rows.sort(key=lambda r: (r["family"], r["places"]))
    family = np.array([r["family"] for r in rows])
    is_notice = family != ""

    def design(size: int, of: str, most: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
        """Shares of each paragraph's words and pairs by place, for the places of paragraphs with ``of``."""
        used = np.unique(np.concatenate([np.array(r["places"]) % size for r in rows if r[of]]))
        x = np.zeros((len(rows), len(used)))
        for row, values in zip(rows, x, strict=True):
            places = np.array(row["places"]) % size
            at = np.minimum(np.searchsorted(used, places), len(used) - 1)
            np.add.at(values, at[used[at] == places], 1 / min(len(places), most))
        return used, x

    def table(weights: np.ndarray, used: np.ndarray, size: int) -> tuple[float, np.ndarray]:
        full = np.zeros(size)
        full[used] = weights[1:]
        return float(weights[0]), full

    used, x = design(PLACES, "family", MOST_SHARES)
    notice = table(fit_logistic(x, is_notice.astype(float), RIDGE), used, PLACES)
    used, x = design(FAMILY_PLACES, "name_only")
    x, names = x[is_notice], family[is_notice]
    fold = np.arange(len(names)) % folds
    held_out = np.zeros((len(names), len(FAMILIES)))
    for k in range(folds):
        for f, name in enumerate(FAMILIES):
            weights = fit_logistic(x[fold != k], (names[fold != k] == name).astype(float), RIDGE)
            held_out[fold == k, f] = weights[0] + x[fold == k] @ weights[1:]
    right = np.array(list(FAMILIES))[held_out.argmax(axis=1)] == names
    bias, slope = fit_logistic(held_out.max(axis=1)[:, None], right.astype(float), RIDGE)
    families = {
        name: table(fit_logistic(x, (names == name).astype(float), RIDGE), used, FAMILY_PLACES) for name in FAMILIES
    }
    return Classifier(notice, families, (float(bias), float(slope)))


def _template_share(words: Column, templates: tuple[str, ...]) -> Column:
    """The largest share of a template's words that the paragraph has."""
    parts = [sorted(set("".join(c if c.isalnum() else " " for c in text.lower()).split())) for text in templates]
    shares = [F.size(F.array_intersect(words, F.array(*map(F.lit, p)))) / F.lit(len(p)) for p in parts]
    return F.greatest(*shares, F.lit(0.0))


def license_notices(docs: DataFrame, classifier: Classifier | None = None) -> DataFrame:
    """``(doc_id, paragraph, family, probability, template_share, notice)``: every licence notice.

    ``paragraph`` numbers the lines of the text from 0. ``notice`` is the line,
    or of a line longer than ``PASSAGE`` words the passage that scores higher
    than all that overlap it; such a line can have several. The family is
    ``unknown`` where the calibrated probability is below one half or no
    template is met in full. NULL and empty texts have no notices; equal rows
    are searched one by one. An empty table has no notices. ``classifier`` is
    trained on ``docs`` if absent.
    """
    model = classifier or train(docs)
    bias, weights = model.notice
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - PASSAGE, F.lit(0)) + (STEP - 1), F.lit(STEP))

    def score(start: Column) -> Column:
        # Reads single weights, as a slice would copy the whole line's for every passage.
        total = reduce(add, (F.coalesce(F.get("weights", start + k), F.lit(0.0)) for k in range(PASSAGE)))
        return F.lit(bias) + total / F.least(2 * (F.size("weights") - start), F.lit(MOST_SHARES))

    def highest(k: Column) -> Column:
        """Whether passage ``k`` is a notice, and no passage that overlaps it scores higher."""
        own = F.get("scores", k)
        near = range(1, PASSAGE // STEP)
        before = [F.coalesce(F.get("scores", k - j), F.lit(0.0)) < own for j in near]
        after = [F.coalesce(F.get("scores", k + j), F.lit(0.0)) <= own for j in near]
        return reduce(and_, before + after, own > 0)

    scored = (
        lines.withColumn("words", _words(F.col("line")))
        .withColumn("weights", _word_weights(F.col("words"), weights))
        .withColumn("scores", F.transform(starts, score))
    )
    peaks = F.filter(F.sequence(F.lit(0), F.size("scores") - 1), highest)
    parts = F.split(F.regexp_replace("line", "^[^A-Za-z0-9]+", ""), BEGINS)  # the words as written, with what follows them
    passage = F.trim(F.array_join(F.slice(parts, F.col("peak") * STEP + 1, PASSAGE), ""))
    words = (
        # Spark would move a filter on the scores, also the one that explode implies, below
        # these columns and split the line again for every word.
        scored.select("doc_id", "paragraph", "line", "words", F.explode_outer(peaks).alias("peak"))
        .where("peak IS NOT NULL")
        .withColumn("notice", F.when(F.size("words") <= PASSAGE, F.col("line")).otherwise(passage))
        .withColumn("words", F.slice("words", F.col("peak") * STEP + 1, PASSAGE))
        .withColumn("places", _places(F.col("words")))
    )
    scores = [
        F.struct(
            _family_score(F.col("places"), weights).alias("score"),
            F.lit(name).alias("family"),
            _template_share(F.col("words"), FAMILIES[name] + SENTENCES[name]).alias("template_share"),
        )
        for name, weights in model.families.items()
    ]
    best = words.withColumn("best", F.array_max(F.array(*scores)))
    bias, slope = model.scale
    probability = 1 / (1 + F.exp(-(F.lit(bias) + F.lit(slope) * F.col("best.score"))))
    known = (F.col("probability") >= 0.5) & (F.col("template_share") == 1)
    return best.select(
        "doc_id", "paragraph", "notice", "best.family", "best.template_share", probability.alias("probability")
    ).select(
        "doc_id",
        "paragraph",
        F.when(known, F.col("family")).otherwise("unknown").alias("family"),
        "probability",
        "template_share",
        "notice",
    )
