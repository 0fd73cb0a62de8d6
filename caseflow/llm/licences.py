"""Recognising licence notices in texts, with SQL functions only.

Every line, sentence and paragraph and the text as a whole is compared with licence
templates after normalisation (lower case, letters and digits only). So is, for
notices within longer passages, every stretch of a template's length that has one of
its telling word pairs in the same place. Likeness is the Dice coefficient of the two
sets of word pairs. Two sets whose sizes differ too much can't reach the wanted
coefficient, so a passage meets only the templates within its size bounds; a passage
outside all bounds is left at once. Each text is judged on its own row, without
joins or shuffles.

Licences of one family share most of their words. Where matches overlap, only the one
that exceeds the wanted likeness by the most word pairs counts.

Defined cases: a NULL or empty text holds no licence; a licence found in several
passages is reported once, with its best likeness; input columns pass through.
"""

from __future__ import annotations

import math
import re
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import words as w
from caseflow.sources.tables import read_table

LIKENESS = 0.75

BSD_START = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
             "following conditions are met:")
BSD_CLAUSES = (" 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
               "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
               "in the documentation and/or other materials provided with the distribution.")

#: Notices and permission paragraphs by licence identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
                   "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
            "Software is furnished to do so, subject to the following conditions:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    *((f"{short}-{version}-or-later",
       f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
       f"the Free Software Foundation, either version {version.removesuffix('.0')} of the License, or (at your option) any later version.")
      for short, version, work, name in (
          ("GPL", "3.0", "program", "General Public License"), ("GPL", "2.0", "program", "General Public License"),
          ("LGPL", "3.0", "library", "Lesser General Public License"), ("LGPL", "2.1", "library", "Lesser General Public License"),
          ("AGPL", "3.0", "program", "Affero General Public License"))),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD", BSD_START),
    ("BSD-2-Clause", BSD_START + BSD_CLAUSES),
    ("BSD-3-Clause", BSD_START + BSD_CLAUSES + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
                     "endorse or promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)


def normalised(text: Column) -> Column:
    """Lower-case words, line breaks, and a carriage return after each sentence; everything else becomes a space."""
    sentences = F.regexp_replace(F.translate(F.lower(text), "\r", " "), r"[.!?](?=\s)", "\r")
    return F.regexp_replace(sentences, r"[^a-z0-9\n\r]+", " ")


def template_words(text: str) -> list[str]:
    """A template's words, normalised as texts are."""
    return re.sub(r"[^a-z0-9]+", " ", text.lower()).split()


def telling_pairs(pairs: list[str], ratio: float) -> list[str]:
    """Word pairs of which a passage has at least one if it shares ``ratio`` of the ``pairs``.

    Such a passage lacks less than the rest of them, so of any choice one pair larger
    than that it has a member. Those with the longest words are chosen: ordinary prose
    has few of them.
    """
    enough = len(pairs) - math.ceil(ratio * len(pairs)) + 1
    return sorted(pairs, key=lambda pair: max(map(len, pair.split())), reverse=True)[:enough]


def scan_licences(documents: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, likeness: float = LIKENESS) -> DataFrame:
    """``documents`` without the text but with ``licences`` that a passage resembles, best first, as (likeness, licence).

    The steps are separate columns, so that each is computed once per text.
    """
    words = [template_words(notice) for _, notice in templates]
    table = [list(dict.fromkeys(f"{a} {b}" for a, b in pairwise(x))) for x in words]
    constant = F.array(*[F.struct(F.lit(name).alias("licence"), F.array(*map(F.lit, pairs)).alias("pairs"))
                         for (name, _), pairs in zip(templates, table, strict=True)])
    # With a and b pairs the coefficient is at most 2 * min(a, b) / (a + b), and at least this share of either set is common.
    ratio = likeness / (2 - likeness)
    places: dict[str, list[tuple[int, int]]] = {}
    for n, (x, pairs) in enumerate(zip(words, table, strict=True)):
        chosen = set(telling_pairs(pairs, ratio))
        for at, pair in enumerate(map(" ".join, pairwise(x))):
            if pair in chosen:
                places.setdefault(pair, []).append((at, len(x)))
    first_words = F.array(*map(F.lit, sorted({pair.split()[0] for pair in places})))
    starts = F.create_map(*[x for pair, found in places.items() for x in (
        F.lit(pair), F.array(*[F.struct(F.lit(at).alias("at"), F.lit(size).alias("size")) for at, size in sorted(set(found))]))])
    telling = F.array(*map(F.lit, sorted({max(pair.split(), key=len) for pair in places})))
    least, most = (edge(map(len, table)) for edge in (min, max))

    plain, flat, joined, every, marks, passages, alike = (w.free_name(documents, name) for name in ("plain", "flat", "joined", "every", "marks", "passages", "alike"))
    lines = F.translate(plain, "\r", " ")
    parts = F.array_distinct(F.transform(
        F.concat(F.split(lines, "\n"), F.split(lines, r"\n *\n"), F.split(F.translate(plain, "\n", " "), "\r"), F.array(lines)),
        lambda x: F.trim(F.translate(x, "\n", " "))))
    # A passage of n words has at most n - 1 distinct pairs; a word has at least one letter and one space.
    long_enough = F.transform(F.filter(parts, lambda x: F.length(x) >= 2 * ratio * least - 1), lambda x: F.split(x, " +"))
    fitting = F.filter(long_enough, lambda x: (F.size(x) - 1 >= ratio * least) & F.arrays_overlap(x, telling))
    text_words = F.split(F.trim(F.translate(plain, "\r\n", "  ")), " +")

    def placed(x: Column) -> Column:
        before = F.substring(joined, F.lit(1), F.position(F.concat(F.lit(" "), F.concat_ws(" ", x), F.lit(" ")), joined) - 1)
        return F.struct((F.length(before) - F.length(F.translate(before, " ", ""))).alias("start"), F.size(x).alias("size"))

    # F.slice copies the whole array each time; F.get doesn't.
    def pair_at(i: Column) -> Column:
        return F.concat_ws(" ", F.get(flat, i), F.get(flat, i + 1))
    keys = F.array(*map(F.lit, places))
    marked = F.filter(F.transform(flat, lambda x, i: F.when(F.array_contains(first_words, x) & F.array_contains(keys, pair_at(i)), i)), lambda i: i.isNotNull())
    stretches = F.flatten(F.transform(marks, lambda i: F.transform(
        F.try_element_at(starts, pair_at(i)),
        lambda p: F.struct(F.greatest(i - p["at"], F.lit(0)).alias("start"), p["size"].alias("size")))))

    def pairs_of(x: Column) -> Column:
        last = F.least(x["start"] + x["size"], F.size(flat)) - 2
        return F.when(last >= x["start"], F.array_distinct(F.transform(F.sequence(x["start"], F.greatest(last, x["start"])), pair_at))).otherwise(F.array().cast("array<string>"))
    spans = F.array_distinct(F.concat(F.transform(every, placed), stretches))
    with_pairs = F.filter(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), (x["start"] + x["size"]).alias("end"),
                                                                pairs_of(x).alias("pairs"))),
                          lambda x: F.size(x["pairs"]) * ratio <= most)

    def compare(passage: Column) -> Column:
        size = F.size(passage["pairs"])
        near = F.filter(constant, lambda t: (F.size(t["pairs"]) >= ratio * size) & (size >= ratio * F.size(t["pairs"])))
        scored = F.transform(near, lambda t: F.struct(
            (2 * F.size(F.array_intersect(t["pairs"], passage["pairs"])) / (F.size(t["pairs"]) + size)).alias("likeness"), t["licence"].alias("licence"),
            (F.size(t["pairs"]) + size).alias("weight")))
        return F.transform(F.filter(scored, lambda x: x["likeness"] >= likeness), lambda x: F.struct(
            x["likeness"].alias("likeness"), x["licence"].alias("licence"), ((x["likeness"] - likeness) * x["weight"]).alias("excess"),
            passage["start"].alias("start"), passage["end"].alias("end")))

    def beats(other: Column, x: Column) -> Column:
        common = F.least(other["end"], x["end"]) - F.greatest(other["start"], x["start"])
        return ((other["licence"] != x["licence"]) & (other["excess"] > x["excess"])
                & (2 * common > F.least(other["end"] - other["start"], x["end"] - x["start"])))
    best = F.filter(alike, lambda x: ~F.exists(alike, lambda other: beats(other, x)))
    named = F.transform(best, lambda x: F.struct(x["likeness"].alias("likeness"), x["licence"].alias("licence")))
    rest = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in ("text", "licences")]
    # Most texts have no telling word, hence no notice; they are left before anything is split.
    told = F.lower("text").rlike("(?:" + "|".join(sorted({max(pair.split(), key=len) for pair in places})) + ")")
    return (documents.select(*rest, normalised(F.when(told, F.col("text")).otherwise("")).alias(plain))
            .select(*rest, fitting.alias(every), text_words.alias(flat)).select(*rest, every, flat, F.concat(F.lit(" "), F.concat_ws(" ", flat), F.lit(" ")).alias(joined), marked.alias(marks))
            .select(*rest, with_pairs.alias(passages)).select(*rest, F.flatten(F.transform(passages, compare)).alias(alike))
            .select(*rest, named.alias(alike))
            .select(*rest, F.reverse(F.array_sort(F.transform(F.array_distinct(F.transform(alike, lambda x: x["licence"])),
                                                              lambda name: F.array_max(F.filter(alike, lambda x: x["licence"] == name))))).alias("licences")))


def document_licences_job(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licences(read_table(spark, root, "documents").select("doc_id", "text"))
