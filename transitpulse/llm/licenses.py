"""Licence scans: find licence notices by TF-IDF cosine, and let directories hand them down.

Short templates are compared with every passage of their own length in a file,
across line breaks, so text around a notice does not hide it. Word weights follow
from the share of files that have the word and are bounded, so they do not
depend on the number of files. Words that tell licences apart, such as names and
version numbers, must be in the passage. A file without a notice of its own takes
the licence of the nearest directory above it that has a licence file. A licence
file or a notice that fits no template is an unknown licence. It is handed down
like any other, so nothing below it takes a licence from further up.

Defined results: null and empty texts have no notice, and an empty licence file
hands nothing down; a null path stays without inheritance; of several licence files
in a directory the first known licence by name counts; repeated rows are judged alike; on equal similarity the first
passage wins, then the first template by name; the cosine is 0 where there is
no notice; an empty table gives no rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Licence notices as they stand in file headers, and the opening of licence files.
TEMPLATES = {
    "AGPL-3.0": [
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License",
        "GNU Affero General Public License v3.0",
        "SPDX-License-Identifier: AGPL-3.0",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        "under the terms of the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License.",
        "BSD 2-Clause License",
        "SPDX-License-Identifier: BSD-2-Clause",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "BSD 3-Clause License",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "Creative Commons Attribution 4.0 International Public License",
        "licensed under a Creative Commons Attribution 4.0 International License",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "Creative Commons Attribution-NonCommercial 4.0 International Public License",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
        "under the terms of the GNU General Public License version 3",
        "GNU General Public License v3.0",
        "SPDX-License-Identifier: GPL-3.0",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "SPDX-License-Identifier: ISC",
    ],
    "LGPL-2.1": [
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License",
        "GNU Lesser General Public License v2.1",
        "SPDX-License-Identifier: LGPL-2.1",
    ],
    "LGPL-3.0": [
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License",
        "GNU Lesser General Public License v3.0",
        "SPDX-License-Identifier: LGPL-3.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "under the terms of the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
}
UNKNOWN = "unknown"
# What a notice says whatever the licence.
_NOTICE = re.compile(
    r"spdx-license-identifier:|\b(?:(?:licen[sc]ed|released|distributed|available) under|under the terms of|governed by|subject to)\b[^.]{0,120}\blicen[sc]e"
    r"|\blicen[sc]ed under\b"
)
# A passage must have the same of these words as the template, and all of the template's numbers.
NAMES = frozenset(
    "apache mit bsd isc mpl mozilla gnu gpl lgpl agpl lesser affero cc creative nc noncommercial sa sharealike nd noderivatives".split()
)
LEAST_COSINE = 0.8
RAREST = 0.01  # share of files at which words get the largest weight; words outside the templates have it too
LICENSE_FILES = re.compile(r"(?i)(licen[sc]e|copying|notice)[0-9]*(\.[a-z]+)?")
_WORD = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)*")


def terms(text: str) -> list[str]:
    return _WORD.findall(text.lower())


@dataclass(frozen=True)
class _Template:
    name: str
    size: int
    vector: dict[str, float]  # of unit length
    names: frozenset[str]
    numbers: frozenset[str]
    anchors: frozenset[str]  # every passage that is near enough has one of these


class Matcher:
    """Finds the passage of a text that is nearest to a template, if its cosine is ``least`` or more."""

    def __init__(self, templates: Mapping[str, list[str]], counts: Mapping[str, int], files: int, least: float = LEAST_COSINE):
        self.least = least
        self.known = {w for texts in templates.values() for t in texts for w in terms(t)}
        self.weight = {w: 1 - math.log(max(counts.get(w, 0) / max(files, 1), RAREST)) for w in self.known}
        self.other = 1 - math.log(RAREST)
        self.templates = [self._template(name, terms(t)) for name in sorted(templates) for t in templates[name]]
        self.anchors = frozenset().union(*(t.anchors for t in self.templates))

    def _template(self, name: str, words: list[str]) -> _Template:
        weighed = {w: n * self.weight[w] for w, n in Counter(words).items()}
        length = math.sqrt(sum(v * v for v in weighed.values()))
        vector = {w: v / length for w, v in weighed.items()}
        names, numbers = NAMES.intersection(words), frozenset(w for w in words if w[0].isdigit())
        heaviest = sorted(vector, key=lambda w: (-vector[w], w))
        anchors = [w for w in heaviest if w in names or w in numbers][:1]
        if not anchors:
            # Without these words, what a passage shares with the template is too little for the cosine.
            missing = 0.0
            while missing <= 1 - self.least**2 and len(anchors) < len(heaviest):
                missing += vector[heaviest[len(anchors)]] ** 2
                anchors.append(heaviest[len(anchors)])
        return _Template(name, len(words), vector, names, numbers, frozenset(anchors))

    def _passages(self, words: list[str], places: list[int], template: _Template) -> Iterator[tuple[int, float]]:
        """Start and cosine of every passage of the template's size that covers one of the ascending places."""
        size = min(template.size, len(words))
        spans: list[list[int]] = []
        for i in places:
            first, last = max(0, i - size + 1), min(i, len(words) - size)
            if spans and first <= spans[-1][1] + 1:
                spans[-1][1] = last
            else:
                spans.append([first, last])
        weight, vector = self.weight, template.vector
        for first, last in spans:
            counts, product, square = Counter(), 0.0, 0.0
            for end in range(first, last + size):
                start = end - size + 1
                if start > first:
                    w = words[start - 1]
                    v = weight.get(w, self.other)
                    counts[w] -= 1
                    product -= v * vector.get(w, 0.0)
                    square -= v * v * (2 * counts[w] + 1)
                w = words[end]
                v = weight.get(w, self.other)
                product += v * vector.get(w, 0.0)
                square += v * v * (2 * counts[w] + 1)
                counts[w] += 1
                if start >= first:
                    yield start, product / math.sqrt(square)

    def best(self, text: str) -> tuple[str | None, float]:
        words = terms(text)
        if self.anchors.isdisjoint(words):
            return None, 0.0
        places = defaultdict(list)
        for i, w in enumerate(words):
            if w in self.anchors:
                places[w].append(i)
        found, most, at = None, 0.0, 0
        for template in self.templates:
            near = sorted(i for w in template.anchors for i in places.get(w, ()))
            for start, cosine in self._passages(words, near, template):
                if cosine < self.least - 1e-9 or not (cosine > most + 1e-9 or (cosine > most - 1e-9 and start < at)):
                    continue
                passage = set(words[start : start + template.size])
                if passage & NAMES == template.names and template.numbers <= passage:
                    found, most, at = template.name, cosine, start
        return found, min(most, 1.0)


def _term_counts(files: DataFrame, known: set[str]) -> tuple[dict[str, int], int]:
    """Files that hold each template word, and all files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(known.intersection(terms(text.as_py())))
                counts[""] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["term", "files"]
        )

    found = files.select("text").mapInArrow(run, "term string, files long").groupBy("term").agg(F.sum("files")).collect()
    counts = {r[0]: r[1] for r in found}
    return counts, counts.pop("", 0)


def names_a_license(path: str | None, text: str) -> bool:
    """Whether a text speaks of its licence, be it one that no template describes."""
    if path and LICENSE_FILES.fullmatch(path.rpartition("/")[2]):
        return not text.isspace() and bool(text)
    return bool(_NOTICE.search(" ".join(text.lower().split()))) if "licen" in text.lower() else False


def own_licenses(
    files: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES, least: float = LEAST_COSINE
) -> DataFrame:
    """path, own (the licence its text names, ``UNKNOWN``, or null) and its cosine, for every file."""
    rows = files.select("path", F.coalesce("text", F.lit("")).alias("text"))
    counts, total = _term_counts(rows, Matcher(templates, {}, 0).known)
    matcher = Matcher(templates, counts, total, least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path, text in zip(batch["path"].to_pylist(), batch["text"].to_pylist()):
                own, cosine = matcher.best(text)
                found.append((own or (UNKNOWN if names_a_license(path, text) else None), cosine))
            own, cosines = pa.array([n for n, _ in found], pa.string()), pa.array([c for _, c in found], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["path"], own, cosines], ["path", "own", "cosine"])

    return rows.mapInArrow(run, "path string, own string, cosine double")


def inherited_licenses(files: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES) -> DataFrame:
    """path, license, origin (``own``, ``inherited`` or null) and the cosine of the file's own notice.

    Inheritance is settled once per directory: each is joined to the licence
    files in itself and in the directories above it, and the longest wins.
    """
    own = own_licenses(files, templates)
    parts = F.split("path", "/")
    folder = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    placed = own.withColumn("folder", folder)
    is_license = F.regexp_like(F.element_at(parts, -1), F.lit(f"^(?:{LICENSE_FILES.pattern})$"))
    known = F.min(F.when(F.col("own") != UNKNOWN, F.col("own")))
    given = placed.where(F.col("own").isNotNull() & is_license).groupBy(F.col("folder").alias("above")).agg(
        F.coalesce(known, F.lit(UNKNOWN)).alias("given")
    )
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    folders = files.select(folder.alias("folder")).where("folder is not null").distinct()
    handed = (
        folders.select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(given, "above")
        .groupBy("folder")
        .agg(F.max_by("given", F.length("above")).alias("given"))
    )
    origin = F.when(F.col("own").isNotNull(), "own").when(F.col("given").isNotNull(), "inherited")
    return placed.join(handed, "folder", "left").select("path", F.coalesce("own", "given").alias("license"), origin.alias("origin"), "cosine")
