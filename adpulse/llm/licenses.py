"""Licences of files: TF-IDF cosine to licence notices, then inheritance along the directory tree.

Each line of a file, and its text as a whole, is compared with known notices. A file without a
notice of its own takes the licence of the nearest directory above it that holds a licence file.
Built-in functions do all the work.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.frames import sent, settled

COSINE = 0.6

#: Notices by SPDX identifier, as they stand in file headers and licence files.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the Software without restriction",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance"
        " with the License.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
    ],
    "GPL-2.0": ["Licensed under the GNU General Public License, version 2.", "SPDX-License-Identifier: GPL-2.0-only"],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3.", "SPDX-License-Identifier: LGPL-3.0"],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC0-1.0": ["Released under CC0 1.0 Universal.", "Dedicated to the public domain under CC0."],
}

#: Names of files that state the licence of their directory.
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"


def _terms(notice: str) -> frozenset[str]:
    return frozenset(re.findall(r"[a-z0-9]+", notice.lower()))


def _weights(notices: list[frozenset[str]]) -> tuple[dict[str, float], float]:
    """Inverse document frequency of each term of the notices, and of any other term."""
    seen = Counter(t for n in notices for t in n)
    return {t: math.log((len(notices) + 1) / n) for t, n in seen.items()}, math.log(len(notices) + 1)


def own_licence(text: Column, cosine: float = COSINE) -> Column:
    """(cosine, licence) of the best notice in any line of a text or in all of it, or null.

    The cosine with any notice is at most the length of a line's notice terms over that of the
    whole line. Ordinary lines have few such terms, which weigh little, and are not scored.
    """
    notices = [(name, _terms(n)) for name, own in NOTICES.items() for n in own]
    idf, other = _weights([n for _, n in notices])
    strings = lambda terms: F.array(*[F.lit(t) for t in sorted(terms)])
    weight = F.create_map(*[F.lit(x) for t, w in sorted(idf.items()) for x in (t, w * w)])

    def squares(terms: Column) -> Column:
        return F.aggregate(terms, F.lit(0.0), lambda total, t: total + weight[t])

    def measured(line: Column) -> Column:
        words = F.array_distinct(F.split(line, "[^a-z0-9]+"))
        return F.struct((F.size(words) - F.array_contains(words, "").cast("int")).alias("n"), F.array_intersect(words, strings(idf)).alias("terms"))

    def weighed(line: Column) -> Column:
        own = squares(line["terms"])
        return F.struct(line["terms"].alias("terms"), own.alias("own"), (own + (line["n"] - F.size(line["terms"])) * other**2).alias("all"))

    def best(line: Column) -> Column:
        scores = []
        for name, terms in notices:
            length = math.sqrt(sum(idf[t] ** 2 for t in terms))
            shared = squares(F.array_intersect(line["terms"], strings(terms)))
            scores.append(F.struct((shared / F.sqrt(line["all"]) / length).alias("cosine"), F.lit(name).alias("licence")))
        return F.array_max(F.array(*scores))

    whole = F.lower(text)
    lines = F.array_distinct(F.array_append(F.split(whole, "\r?\n"), whole))
    known = F.filter(F.transform(lines, measured), lambda line: F.size(line["terms"]) > 0)
    likely = F.filter(F.transform(known, weighed), lambda line: line["own"] >= (cosine**2 - 1e-9) * line["all"])
    return F.array_max(F.filter(F.transform(likely, best), lambda found: found["cosine"] >= cosine))


def _directory(path: Column) -> Column:
    """The directory of a file: ``/`` at the root of absolute paths, empty at that of relative ones."""
    return F.when(path.rlike("^/[^/]*$"), "/").otherwise(F.regexp_extract(path, r"^(.*)/[^/]*$", 1))


def _upwards(directory: Column) -> Column:
    """A directory and all those above it, up to the root of its kind of path."""
    steps = F.split(directory, "/")
    above = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    root = F.when(directory.startswith("/"), "/").otherwise("")
    return F.array_distinct(F.array_append(F.filter(above, lambda up: up != ""), root))


def licences(files: DataFrame, path_col: str = "path", text_col: str = "text", cosine: float = COSINE) -> DataFrame:
    """``files`` without their text, with ``licence``, ``cosine`` and ``licence_from``.

    ``licence_from`` is the file's own path where it has a notice, and otherwise the nearest
    directory above it with a licence file. Only a file's name makes it a licence file: a short text
    with a notice speaks for itself alone. If a directory has several, the best match counts, and of
    equal ones the last in the order of names. Files without either have nulls. The root of relative
    paths is the empty directory, that of absolute ones ``/``.

    Null and empty texts have no notice but inherit. Rows with a null path have only their own
    licence; rows that share a path are files of their own in the same directory.
    """
    text = F.col(text_col).cast("string")
    path = F.col(path_col).cast("string")
    row = F.struct(*[c for c in files.columns if c != text_col]).alias("row")
    found = files.select(row, path.alias("path"), _directory(path).alias("dir"), own_licence(text, cosine).alias("own"))
    found = settled(found)

    stated = found.where(F.col("path").rlike(LICENCE_FILE) & F.col("own").isNotNull())
    licensed = settled(stated.groupBy("dir").agg(F.max("own").alias("given")))
    # Every directory once, with all directories above it.
    dirs = found.where("dir is not null").select("dir").distinct()
    nearest = dirs.select("dir", F.explode(_upwards(F.col("dir"))).alias("up")).join(licensed.withColumnRenamed("dir", "up"), "up")
    nearest = settled(nearest.groupBy("dir").agg(F.max(F.struct(F.length("up").alias("depth"), "up", "given")).alias("near")))
    both = found.join(sent(nearest), "dir", "left")
    licence = F.coalesce("own", "near.given")
    origin = F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("near.up"))
    return both.select("row.*", licence["licence"].alias("licence"), licence["cosine"].alias("cosine"), origin.alias("licence_from"))
