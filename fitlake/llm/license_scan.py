"""Licences of files: sparse TF-IDF cosine to notice templates, then inheritance from parent folders.

A file's own licence is the full licence text closest to the whole of a licence file (LICENSE,
COPYING, NOTICE) or to the comment that begins another file; else the notice closest to one of
its header lines or sentences. Files without one inherit the licence of the licence file in the
nearest folder above them.
"""

from __future__ import annotations

import re
from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitlake.llm.common import ascii_lower, saved

#: Notices as files carry them, by SPDX identifier. Several wordings may share one identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0-only", "SPDX-License-Identifier: GPL-2.0-only"),
    ("LGPL-3.0-only", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0-only", "Licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Released into the public domain under CC0 1.0"),
    ("Apache-2.0", "Apache License Version 2.0"),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
    ),
    ("MIT", "The MIT License"),
    ("MIT", "This project is licensed under the MIT License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-2-Clause", "SPDX-License-Identifier: BSD-2-Clause"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "SPDX-License-Identifier: MPL-2.0"),
    ("GPL-1.0-or-later", "GNU General Public License"),  # without a version, every version applies
    ("LGPL-2.1-or-later", "GNU Lesser General Public License"),
    ("GPL-2.0-only", "GNU General Public License version 2"),
    ("GPL-2.0-or-later", "SPDX-License-Identifier: GPL-2.0-or-later"),
    ("GPL-3.0-only", "GNU General Public License version 3"),
    ("GPL-3.0-or-later", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("LGPL-2.1-only", "GNU Lesser General Public License version 2.1"),
    ("LGPL-2.1-only", "SPDX-License-Identifier: LGPL-2.1-only"),
    ("LGPL-2.1-or-later", "SPDX-License-Identifier: LGPL-2.1-or-later"),
    ("LGPL-3.0-only", "SPDX-License-Identifier: LGPL-3.0-only"),
    ("LGPL-3.0-or-later", "SPDX-License-Identifier: LGPL-3.0-or-later"),
    ("AGPL-3.0-only", "GNU Affero General Public License version 3"),
    ("AGPL-3.0-only", "SPDX-License-Identifier: AGPL-3.0-only"),
    ("AGPL-3.0-or-later", "SPDX-License-Identifier: AGPL-3.0-or-later"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    *(
        (
            f"{short}-{version}{'.0' * (version != '2.1')}-or-later",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
            f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
            "any later version",
        )
        for short, name, versions in (
            ("GPL", "General Public License", "2 3"), ("LGPL", "Lesser General Public License", "2.1 3"),
            ("AGPL", "Affero General Public License", "3"),
        )
        for version in versions.split()
    ),
]


def full_texts() -> list[tuple[str, str]]:
    """The whole texts of common licences, by SPDX identifier."""
    kept = (resources("fitlake.llm") / "licenses").iterdir()
    texts = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in kept if f.name.endswith(".txt")}
    # The Affero licence is nearly the GPL under another name, and the name tells them apart.
    affero = re.sub("(?i)(GNU) (General Public License)", r"\1 Affero \2", texts["GPL-3.0-only"])
    return sorted((texts | {"AGPL-3.0-only": affero}).items())


#: A header line names a licence with one of these; each template has at least one.
HEADER = r"(?i)licen[sc]e|permission|public domain|copyright"
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)([.-][^/]*)?$"
SIMILAR = 0.7


#: Where one header line or sentence ends and the next begins.
HEADER_END = r"\n|(?<=[.!?])\s+(?=\p{Lu})"
#: The same for joined lines, whose paragraphs end with the character U+2029.
SENTENCE_END = r"\u2029|(?<=[.!?])\s+(?=\p{Lu})"
#: Line breaks with the comment marks that follow; an empty line may hold such marks.
EMPTY_LINE = r"\n[^\p{L}\p{N}\n]*+(?=\n)"
LINE_BREAK = r"\n[^\p{L}\p{N}\n\u2029]*+"
#: Lines up to the first that begins with no comment mark.
FIRST_LINES = r"(?s)\A(.*?)(?:(?:\A|\n)[ \t]*+[^\s#/*;%-]|\z)"


def _terms(text: Column) -> Column:
    """Words in lower case; hyphens and dots within a word stay, so that 2.0 and by-nc are terms."""
    return F.filter(F.split(ascii_lower(text), r"[^a-z0-9.-]+|[.-]+(?![a-z0-9])"), lambda t: t != "")


def _idf(notices: int, holding: Column) -> Column:
    return F.log((notices + 1) / (holding + 0.5))


def _vectors(templates: DataFrame, notices: int) -> DataFrame:
    """license, notice, term, idf, weight: a TF-IDF vector of length one for each notice."""
    terms = templates.select("license", "notice", F.explode(_terms(F.col("text"))).alias("term"))
    counted = terms.groupBy("license", "notice", "term").agg(F.count("*").alias("tf"))
    raw = counted.withColumn("idf", _idf(notices, F.count("*").over(Window.partitionBy("term"))))
    length = F.sqrt(F.sum((F.col("tf") * F.col("idf")) ** 2).over(Window.partitionBy("notice")))
    return raw.withColumn("weight", F.col("tf") * F.col("idf") / length)


def similar_notices(passages: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """key, license, similarity: the closest template of each passage (key, passage), if close enough.

    Words that no template has, such as a project's name, weigh as little as the most common word
    of the templates.
    """
    rows = [(n, *template) for n, template in enumerate(templates)]
    table = passages.sparkSession.createDataFrame(rows, "notice int, license string, text string")
    vectors = saved(_vectors(table, len(rows)))
    least = vectors.agg(F.min("idf")).first()[0]
    terms = F.broadcast(vectors.select("term", "idf").distinct())  # as many as the templates have
    found = (
        passages.select("key", F.explode(_terms(F.col("passage"))).alias("term"))
        .groupBy("key", "term").agg(F.count("*").alias("n"))
        .join(terms, "term", "left")
        .withColumn("part", F.col("n") * F.coalesce("idf", F.lit(least)))
    )
    length = found.groupBy("key").agg(F.sqrt(F.sum(F.col("part") ** 2)).alias("length"))
    products = (
        found.join(F.broadcast(vectors.select("license", "notice", "term", "weight")), "term")
        .groupBy("key", "license", "notice").agg(F.sum(F.col("part") * F.col("weight")).alias("product"))
    )
    return (
        products.join(length, "key")
        .withColumn("similarity", F.round(F.col("product") / F.col("length"), 9))
        .filter(F.col("similarity") >= SIMILAR)
        .groupBy("key")
        .agg(F.max(F.struct("similarity", "license")).alias("best"))
        .select("key", "best.*")
    )


def _headers(text: Column) -> Column:
    """The lines that name a licence, and the sentences that do when the lines of a paragraph are joined."""
    joined = F.regexp_replace(F.regexp_replace(text, EMPTY_LINE, "\u2029"), LINE_BREAK, " ")
    naming = lambda parts: F.filter(parts, lambda part: part.rlike(HEADER))
    return F.array_union(naming(F.split(text, HEADER_END)), naming(F.split(joined, SENTENCE_END)))


def _first_comment(text: Column) -> Column:
    """The comment that a file begins with; empty if it begins otherwise."""
    block = F.substring_index(text, "*/", 1)
    return F.when(text.rlike(r"\A\s*/\*"), block).otherwise(F.regexp_extract(text, FIRST_LINES, 1))


def scan_licenses(files: DataFrame, id_col: str, path_col: str, text_col: str) -> DataFrame:
    """The id and path of every file with license, similarity, origin and origin_path.

    origin is header (a line of the file's own text), license_file (the file is one), or
    inherited (from the licence file at origin_path, in the nearest folder above or beside
    the file); all are null where nothing applies. Several licence files in one folder: the
    closest to a template counts, ties by path. Null texts hold no licence; a null path lies
    in the top folder.
    """
    rows = files.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    folder = F.regexp_extract(F.coalesce("path", F.lit("")), r"(?s)^(.*)/", 1)
    is_license = F.coalesce(F.col("path"), F.lit("")).rlike(LICENSE_FILE)
    naming = rows.filter(F.col("text").rlike(HEADER)).withColumn("is_license", is_license)
    whole = F.when(F.col("is_license"), F.col("text")).otherwise(_first_comment(F.col("text")))
    part = lambda full, passage: F.struct(F.lit(full).alias("full"), passage.alias("passage"))
    parts = F.array_append(F.transform(_headers(F.col("text")), lambda line: part(False, line)), part(True, whole))
    passages = saved(
        naming.select("id", "path", F.explode(parts).alias("part"))
        .select("id", "path", "part.*").filter(F.col("passage") != "")
        .withColumn("key", F.sha2("passage", 256))
    )
    similar = lambda full, templates: similar_notices(
        passages.filter(F.col("full") == full).select("key", "passage").dropDuplicates(["key"]), templates
    ).withColumn("full", F.lit(full))
    own = saved(
        passages.select("id", "path", "key", "full")
        .join(similar(False, TEMPLATES).union(similar(True, full_texts())), ["key", "full"])
        .groupBy("id", "path").agg(F.max(F.struct("full", "similarity", "license")).alias("own"))
        .select("id", "path", "own.similarity", "own.license")
    )

    best = F.max_by(F.struct("license", "similarity", "path"), F.struct("similarity", "path"))
    licensed = own.filter(is_license).groupBy(folder.alias("above")).agg(best.alias("inherited"))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        rows.select(folder.alias("folder")).distinct()
        .select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(licensed, "above")
        .groupBy("folder").agg(F.max_by("inherited", F.length("above")).alias("inherited"))
    )
    named = own.select(F.col("id").alias("own_id"), F.col("path").alias("own_path"), F.struct("license", "similarity").alias("own"))
    return (
        rows.select("id", "path", folder.alias("folder"), is_license.alias("is_license"))
        .join(named, F.col("id").eqNullSafe(F.col("own_id")) & F.col("path").eqNullSafe(F.col("own_path")), "left")
        .join(nearest, "folder", "left")
        .select(
            F.col("id").alias(id_col),
            F.col("path").alias(path_col),
            F.coalesce("own.license", "inherited.license").alias("license"),
            F.coalesce("own.similarity", "inherited.similarity").alias("similarity"),
            F.when(F.col("own").isNotNull(), F.when(F.col("is_license"), "license_file").otherwise("header"))
            .when(F.col("inherited").isNotNull(), "inherited").alias("origin"),
            F.when(F.col("own").isNull(), F.col("inherited.path")).alias("origin_path"),
        )
    )
