"""Licences of files, from their notices or from the nearest licence file above.

Texts are compared with templates by the cosine of sparse TF-IDF vectors, in two steps.
First whole texts and file headers: the terms are phrases of the titles and clauses that
set each licence apart from its relatives.  Then, where no licence is close, the lines
that speak of licensing, and the whole text of licence files, with short notices: the
terms are words, with one row per file and term, joined with the templates on the term.  A file without a notice takes the licence of the licence
file in the nearest directory above it, found by joining every directory's
ancestors with the licensed ones.
Everything is a DataFrame expression that the JVM runs.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.session import Scratch

SIMILARITY = 0.6         # least cosine of a notice and a template
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([._-].*)?$"
NOTICE_LINE = r"(?i)licen[cs]e|copyright|spdx|permission is hereby|redistribution and use|without warranty|public domain"
# SPDX identifiers with the wording that notices use.
TEMPLATES = [
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright; CC0 1.0 public domain"),
]
# Titles and clauses that licence texts and file headers hold, by SPDX identifier.
BINARY_FORM = "Redistributions in binary form must reproduce the above copyright notice"
NO_ENDORSEMENT = "may be used to endorse or promote products derived from this software without"
ADVERTISING = "All advertising materials mentioning features or use of this software must display the following"
ANY_PURPOSE = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
KEEP_NOTICE = "provided that the above copyright notice and this permission notice appear in all copies"
MPL_HEADER = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
TEXTS = [
    ("GFDL-1.2", ["GNU Free Documentation License Version 1.2, November 2002"]),
    ("GFDL-1.3", ["GNU Free Documentation License Version 1.3, 3 November 2008"]),
    ("Apache-2.0", ["Apache License Version 2.0, January 2004"]),
    ("MPL-1.1", ["Mozilla Public License Version 1.1 1. Definitions"]),
    ("MPL-2.0", ["Mozilla Public License Version 2.0 1. Definitions", MPL_HEADER]),
    ("MPL-2.0", [MPL_HEADER]),
    ("EPL-2.0", ["Eclipse Public License - v 2.0 The accompanying program is provided under the terms of this"]),
    ("Artistic-1.0-Perl", ["The Artistic License Preamble The intent of this document"]),
    ("Artistic-2.0", ["The Artistic License 2.0 Copyright (c) 2000-2006"]),
    ("BSL-1.0", ["Boost Software License - Version 1.0 - August 17th, 2003"]),
    ("CC0-1.0", ["Creative Commons Legal Code CC0 1.0 Universal"]),
    *[(f"CC-{short}-4.0", [f"Creative Commons {name} 4.0 International Public License"]) for short, name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))],
    ("Unlicense", ["This is free and unencumbered software released into the public domain"]),
    ("Zlib", ["Altered source versions must be plainly marked as such"]),
    ("MIT", ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"]),
    ("0BSD", [ANY_PURPOSE]),
    ("ISC", [ANY_PURPOSE, KEEP_NOTICE]),
    ("BSD-2-Clause", [BINARY_FORM]),
    ("BSD-3-Clause", [BINARY_FORM, NO_ENDORSEMENT]),
    ("BSD-4-Clause", [BINARY_FORM, NO_ENDORSEMENT, ADVERTISING]),
]
# The GNU licences with the dates of their titles.  Their texts end with the header that files should carry.
for _id, _kind, _version, _date in (
        ("GPL-1.0", "", "1", "February 1989"), ("GPL-2.0", "", "2", "June 1991"), ("GPL-3.0", "", "3", "29 June 2007"),
        ("LGPL-2.0", "Library ", "2", "June 1991"), ("LGPL-2.1", "Lesser ", "2.1", "February 1999"),
        ("LGPL-3.0", "Lesser ", "3", "29 June 2007"), ("AGPL-3.0", "Affero ", "3", "19 November 2007")):
    _name, _by = f"GNU {_kind}General Public License", "as published by the Free Software Foundation"
    _title = f"{_name} Version {_version}, {_date}"
    _header = f"{_name} {_by}; either version {_version} of the License, or (at your option) any later version"
    TEXTS += [(_id, [_title]), (_id, [_header]), (_id, [_title, _header]), (_id, [f"{_name} version {_version} {_by}"]),
              (_id, [f"{_name} {_by}; version {_version} of the License"])]
PHRASE = 5               # words of a term: enough to tell a title from a mention of a relative
BREAKS = r"(?:[^\p{L}\p{N}.]|\.(?!\d))+"


def _phrases(clause: str) -> list[str]:
    words = re.sub(r"(?:[^a-z0-9.]|\.(?!\d))+", " ", clause.lower()).split()
    return [" ".join(words[i:i + PHRASE]) for i in range(len(words) - PHRASE + 1)]


def by_phrases(text: Column) -> Column:
    """``(similarity, license)`` of the licence closest to a whole text; null if none is close.

    The similarity is the cosine of TF-IDF vectors whose terms are the phrases of ``TEXTS``; whatever
    else a text says has no weight.  A phrase counts once per text, and more the fewer licences hold it.
    Of licences equally close, as for a header without a version, the last by name counts.
    """
    kinds = [(name, sorted({x for clause in clauses for x in _phrases(clause)})) for name, clauses in TEXTS]
    holders: dict[str, set[str]] = {}
    for name, terms in kinds:
        for term in terms:
            holders.setdefault(term, set()).add(name)
    n = len({name for name, _ in kinds})
    squares = {term: math.log(n / len(names)) ** 2 for term, names in holders.items()}
    weight = F.create_map(*[F.lit(x) for pair in squares.items() for x in pair])
    templates = F.array(*[F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, terms)).alias("terms"),
                                   F.lit(sum(squares[t] for t in terms)).alias("square")) for name, terms in kinds])

    def square(terms: Column) -> Column:
        return F.aggregate(terms, F.lit(0.0), lambda total, term: total + weight[term])

    def held(words: Column) -> Column:
        all_ = F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - PHRASE + 1, F.lit(1))),
                           lambda i: F.array_join(F.slice(words, i, PHRASE), " "))
        return F.array_intersect(all_, F.array(*map(F.lit, squares)))

    def scores(terms: Column) -> Column:
        own = F.transform(F.array(square(terms)), lambda length: F.transform(templates, lambda kind: F.struct(
            F.round(square(F.array_intersect(terms, kind["terms"])) / F.sqrt(length * kind["square"]), 9).alias("similarity"),
            kind["license"].alias("license"))))[0]
        return F.when(F.size(terms) > 0, F.array_max(F.filter(own, lambda s: s["similarity"] >= SIMILARITY)))

    # One-element arrays name a value, so that it is computed once.
    words = F.array(F.split(F.trim(F.regexp_replace(F.lower(text), BREAKS, " ")), " "))
    return F.transform(F.transform(words, held), scores)[0]


def term_counts(rows: DataFrame, key: str, text: str) -> DataFrame:
    """``(key, term, tf)``: how often each term occurs in each text."""
    words = F.split(F.lower(text), BREAKS)
    return (rows.select(key, F.explode(words).alias("term")).where("term != ''")
            .groupBy(key, "term").agg(F.count("*").alias("tf")))


def templates(spark: SparkSession) -> DataFrame:
    """``(template, license, wording)``, a row per template."""
    rows = [F.struct(F.lit(i).alias("template"), F.lit(name).alias("license"), F.lit(text).alias("wording"))
            for i, (name, text) in enumerate(TEMPLATES)]
    return spark.range(1).select(F.inline(F.array(*rows)))


def compare(notices: DataFrame) -> DataFrame:
    """``(part, license, similarity)``: the closest template of each ``notices (part, notice)``.

    Rare terms weigh more: the document frequencies are those of the notices given.
    """
    terms = term_counts(notices, "part", "notice")
    kinds = templates(notices.sparkSession)
    wanted = term_counts(kinds, "template", "wording")
    frequency = terms.groupBy("term").agg(F.count("*").alias("df"))
    idf = F.log((F.lit(notices.count()) + 1) / (F.coalesce("df", F.lit(0)) + 1)) + 1
    ours = terms.join(frequency, "term").select("part", "term", (F.col("tf") * idf).alias("w"))
    theirs = wanted.join(frequency, "term", "left").select("template", "term", (F.col("tf") * idf).alias("v"))
    length = ours.groupBy("part").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("length"))
    height = theirs.groupBy("template").agg(F.sqrt(F.sum(F.col("v") ** 2)).alias("height"))
    dots = ours.join(theirs, "term").groupBy("part", "template").agg(F.sum(F.col("w") * F.col("v")).alias("dot"))
    scored = (dots.join(length, "part").join(height, "template").join(kinds, "template")
              .select("part", F.round(F.col("dot") / F.col("length") / F.col("height"), 9).alias("similarity"), "license"))
    return (scored.groupBy("part").agg(F.max(F.struct("similarity", "license")).alias("best"))
            .select("part", "best.license", "best.similarity").where(F.col("similarity") >= SIMILARITY))


def declared(files: DataFrame) -> DataFrame:
    """``(path, license, similarity)`` of the files with a licence text or a notice close to a template.

    Each line of a notice is compared, and so are all its lines together; of a licence
    file, the whole text counts before any line.  Equal notices are compared once,
    however many files carry them.
    """
    lines = F.split("text", "\n")
    spoken = F.filter(lines, lambda line: line.rlike(NOTICE_LINE))
    whole = file_name().rlike(LICENCE_FILE)
    found = files.where(F.col("text").rlike(NOTICE_LINE)).select("path", "text", by_phrases(F.col("text")).alias("known"))
    notices = found.select("path", "known", F.explode(F.when(F.col("known").isNull(), F.concat(
        F.transform(spoken, lambda line: F.struct(F.lit(False).alias("first"), line.alias("notice"))),
        F.array(F.struct(whole.alias("first"), F.array_join(F.when(whole, lines).otherwise(spoken), " ").alias("notice")))))
        .otherwise(F.array(F.struct(F.lit(True).alias("first"), F.lit("").alias("notice"))))).alias("line"))
    scratch = Scratch(files.sparkSession, "licence-scan")
    notices = stored(notices.select("path", "known", "line.*", F.sha2("line.notice", 256).alias("part")), scratch.path("notices"))
    open_ = notices.where("known is null")
    parts = stored(open_.groupBy("part").agg(F.min("notice").alias("notice")), scratch.path("parts"))
    best = (open_.join(compare(parts), "part").select("path", F.struct("first", "similarity", "license").alias("one"))
            .unionByName(notices.where("known is not null").select(
                "path", F.struct("first", "known.similarity", "known.license").alias("one")))
            .groupBy("path").agg(F.max("one").alias("best")))
    return stored(best.select("path", "best.license", "best.similarity"), scratch.path("declared"))


def stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written once and read back, as several later steps use them."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def file_name() -> Column:
    return F.element_at(F.split("path", "/"), -1)


def folder_of() -> Column:
    """Directory part of ``path``; empty at the top."""
    return F.regexp_replace("path", "/?[^/]*$", "")


def inherited(folders: DataFrame, licensed: DataFrame) -> DataFrame:
    """``(folder, license, inherited_from)``: the nearest of ``licensed (folder, license)`` at or above each folder."""
    parts = F.split("folder", "/")
    above = folders.select("folder", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("depth", "at"))
    near = above.join(licensed.withColumnRenamed("folder", "at"), "at")
    return (near.groupBy("folder").agg(F.max(F.struct("depth", "at", "license")).alias("best"))
            .select("folder", "best.license", F.col("best.at").alias("inherited_from")))


def file_licenses(files: DataFrame) -> DataFrame:
    """``path, license, similarity, inherited_from`` of every row of ``files (path, text)``.

    A file's own notice counts before any licence file.  ``similarity`` is null for an
    inherited licence, ``inherited_from`` (a directory) for an own one, and all three
    where none is known, as for rows without a path.  Several licence files in one
    directory: the closest to a template counts, then the last by name.
    """
    own = declared(files.where("path is not null"))
    licensed = (own.where(file_name().rlike(LICENCE_FILE)).groupBy(folder_of().alias("folder"))
                .agg(F.max(F.struct("similarity", "license")).alias("best")).select("folder", "best.license"))
    placed = files.select("path", folder_of().alias("folder"))
    above = inherited(placed.where("folder is not null").select("folder").distinct(), licensed)
    return (placed.join(own, "path", "left")
            .join(above.withColumnRenamed("license", "given"), "folder", "left")
            .select("path", F.coalesce("license", "given").alias("license"), "similarity",
                    F.when(F.col("license").isNull(), F.col("inherited_from")).alias("inherited_from")))
