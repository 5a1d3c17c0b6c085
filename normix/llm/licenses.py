"""The licence of every file in a tree, from its own notice or from the nearest directory above it.

Paragraphs and lines that could name a licence are compared with the headers,
titles and clauses of common licences by the cosine of their TF-IDF vectors.
Comment marks are taken off first, so a wrapped header is one paragraph. A file
has the licence whose templates its paragraphs are nearest to, added up: two
licences may share a clause, but not all. A licence file also gives its licence
to its directory; files without a notice take the licence of the nearest
directory above them that has one.

A null or empty text has no notice. Rows with equal ``path`` are one file, whose
paragraphs count together. A null ``path`` lies in no tree and has no licence.
Of equally near licences the first in the alphabet counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normix.session import broadcast_if_small, write_table

MIN_COSINE = 0.5

# SPDX identifiers with the name, version and date of the GNU licences.
GNU = [
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
    ("GPL-2.0", "General", "2", "June 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
]
GNU_TEXTS = [
    "GNU {name} Public License Version {version}, {date}",
    "Licensed under the GNU {name} Public License, version {version}.",
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by "
    "the Free Software Foundation; either version {version} of the License, or (at your option) any later version.",
]
BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"

# SPDX identifiers with texts by which files name or contain these licences.
TEMPLATES = [
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'),
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", BSD),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    *((licence, text.format(name=name, version=version, date=date)) for licence, name, version, date in GNU for text in GNU_TEXTS),
]

# Every template has one of these rare stems, so no other paragraph needs to be compared.
RARE_STEMS = r"(?i)licen[cs]e|redistribut|permission"
COMMENT_MARKS = r"(?m)^[ \t]*(?:[#*;%]+|//+|--+|/\*+|<!--|REM )[ \t]*"
BLANK_LINES = r"\r?\n[ \t\r]*\n"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)([.-][^/]*)?$"


def _directory(path: Column) -> Column:
    """What stands before the last slash; the root is an empty text."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def _terms(units: DataFrame, keys: list[str]) -> DataFrame:
    """How often each ``term`` occurs in the ``unit`` text of each of the ``keys``."""
    terms = units.select(*keys, F.explode(F.regexp_extract_all(F.lower("unit"), F.lit(r"([a-z0-9]+(?:[.-][a-z0-9]+)*)"))).alias("term"))
    return terms.groupBy(*keys, "term").agg(F.count("*").alias("tf"))


def own_notices(files: DataFrame, folder: str, min_cosine: float = MIN_COSINE) -> DataFrame:
    """The ``licence`` that each ``path`` names itself, with its ``cosine``."""
    spark = files.sparkSession
    named = files.where("path IS NOT NULL").where(F.col("text").rlike(RARE_STEMS)).select("path", "text")
    plain = F.regexp_replace("text", COMMENT_MARKS, "")
    parts = F.array_distinct(F.concat(F.split(plain, BLANK_LINES), F.split(plain, "\n")))
    units = named.select("path", F.explode(parts).alias("unit")).where(F.col("unit").rlike(RARE_STEMS))
    terms = write_table(_terms(units.select("path", F.xxhash64("unit").alias("nth"), "unit").distinct(), ["path", "nth"]), f"{folder}/terms")
    templates = _terms(spark.createDataFrame(TEMPLATES, "licence string, unit string").withColumn("nth", F.xxhash64("unit")), ["licence", "nth"])
    n = terms.select("path", "nth").distinct().count() + len(TEMPLATES)
    # A term that many units use says little; terms of the templates alone are kept, with what all others add to a unit's length.
    used = write_table(terms.groupBy("term").agg(F.count("*").alias("units")), f"{folder}/used")
    rarity = lambda units: F.log((1 + n) / (1 + F.coalesce(units, F.lit(0)))) + 1
    known = templates.join(used, "term", "left").select("licence", F.col("nth").alias("template"), "term", (F.col("tf") * rarity(F.col("units"))).alias("template_weight"))
    known = write_table(known, f"{folder}/templates")
    sizes = known.groupBy("licence", "template").agg(F.sqrt(F.sum(F.col("template_weight") ** 2)).alias("template_length"))
    weighed = terms.join(broadcast_if_small(used), "term").select("path", "nth", "term", (F.col("tf") * rarity(F.col("units"))).alias("weight"))
    lengths = weighed.groupBy("path", "nth").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    shared = weighed.join(F.broadcast(known), "term").groupBy("path", "nth", "licence", "template").agg(F.sum(F.col("weight") * F.col("template_weight")).alias("dot"))
    cosine = F.col("dot") / (F.col("length") * F.col("template_length"))
    near = shared.join(F.broadcast(sizes), ["licence", "template"]).join(lengths, ["path", "nth"]).withColumn("cosine", cosine).where(F.col("cosine") >= min_cosine)
    best = near.groupBy("path", "nth", "licence").agg(F.max("cosine").alias("cosine"))
    # Rounded, so that the order of a sum decides no tie.
    total = best.groupBy("path", "licence").agg(F.round(F.sum("cosine"), 9).alias("total"), F.max("cosine").alias("cosine"))
    chosen = total.groupBy("path").agg(F.min(F.struct((-F.col("total")).alias("total"), "licence", "cosine")).alias("best"))
    return write_table(chosen.select("path", "best.licence", "best.cosine"), f"{folder}/own")


def inherited(directories: DataFrame, licensed: DataFrame) -> DataFrame:
    """For each ``directory``, the ``licence`` of the nearest one ``above`` it, itself included, in ``licensed`` (``above``, ``licence``)."""
    parts = F.split("directory", "/")
    depths = F.sequence(F.lit(0), F.when(F.col("directory") == "", 0).otherwise(F.size(parts)))
    paths = directories.select("directory", F.explode(F.transform(depths, lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))).alias("at"))
    found = paths.select("directory", "at.*").join(licensed, "above")
    return found.groupBy("directory").agg(F.max(F.struct("depth", "above", "licence")).alias("nearest")).select("directory", "nearest.above", "nearest.licence")


def scan_licences(files: DataFrame, folder: str, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``file`` (all columns of ``files`` but ``text``), its ``licence``, the ``basis`` for it and the ``cosine`` of its nearest notice.

    ``basis`` is ``notice``, or the directory that the licence comes from; both are null without a licence.
    """
    own = own_notices(files, folder, min_cosine)
    givers = own.where(F.col("path").rlike(LICENCE_FILE)).select(_directory(F.col("path")).alias("above"), "licence", "cosine")
    givers = givers.groupBy("above").agg(F.min(F.struct((-F.col("cosine")).alias("c"), "licence")).licence.alias("licence"))
    rows = files.select(F.struct(*(c for c in files.columns if c != "text")).alias("file"), F.col("path").alias("of"), _directory(F.col("path")).alias("in"))
    above = write_table(inherited(rows.where("of IS NOT NULL").select(F.col("in").alias("directory")).distinct(), givers), f"{folder}/directories")
    own = own.select(F.col("path").alias("of"), F.col("licence").alias("named"), "cosine")
    above = above.select(F.col("directory").alias("in"), F.concat("above", F.lit("/")).alias("above"), F.col("licence").alias("given"))
    rows = rows.join(own, "of", "left").join(above, "in", "left")
    return rows.select("file", F.coalesce("named", "given").alias("licence"), F.when(F.col("named").isNotNull(), "notice").otherwise(F.col("above")).alias("basis"), "cosine")
