"""Finds the licence of every file of a source tree: its own notice, or its nearest directory's.

Notices in headers, and what licence files open with or consist of, are templates. Stretches of a text as long
as a template, across line breaks, are compared to it by the cosine of their TF-IDF vectors. A file without
a notice takes the licence of the closest directory above it that holds a licence file.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.session import work_dir
from uptake.sources.sinks import materialize

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_END = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS"
_GPL = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any
later version."""
#: Licence identifiers and their usual notices, titles and texts. Long licences are known by how they open.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-3.0", _GPL.format(3)),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-2.0", _GPL.format(2)),
    ("GPL-1.0", "GNU General Public License Version 1, February 1989"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("BSD-2-Clause", f"{_BSD} {_BSD_END}"),
    ("BSD-3-Clause", f"{_BSD} 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
                     f"endorse or promote products derived from this software without specific prior written permission. {_BSD_END}"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("MPL-1.1", "Mozilla Public License Version 1.1 1. Definitions"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Licensed under the Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Licensed under the Creative Commons Attribution-NonCommercial 4.0 International License"),
]
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"


def terms(text: Column) -> Column:
    """Lower-case words and version numbers."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def default_templates(spark: SparkSession) -> DataFrame:
    rows = [F.struct(F.lit(name).alias("license"), F.lit(notice).alias("notice")) for name, notice in TEMPLATES]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _telling(vector: dict[str, float], least: float) -> list[str]:
    """Words of a template of which any text needs one to reach a cosine of ``least`` with it."""
    rest, norm, chosen = 1.0, sum(w * w for w in vector.values()), []
    for word in sorted(vector, key=lambda w: (-vector[w], w)):
        if rest < least * least:  # what is left over can't reach it
            break
        chosen.append(word)
        rest -= vector[word] ** 2 / norm
    return chosen


def _stretches(files: DataFrame, anchors: dict[str, list[tuple[int, int, int]]]) -> DataFrame:
    """path, template and stretch: the words of a text that a template would cover, wherever one of its telling
    words stands. ``anchors`` has template, place in it and its length for each of these words."""
    uses = "array<struct<template:int,place:int,size:int>>"
    lookup = F.create_map(*[x for word, places in anchors.items() for x in (F.lit(word), F.array(*[
        F.struct(*map(F.lit, place)) for place in places]).cast(uses))])
    telling = f"(?i)(?<![\\p{{L}}\\p{{N}}])({'|'.join(sorted(anchors))})(?![\\p{{L}}\\p{{N}}])"
    words = files.where(F.col("text").rlike(telling)).select("path", terms(F.col("text")).alias("words"))
    found = F.filter(F.transform("words", lambda word, i: F.struct(i.alias("at"), F.when(word.isin(list(anchors)), F.try_element_at(
        lookup, word)).alias("uses"))), lambda hit: hit.uses.isNotNull())
    starts = F.array_distinct(F.flatten(F.transform(found, lambda hit: F.transform(hit.uses, lambda use: F.struct(
        use.template.alias("template"), (hit["at"] - use.place).alias("start"), use["size"].alias("size"))))))
    covered = F.transform("starts", lambda s: F.struct(s.template.alias("template"), F.array_join(F.slice(
        F.col("words"), F.greatest(s.start, F.lit(0)) + 1, s["size"] + F.least(s.start, F.lit(0))), " ").alias("stretch")))
    return words.withColumn("starts", starts).select("path", F.inline(covered)).distinct()


def notice_scores(files: DataFrame, templates: DataFrame, similarity: float) -> DataFrame:
    """path, license and similarity of each file's best notice of at least ``similarity``."""
    spark = files.sparkSession
    # templates are configuration: a few dozen short texts
    known = [(row.license, row.terms) for row in templates.select("license", terms(F.col("notice")).alias("terms")).collect() if row.terms]
    vocabulary = sorted({word for _, words in known for word in words})
    if not vocabulary:
        return files.select("path", F.lit("").alias("license"), F.lit(0.0).alias("similarity")).limit(0)
    every = terms(F.coalesce("text", F.lit("")))
    n = files.count()
    # counted before any join, so that a word is joined once and not for each of its files
    frequencies = materialize(files.select(F.explode(F.array_distinct(every)).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("files")), work_dir(spark, "word-frequencies"))
    frequency = dict(frequencies.where(F.col("word").isin(vocabulary)).collect())
    weight = {word: 1 + math.log((1 + n) / (1 + frequency.get(word, 0))) for word in vocabulary}
    # a word that is repeated counts more, but not in proportion
    vectors = [{w: (1 + math.log(words.count(w))) * weight[w] for w in set(words)} for _, words in known]
    anchors: dict[str, list[tuple[int, int, int]]] = {}
    for i, (vector, (_, words)) in enumerate(zip(vectors, known)):
        for word in _telling(vector, similarity):
            anchors.setdefault(word, []).extend((i, place, len(words)) for place, w in enumerate(words) if w == word)
    stretches = materialize(_stretches(files, anchors), work_dir(spark, "notice-stretches"))

    # equal stretches are scored once
    counts = stretches.select("template", "stretch").distinct().select(
        "template", "stretch", F.explode(F.split("stretch", " ")).alias("word")).groupBy("template", "stretch", "word").count()
    weights = materialize(frequencies.join(counts.select("word").distinct(), "word").select(
        "word", (1 + F.log((1 + n) / (1 + F.col("files")))).alias("weight")), work_dir(spark, "word-weights"))
    shares = spark.createDataFrame([(i, word, w / math.sqrt(sum(x * x for x in vector.values()))) for i, vector in enumerate(vectors)
                                    for word, w in sorted(vector.items())], "template int, word string, share double")
    weighed = counts.join(weights, "word").withColumn("w", (1 + F.log("count")) * F.col("weight")).join(
        F.broadcast(shares), ["template", "word"], "left")
    scores = weighed.groupBy("template", "stretch").agg(F.round(
        F.sum(F.col("w") * F.coalesce("share", F.lit(0.0))) / F.sqrt(F.sum(F.col("w") * F.col("w"))), 6).alias("similarity"))
    names = F.array(*[F.lit(name) for name, _ in known])
    best = scores.where(F.col("similarity") >= similarity).withColumn("license", F.get(names, F.col("template")))
    return stretches.join(best, ["template", "stretch"]).groupBy("path").agg(
        F.max_by("license", F.struct("similarity", "license")).alias("license"), F.max("similarity").alias("similarity"))


def _above(folder: Column) -> Column:
    """A folder and all above it, the root (an empty name) last."""
    parts = F.split(folder, "/")
    up = F.transform(F.sequence(F.size(parts), F.lit(1)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    return F.array_distinct(F.concat(up, F.array(F.lit(""))))


def scan_licenses(files: DataFrame, templates: DataFrame | None = None, similarity: float = 0.7) -> DataFrame:
    """Per file: its columns but text, and license, origin (file, directory or null) and similarity.

    ``files`` has path and text. Whole texts are searched. Of several notices the most
    similar one counts, then the last by name. Null texts have no notice; files without a path have
    only their own licence unknown; rows that share a path share its licence. Columns named like
    the result's are replaced.
    """
    spark = files.sparkSession
    own = materialize(notice_scores(files, default_templates(spark) if templates is None else templates, similarity),
                      work_dir(spark, "notices"))
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    holders = own.where(F.col("path").rlike(LICENSE_FILE)).groupBy(folder.alias("above")).agg(
        F.max(F.struct("similarity", "license")).alias("given"))
    # folders are looked up once, however many files they hold
    folders = files.where(F.col("path").isNotNull()).select(folder.alias("folder")).distinct()
    nearest = folders.select("folder", F.posexplode(_above(F.col("folder"))).alias("steps", "above")).join(
        holders, "above").groupBy("folder").agg(F.min_by("given", "steps").alias("given"))
    names = ["license", "origin", "similarity"]
    rows = files.select(F.struct(*[c for c in files.columns if c not in ("text", *names)]).alias("row"), "path", folder.alias("folder"))
    found = rows.join(own, "path", "left").join(nearest, "folder", "left")
    return found.select(
        "row.*", F.coalesce("license", "given.license").alias("license"),
        F.when(F.col("license").isNotNull(), "file").when(F.col("given").isNotNull(), "directory").alias("origin"),
        F.coalesce("similarity", "given.similarity").alias("similarity"))
