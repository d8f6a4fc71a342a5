"""Which licence covers each file: stated in its text, or inherited from the nearest directory that has one.

Only DataFrame functions are used. Passages that could state a licence, the lines that hold a word which marks one
out of the templates, are compared with licence templates by the cosine of sparse TF-IDF vectors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COSINE = 0.5
MARKS = ("licen[sc]e", "licen[sc]ed", "copyright", "spdx", "warranty", "redistribution", "permission")
FILE_NAMES = r"(?i)(^|/)(licen[sc]e|copying|notice)[^/]*$"
FILE_SHARE = 0.5  # part of a text's lines that speak of a licence from which the text is a licence file

TEMPLATES = {
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction. MIT License"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
                   "with the License. You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, version 3"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "under the BSD 3-Clause License"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
}


def _terms(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != "")


def _weights(terms: DataFrame, idf: DataFrame, key: list[str]) -> DataFrame:
    """(key, term, weight) with vectors of length one; a term that no template has counts as the rarest."""
    rarest = idf.agg(F.max("idf").alias("rarest"))
    rows = terms.groupBy(*key, "term").agg(F.count("*").alias("n")).join(F.broadcast(idf), "term", "left").join(
        F.broadcast(rarest)).withColumn("weight", F.col("n") * F.coalesce("idf", "rarest"))
    norms = rows.groupBy(*key).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return rows.join(norms, key).select(*key, "term", (F.col("weight") / F.col("norm")).alias("weight"))


def match_templates(passages: DataFrame, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """The nearest template of each distinct ``passage``: (passage, licence, cosine), at COSINE or above."""
    spark = passages.sparkSession
    rows = [(f"{name}:{i}", name, text) for name, texts in (templates or TEMPLATES).items() for i, text in enumerate(texts)]
    known = spark.createDataFrame(rows, "template string, licence string, text string").select(
        "template", "licence", F.explode(_terms(F.col("text"))).alias("term"))
    idf = known.groupBy("term").agg(F.log(1 + len(rows) / F.count_distinct("template")).alias("idf"))
    vectors = _weights(known, idf, ["template", "licence"])
    own = _weights(passages.select("passage", F.explode(_terms(F.col("passage"))).alias("term")), idf, ["passage"])
    scores = own.join(F.broadcast(vectors.withColumnRenamed("weight", "other")), "term").groupBy(
        "passage", "template", "licence").agg(F.sum(F.col("weight") * F.col("other")).alias("cosine"))
    return scores.where(F.col("cosine") >= COSINE).groupBy("passage").agg(
        F.max_by("licence", F.struct("cosine", "licence")).alias("licence"), F.max("cosine").alias("cosine"))


def scan_licenses(df: DataFrame, id: str, path: str = "path", text: str = "text",
                  templates: dict[str, list[str]] | None = None) -> DataFrame:
    """One row (id, licence, origin, from_directory) for each row of ``df``.

    A text's own licence is the one of its best matching line (``origin`` is ``text``). Other files take the licence
    of the nearest directory above them that holds a licence file (``directory``): a file that is named like one, or
    at least half of whose lines speak of a licence. If a directory's licence files disagree, the most frequent
    licence holds, then the first by name. Null texts state nothing, null paths inherit nothing.
    """
    rows = df.select(F.col(id).alias("_id"), F.col(path).alias("_path"), F.xxhash64(id, path, text).alias("_row"),
                     F.split(text, "\n").alias("_lines"))
    speaks = "(?i)(" + "|".join(MARKS) + ")"
    rows = rows.select("_id", "_path", "_row", F.filter("_lines", lambda x: x.rlike(speaks)).alias("stated"),
                       F.size(F.filter("_lines", lambda x: F.trim(x) != "")).alias("lines"))
    lines = rows.where("size(stated) > 0").select("_row", F.explode(F.array_distinct("stated")).alias("passage"))
    matched = match_templates(lines.select("passage").distinct(), templates)
    own = lines.join(matched, "passage").groupBy("_row").agg(
        F.max_by("licence", F.struct("cosine", "licence")).alias("own"))
    found = rows.select("_id", "_path", "_row", "lines", F.size("stated").alias("stated")).join(own, "_row", "left")

    parts = F.split("_path", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1),
                        lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("directory")))
    licence_file = F.col("_path").rlike(FILE_NAMES) | (F.col("stated") >= FILE_SHARE * F.col("lines"))
    directory = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    declared = found.where(F.col("own").isNotNull() & F.col("_path").isNotNull() & licence_file).groupBy(
        directory.alias("directory"), "own").agg(F.count("*").alias("n"))
    declared = declared.groupBy("directory").agg(F.min_by("own", F.struct(-F.col("n"), "own")).alias("inherited"))
    # Directories, not files, look for their nearest ancestor, so one with many files costs one row.
    places = found.where("own is null and _path is not null").select(directory.alias("place"), above.alias("above")).distinct()
    nearest = places.select("place", F.explode("above").alias("up")).select("place", "up.*").join(
        declared, "directory").groupBy("place").agg(F.max_by(F.struct("directory", "inherited"), "depth").alias("near"))
    joined = found.withColumn("place", F.when(F.col("own").isNull(), directory)).join(nearest, "place", "left")
    return joined.select(
        F.col("_id").alias(id), F.coalesce("own", "near.inherited").alias("licence"),
        F.when(F.col("own").isNotNull(), "text").when(F.col("near").isNotNull(), "directory").alias("origin"),
        F.when(F.col("own").isNull(), F.col("near.directory")).alias("from_directory"))
