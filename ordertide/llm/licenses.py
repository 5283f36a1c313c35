"""Licences of files, from their headers and the licence files above them.

Lines that speak of a licence are compared with licence templates by the cosine
of sparse TF-IDF vectors.  The templates are few, so their words are joined to
the lines' words and only matching words are ever summed.  A file without a
licence of its own takes the one of the nearest directory above it that has a
licence file, by joins on directory paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Usual one-line notices of common licences.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license, 3-Clause",
    "CC-BY-4.0": "Licensed under Creative Commons Attribution CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under Creative Commons Attribution NonCommercial CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "Subject to the terms of the Mozilla Public License, version 2.0",
}
LEAST_COSINE = 0.6


def _words(text: str):
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z]+(?:-[a-z]+)*|\d+(?:\.\d+)*"), F.lit(0))


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """``(path, license, score, found_in)``, one row per distinct non-null path.

    ``found_in`` is the file whose text states the licence: the file itself or
    a file named LICENSE, LICENCE or COPYING, with any suffix, in the nearest
    directory above.  Ties go to the smallest name.  All three are null if there
    is none.  Whole texts are searched.
    """
    spark = files.sparkSession
    files = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text")).where("path is not null")
    templates = spark.createDataFrame(sorted(TEMPLATES.items()), "license string, notice string")
    words = templates.select("license", F.explode(F.array_distinct(_words("notice"))).alias("word"))
    idf = words.groupBy("word").agg((F.log(F.lit(1.0 + len(TEMPLATES)) / F.count("*")) + 0.1).alias("idf"))
    known = words.join(F.broadcast(idf), "word")
    known = known.join(
        F.broadcast(known.groupBy("license").agg(F.sqrt(F.sum(F.col("idf") ** 2)).alias("norm"))), "license"
    )
    rare = F.lit(F.log(F.lit(1.0 + len(TEMPLATES))) + 0.1)

    # Equal notices are scored once, however many files carry them.
    speaks = F.filter(F.split("text", "\n"), lambda x: x.rlike("(?i)licen[sc]e|copyright"))
    lines = files.select("path", F.explode(speaks).alias("line"))
    notices = lines.select("line").distinct().select("line", F.array_distinct(_words("line")).alias("all"))
    terms = notices.select("line", F.size("all").alias("n"), F.explode("all").alias("word"))
    weighed = terms.join(F.broadcast(idf), "word", "left").groupBy("line").agg(
        F.sqrt(F.sum(F.coalesce("idf", rare) ** 2)).alias("length")
    )
    scored = (
        terms.join(F.broadcast(known), "word")
        .groupBy("line", "license", "norm")
        .agg(F.sum(F.col("idf") ** 2).alias("dot"))
        .join(weighed, "line")
        .withColumn("score", F.col("dot") / F.col("norm") / F.col("length"))
        .where(F.col("score") >= LEAST_COSINE)
        .groupBy("line")
        .agg(F.max(F.struct("score", "license")).alias("best"))
    )
    own = lines.join(scored, "line").groupBy("path").agg(F.max("best").alias("best"))

    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    named = F.col("path").rlike(r"(?i)(^|/)(licen[sc]e|copying)[^/]*$")
    above = (
        own.where(named)
        .groupBy(folder.alias("folder"))
        .agg(F.min_by("best", "path").alias("above"), F.min("path").alias("found_in"))
    )
    folders = files.select(folder.alias("of")).distinct()
    parts = F.split("of", "/")
    nearest = (
        folders.select("of", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth"))
        .withColumn("folder", F.array_join(F.slice(F.split("of", "/"), 1, F.col("depth")), "/"))
        .join(above, "folder")
        .withColumn("k", F.row_number().over(Window.partitionBy("of").orderBy(F.desc("depth"))))
        .where("k = 1")
        .select("of", "above", "found_in")
    )
    best = F.coalesce("best", "above")
    return (
        files.select("path", folder.alias("of")).distinct()
        .join(own, "path", "left")
        .join(nearest, "of", "left")
        .select(
            "path",
            best["license"].alias("license"),
            best["score"].alias("score"),
            F.when(F.col("best").isNotNull(), F.col("path")).otherwise(F.col("found_in")).alias("found_in"),
        )
    )
