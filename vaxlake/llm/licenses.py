"""Recognise licence notices and licence files by their word bigrams.

Every line, every run of lines and every text as a whole is normalised and
compared with licence templates by the Dice coefficient of their sets of word
bigrams. To reach the threshold, a text must hold most bigrams of a template, so
most texts are done after one look.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxlake.llm.common import read, stored

THRESHOLD = 0.8
# Usual wordings of licence notices, then whole licences, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
                   "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
                   "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
                   "specific language governing permissions and limitations under the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE "
                     "file."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
                "the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
                     "License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                     "License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *((path.stem, " ".join(path.read_text("utf-8").split()))
      for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))),
]


def bigrams(text: str) -> list[str]:
    """The distinct pairs of neighbouring words of the normalised text."""
    words = re.sub(r"[^a-z0-9]+", " ", text.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _bigrams(words: Column) -> Column:
    pairs = F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1),
                       lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(pairs)


def _plain(text: Column | str) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " "))


def likely_texts(documents: DataFrame, sets: list[tuple[str, list[str]]], ratio: float) -> DataFrame:
    """(row, doc_id, text, near): texts with enough bigrams of the templates numbered in ``near``.

    No part of any other text can reach the threshold.
    """
    known = F.array(*(F.struct(F.lit(i).alias("id"), F.lit(len(b) * ratio - 1e-9).alias("low"),
                               F.split(F.lit("|".join(b)), "[|]").alias("grams")) for i, (_, b) in enumerate(sets)))
    every = ", ".join(f"'{g}'" for g in sorted({g for _, b in sets for g in b}))
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string"))
    # Exploding an array of one value makes it a column, which later steps read instead of
    # working it out again for every template.
    words = texts.select("*", F.explode(F.array(F.split(_plain("text"), " "))).alias("words")).where("size(words) > 1")
    pairs = words.select("row", "doc_id", "text", F.explode(F.array(_bigrams(F.col("words")))).alias("pairs"))
    held = pairs.select("row", "doc_id", "text", F.explode(F.array(F.expr(f"filter(pairs, g -> g in ({every}))"))).alias("held"))
    near = F.filter(known, lambda t: (F.size("held") >= t["low"])
                    & (F.size(F.array_intersect(t["grams"], F.col("held"))) >= t["low"]))
    found = held.select("row", "doc_id", "text", F.explode(F.array(F.transform(near, lambda t: t["id"]))).alias("near"))
    return stored(found.where("size(near) > 0"), "licenses")


def license_runs(texts: DataFrame, sets: list[tuple[str, list[str]]], threshold: float) -> DataFrame:
    """Runs of several lines that reach the threshold, of ``likely_texts``.

    Runs that overlap compete by how far their common bigrams exceed what the
    threshold asks for; a single line can win too and is then left out here.
    """
    ratio = threshold / (2 - threshold)
    lines = texts.select("row", F.posexplode(F.split("text", "\n")).alias("line", "unit"))
    words = lines.select("row", "line", F.posexplode(F.split(_plain("unit"), " ")).alias("at", "word")).where("word <> ''")
    order = Window.partitionBy("row").orderBy("line", "at")
    words = words.select("row", "line", F.row_number().over(order).alias("pos"),
                         F.concat(F.lag("word").over(order), F.lit(" "), "word").alias("gram"),
                         F.coalesce(F.lead("line").over(order) != F.col("line"), F.lit(True)).alias("last"))
    words = words.withColumn("before", F.coalesce(F.lag("pos").over(Window.partitionBy("row", "gram").orderBy("pos")), F.lit(0)))
    holders: dict[str, list[int]] = {}
    for i, (_, grams) in enumerate(sets):
        for gram in grams:
            holders.setdefault(gram, []).append(i)
    held = texts.sparkSession.createDataFrame(list(holders.items()), "gram string, held array<int>")
    words = (words.join(held, "gram", "left").groupBy("row")
             .agg(F.sort_array(F.collect_list(F.struct("pos", "line", "before", "last", "held"))).alias("words")))
    sizes = F.array(*(F.lit(len(b)) for _, b in sets))
    pairs = (texts.select("row", "doc_id", F.explode("near").alias("id")).join(words, "row")
             .withColumn("size", F.element_at(sizes, F.col("id") + 1)))
    starts = F.filter("words", lambda x, i: (i == 0) | F.get("words", i - 1)["last"])
    one = pairs.select("row", "doc_id", "id", "size", "words", F.explode(starts).alias("start"))

    def longer(best: Column, x: Column) -> Column:
        # A bigram counts where it first occurs after the start.
        new = (x["pos"] > F.col("start.pos")) & (x["before"] <= F.col("start.pos"))
        n = best["n"] + new.cast("int")
        common = best["common"] + (new & F.coalesce(F.array_contains(x["held"], F.col("id")), F.lit(False))).cast("int")
        over = 2 * common - threshold * (n + F.col("size"))
        better = x["last"] & (over > best["over"])
        return F.struct(n.alias("n"), common.alias("common"), F.when(better, over).otherwise(best["over"]).alias("over"),
                        F.when(better, x["line"]).otherwise(best["end"]).alias("end"),
                        F.when(better, 2 * common / (n + F.col("size"))).otherwise(best["dice"]).alias("dice"))

    # No set larger than size / ratio can reach the threshold; repeated bigrams get as much room again.
    reach = F.slice("words", F.col("start.pos"), F.ceil(2 * F.col("size") / ratio).cast("int") + 1)
    none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("common"), F.lit(-1e-9).alias("over"), F.lit(-1).alias("end"),
                    F.lit(0.0).alias("dice"))
    best = one.select("row", "doc_id", "id", F.col("start.line").alias("line"),
                      F.explode(F.array(F.aggregate(reach, none, longer))).alias("best")).where("best.end >= 0")
    names = F.array(*(F.lit(name) for name, _ in sets))
    runs = best.groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("best.over")).alias("over"), (F.col("best.end") - F.col("line") + 1).alias("n_lines"), "line",
        F.col("best.end").alias("end"), F.element_at(names, F.col("id") + 1).alias("license"),
        F.col("best.dice").alias("dice")))).alias("runs"))
    chosen = F.aggregate("runs", F.slice("runs", 1, 0), lambda kept, r: F.when(
        F.exists(kept, lambda k: (k["line"] <= r["end"]) & (r["line"] <= k["end"])), kept)
        .otherwise(F.concat(kept, F.array(r))))
    return runs.select("doc_id", F.explode(chosen).alias("r")).where("r.n_lines > 1").select(
        "doc_id", (F.col("r.line") + 1).alias("line_no"), "r.n_lines", "r.license", "r.dice")


def license_notices(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                    threshold: float = THRESHOLD) -> DataFrame:
    """The best template for every line, run of lines or whole text that reaches the threshold.

    Returns doc_id, line_no (from 1; 0 for the whole text), n_lines, license and
    dice. Of equal templates the greater identifier wins for lines and whole
    texts. Null and empty texts, and units of fewer than two words, match nothing.
    """
    sets = [(name, bigrams(text)) for name, text in templates]
    # Dice >= t needs the smaller set to have at least t / (2 - t) of the larger one's bigrams.
    ratio = threshold / (2 - threshold)
    texts = likely_texts(documents, sets, ratio)
    known = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(len(b) * ratio - 1e-9).alias("low"),
                               F.lit(len(b) / ratio + 1e-9).alias("high"),
                               F.split(F.lit("|".join(b)), "[|]").alias("grams")) for name, b in sets))
    lines = F.split("text", "\n")
    units = texts.select("doc_id", F.size(lines).alias("all"), F.posexplode(F.concat(F.array("text"), lines)).alias("line_no", "unit"))
    words = units.select("doc_id", "line_no", F.when(F.col("line_no") == 0, F.col("all")).otherwise(1).alias("n_lines"),
                         F.explode(F.array(F.split(_plain("unit"), " "))).alias("words")).where("size(words) > 1")
    grams = words.select("doc_id", "line_no", "n_lines", F.explode(F.array(_bigrams(F.col("words")))).alias("grams"))
    n = F.size("grams")
    near = F.filter(known, lambda t: n.between(t["low"], t["high"]))
    scored = F.transform(near, lambda t: F.struct(
        (2 * F.size(F.array_intersect(F.col("grams"), t["grams"])) / (n + F.size(t["grams"]))).alias("dice"),
        t["name"].alias("license")))
    best = grams.select("doc_id", "line_no", "n_lines", F.explode(F.array(F.array_max(scored))).alias("best"))
    return best.where(F.col("best.dice") >= threshold).select(
        "doc_id", "line_no", "n_lines", "best.license", "best.dice").union(license_runs(texts, sets, threshold))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_notices(read(spark, folder, "documents"))
