"""Find license notices in texts.

Texts and notice templates become sequences of five-word shingle hashes. For
windows of four neighbouring shingles, one starting at every place, the least
and the greatest hash are two MinHash bands; a text window that shares a band
with a template retrieves it. A notice with at most a fifth of its shingles
changed keeps four neighbouring ones intact, since a changed word spoils up to
five in a row, so such a notice always collides. Around each retrieved place,
the share of the template's shingles that really occur decides.

All steps are built-in column functions; the templates are a small fixed table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 5
#: Shingles per window; shorter templates are looked up shingle by shingle.
WINDOW = 4

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
        "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
        "in the documentation and/or other materials provided with the distribution. ")
_BSD_END = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES"

#: Notice texts by SPDX license identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("BSD-2-Clause", _BSD + _BSD_END),
    ("BSD-3-Clause", _BSD + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                            "derived from this software without specific prior written permission. " + _BSD_END),
    *[(f"{short}-{version}", text.format(name=name, version=version.removesuffix(".0")))
      for short, name, version in (("GPL", "", "1.0"), ("GPL", "", "2.0"), ("LGPL", "Library ", "2.0"), ("LGPL", "Lesser ", "2.0"), ("LGPL", "Lesser ", "2.1"),
                                  ("LGPL", "Lesser ", "3.0"), ("AGPL", "Affero ", "1.0"), ("AGPL", "Affero ", "3.0"))
      for text in ("licensed under the GNU {name}General Public License, version {version}.",
                   "it under the terms of the GNU {name}General Public License as published by the Free Software Foundation, either version {version}")],
    *[(f"CC-{short}-{version}", text.format(short=short.replace("BY-", "BY "), name=name, version=version))
      for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
      for short, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                          ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
      for text in ("Licensed under CC {short} {version}.", "licensed under a Creative Commons {name} {version}")],
)
#: Notices too short for a shingle, matched as whole phrases of lower-case words.
PHRASES = (("LicenseRef-All-Rights-Reserved", "all rights reserved"),)


def _shifted(hashes: str, by: int) -> Column:
    return F.slice(hashes, by + 1, F.size(hashes))


def plain_words(text_col: str) -> Column:
    """Lower-case words with single spaces between them, without punctuation."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"[^\p{L}\p{N}]+", " "))


def shingle_hashes(df: DataFrame, text_col: str) -> DataFrame:
    """Replace the text by ``_grams``: hashes of every five words, compared without case and punctuation."""
    plain = plain_words(text_col)
    step = df.withColumn("_words", F.transform(F.split(plain, " "), lambda w: F.xxhash64(w))).drop(text_col)
    step = step.withColumn("_pairs", F.zip_with("_words", _shifted("_words", 1), lambda a, b: F.xxhash64(a, b)))
    step = step.withColumn("_fours", F.zip_with("_pairs", _shifted("_pairs", 2), lambda a, b: F.xxhash64(a, b)))
    step = step.withColumn("_grams", F.zip_with("_fours", _shifted("_words", WORDS - 1), lambda a, b: F.xxhash64(a, b)))
    return step.withColumn("_grams", F.slice("_grams", 1, F.greatest(F.size("_words") - WORDS + 1, F.lit(0)))).drop("_words", "_pairs", "_fours")


def window_bands(df: DataFrame) -> DataFrame:
    """Add ``_low`` and ``_high``: the least and greatest hash of the window that starts at each shingle."""
    for name, pick in (("_low", F.least), ("_high", F.greatest)):
        both = lambda a, b: pick(a, b)
        df = df.withColumn("_two", F.zip_with("_grams", _shifted("_grams", 1), both))
        df = df.withColumn(name, F.zip_with("_two", _shifted("_two", 2), both)).drop("_two")
    return df


def scan_licenses(documents: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, id_col: str = "doc_id",
                  text_col: str = "text", containment: float = 0.8) -> DataFrame:
    """One row per document and license found in it.

    ``start_word`` is where the first notice begins, counted from 0 in words
    without punctuation; ``containment`` is the best share of a template's
    shingles. Where notices of several licenses overlap, the one that shares
    most shingles with the text counts. Null and empty texts have none. Rows with a null id are scanned too; rows that share
    an id are reported together.
    """
    spark = documents.sparkSession
    templates = window_bands(shingle_hashes(spark.createDataFrame(list(notices), "license string, _text string"), "_text")).collect()
    entries, keys = [], set()
    for row in templates:
        size = len(row["_grams"])
        if not size:
            raise ValueError(f"a notice of {row['license']} has fewer than {WORDS} words")
        whole = size - WINDOW + 1
        bands = [*row["_low"][:whole], *row["_high"][:whole]] if whole > 0 else row["_grams"][:1]
        keys.update(bands)
        entries += [(row["license"], band, row["_grams"]) for band in set(bands)]
    known = spark.createDataFrame(entries, "license string, band long, template_grams array<long>")
    longest = max(len(row["_grams"]) for row in templates)
    wanted = F.array(*[F.lit(k) for k in sorted(keys)])

    texts = window_bands(shingle_hashes(documents.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"),
                                                                F.monotonically_increasing_id().alias("_row")), "_text"))
    place = lambda column: F.filter(F.transform(column, lambda band, at: F.struct(band.alias("band"), at.alias("at"))),
                                    lambda x: F.array_contains(wanted, x["band"]))
    none = F.array().cast("array<struct<band:bigint,at:int>>")
    hits = [F.when(F.arrays_overlap(F.col(c), wanted), place(c)).otherwise(none) for c in ("_grams", "_low", "_high")]
    # The outer form keeps Spark from testing for hits below, which would compute every hash many times over.
    found = texts.withColumn("_hits", F.array_distinct(F.concat(*hits))).select("_row", "_id", "_grams", F.inline_outer("_hits"))
    first = F.greatest(F.col("at") + 1 - longest, F.lit(1))
    near = found.select("_row", "_id", "band", first.alias("_first"), F.slice("_grams", first, 2 * longest + WINDOW).alias("_near"))
    matched = near.join(F.broadcast(known), "band").withColumn("_common", F.array_intersect("template_grams", "_near")).withColumn(
        "containment", F.size("_common") / F.size(F.array_distinct("template_grams"))).where(F.col("containment") >= containment)
    place_of = lambda gram: (F.col("_first") - 2 + F.array_position("_near", F.element_at("_common", gram))).cast("bigint")
    spans = matched.select("_row", "_id", F.struct(F.size("_common").alias("shared"), "containment", "license", place_of(1).alias("start"),
                                                   (place_of(-1) + WORDS - 1).alias("end")).alias("span"))
    beaten = lambda x, all_spans: F.exists(all_spans, lambda y: (y["license"] != x["license"]) & (y["start"] <= x["end"]) & (x["start"] <= y["end"]) & (y > x))
    best = spans.groupBy("_row", "_id").agg(F.collect_set("span").alias("_spans")).select(
        "_id", F.inline(F.filter("_spans", lambda x: ~beaten(x, F.col("_spans")))))
    found = best.select("_id", "license", "start", "containment")
    words = documents.select(F.col(id_col).alias("_id"), F.concat(F.lit(" "), plain_words(text_col), F.lit(" ")).alias("_plain"))
    for license_name, phrase in PHRASES:
        found = found.unionByName(words.where(F.contains("_plain", F.lit(f" {phrase} "))).select(
            "_id", F.lit(license_name).alias("license"), (F.size(F.split(F.expr(f"left(_plain, instr(_plain, ' {phrase} '))"), " ")) - 2).cast("bigint").alias("start"),
            F.lit(1.0).alias("containment")))
    return found.groupBy(F.col("_id").alias(id_col), "license").agg(F.min("start").alias("start_word"), F.max("containment").alias("containment"))
