"""Find licence notices in documents, reworded or not, with SQL functions alone.

Texts are cut into overlapping windows three times as long as a template, one template
length apart, so a notice with up to as many words added as the template has always lies
whole in one of them. MinHash bands of one value each then retrieve the template with a probability that the number of bands
sets, and the share of the template's shingles in the window decides.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runwarden.sources.tables import read_table

#: Short notices by which works commonly name their licence.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "This work is licensed under CC0 1.0 Universal, a public domain licence.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, version 2.0.",
}
_MIT_BODY = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software. THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_BSD_CONDITIONS = """\
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """\
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """\
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_GNU_HEADER = """\
This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version 3 of the License, or (at your option)
any later version."""
_GNU_OPENING = """\
{name} Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc. Everyone is permitted
to copy and distribute verbatim copies of this license document, but changing it is not allowed."""
_CC_OPENING = """\
Creative Commons {name} 4.0 International Public License By exercising the Licensed Rights (defined
below), You accept and agree to be bound by the terms and conditions of this Creative Commons {name}
4.0 International Public License ("Public License")."""
#: Standard file headers and whole licence bodies, or how a body of many pages begins.
TEXTS = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ "
        "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"],
    "BSD-2-Clause": [f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"],
    "BSD-3-Clause": [f"{_BSD_CONDITIONS} {_BSD_NAMES} {_BSD_DISCLAIMER}"],
    "CC-BY-4.0": [_CC_OPENING.format(name="Attribution")],
    "CC-BY-NC-4.0": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        _CC_OPENING.format(name="Attribution-NonCommercial")],
    "CC0-1.0": [
        "has waived all copyright and related or neighboring rights to",
        "CC0 1.0 Universal CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM AND DOES NOT PROVIDE LEGAL SERVICES. "
        "DISTRIBUTION OF THIS DOCUMENT DOES NOT CREATE AN ATTORNEY-CLIENT RELATIONSHIP."],
    "GPL-3.0": [text.format(name="GNU General Public License") for text in (_GNU_HEADER, _GNU_OPENING)],
    "LGPL-3.0": [text.format(name="GNU Lesser General Public License") for text in (_GNU_HEADER, _GNU_OPENING)],
    "MIT": [_MIT_BODY],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity "
        "that creates, contributes to the creation of, or owns Covered Software."],
}
#: What tells a licence from its relatives, whose texts differ in few words; in lower case
#: and without punctuation.
MARKS = {
    "BSD-2-Clause": r"with the distribution this software is provided",
    "BSD-3-Clause": r"endorse or promote|by an? bsd|bsd style",
    "CC-BY-4.0": r"\battribution 4\b",
    "CC-BY-NC-4.0": r"\b(nc|noncommercial) 4\b",
    "GPL-3.0": r"gnu general public( \S+){0,12} v?3\b|version 3 of the gnu general public licen[sc]e as published",
    "LGPL-3.0": r"lesser general public( \S+){0,12} v?3\b|version 3 of the gnu lesser general public",
}
CONTAINMENT = 0.8
MISS_PROBABILITY = 1e-4
_SHINGLE = 2
#: Template lengths in a window.
_WINDOW = 3
#: Words around which a notice is built. Shingles without one are too few in every notice
#: to reach CONTAINMENT, so texts that hold none of them need no windows.
KEY_WORDS = (r"(?i)licen[cs]e|\bcc\b|governed|mozilla|copyright|software|warrant|damages|liab|redistribut|contribut"
             r"|disclaim|implied|merchantab|infring|neighbo|commons|attorney|legal")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _shingles(words: Column) -> Column:
    last = F.size(words) - _SHINGLE + 1
    return F.array_distinct(F.transform(
        F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>")),
        lambda at: F.concat_ws(" ", F.slice(words, at, F.lit(_SHINGLE)))))


def _bands(shingles: Column, bands: int) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda band: F.struct(
        band.alias("band"), F.array_min(F.transform(shingles, lambda own: F.xxhash64(own, band))).alias("least")))


def scan(rows: DataFrame, notices: Mapping[str, str | list[str]], containment: float = CONTAINMENT) -> DataFrame:
    """doc_id, license, containment and first_word for each notice a document holds.

    ``rows`` has doc_id and text. Any of a licence's notices is enough, but its mark in
    MARKS, if it has one, must stand there too. Whole texts are read; the best window
    counts, the earliest of equals. Texts that are null, empty or without a notice give
    no row, and rows that share a doc_id are reported together.
    """
    spark = rows.sparkSession
    listed = [(name, MARKS.get(name, ""), notice) for name, own in notices.items()
              for notice in ([own] if isinstance(own, str) else own)]
    templates = spark.createDataFrame(listed, "license string, mark string, notice string").select(
        "license", "mark", _words(F.col("notice")).alias("own")).select(
        "license", "mark", F.size("own").alias("length"), _shingles(F.col("own")).alias("template"))
    # A window holding a kept part of its template shares at least this much with it.
    kept = F.size("template") * containment
    overlap = templates.select(F.min(
        kept / (F.size("template") + F.col("length") * _WINDOW - _SHINGLE + 1 - kept))).first()[0]
    bands = ceil(log(MISS_PROBABILITY) / log(1 - overlap))
    keyed = templates.select("*", F.explode(_bands(F.col("template"), bands)).alias("key"))
    lengths = templates.select("length").distinct()

    texts = rows.filter(F.col("text").rlike(KEY_WORDS)).select("doc_id", _words(F.col("text")).alias("words"))
    windows = texts.join(F.broadcast(lengths)).select(  # one row per length of a template
        "doc_id", "words", "length",
        F.explode(F.sequence(F.lit(0), F.size("words"), "length")).alias("first_word"))
    windows = windows.select("doc_id", "length", "first_word", F.slice(
        "words", F.col("first_word") + 1, F.col("length") * _WINDOW).alias("own"))
    # What holds for texts without a key word holds for windows too.
    windows = windows.withColumn("window", F.array_join("own", " ")).filter(F.col("window").rlike(KEY_WORDS)).select(
        "doc_id", "length", "first_word", "window", _shingles(F.col("own")).alias("shingles"))
    retrieved = windows.select("*", F.explode(_bands(F.col("shingles"), bands)).alias("key")).join(
        F.broadcast(keyed), ["length", "key"])  # a few rows per template
    found = retrieved.withColumn("containment", F.size(F.array_intersect("shingles", "template")) / F.size("template"))
    best = F.max(F.struct("containment", (-F.col("first_word")).alias("earliest")))
    found = found.filter((F.col("containment") >= containment) & F.rlike("window", F.col("mark")))
    return found.groupBy("doc_id", "license").agg(best.alias("best")).select(
        "doc_id", "license", "best.containment", (-F.col("best.earliest")).alias("first_word"))


def all_notices() -> dict[str, list[str]]:
    """Short notices, file headers and bodies of each licence."""
    return {name: [*([NOTICES[name]] if name in NOTICES else []), *own] for name, own in TEXTS.items()}


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Which licence notices each document carries."""
    return scan(read_table(spark, root, "documents"), all_notices())
