"""Licences of files: from their own notices, or from the licence file of the nearest directory above.

Lines and paragraphs are compared with known notices by the cosine of their
TF-IDF vectors; identifiers in SPDX lines are taken as they stand.  Only words of the notices need looking up, and a passage whose
other words alone put the threshold out of reach is not compared further.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probeflow.llm.text import MARKS, map_texts, saved, words_of

#: What a short notice calls a licence, by SPDX identifier.
NAMES = {
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC0-1.0": "CC0 1.0 Universal",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "ISC": "the ISC License",
    "LGPL-2.1": "the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "MIT": "the MIT License",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
}
SHORT = ("Licensed under {}.", "Released under {}.", "This work is licensed under {}.")
#: How source files of the GNU licences begin: what is licensed, the licence and its version.
GNU_HEADER = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, "
    "either version {} of the License, or (at your option) any later version."
)
GNU = [
    ("GPL-2.0", "program", "General Public License", "2"),
    ("GPL-3.0", "program", "General Public License", "3"),
    ("LGPL-2.1", "library", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "library", "Lesser General Public License", "3"),
    ("AGPL-3.0", "program", "Affero General Public License", "3"),
]
BSD_START = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
BSD_TWO = (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)
BSD_THIRD = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
    "this software without specific prior written permission."
)
BSD_ADS = (
    "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the organization."
)
BSD_THREE, BSD_FOUR = f"{BSD_TWO} {BSD_THIRD}", f"{BSD_TWO} {BSD_ADS} {BSD_THIRD}"
RESERVED = "All rights reserved."
#: Notices that also stand in texts of other licences: they count only where none of a lower number is found.
YIELDING = {
    BSD_THIRD: 1,
    **{start + clauses: 2 for start in ("", f"{BSD_START} ") for clauses in (BSD_TWO, BSD_THREE, BSD_FOUR)},
    BSD_START: 3,
    RESERVED: 4,
}
#: Notices by SPDX identifier, as they stand in files and at the head of licence texts.
NOTICES = [
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("MIT", "The MIT License (MIT)"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
    ),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-2-Clause", BSD_START),
    ("BSD-2-Clause", BSD_TWO),
    ("BSD-2-Clause", f"{BSD_START} {BSD_TWO}"),
    ("BSD-3-Clause", BSD_THIRD),
    ("BSD-3-Clause", BSD_THREE),
    ("BSD-3-Clause", f"{BSD_START} {BSD_THREE}"),
    ("BSD-4-Clause", BSD_ADS),
    ("BSD-4-Clause", BSD_FOUR),
    ("BSD-4-Clause", f"{BSD_START} {BSD_FOUR}"),
    *((name, GNU_HEADER.format(*said)) for name, *said in GNU),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Proprietary", RESERVED),
    *((name, form.format(called)) for name, called in NAMES.items() for form in SHORT),
]
#: An SPDX line, with one identifier or an expression of several.
SPDX_NAME = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?\)*"
SPDX_LINE = rf"SPDX-License-Identifier:[ \t]*(?P<name>{SPDX_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{SPDX_NAME})*)"
LICENSE_FILE = r"(?i)(^|/)(un)?licen[sc]e[^/]*$|(^|/)copying[^/]*$"


class Templates(NamedTuple):
    """Words of the notices by hash, their IDF, one unit vector per notice, and how far each yields to others."""

    hash: np.ndarray
    idf: np.ndarray
    unknown: float
    vectors: np.ndarray
    yields: np.ndarray


def templates(notices: list[tuple[str, str]]) -> Templates:
    _, _, words = words_of(pa.array([text for _, text in notices]), MARKS)
    key, word = np.unique(words.hash, return_inverse=True)
    count = np.zeros((len(key), len(notices)))
    np.add.at(count, (word, words.row), 1)
    idf = np.log((1 + len(notices)) / (1 + (count > 0).sum(1))) + 1
    weight = count * idf[:, None]
    return Templates(key, idf, float(np.log(1 + len(notices)) + 1), weight / np.linalg.norm(weight, axis=0), np.array([YIELDING.get(text, 0) for _, text in notices]))


def best_notice(known: Templates, row: np.ndarray, hashes: np.ndarray, passage: np.ndarray, rows: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The notice of each text over its passages, and the cosine less what the notice yields; -1 if none reaches ``least``.

    Words that no notice has count as different from each other.
    """
    best, notice = np.full(rows, -np.inf), np.full(rows, -1)
    if not len(hashes):
        return best, notice
    near = np.minimum(np.searchsorted(known.hash, hashes), len(known.hash) - 1)
    found = known.hash[near] == hashes
    number = int(passage[-1]) + 1
    other = np.bincount(passage[~found], minlength=number) * known.unknown**2
    pair, times = np.unique(passage[found] * len(known.hash) + near[found], return_counts=True)
    place, word = pair // len(known.hash), pair % len(known.hash)
    weight = times * known.idf[word]
    own = np.bincount(place, weight**2, number)
    open_ = own >= least**2 * (own + other)
    keep = (open_ & (own > 0))[place]
    place, word, weight = place[keep], word[keep], weight[keep]
    if len(place):
        at = np.flatnonzero(np.diff(place, prepend=-1))
        cosine = np.add.reduceat(known.vectors[word] * weight[:, None], at) / np.sqrt(own + other)[place[at], None]
        texts = np.zeros(number, np.int64)
        texts[passage] = row
        value = np.where(cosine >= least, cosine - known.yields, -np.inf)
        for text, value, which in zip(texts[place[at]], value.max(1), value.argmax(1)):
            if value > best[text]:
                best[text], notice[text] = value, which
    return best, notice


def with_notice(files: DataFrame, text: str = "text", least: float = 0.8, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """Add ``notice``, the licence that a text itself names, and its ``similarity``.

    The first SPDX line counts before all else.  Else each line and each
    paragraph is compared; of equal similarity, the earlier passage and notice
    count.  Lines without words, as in comments, part paragraphs.  Null and
    empty texts name none.
    """
    notices = notices or NOTICES
    known = templates(notices)

    def function(texts: pa.Array) -> list[pa.Array]:
        data, at, words = words_of(texts, MARKS)
        ends = np.flatnonzero(data == 10)
        wordless = np.diff(np.searchsorted(words.start, ends), prepend=0) == 0
        results = []
        for breaks in (ends, ends[wordless]):
            passage = np.searchsorted(breaks, words.start)
            change = (np.diff(passage, prepend=passage[:1]) != 0) | (np.diff(words.row, prepend=words.row[:1]) != 0)
            results.append(best_notice(known, words.row, words.hash, np.cumsum(change), len(texts), least))
        (line, first), (paragraph, second) = results
        notice = np.where(paragraph > line, second, first)
        score = np.where(notice >= 0, np.maximum(line, paragraph) + known.yields[notice], np.nan)
        named = pc.struct_field(pc.extract_regex(texts, SPDX_LINE), "name")
        named = pc.replace_substring_regex(named, r"(GPL-[0-9.]+)(?:-only|-or-later|\+)", r"\1")
        found = pa.array([notices[n][0] if n >= 0 else None for n in notice.tolist()], pa.string())
        return [pc.coalesce(named, found), pc.if_else(pc.is_valid(named), 1.0, pa.array(score, from_pandas=True))]

    return map_texts(files, text, "notice string, similarity double", function)


def directory(path: Column) -> Column:
    """The directory of a path, without a slash at its end; empty at the top."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def file_licenses(files: DataFrame, path: str = "path", text: str = "text", least: float = 0.8) -> DataFrame:
    """``(path, license, similarity, origin)`` of each file.

    ``origin`` is the file itself if it has a notice, else the licence file of
    the nearest directory at or above its own.  Where a directory has several
    licence files that name a licence, the first by path counts.  Files without
    either have null in all three.  A null path inherits nothing.
    """
    named = with_notice(files.select(F.col(f"`{path}`").alias("path"), F.col(f"`{text}`").alias("text")), "text", least).drop("text")
    named = saved(named.withColumn("directory", directory(F.col("path"))), "licenses")
    above = (
        named.where(F.col("path").rlike(LICENSE_FILE) & F.col("notice").isNotNull())
        .groupBy(F.col("directory").alias("holder"))
        .agg(F.min(F.struct("path", "notice", "similarity")).alias("given"))
    )
    steps = F.split("directory", "/")
    holders = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    directories = named.select("directory").where("directory is not null").distinct()
    nearest = (
        directories.select("directory", F.explode(F.array_distinct(holders)).alias("holder"))
        .join(above, "holder")
        .groupBy("directory")
        .agg(F.max_by("given", F.length("holder")).alias("given"))
    )
    nearest = saved(nearest, "licenses")
    own = F.col("notice").isNotNull()
    return named.join(nearest, "directory", "left").select(
        "path",
        F.coalesce("notice", "given.notice").alias("license"),
        F.when(own, F.col("similarity")).otherwise(F.col("given.similarity")).alias("similarity"),
        F.when(own, F.col("path")).otherwise(F.col("given.path")).alias("origin"),
    )
