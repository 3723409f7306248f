"""Licence notices in documents, found by patience alignment with known notices."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.llm.tables import in_small_batches
from roadstat.llm.words import text_slices
from roadstat.sources.tables import table_location

COVERAGE = 0.85  # part of a notice's words that a document must hold in order
DENSITY = 0.6  # part that the aligned words make up of the stretch they lie in

WHOLE = "whole text"  # stands for the notice where a licence's whole text was found
LONG = 100  # words from which on a notice counts as a long text, of which the ends may be missing

# Words that tell licences apart, besides version numbers.
DECIDING = {"noncommercial", "sharealike", "noderivatives", "noderivs", "nc", "sa", "nd", "lesser", "affero", "endorse",
            "advertising"}
_VERSION = re.compile(r"v?(\d+(?:\.\d+)*)")

# Common licence statements and the opening words of the licences' own texts.
NOTICES = {
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "LGPL-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 "
                                               "International License."],
    **{f"CC-{kind}-4.0": [f"Licensed under CC {kind} 4.0.",
                          f"This work is licensed under a Creative Commons {name} 4.0 International License."]
       for kind, name in [("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                          ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                          ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]},
    "all-rights-reserved": ["All rights reserved."],
}

# Names of licences by SPDX identifier, as short statements give them.
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License 2.0", "Apache 2.0 License", "Apache License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "GPL-2.0": ["GNU General Public License v2.0", "GNU GPL v2", "GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License v3.0", "GNU GPL v3", "GPL v3", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License v2.1", "LGPL v2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License v3.0", "LGPL v3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License v3.0", "AGPL v3", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0 1.0"],
    "OFL-1.1": ["SIL Open Font License 1.1"],
}
PHRASES = ["licensed under the {}", "released under the {}", "distributed under the {}", "available under the {}",
           "under the terms of the {}", "licensed under {}", "released under {}"]


def short_statements() -> list[tuple[str, str]]:
    """Licences and the short statements that name them, in words or by identifier."""
    found = [(license, phrase.format(name)) for license, names in NAMES.items() for name in names for phrase in PHRASES]
    for license in [*NAMES, *(name for name in NOTICES if name.startswith("CC-"))]:
        endings = ["", "-only", "-or-later"] if "GPL" in license else [""]
        found += [(license, f"SPDX-License-Identifier: {license}{ending}") for ending in endings]
    return found


def notice_words(text: str) -> list[str]:
    """Words in lower case, without punctuation at their ends."""
    return [w for w in (x.strip(".,;:!?\"'()[]*#/") for x in text.lower().split()) if w]


def license_texts() -> dict[str, str]:
    """The whole texts of licences by name."""
    return {path.stem: path.read_text(encoding="utf-8") for path in sorted((Path(__file__).parent / "licenses").glob("*.txt"))}


def deciding_words(words: list[str]) -> set[str]:
    """Version numbers, and the words that tell licences of one family apart."""
    found = set()
    for before, word, after in zip(["", *words], words, [*words[1:], ""]):
        number = _VERSION.fullmatch(word)
        if number and ("." in word or word[0] == "v" or before in ("version", "v")):
            found.add(number[1].removesuffix(".0"))
        found |= DECIDING.intersection(word.split("-"))
        if (word, after) == ("library", "general"):
            found.add(word)
    return found


def same_license(notice: list[str], text: list[str], pairs: list[tuple[int, int]]) -> bool:
    """Whether a text has the deciding words of the notice that it is aligned with, and no others.

    Of a long notice, only the part between the first and last aligned word counts.
    """
    (a, b), (a_end, b_end) = pairs[0], pairs[-1]
    if len(notice) >= LONG:
        return deciding_words(notice[a:a_end + 1]) <= deciding_words(text[b:b_end + 1]) <= deciding_words(notice)
    return deciding_words(text[max(0, b - a):b_end + len(notice) - a_end]) == deciding_words(notice)


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest run of pairs, given by rising first place, whose second places rise too."""
    ends, piles, back = [], [], []
    for i, (_, place) in enumerate(pairs):
        pile = bisect_left(ends, place)
        ends[pile:pile + 1] = [place]
        piles[pile:pile + 1] = [i]
        back.append(piles[pile - 1] if pile else None)
    chain, i = [], piles[-1] if piles else None
    while i is not None:
        chain.append(pairs[i])
        i = back[i]
    return chain[::-1]


def align(notice: list[str], text: list[str]) -> list[tuple[int, int]]:
    """Pairs of places with equal words, rising in both, by patience alignment.

    Words that are unique in both parts are anchors; the longest rising run of
    anchors splits both parts, and each gap is aligned in the same way.
    """
    found, gaps = [], [(0, len(notice), 0, len(text))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and notice[a] == text[b]:  # equal words at the start of a gap
            found.append((a, b))
            a, b = a + 1, b + 1
        if a >= a_end or b >= b_end:
            continue
        places: dict[str, list[int]] = {w: [] for w in notice[a:a_end]}
        for i in range(b, b_end):
            if text[i] in places:
                places[text[i]].append(i)
        own = notice[a:a_end]
        times = Counter(own)
        anchors = _rising([(a + i, places[w][0]) for i, w in enumerate(own)
                           if len(places[w]) == 1 and times[w] == 1])
        found += anchors
        edges = [(a - 1, b - 1), *anchors, (a_end, b_end)]
        if anchors:
            gaps += [(x + 1, y, u + 1, v) for (x, u), (y, v) in zip(edges, edges[1:])]
    return sorted(found)


def best_stretch(pairs: list[tuple[int, int]], density: float = DENSITY) -> tuple[int, int, int]:
    """The most aligned words within a dense stretch of text: count, first and last place.

    A stretch is dense if the number of pairs less ``density`` times the place
    hardly falls from its first to its last pair.  The longest one begins where
    that balance is lower than ever before, so one pass back over those places
    finds it.
    """
    balance = [i - density * place for i, (_, place) in enumerate(pairs)]
    lows: list[int] = []
    for i, value in enumerate(balance):
        if not lows or value < balance[lows[-1]]:
            lows.append(i)
    best = (0, 0, 0)
    for last in range(len(pairs) - 1, -1, -1):
        while lows and balance[last] - balance[lows[-1]] >= density - 1 - 1e-9:
            first = lows.pop()
            if last - first + 1 >= max(1, best[0]):
                best = (last - first + 1, pairs[first][1], pairs[last][1])
    return best


def find_notices(docs: DataFrame, notices: dict[str, list[str]] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """Find the licences whose notices stand in documents, even with some words changed.

    Wherever a text holds enough of a notice's words close together, a stretch
    of twice the notice's length is aligned with it.  Version numbers and other
    words that tell licences apart must agree.  Without ``notices``, the known
    statements and the whole texts of licences are searched.

    Returns ``doc_id, license, coverage, notice``, the best notice of each
    licence found in a document; a whole text is better than a statement, and
    its notice is ``whole text``.  Null and empty texts have none.
    """
    known = [(name, text, notice_words(text)) for name, texts in (notices or NOTICES).items() for text in texts]
    if notices is None:
        known += [(name, text, notice_words(text)) for name, text in short_statements()]
        known += [(name, WHOLE, notice_words(text)) for name, text in license_texts().items()]
    known = [(name, notice, own, Counter(own), _fewest_words(own, coverage)) for name, notice, own in known]
    vocabulary = {w for _, _, words, *_ in known for w in words}

    def scan(text: str) -> dict[str, tuple[float, str]]:
        found: dict[str, tuple[float, str]] = {}
        present = vocabulary.intersection(notice_words(text))
        words = None
        for name, notice, own, times, fewest in known:
            if len(present) < fewest or sum(n for w, n in times.items() if w in present) < coverage * len(own):
                continue  # no alignment can cover enough
            words = words or notice_words(text)
            for first in _openings(own, words, coverage):
                part = words[first:first + 2 * len(own)]
                pairs = align(own, part)
                if len(pairs) < coverage * len(own):
                    continue
                count, begin, end = best_stretch(pairs)
                share, best = count / len(own), found.get(name, (0, ""))
                if share >= coverage and (notice == WHOLE, share) > (best[1] == WHOLE, best[0]) \
                        and same_license(own, part, [p for p in pairs if begin <= p[1] <= end]):
                    found[name] = (share, notice)
        return found

    def search(batches):
        for batch in text_slices(batches):
            rows = [(doc_id, name, *match) for doc_id, text in
                    zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                    for name, match in scan(text or "").items()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in
                                              enumerate((pa.int64(), pa.string(), pa.float64(), pa.string()))],
                                             names=["doc_id", "license", "coverage", "notice"])

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(search, "doc_id long, license string, coverage double, notice string")


def _fewest_words(notice: list[str], coverage: float) -> int:
    """How many different words of a notice a text has at least if it covers enough of it."""
    total = 0
    for n, (_, times) in enumerate(Counter(notice).most_common()):
        if total >= coverage * len(notice):
            return n
        total += times
    return len(set(notice))


def _openings(notice: list[str], text: list[str], coverage: float) -> list[int]:
    """Where windows of twice the notice's length hold enough of its words to be aligned.

    Windows for a long notice begin a quarter of its length apart, so any dense
    stretch still lies within one.
    """
    wanted, size = set(notice), len(notice)
    hits = [i for i, w in enumerate(text) if w in wanted]
    least, openings = max(1, int(coverage * size)), []
    for i, first in enumerate(hits):
        last = i + least - 1
        if last < len(hits) and hits[last] < first + 2 * size \
                and (size < LONG or not openings or first >= openings[-1] + size // 4):
            openings.append(first)
    return openings


def license_notices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the ``documents`` table."""
    return find_notices(spark.read.parquet(table_location(folder, "documents")))
