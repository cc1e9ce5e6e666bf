"""License notices in text, recognised by how well a known notice helps to compress them.

The text around words that speak of rights forms blocks. Each block is compressed alone and with
every known notice as a raw zstandard dictionary, and the notices are ranked by the bytes they save.
The best one whose wording the block holds, but for a few words, is confirmed with its differences.
What is found is cut out and the rest is ranked again, until the wording of no notice is left. A low
rank rules nothing out: in a long block, a notice of three words saves less than chance does.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from functools import cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame

#: Wordings of common notices, under SPDX license identifiers where there is one.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-or-later", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0-or-later", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("all-rights-reserved", "All rights reserved."),
]
CUE = re.compile(r"licen[sc]|copyright|all[\W_]+rights[\W_]+reserved|permission[\W_]|redistribution|free[\W_]+software|mozilla[\W_]+public", re.I)
WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
#: The part of a notice's words that may be missing or added.
CHANGED = 0.15
#: Words that tell licenses apart, beside all that hold a digit; none may be missing.
TELLING = {"apache", "mit", "gnu", "mozilla", "nc", "sa", "nd", "by", "lesser", "affero", "later", "reserved"}
#: Characters on either side of a cue that belong to its block: more than the longest notice has,
#: also when it is wrapped and indented. Long blocks are searched in pieces that overlap by as much.
REACH, PIECE = 400, 4_000
Hit = tuple[str, int, int, int, str, str]


@cache
def compressors() -> tuple[zstandard.ZstdCompressor, list[zstandard.ZstdCompressor]]:
    bare = {"level": 3, "write_content_size": False}
    words = lambda text: " ".join(WORD.findall(text.lower())).encode()
    raw = lambda text: zstandard.ZstdCompressionDict(words(text), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(**bare), [zstandard.ZstdCompressor(dict_data=raw(t), **bare) for _, t in NOTICES]


def blocks(text: str) -> Iterator[tuple[int, int]]:
    """Spans around words that speak of rights, cut into overlapping pieces if they are long."""
    spans: list[list[int]] = []
    for cue in CUE.finditer(text):
        start, end = max(0, cue.start() - REACH), min(len(text), cue.end() + REACH)
        if spans and start <= spans[-1][1]:
            spans[-1][1] = end
        else:
            spans.append([start, end])
    for start, end in spans:
        for piece in range(start, max(start + 1, end - REACH), PIECE - REACH):
            yield piece, min(end, piece + PIECE)


@cache
def tells(word: str) -> bool:
    return word in TELLING or any(c.isdigit() for c in word)


@cache
def wanted(k: int) -> tuple[list[str], set[str], int]:
    """A notice's words, those of them that may not be missing, and how many may differ."""
    want = WORD.findall(NOTICES[k][1].lower())
    return want, {w for w in want if tells(w)}, int(CHANGED * len(want))


def places(words: list[str], k: int) -> list[tuple[int, int, tuple[str, ...], tuple[str, ...]]]:
    """Every place of a notice among ``words``: first word, end, missing words and added words.

    All alignments that differ in few enough words are followed at once, one word of the text after
    the other. Of places that overlap, the one with the fewest differences counts.
    """
    want, _, most = wanted(k)
    found: list[tuple[int, int, tuple[str, ...], tuple[str, ...]]] = []
    # The best alignment that has dealt with the notice's first n words: (first word, missing, added).
    best: dict[int, tuple[int, tuple[str, ...], tuple[str, ...]]] = {}
    for at, word in enumerate(words):
        steps = []
        for n, (first, missing, added) in [(0, (at, (), ())), *best.items()]:
            spare = most - len(missing) - len(added)
            if n and spare and not tells(word):
                steps.append((n, first, missing, (*added, word)))
            for m in range(n, min(n + spare + 1, len(want))):
                if want[m] == word:
                    lacking, rest = (*missing, *want[n:m]), want[m + 1 :]
                    steps.append((m + 1, first, lacking, added))
                    if len(lacking) + len(added) + len(rest) <= most and not any(map(tells, rest)):
                        hit = first, at + 1, (*lacking, *rest), added
                        if not found or found[-1][1] <= first:
                            found.append(hit)
                        elif len(hit[2]) + len(hit[3]) < len(found[-1][2]) + len(found[-1][3]):
                            found[-1] = hit
                if tells(want[m]):
                    break
        best = {}
        for n, first, missing, added in steps:
            if n not in best or len(missing) + len(added) < len(best[n][1]) + len(best[n][2]):
                best[n] = first, missing, added
    return found


def savings(words: list[str]) -> list[int]:
    """Bytes that each notice saves when ``words`` are compressed.

    Words stand in lower case with single spaces, so line breaks, margins and capitals cost nothing.
    """
    plain, helped = compressors()
    raw = " ".join(words).encode()
    alone = len(plain.compress(raw))
    return [alone - len(c.compress(raw)) for c in helped]


def apart(hits: list[Hit]) -> list[Hit]:
    """The hits that save the most bytes, without overlaps, leftmost first."""
    kept: list[Hit] = []
    for hit in sorted(hits, key=lambda h: (-h[3], len(h[4]) + len(h[5]), h[1])):
        at = bisect(kept, hit[1], key=lambda h: h[1])
        if (not at or kept[at - 1][2] <= hit[1]) and (at == len(kept) or hit[2] <= kept[at][1]):
            kept.insert(at, hit)
    return kept


def best_notice(parts: list[list[tuple[str, int, int]]], refused: set[int]) -> list[Hit]:
    """Every place of the notice that saves the most bytes of those whose wording is there.

    ``parts`` holds (word, start, end) for each stretch of text. Notices whose wording is missing are
    added to ``refused``: cutting text out can't bring them back.
    """
    gains = savings([w for part in parts for w, _, _ in part])
    for k in sorted(range(len(NOTICES)), key=lambda k: -gains[k]):
        if k in refused:
            continue
        want, telling, most = wanted(k)
        hits = []
        for part in parts:
            plain = [w for w, _, _ in part]
            there = set(plain)
            if telling <= there and sum(w not in there for w in want) <= most:
                for first, last, missing, added in places(plain, k):
                    saved = savings(plain[first:last])[k]
                    hits.append((NOTICES[k][0], part[first][1], part[last - 1][2], saved, " ".join(missing), " ".join(added)))
        if hits:
            return apart(hits)
        refused.add(k)
    return []


def notices(text: str | None) -> list[Hit]:
    """(license, start, end, saved bytes, missing words, added words), leftmost first, without overlaps."""
    found: list[Hit] = []
    for start, end in blocks(text or ""):
        rest, refused = [(start, end)], set()
        while True:
            parts = [[(m[0], a + m.start(), a + m.end()) for m in WORD.finditer(lowered(text[a:b]))] for a, b in rest]
            hits = best_notice(parts, refused)
            if not hits:
                break
            found += hits
            rest = list(without(rest, [(a, b) for _, a, b, *_ in hits]))
    return apart(found)


def lowered(text: str) -> str:
    """Lower case that keeps every character's position."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def without(spans: list[tuple[int, int]], cuts: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """What is left of ``spans`` after ``cuts``, which lie inside them; both in order."""
    at = 0
    for start, end in spans:
        while at < len(cuts) and cuts[at][1] <= end:
            yield start, cuts[at][0]
            start = cuts[at][1]
            at += 1
        yield start, end


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, notices``.

    ``notices`` holds (license, start, end, saved, missing, added): the place in code points, the
    bytes that the known wording saves there, and the words in which the text differs from it. Null
    and empty texts have none.
    """

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "notices": [notices(t) for t in batch["text"]]})

    span = "struct<license:string,start:int,end:int,saved:int,missing:string,added:string>"
    return docs.select("doc_id", "text").mapInPandas(scanned, f"doc_id long, notices array<{span}>")
