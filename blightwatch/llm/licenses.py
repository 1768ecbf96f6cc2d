"""Find licence notices in texts by their word pairs.

A text is normalised to lower-case words without punctuation.  Its stretches are compared with
templates by the Dice coefficient of their sets of word pairs.  To reach a coefficient, a stretch may
miss only so many of the template's pairs, so it holds at least one of any larger number of them.
That many of the rarest are the template's anchors, and the best stretch is looked for only around them.
What stands before or after a notice, on the same line or not, thus doesn't matter.

Related licences share most of their words.  So a notice must also hold the same marks as its template:
the words and versions that tell relatives apart.
"""

from __future__ import annotations

import re
from collections import Counter
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blightwatch.llm.words import byte_table, hash_words, pair_hashes, runs

LIKENESS = 0.8

#: Words, or two words in a row, that tell related licences apart, and what they stand for.
MARKS = {
    "gnu lesser": "lesser", "gnu library": "library", "gnu affero": "affero",
    "nc": "nc", "noncommercial": "nc", "non commercial": "nc",
    "sa": "sa", "sharealike": "sa", "share alike": "sa",
    "nd": "nd", "noderivatives": "nd", "noderivs": "nd", "no derivatives": "nd", "no derivs": "nd",
    "endorse": "endorse", "all advertising": "advertising",
    "version 1": "1", "1 0": "1", "1 1": "1.1", "version 2": "2", "2 0": "2", "2 1": "2.1", "2 5": "2.5",
    "version 3": "3", "3 0": "3", "version 4": "4", "4 0": "4", "v2": "2", "v3": "3",
}

_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_GNU = (
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
)
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_NO_ENDORSEMENT = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."

#: Public licence notices and texts, by licence name.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""),
    ("Apache-2.0", "Licensed under the Apache License 2.0"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("BSD-2-Clause", _BSD),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", f"{_BSD} 3. {_NO_ENDORSEMENT}"),
    ("BSD-3-Clause", f"{_BSD} 3. The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-4-Clause", f"{_BSD} 3. All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the organization. 4. {_NO_ENDORSEMENT}"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    *((f"CC-{code}-4.0", f"This work is licensed under a Creative Commons {words} 4.0 International License") for code, words in _CREATIVE_COMMONS.items()),
    *((f"CC-{code}-3.0", f"This work is licensed under a Creative Commons {words} 3.0 Unported License") for code, words in _CREATIVE_COMMONS.items()),
    *((f"CC-{code}-4.0", f"under the Creative Commons {words} 4.0 International License") for code, words in _CREATIVE_COMMONS.items()),
    *((f"CC-{code}-{version}", f"under the Creative Commons {words} License {version}") for code, words in _CREATIVE_COMMONS.items() for version in ("3.0", "4.0")),
    *((f"CC-{code}-{version}", f"Licensed under CC {code} {version}") for code in _CREATIVE_COMMONS for version in ("3.0", "4.0")),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    *((name, f"This work is licensed under the GNU {words} Public License, version {version}") for name, words, version in _GNU),
    *((name, f"Released under the GNU {words} Public License v{version}") for name, words, version in _GNU),
    *((name, f"Released under the GNU {words} Public License v{version}.0") for name, words, version in _GNU if "." not in version),
    *((name, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {words} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.") for name, words, version in _GNU),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""),
    ("MIT-0", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)

_WORDS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


class Template(NamedTuple):
    """A template's distinct word pairs and anchors, both sorted, the most pairs in a row that a notice of it may have, and its marks."""

    name: str
    pairs: np.ndarray
    anchors: np.ndarray
    longest: int
    marks: int


class Match(NamedTuple):
    """A notice from word pair ``first`` to ``last``.  ``weight`` counts the pairs shared less those that only one side has."""

    weight: int
    likeness: float
    name: str
    first: int
    last: int


def _hashes(text: str) -> np.ndarray:
    _, data, bounds = next(runs(pa.array([text])))
    return hash_words(data, bounds, _WORDS).hashes


def _mark_bits() -> dict[int, int]:
    """A bit for each meaning of a mark, by the hash of its word or word pair."""
    meanings = sorted(set(MARKS.values()))
    words = {phrase: _hashes(phrase) for phrase in MARKS}
    return {int((pair_hashes(h) if len(h) > 1 else h)[0]): 1 << meanings.index(MARKS[phrase]) for phrase, h in words.items()}


class Scanner:
    """Looks for the templates' notices in texts."""

    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES, likeness: float = LIKENESS):
        self.likeness = likeness
        # the least part of a template's pairs that a notice shares, and of a notice's pairs that its template shares
        self.part = likeness / (2 - likeness)
        bits = _mark_bits()
        self.mark_hashes = np.array(sorted(bits), np.uint64)
        self.mark_bits = np.array([bits[h] for h in sorted(bits)])
        hashes = [_hashes(text) for _, text in templates]
        rows = [(name, pair_hashes(h)) for (name, _), h in zip(templates, hashes, strict=True)]
        holders = Counter(p for _, pairs in rows for p in set(pairs.tolist()))
        self.templates = []
        for (name, pairs), (_, text), own in zip(rows, templates, hashes, strict=True):
            words = re.findall(r"[^\W_]+", text)
            # pairs of short words are the most common ones in any text
            letters = {p: len(a + b) for p, a, b in zip(pairs.tolist(), words[:-1], words[1:], strict=True)}
            rarest = sorted(letters, key=lambda p: (holders[p], -letters[p]))
            anchors = rarest[: len(rarest) - self._least(len(rarest)) + 1]
            self.templates.append(Template(name, np.unique(pairs), np.array(sorted(anchors), np.uint64), int(len(pairs) / self.part), self._marks(own)))
        self.anchors = np.unique(np.concatenate([t.anchors for t in self.templates]))
        # a fast first look: the pairs' low bits
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(self.anchors & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def _least(self, n: int) -> int:
        """The fewest pairs that a notice shares with a template of ``n`` pairs."""
        return ceil(self.part * n - 1e-9)

    def _marks(self, words: np.ndarray) -> int:
        """The marks among some words in a row, as bits."""
        found = np.concatenate([words, pair_hashes(words)])
        return int(np.bitwise_or.reduce(self.mark_bits[np.isin(self.mark_hashes, found)], initial=0))

    def closest(self, template: Template, words: np.ndarray, at: int) -> Match | None:
        """The stretch of ``words`` around pair ``at`` that is most like the template, if it is like enough and has its marks."""
        own = pair_hashes(words)
        known = np.isin(own, template.pairs)
        if np.count_nonzero(known) < self._least(len(template.pairs)) or template.marks & ~self._marks(words):
            return None
        order = np.argsort(own, kind="stable")
        again = own[order[1:]] == own[order[:-1]]
        before = np.full(len(own), -1)
        before[order[1:][again]] = order[:-1][again]
        # for every first pair (rows) and last pair (columns): how many distinct pairs there are, and are shared
        places, firsts = np.arange(len(own)), np.flatnonzero(known[: at + 1])
        new = (places >= firsts[:, None]) & (before < firsts[:, None])
        size, both = new.cumsum(axis=1), (new & known).cumsum(axis=1)
        able = known & (places >= at) & (places - firsts[:, None] < template.longest)
        dice = np.where(able, 2 * both / (size + len(template.pairs)), 0)
        best = dice.max()
        if best < self.likeness:
            return None
        # of equally good stretches the longest, so that repeated words at a notice's end belong to it
        rows, lasts = np.nonzero(dice == best)
        k = np.argmax(lasts - firsts[rows])
        row, last = rows[k], lasts[k]
        if self._marks(words[firsts[row] : last + 2]) != template.marks:
            return None
        weight = 3 * both[row, last] - size[row, last] - len(template.pairs)
        return Match(int(weight), float(best), template.name, int(firsts[row]), int(last))

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """The notices in each text: license, likeness, start, end (in characters)."""
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for row, data, bounds in runs(texts):
            words = hash_words(data, bounds, _WORDS)
            if len(words.hashes) < 2:
                continue
            pairs = pair_hashes(words.hashes)
            hits = np.flatnonzero(self.seen[(pairs & np.uint64((1 << 20) - 1)).astype(np.int64)])
            hits = hits[np.isin(pairs[hits], self.anchors)]
            owner = np.searchsorted(words.bounds, hits, "right") - 1
            inside = hits + 1 < words.bounds[owner + 1]
            hits, owner = hits[inside], owner[inside]
            if not len(hits):
                continue
            matches = []
            for template in self.templates:
                own = np.isin(pairs[hits], template.anchors)
                done = -1
                for at, text in zip(hits[own].tolist(), owner[own].tolist(), strict=True):
                    if at <= done:
                        continue
                    low = max(int(words.bounds[text]), at - template.longest + 1)
                    high = min(int(words.bounds[text + 1]) - 1, at + template.longest)
                    match = self.closest(template, words.hashes[low : high + 1], at - low)
                    if match:
                        done = low + match.last
                        matches.append((match._replace(first=low + match.first, last=done), text))
            # where notices overlap, the one that explains most of the text counts
            taken = np.zeros(len(pairs), bool)
            chosen = []
            for match, text in sorted(matches, reverse=True):
                if not taken[match.first : match.last + 1].any():
                    taken[match.first : match.last + 1] = True
                    chosen.append((match.first, match, text))
            for _, match, text in sorted(chosen):
                base = bounds[text]
                start, end = (int(np.count_nonzero((data[base:at] & 0xC0) != 0x80)) for at in (words.starts[match.first], words.ends[match.last + 1]))
                found[row + text].append({"license": match.name, "likeness": match.likeness, "start": start, "end": end})
        return found


def license_notices(text: Column, templates: tuple[tuple[str, str], ...] = TEMPLATES, likeness: float = LIKENESS) -> Column:
    """The licence notices in each text, in order, as an array of (license, likeness, start, end).

    Positions are in characters.  NULL, empty and one-word texts have none.  Notices don't
    overlap; between templates that fit a stretch equally well the later name wins.
    """
    kind = pa.list_(pa.struct([("license", pa.string()), ("likeness", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))
    scanners: list[Scanner] = []

    @F.arrow_udf("array<struct<license:string,likeness:double,start:int,end:int>>")
    def notices(texts: pa.Array) -> pa.Array:
        if not scanners:
            scanners.append(Scanner(templates, likeness))
        return pa.array(scanners[0].find(texts), kind)

    return notices(text)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per notice found: doc_id, license, likeness, start, end.  Repeated documents repeat their notices."""
    found = docs.select("doc_id", license_notices(F.col("text").cast("string")).alias("notices"))
    return found.select("doc_id", F.inline("notices"))
