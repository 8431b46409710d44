"""Licence notices in documents, found by patience alignment with known templates.

Words that occur once in both the template and a stretch of text are anchors. The longest
sequence of anchors in the same order in both is kept, and the gaps between them are aligned in
the same way. The part of the template's words that found their place is its coverage, so a notice
with another name, year or line break still counts.

Neighbouring licences differ in a word or two, which coverage hardly shows. So the words that name a
licence, its variant and its version must all be there, and no word of another variant between them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lotstats.llm.batches import append_columns
from lotstats.llm.words import fold, words

COVERAGE = 0.8

_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
_BSD_TWO = ("conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
            "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
            "in the documentation and/or other materials provided with the distribution. ")
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
              "software without specific prior written permission.")

#: Words that name a licence. A template with one of them needs all its words of these three kinds.
NAMES = {b"mit", b"bsd", b"apache", b"gnu", b"cc", b"creative"}
#: Words that make another licence of the one named.
VARIANTS = {b"lesser", b"library", b"affero", b"documentation", b"attribution", b"sharealike", b"noncommercial", b"noderivatives", b"noderivs", b"sa", b"nc",
            b"nd", b"share", b"alike", b"commercial", b"derivatives", b"derivs"}
_VERSION = re.compile(rb"v?\d{1,2}")

#: Public licence notices by SPDX identifier: the line that names the licence, and the customary longer notice.
#: Notices that leave the version or variant open have a ``LicenseRef``.
TEMPLATES = {
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "LicenseRef-BSD": ["Released under the BSD License.", _BSD + "conditions are met"],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", "Released under the 2-Clause BSD License.", _BSD + _BSD_TWO],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.", "Released under the 3-Clause BSD License.", _BSD + _BSD_TWO + _BSD_NAMES],
    "BSD-4-Clause": ["Released under the BSD 4-Clause License.", "Released under the 4-Clause BSD License.",
                     _BSD + _BSD_TWO + "All advertising materials mentioning features or use of this software must display the following acknowledgement: "
                     "This product includes software developed by the organization. " + _BSD_NAMES],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
            "the above copyright notice and this permission notice appear in all copies."],
}

for _name, _title, _version in [("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
                                ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]:
    _gnu = f"the GNU {_title} Public License"
    _free = "This program is free software: you can redistribute it and/or modify it under the terms of"
    TEMPLATES[_name] = [f"This work is licensed under {_gnu}, version {_version}.", f"This work is licensed under {_gnu} v{_version}.",
                        f"This work is licensed under version {_version} of {_gnu}.",
                        f"{_free} {_gnu} version {_version} as published by the Free Software Foundation.",
                        f"{_free} {_gnu} as published by the Free Software Foundation, either version {_version} of the License, or (at your option) "
                        "any later version."]
TEMPLATES["LicenseRef-GPL"] = ["This work is licensed under the GNU General Public License."]

for _version, _scope in [("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"), ("1.0", "Generic")]:
    _fixed = "NoDerivatives" if _version == "4.0" else "NoDerivs"
    for _kind, _title in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", f"Attribution-{_fixed}"),
                          ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", f"Attribution-NonCommercial-{_fixed}")]:
        _spaced = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", _title)
        TEMPLATES[f"CC-{_kind}-{_version}"] = [f"Licensed under CC {_kind} {_version}."] + [
            f"This work is licensed under a Creative Commons {t} {_version} {_scope} License." for t in dict.fromkeys([_title, _spaced])]

_FOUND = T.StructType([T.StructField("license", T.StringType()), T.StructField("start", T.IntegerType()),
                       T.StructField("end", T.IntegerType()), T.StructField("coverage", T.DoubleType())])


def align(template: list, text: list) -> list[tuple[int, int]]:
    """Places in ``template`` and ``text`` of equal words, rising in both."""
    pairs: list[tuple[int, int]] = []
    gaps = [(0, len(template), 0, len(text))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and template[a] == text[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and template[b - 1] == text[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        once = [{w: i for i, w in enumerate(side[x:y], x) if counts[w] == 1}
                for side, x, y in ((template, a, b), (text, c, d)) for counts in [Counter(side[x:y])]]
        anchors = _longest_rising([(i, once[1][w]) for w, i in once[0].items() if w in once[1]])
        if not anchors:
            pairs += _common(template, text, a, b, c, d)
            continue
        pairs += anchors
        gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip([(a - 1, c - 1), *anchors], [*anchors, (b, d)])]
    return sorted(pairs)


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest subsequence of ``pairs`` (rising in the first place) that rises in the second, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for n, (_, j) in enumerate(pairs):
        at = bisect_left(tops, j)
        before.append(piles[at - 1] if at else -1)
        tops[at:at + 1], piles[at:at + 1] = [j], [n]
    out, n = [], piles[-1] if piles else -1
    while n >= 0:
        out.append(pairs[n])
        n = before[n]
    return out[::-1]


def _common(template: list, text: list, a: int, b: int, c: int, d: int) -> list[tuple[int, int]]:
    """Longest common subsequence of a gap in which no word is unique to both sides."""
    best = np.zeros((b - a + 1, d - c + 1), np.int32)
    right = np.array([hash(w) for w in text[c:d]])
    for i in range(b - a - 1, -1, -1):
        step = np.where(right == hash(template[a + i]), best[i + 1, 1:] + 1, best[i + 1, :-1])
        best[i, :-1] = np.maximum.accumulate(step[::-1])[::-1]
    out, i, j = [], 0, 0
    while i < b - a and j < d - c and best[i, j]:
        if template[a + i] == text[c + j]:
            out.append((a + i, c + j))
            i, j = i + 1, j + 1
        elif best[i + 1, j] >= best[i, j + 1]:
            i += 1
        else:
            j += 1
    return out


def naming_words(template: list[bytes]) -> list[int]:
    """Places of the words that tell the template's licence from its neighbours."""
    if NAMES.isdisjoint(template):
        return []
    return [i for i, w in enumerate(template) if w in NAMES or w in VARIANTS or _VERSION.fullmatch(w)]


def tighten(pairs: list[tuple[int, int]], text: list[bytes], core: int) -> list[tuple[int, int]]:
    """The same words of the template, each at its place in ``text`` that is nearest to the pair at ``core``."""
    places = [j for _, j in pairs]
    for n in range(core + 1, len(pairs)):
        places[n] = text.index(text[places[n]], places[n - 1] + 1)
    for n in range(core - 1, -1, -1):
        places[n] = next(j for j in range(places[n + 1] - 1, -1, -1) if text[j] == text[places[n]])
    return [(i, j) for (i, _), j in zip(pairs, places)]


def same_licence(pairs: list[tuple[int, int]], template: list[bytes], text: list[bytes], naming: list[int]) -> bool:
    """Whether all naming words found their place, versions right after their word, and no other variant is named among them."""
    at = dict(pairs)
    if any(i not in at or _VERSION.fullmatch(template[i]) and i and at.get(i - 1) != at[i] - 1 for i in naming):
        return False
    end = next((j for i, j in pairs if i > naming[-1]), at[naming[-1]])
    own = set(at.values())
    return not any(text[j] in VARIANTS and j not in own for j in range(at[naming[0]], end))


class LicenseScanner:
    def __init__(self, templates: dict[str, list[str]], coverage: float):
        self.templates = [(name, words(t), naming_words(words(t))) for name, texts in templates.items() for t in texts if words(t)]
        self.coverage = coverage
        self.known = {w for _, t, _ in self.templates for w in t}

    def scan(self, text: str | None) -> list[tuple[str, int, int, float]]:
        """``(license, start, end, coverage)`` of each notice, with character offsets; notices don't overlap."""
        folded = fold(text)
        own = folded.split()
        places = [i for i, w in enumerate(own) if w in self.known]
        present = {own[i] for i in places}
        found = []
        for name, template, naming in self.templates:
            if all(template[i] in present for i in naming) and sum(w in present for w in template) >= self.coverage * len(template):
                found += [(score, len(template), -a, -b, name) for a, b, score in self._places(template, naming, own, places)]
        taken, out = np.zeros(len(own), bool), []
        for score, size, a, b, name in sorted(found, key=lambda f: (f[0] * f[1], f), reverse=True):
            if not taken[-a:-b].any():
                taken[-a:-b] = True
                out.append((-a, -b, name, score))
        if not out:
            return []
        inside = np.concatenate([[False], np.frombuffer(folded, np.uint8) != 0x20, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        chars = np.concatenate([[0], np.cumsum((np.frombuffer(text.encode("utf-8", "replace"), np.uint8) & 0xC0) != 0x80)])
        return [(name, int(chars[edges[2 * a]]), int(chars[edges[2 * b - 1]]), score) for a, b, name, score in sorted(out)]

    def _places(self, template: list[bytes], naming: list[int], own: list[bytes], places: list[int]) -> list[tuple[int, int, float]]:
        """Stretches of text that cover enough of the template. Each lies whole in one of the overlapping windows."""
        size, wanted = len(template), set(template)
        hits = np.array([i for i in places if own[i] in wanted], np.int64)
        out = []
        for start in sorted({max(0, int(i) // size - k) * size for i in hits for k in (0, 1)}):
            window = own[start:start + 2 * size]
            if np.searchsorted(hits, start + 2 * size) - np.searchsorted(hits, start) < self.coverage * size:
                continue
            if (Counter(window) & Counter(template)).total() < self.coverage * size:
                continue
            pairs = align(template, window)
            if naming:
                core = next((n for n, (i, _) in enumerate(pairs) if i == naming[0]), None)
                if core is None or not same_licence(pairs := tighten(pairs, window, core), template, window, naming):
                    continue
            if len(pairs) >= self.coverage * size:
                out.append((start + pairs[0][1], start + pairs[-1][1] + 1, len(pairs) / size))
        return out


def find_licenses(documents: DataFrame, templates: dict[str, list[str]] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """``documents`` plus ``licenses``: the notices in each whole ``text``, in order, as
    ``(license, start, end, coverage)`` with character offsets.

    A notice counts if at least ``coverage`` of a template's words find their place, among them all
    that name the licence. Null and empty
    texts have none. A column ``licenses`` is replaced; other columns and all rows stay.
    """
    scanner = LicenseScanner(TEMPLATES if templates is None else templates, coverage)
    kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("coverage", pa.float64())]))

    def start():
        return lambda texts: [pa.array([[dict(zip(_FOUND.fieldNames(), f)) for f in scanner.scan(t.as_py())] for t in texts], kind)]

    return append_columns(documents, ["text"], [T.StructField("licenses", T.ArrayType(_FOUND))], start)
