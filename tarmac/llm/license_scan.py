"""License notices in documents, found by patience alignment with templates.

Words that occur once in both texts anchor the alignment: the longest run of
anchors in the same order is kept, and the gaps between them are aligned in
the same way.  The share of template words that are matched is the coverage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Usual notices of common licenses.  Words between asterisks tell a license from
# others: they must all stand in the text, those between two asterisks side by side.
_NAMES = {
    "Apache-1.1": ["the *Apache* License, Version *1.1*"],
    "Apache-2.0": ["the *Apache* License, Version *2.0*", "the *Apache 2.0* License", "*Apache-2.0*"],
    "MIT": ["the *MIT* License", "*MIT*"],
    "ISC": ["the *ISC* License", "*ISC*"],
    "Zlib": ["the *zlib* License"],
    "BSL-1.0": ["the *Boost* Software License, Version *1.0*"],
    "BSD": ["the *BSD* License", "a *BSD-style* license"],
    "BSD-2-Clause": ["the *BSD 2-Clause* License", "the *2-Clause BSD* License", "the *Simplified BSD* License"],
    "BSD-3-Clause": ["the *BSD 3-Clause* License", "the *3-Clause BSD* License", "the *New BSD* License"],
    "GPL": ["the *GNU* General *Public* License", "the *GPL*"],
    "GPL-2.0": ["the *GNU* General *Public* License, version *2*", "the *GPLv2*", "the *GPL* version *2*"],
    "GPL-3.0": ["the *GNU* General *Public* License, version *3*", "the *GPLv3*", "the *GPL* version *3*"],
    "LGPL": ["the *GNU Lesser* General Public License", "the *LGPL*"],
    "LGPL-2.1": ["the *GNU Lesser* General Public License, version *2.1*", "the *LGPLv2.1*", "the *LGPL* version *2.1*"],
    "LGPL-3.0": ["the *GNU Lesser* General Public License, version *3*", "the *LGPLv3*", "the *LGPL* version *3*"],
    "AGPL-3.0": ["the *GNU Affero* General Public License, version *3*", "the *AGPLv3*", "the *AGPL* version *3*"],
    "GFDL": ["the *GNU Free Documentation* License"],
    "MPL-1.1": ["the *Mozilla* Public License, version *1.1*", "the *MPL 1.1*"],
    "MPL-2.0": ["the *Mozilla* Public License, version *2.0*", "the *MPL 2.0*"],
    "EPL-1.0": ["the *Eclipse* Public License, version *1.0*"],
    "EPL-2.0": ["the *Eclipse* Public License, version *2.0*"],
    "EUPL-1.2": ["the *European Union* Public Licence, version *1.2*", "the *EUPL*"],
    "Artistic-2.0": ["the *Artistic* License *2.0*"],
    "CC0-1.0": ["*CC0* *1.0*", "*CC0*"],
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _short, _long in _CREATIVE_COMMONS.items():
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        _NAMES[f"CC-{_short}-{_version}"] = [
            f"*CC {_short} {_version}*",
            f"*CC-{_short}-{_version}*",
            f"a *Creative Commons {_long} {_version}* International License",
        ]
TEMPLATES = {
    license: [f"{lead} {name}" for name in names for lead in ("Licensed under", "Released under", "This work is licensed under")]
    + [f"SPDX-License-Identifier: *{license}*"]
    for license, names in _NAMES.items()
}
_GNU_TERMS = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} as published by the "
    "Free Software Foundation, either version *{}* of the License, or (at your option) any later version"
)
for _license, _texts in {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction"
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted"
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely"
    ],
    "GPL-2.0": [_GNU_TERMS.format("*GNU General* Public License", "2")],
    "GPL-3.0": [_GNU_TERMS.format("*GNU General* Public License", "3")],
    "LGPL-2.1": [_GNU_TERMS.format("*GNU Lesser* General Public License", "2.1")],
    "LGPL-3.0": [_GNU_TERMS.format("*GNU Lesser* General Public License", "3")],
    "AGPL-3.0": [_GNU_TERMS.format("*GNU Affero* General Public License", "3")],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the *Mozilla* Public License, v. *2.0*"],
    "Unlicense": ["This is free and unencumbered software released into the *public domain*"],
    "Public-domain": ["This work is in the *public domain*", "Dedicated to the *public domain*"],
    "All-rights-reserved": ["*All rights reserved*", "*Alle Rechte vorbehalten*", "*Tous droits réservés*", "*Todos los derechos reservados*"],
    "No-rights-reserved": ["*No rights reserved*"],
    "Some-rights-reserved": ["*Some rights reserved*"],
}.items():
    TEMPLATES[_license] = TEMPLATES.get(_license, []) + _texts
MIN_COVERAGE = 0.8
_SIGNS = b".,;:!?()[]{}\"'*#|$%&<>"


def notice_words(text: bytes) -> list[bytes]:
    """Lower-case words without the signs around them."""
    return [w for w in (word.strip(_SIGNS) for word in text.lower().split()) if w]


def _in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs``, sorted by their first numbers, whose second numbers rise too."""
    tails: list[int] = []  # second number of the last pair of the best chain of each length
    ends: list[int] = []
    before = [-1] * len(pairs)
    for k, (_, second) in enumerate(pairs):
        length = bisect_left(tails, second)
        before[k] = ends[length - 1] if length else -1
        tails[length : length + 1] = [second]
        ends[length : length + 1] = [k]
    chain = []
    k = ends[-1] if ends else -1
    while k >= 0:
        chain.append(pairs[k])
        k = before[k]
    return chain[::-1]


def patience_alignment(left: list[bytes], right: list[bytes]) -> list[tuple[int, int]]:
    """Matched positions of two word lists, rising in both."""
    matched, open_gaps = [], [(0, len(left), 0, len(right))]
    while open_gaps:
        a, a_end, b, b_end = open_gaps.pop()
        while a < a_end and b < b_end and left[a] == right[b]:
            matched.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and left[a_end - 1] == right[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matched.append((a_end, b_end))
        in_left, in_right = Counter(left[a:a_end]), Counter(right[b:b_end])
        place = {right[j]: j for j in range(b, b_end) if in_right[right[j]] == 1}
        anchors = _in_order([(i, place[left[i]]) for i in range(a, a_end) if in_left[left[i]] == 1 and left[i] in place])
        if anchors:
            matched += anchors
            corners = [(a - 1, b - 1), *anchors, (a_end, b_end)]
            open_gaps += [(p + 1, q, r + 1, s) for (p, r), (q, s) in zip(corners, corners[1:])]
    return sorted(matched)


def _key_words(template: list[bytes], min_coverage: float) -> set[bytes]:
    """Words of which a text must hold one to cover the template: more of it than may be missing."""
    counts, keys, held = Counter(template), set(), 0
    for word in sorted(counts, key=lambda w: (-len(w), w)):
        keys.add(word)
        held += counts[word]
        if held > len(template) * (1 - min_coverage) + 1e-9:
            break
    return keys


class Notice:
    """A template's words, and the positions of its marked phrases."""

    def __init__(self, license: str, template: str, min_coverage: float) -> None:
        self.license, self.words, self.phrases = license, [], []
        for k, part in enumerate(template.encode().split(b"*")):
            words = notice_words(part)
            if k % 2 and words:
                self.phrases.append(range(len(self.words), len(self.words) + len(words)))
            self.words += words
        marked = {self.words[i] for phrase in self.phrases for i in phrase}
        self.marked = sorted(marked, key=lambda w: (-len(w), w))
        self.keys = set(self.marked[:1]) or _key_words(self.words, min_coverage)
        self.places = [i for i, w in enumerate(self.words) if w in self.keys]

    def likely(self, present: set[bytes]) -> bool:
        return present.issuperset(self.marked) and not present.isdisjoint(self.keys)

    def _holds_phrases(self, pairs: list[tuple[int, int]]) -> bool:
        at = {j: i for i, j in pairs}
        return all(at.get(j, -1) == at.get(p[0], -2) + j - p[0] for p in self.phrases for j in p)

    def find(self, words: list[bytes], min_coverage: float) -> Iterator[tuple[int, int, int]]:
        """Number of matched words, first and last matched word of every place that covers the template.

        Around each key word a wide window is aligned first.  A notice that is
        repeated nearby leaves no word in it unique, so narrower windows follow,
        down to the template's own size.
        """
        size = len(self.words)
        for at in (i for i, w in enumerate(words) if w in self.keys):
            windows = [(at - 2 * size, at + 2 * size)]
            windows += [
                (at - j - spare, at - j + size + spare)
                for spare in (size // 2, size // 4, 0)
                for j in self.places
                if self.words[j] == words[at]
            ]
            best: tuple[int, int, int] | None = None
            for start, end in windows:
                start = max(0, start)
                pairs = patience_alignment(words[start : max(0, end)], self.words)
                if len(pairs) >= min_coverage * size - 1e-9 and self._holds_phrases(pairs) and (not best or len(pairs) > best[0]):
                    best = (len(pairs), start + pairs[0][0], start + pairs[-1][0])
                if best and best[0] == size:
                    break
            if best:
                yield best


def scan_licenses(
    docs: DataFrame, templates: dict[str, list[str]] | None = None, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """One row per document of ``docs`` (``doc_id``, ``text``) and license it has a notice of.

    Columns: ``doc_id``, ``license``, ``coverage`` (of the best place),
    ``first_word`` and ``last_word`` (its matched words, counted from 0 in
    ``notice_words``; the earliest of equal places).  Where notices of several
    licenses overlap, the one with the most matched words counts.  Documents
    without a notice, null texts among them, have no rows; repeated rows are
    scanned one by one.  Other columns are ignored.  ``templates`` maps
    licenses to their notices, with marks as in ``TEMPLATES``.
    """
    given = TEMPLATES if templates is None else templates
    notices = [Notice(name, text, min_coverage) for name, texts in given.items() for text in texts]
    notices = [notice for notice in notices if notice.words]
    sought = {word for notice in notices for word in (*notice.marked, *notice.keys)}

    def licenses(text: bytes) -> Iterator[tuple[str, float, int, int]]:
        lower = text.lower()
        present = {word for word in sought if word in lower}
        likely = [notice for notice in notices if notice.likely(present)]
        words = notice_words(lower) if likely else []
        places = [
            (-matched, -matched / len(n.words), first, last, n.license)
            for n in likely
            for matched, first, last in n.find(words, min_coverage)
        ]
        owner: dict[int, str] = {}  # the license that each word belongs to
        best: dict[str, tuple[float, int, int]] = {}
        for _, coverage, first, last, name in sorted(places):
            if all(owner.get(i, name) == name for i in range(first, last + 1)):
                owner.update(dict.fromkeys(range(first, last + 1), name))
                best[name] = min(best.get(name, (0.0, 0, 0)), (coverage, first, last))
        yield from ((name, -coverage, first, last) for name, (coverage, first, last) in best.items())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "license", "coverage", "first_word", "last_word"]
        types = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
        for batch in batches:
            rows = zip(batch["doc_id"].to_pylist(), batch["text"])
            found = [(doc_id, *place) for doc_id, text in rows for place in licenses(text.as_py() or b"")]
            columns = zip(*found) if found else [[]] * len(names)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(scan, "doc_id long, license string, coverage double, first_word long, last_word long")
