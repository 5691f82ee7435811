"""License notices and whole license texts, found by winnowed fingerprints and confirmed by alignment.

Fingerprints are hashes of runs of words; of every few neighbouring ones the smallest is kept
(winnowing). An inverted index of the templates' fingerprints names the candidates in a text, and a
banded alignment then tells how much of the template is there, and from where to where.

What tells a license from its relatives, such as the version or the word "Lesser", is an exact phrase
of the template, which must stand in the text word for word. A short notice is nothing without it, so
it is fingerprinted over this phrase alone. A whole text may have lost the part with the phrase; where
the text reaches it, it must be the right one.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from importlib import resources
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from capacity_engine.llm.batches import slices
from capacity_engine.llm.words import Words, combine, hash_words

RUN_WORDS = 3  # in a fingerprint of an exact phrase
TEXT_RUN_WORDS = 6  # in a fingerprint of a text without one, or which may have lost it
WINDOW = 4  # with 6 words in a run, any 9 words in common are found
BAND = 8
LEAST_COVERAGE = 0.8

#: Whole texts in the folder license_texts, and the exact phrase in each.
WHOLE_TEXTS = {
    "0BSD": "",
    "Apache-2.0": "Apache License Version 2.0",
    "BSD-2-Clause": "",
    "BSD-3-Clause": "endorse or promote products derived from this software",
    "BSD-4-Clause": "advertising materials mentioning features or use of this software",
    "CC-BY-SA-4.0": "Attribution-ShareAlike 4.0 International",
    "CC0-1.0": "CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3",
    "GPL-1.0": "GNU General Public License Version 1",
    "GPL-2.0": "GNU General Public License Version 2",
    "GPL-3.0": "GNU General Public License Version 3",
    "ISC": "provided that the above copyright notice",
    "LGPL-2.0": "GNU Library General Public License Version 2",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License Version 3",
    "MIT": "this permission notice shall be included",
    "MIT-0": "",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "OFL-1.1": "SIL Open Font License Version 1.1",
}

#: License, the opening of its text, and the whole text that the coverage refers to.
OPENINGS = [
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "MIT",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
        "BSD-2-Clause",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
        "ISC",
    ),
]

GNU_LICENSES = {
    "GPL": ("General Public License", "GPL", ("1", "2", "3")),
    "LGPL": ("Lesser General Public License", "LGPL", ("2", "2.1", "3")),
    "LGPL ": ("Library General Public License", "LGPL", ("2",)),
    "AGPL": ("Affero General Public License", "AGPL", ("1", "3")),
    "GFDL": ("Free Documentation License", "FDL", ("1.1", "1.2", "1.3")),
}
CREATIVE_COMMONS = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"],
    "BY-NC": ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-Non-Commercial-Share Alike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"],
}


def whole_text(name: str) -> str:
    """A text of the folder license_texts with its exact phrase in braces, marked as one that may be cut off."""
    text = resources.files(__package__).joinpath("license_texts", f"{name}.txt").read_text(encoding="utf-8")
    phrase = r"[\W_]+".join(re.findall(r"\w+", WHOLE_TEXTS[name]))
    return re.sub(phrase, r"{?\g<0>}", text, count=1, flags=re.IGNORECASE) if phrase else text


def short_notices() -> Iterator[tuple[str, str]]:
    """License identifier and wording of the usual one-line notices, with the exact phrase in braces."""
    yield "All rights reserved", "{All rights reserved}."
    for wording in ("Released under {the MIT License}", "Licensed under {the MIT License}"):
        yield "MIT", wording
    for family, title, versions in (
        ("Apache", "Apache License", ("1.0", "1.1", "2.0")),
        ("MPL", "Mozilla Public License", ("1.0", "1.1", "2.0")),
    ):
        for version in versions:
            for sign in ("version ", "v. ", "v", ""):
                yield f"{family}-{version}", f"Licensed under the {{{title}, {sign}{version}}}"
                yield f"{family}-{version}", f"subject to the terms of the {{{title}, {sign}{version}}}"
    for family, (title, short, versions) in GNU_LICENSES.items():
        family = family.strip()
        published = "as published by the Free Software Foundation"
        terms = "you can redistribute it and/or modify it under the terms of the"
        yield family, f"This program is free software: {terms} {{GNU {title} {published}}}"
        for version in versions:
            name = f"{family}-{version}" if "." in version else f"{family}-{version}.0"
            for either in ("either ", ""):
                yield name, f"This program is free software: {terms} {{GNU {title} {published}, {either}version {version} of the License}}"
            for number in {version, name.split("-")[1]}:
                for kind in (f"GNU {title}, version {number}", f"GNU {title} v{number}", f"GNU {title} {number}"):
                    yield name, f"This work is licensed under the {{{kind}}}"
                    yield name, f"Licensed under the {{{kind}}}"
                yield name, f"Licensed under {{version {number} of the GNU {title}}}"
                for kind in (f"{short} v{number}", f"{short} version {number}", f"{short}v{number}"):
                    yield name, f"{{under the {kind}}}"
                    yield name, f"{{under the GNU {kind}}}"
    for parts, titles in CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            yield f"CC-{parts}-{version}", f"Licensed under {{CC {parts} {version}}}"
            for title in titles:
                yield f"CC-{parts}-{version}", f"This work is licensed under a {{Creative Commons {title} {version}}} International License"
                yield f"CC-{parts}-{version}", f"Licensed under {{Creative Commons {title} {version}}}"


def identifier_tags() -> Iterator[tuple[str, str]]:
    """The machine-readable tag of every license with a version."""
    named = {name for name, _ in short_notices() if re.search(r"\d", name)}
    for name in sorted({*named, *WHOLE_TEXTS}):
        yield name, f"{{SPDX-License-Identifier: {name}}}"


#: License identifier and wording. A license may have several.
TEMPLATES = [
    *((name, whole_text(name)) for name in WHOLE_TEXTS),
    (
        "Apache-2.0",
        "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required "
        "by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" "
        "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific "
        "language governing permissions and limitations under the License.",
    ),
    *short_notices(),
    *identifier_tags(),
]


def align(template: np.ndarray, text: np.ndarray, start: int) -> tuple[int, int, int]:
    """Most template words found in the text in order, and the first and last place of them.

    The template's word i may lie up to ``BAND`` places from ``start + i``. Of equal finds the last one counts.
    """
    best = {}  # text place after which to go on: matched words, first match, last match
    for i, word in enumerate(template):
        low = max(0, start + i - BAND)
        row, left = {}, (0, -1, -1)
        for place in range(low, min(len(text), start + i + BAND + 1)):
            above = best.get(place, left)
            slant = best.get(place - 1, (0, -1, -1))
            options = [left, above]
            if text[place] == word:
                options.append((slant[0] + 1, slant[1] if slant[0] else place, place))
            left = row[place] = max(options, key=lambda x: (x[0], x[1], -x[2]))
        best = row
    return max(best.values(), key=lambda x: (x[0], x[1] - x[2], x[1]), default=(0, -1, -1))


def align_between(template: np.ndarray, text: np.ndarray, low: int, high: int) -> list[tuple[int, int]]:
    """Places of the most words that both have in order, where word i of the template may lie at ``i + low`` to ``i + high``.

    Of equal finds the one nearest to the end counts.
    """
    if not len(template) or not len(text):
        return []
    near = np.arange(len(template))[:, None] + np.arange(low, high + 1)
    same = (near >= 0) & (near < len(text))
    same &= text[np.clip(near, 0, len(text) - 1)] == template[:, None]
    best = np.zeros((len(template) + 1, high - low + 1), np.int32)
    for i, found in enumerate(same):
        row = best[i] + found
        np.maximum(row[:-1], best[i, 1:], out=row[:-1])
        np.maximum.accumulate(row, out=best[i + 1])
    pairs, i, k = [], len(template), high - low
    while i and best[i, k]:
        if same[i - 1, k] and best[i, k] == best[i - 1, k] + 1:
            pairs.append((i - 1, i - 1 + low + k))
            i -= 1
        elif k and best[i, k - 1] == best[i, k]:
            k -= 1
        else:
            i, k = i - 1, min(k + 1, high - low)
    return pairs[::-1]


def in_order(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest series of anchors that rises both in the template and in the text."""
    ends: list[int] = []
    last: list[int] = []  # the anchor that ends the best series of each length
    before = [-1] * len(anchors)
    for number, (at, _) in enumerate(anchors):
        length = bisect_left(ends, at)
        before[number] = last[length - 1] if length else -1
        ends[length:], last[length:] = [at, *ends[length + 1 :]], [number, *last[length + 1 :]]
    series, number = [], last[-1]
    while number >= 0:
        series.append(anchors[number])
        number = before[number]
    return series[::-1]


def align_anchored(template: np.ndarray, text: np.ndarray, anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Matching places of template and text, given places (template, text) that are known to match.

    The band runs from one anchor to the next, so that words inserted between them do not end the alignment.
    """
    anchors = in_order(anchors)
    at, place = anchors[0]
    start = max(0, place - at - BAND)
    pairs = [(i, start + j) for i, j in align_between(template[:at], text[start:place], place - at - start - BAND, place - at - start + BAND)]
    for (at, place), (next_at, next_place) in zip(anchors, anchors[1:]):
        shift = (next_place - place) - (next_at - at)
        found = align_between(template[at:next_at], text[place:next_place], min(0, shift) - BAND, max(0, shift) + BAND)
        pairs += [(at + i, place + j) for i, j in found]
    at, place = anchors[-1]
    ending, rest = template[at:][::-1], text[place : place + len(template) - at + BAND][::-1]
    shift = len(rest) - len(ending)  # backwards, so that the find nearest to the anchor counts
    found = align_between(ending, rest, shift - BAND, shift + BAND)
    return pairs + [(len(template) - 1 - i, place + len(rest) - 1 - j) for i, j in reversed(found)]


def without_chance_matches(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The matches from the first to the last run of ``RUN_WORDS`` words; single words outside are chance."""
    places = np.array(pairs).reshape(-1, 2)
    steps = (np.diff(places, axis=0) == 1).all(axis=1)
    runs = np.flatnonzero(np.convolve(steps, np.ones(RUN_WORDS - 1, int), "valid") == RUN_WORDS - 1) if len(steps) >= RUN_WORDS - 1 else []
    return pairs[runs[0] : runs[-1] + RUN_WORDS] if len(runs) else []


def winnow(runs: np.ndarray) -> np.ndarray:
    """Places of the smallest of every ``WINDOW`` neighbouring fingerprints."""
    if len(runs) <= WINDOW:
        return np.array([runs.argmin()]) if len(runs) else np.zeros(0, int)
    windows = np.lib.stride_tricks.sliding_window_view(runs, WINDOW)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


class Template(NamedTuple):
    """Word hashes of a template, and from where to where its exact phrase reaches."""

    license: str
    words: np.ndarray
    start: int
    stop: int
    whole: int  # words that the coverage refers to
    is_notice: bool  # nothing without its phrase

    @classmethod
    def new(cls, name: str, wording: str, whole: str | None = None) -> Template:
        parts = re.fullmatch(r"([^{]*)\{([^}]*)\}(.*)", wording, re.DOTALL)
        before, exact, _ = (len(_hashes(part)) for part in parts.groups()) if parts else (0, 0, 0)
        words = _hashes(wording)
        is_notice = bool(parts) and not parts[2].startswith("?")
        return cls(name, words, before, before + exact, len(_hashes(whole)) if whole else len(words), is_notice)

    def fingerprints(self) -> Iterator[tuple[int, int]]:
        """Hash and place of the runs of words by which the template is found."""
        if self.is_notice:
            runs, first = combine(self.words[self.start : self.stop], RUN_WORDS), self.start
        else:
            runs, first = combine(self.words, TEXT_RUN_WORDS), 0
        values, counts = np.unique(runs, return_counts=True)
        for place in winnow(runs).tolist():
            if counts[np.searchsorted(values, runs[place])] == 1:  # a repeated run would not say where it belongs
                yield int(runs[place]), first + place

    def has_phrase_at(self, text: np.ndarray, place: int) -> bool:
        phrase = self.words[self.start : self.stop]
        return place >= 0 and np.array_equal(text[place : place + len(phrase)], phrase)

    def find_notice(self, text: np.ndarray, place: int) -> tuple[int, int, int]:
        """Matched words, first and last place of a notice whose exact phrase is at ``place`` in the text."""
        if not self.has_phrase_at(text, place):
            return 0, -1, -1
        exact = self.stop - self.start
        before = align(self.words[: self.start], text[:place], place - self.start)
        ending = self.words[self.stop :][::-1]  # backwards, so that the find nearest to the phrase is the last one
        rest = text[place + exact :][: len(ending) + BAND][::-1]
        after = align(ending, rest, len(rest) - len(ending))
        last = place + exact + len(rest) - 1 - after[1] if after[0] else place + exact - 1
        return before[0] + exact + after[0], before[1] if before[0] else place, last

    def find_text(self, text: np.ndarray, anchors: list[tuple[int, int]]) -> tuple[int, int, int]:
        """Matched words, first and last place of a text that has fingerprints at the anchors (template, text)."""
        low = max(0, anchors[0][1] - len(self.words) - BAND)
        near = text[low : anchors[-1][1] + len(self.words) + BAND]
        if np.isin(self.words, near).mean() < LEAST_COVERAGE:  # no alignment can have more
            return 0, -1, -1
        pairs = without_chance_matches(align_anchored(self.words, text, anchors))
        if not pairs:
            return 0, -1, -1
        if self.start < self.stop and pairs[0][0] < self.stop and pairs[-1][0] >= self.start:
            at, place = min(pairs, key=lambda pair: abs(pair[0] - self.start))
            if not self.has_phrase_at(text, place - at + self.start):
                return 0, -1, -1
        return len(pairs), pairs[0][1], pairs[-1][1]


def _hashes(text: str) -> np.ndarray:
    return hash_words(pa.array([text]), letters_only=True).hashes


def occurrences(anchors: list[tuple[int, int]], length: int) -> Iterator[list[tuple[int, int]]]:
    """Split the anchors of one template into its copies in the text, each in text order.

    Anchors belong to different copies when the beginnings that they suggest lie over half the template's length apart.
    """
    anchors = sorted(anchors, key=lambda anchor: anchor[1] - anchor[0])
    begins = np.array([place - at for at, place in anchors])
    borders = (np.flatnonzero(np.diff(begins) > length / 2) + 1).tolist()
    for first, last in zip([0, *borders], [*borders, len(anchors)]):
        yield sorted(anchors[first:last], key=lambda anchor: anchor[1])


class TemplateIndex:
    """Fingerprints of license templates, with the templates that have them and their places there."""

    def __init__(self, templates: list[tuple[str, ...]]):
        self.templates = [Template.new(*template) for template in templates]
        self.places = {RUN_WORDS: defaultdict(list), TEXT_RUN_WORDS: defaultdict(list)}
        for number, template in enumerate(self.templates):
            places = self.places[RUN_WORDS if template.is_notice else TEXT_RUN_WORDS]
            for run, place in template.fingerprints():
                places[run].append((number, place))
        self.runs = {width: np.array(sorted(places), np.uint64) for width, places in self.places.items()}

    def hits(self, words: Words, width: int) -> Iterator[tuple[int, int, int, int]]:
        """Row, template, and places in template and row's text of every fingerprint in a column of texts."""
        runs = combine(words.hashes, width)
        chosen = np.flatnonzero(np.isin(runs, self.runs[width]))
        rows = np.searchsorted(words.first, chosen, "right") - 1
        for row, place in zip(rows.tolist(), chosen.tolist()):
            for number, at in self.places[width][int(runs[place])]:
                yield row, number, at, place - int(words.first[row])

    def scan(self, texts: pa.StringArray) -> Iterator[tuple[int, str, float, int, int]]:
        """Row, license, coverage and byte range of every notice in a column of texts."""
        words = hash_words(texts, letters_only=True)
        found, anchors = defaultdict(list), defaultdict(list)

        def keep(row: int, template: Template, find: tuple[int, int, int]) -> None:
            matched, first, last = find
            if matched and matched >= LEAST_COVERAGE * len(template.words):
                start = int(words.first[row])
                begin, end = words.starts[start + first] - words.row_bytes[row], words.ends[start + last] - words.row_bytes[row]
                found[row].append((matched, matched / template.whole, template.license, int(begin), int(end)))

        def text(row: int) -> np.ndarray:
            return words.hashes[words.first[row] : words.first[row + 1]]

        for row, number, at, place in self.hits(words, RUN_WORDS):
            template = self.templates[number]
            keep(row, template, template.find_notice(text(row), place - at + template.start))
        for row, number, at, place in self.hits(words, TEXT_RUN_WORDS):
            anchors[row, number].append((at, place))
        for (row, number), places in anchors.items():
            template = self.templates[number]
            for copy in occurrences(places, len(template.words)):
                keep(row, template, template.find_text(text(row), copy))
        for row, notices in sorted(found.items()):
            kept: list[tuple[int, int]] = []  # in order, without overlaps
            for _, coverage, name, start, stop in sorted(notices, key=lambda x: (-x[0], -x[1], x[2:])):
                after = bisect_right(kept, (start, stop))
                if (not after or kept[after - 1][1] <= start) and (after == len(kept) or stop <= kept[after][0]):
                    insort(kept, (start, stop))
                    yield row, name, coverage, start, stop


def characters_before(text: bytes, places: list[int]) -> dict[int, int]:
    """How many characters of a UTF-8 text come before each of the byte places."""
    data = np.frombuffer(text, np.uint8)
    counts, total, last = {}, 0, 0
    for place in sorted(set(places)):
        total += int(np.count_nonzero((data[last:place] & 0xC0) != 0x80))
        counts[place], last = total, place
    return counts


@lru_cache(maxsize=2)
def _index(templates: tuple[tuple[str, ...], ...]) -> TemplateIndex:
    """One index for each Python worker."""
    return TemplateIndex(list(templates))


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per notice: ``doc_id, license, coverage, start, length``, the place in characters of the text.

    ``docs`` has ``doc_id, text``; other columns are ignored. Of notices that overlap, the one with
    the most matched words counts. Null and empty texts have none; repeated rows give
    repeated notices, and an empty table none. ``templates`` are pairs of license and wording. A part
    in braces, of at least ``RUN_WORDS`` words, must stand in the text exactly; if it begins with a question mark,
    only where the notice reaches it. A wording without braces needs at least ``TEXT_RUN_WORDS`` words.
    """
    templates = templates or [*TEMPLATES, *((name, text, whole_text(whole)) for name, text, whole in OPENINGS)]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(tuple(map(tuple, templates)))
        for part in slices(batches, "text"):
            notices = []
            for row, group in groupby(index.scan(part["text"]), key=itemgetter(0)):
                group = list(group)
                before = characters_before(part["text"][row].as_py().encode(), [place for notice in group for place in notice[3:]])
                notices += [(row, name, coverage, before[start], before[stop] - before[start]) for _, name, coverage, start, stop in group]
            row, name, coverage, start, length = zip(*notices) if notices else ([],) * 5
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"].take(pa.array(row, pa.int64())),
                    pa.array(name, pa.string()),
                    pa.array(coverage, pa.float64()),
                    pa.array(start, pa.int32()),
                    pa.array(length, pa.int32()),
                ],
                ["doc_id", "license", "coverage", "start", "length"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scanned, f"doc_id {id_type}, license string, coverage double, start int, length int"
    )
