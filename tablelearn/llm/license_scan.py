"""Find license notices and license texts inside documents.

Words are compared in small letters and without punctuation at their edges;
words of nothing but punctuation, such as comment signs, are skipped. Templates
and documents are cut into overlapping windows of a few neighbouring shingles (runs
of words), one window beginning at every shingle. MinHash bands of the windows tell
which templates may stand where. Around such a place the template's shingles are
compared exactly, and the share of them that the document holds there decides.
Known identifiers after ``SPDX-License-Identifier``
and Creative Commons codes and addresses are read directly. Of findings that overlap
the one that matches most words counts, so a notice quoted in a longer license,
or the same header with another version, is not reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.text import shingle_hashes, text_chunks, word_hashes, word_spans
from tablelearn.sources.tables import read_table

#: Words in a shingle of long templates, and of those under ``SHORT_NOTICE`` words.
SHINGLE_WORDS = 5
SHORT_SHINGLE_WORDS = 3
SHORT_NOTICE = 20
CONTAINMENT = 0.8

#: Windows with equal values in one band collide: always if their shingles are the
#: same, and with probability 1 - (1 - s ** BAND_ROWS) ** BANDS if a share s is.
BANDS, BAND_ROWS = 3, 2
#: Shingles in a window, at most.
MOST_WINDOW_SHINGLES = 8
_SALTS = np.random.default_rng(77).integers(1, 1 << 63, (BANDS, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by"
    " the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
_GNU_NAMES = {"GPL": "General Public License", "LGPL": "Lesser General Public License", "AGPL": "Affero General Public License"}
_GNU_VERSIONS = [("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0")]
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: Notices by license identifier, as authors commonly write them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "under the Apache License 2.0"),
    ("Apache-2.0", "under the Apache 2.0 license"),
    ("Apache-2.0", "under the Apache-2.0 license"),
    ("MIT", "under the MIT License"),
    ("MIT", "under an MIT license"),
    ("MIT", "under the terms of the MIT license"),
    ("MIT", "The MIT License (MIT)"),
    ("MPL-2.0", "under the Mozilla Public License 2.0"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("ISC", "under the ISC License"),
    ("Unlicense", "released into the public domain under the Unlicense"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSD-2-Clause", "under the BSD 2-Clause License"),
    ("BSD-2-Clause", "under the 2-Clause BSD License"),
    ("BSD-2-Clause", "under the Simplified BSD License"),
    ("BSD-3-Clause", "under the BSD 3-Clause License"),
    ("BSD-3-Clause", "under the 3-Clause BSD License"),
    ("BSD-3-Clause", "under the New BSD License"),
    ("BSD", "under the BSD License"),
    ("BSD", "governed by a BSD-style license"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *[(f"{kind}-{v}", _GNU.format(_GNU_NAMES[kind], v.removesuffix(".0"))) for kind, v in _GNU_VERSIONS],
    *[(f"{kind}-{v}", f"GNU {_GNU_NAMES[kind]}{link} {n}") for kind, v in _GNU_VERSIONS for link in (" version", " v.", "") for n in {v, v.removesuffix(".0")}],
    *[(f"{kind}-{v}", f"under the {kind}{mark}{v.removesuffix('.0')}") for kind, v in _GNU_VERSIONS for mark in ("v", " v", "-", " version ")],
    *[(f"CC-{code}-{v}", f"Creative Commons {name} {v}") for code, name in _CREATIVE_COMMONS.items() for v in ("3.0", "4.0")],
]

#: Further identifiers that may follow ``SPDX-License-Identifier``, in their standard spelling.
OTHER_IDENTIFIERS = [
    "0BSD", "AFL-2.1", "AFL-3.0", "Artistic-2.0", "BSD-1-Clause", "BSD-4-Clause", "BlueOak-1.0.0", "CDDL-1.0", "CDDL-1.1", "CPL-1.0",
    "ECL-2.0", "EPL-1.0", "EPL-2.0", "EUPL-1.1", "EUPL-1.2", "GFDL-1.1", "HPND", "IJG", "LPPL-1.3c", "MIT-0", "MPL-1.0", "MS-PL",
    "MS-RL", "MulanPSL-2.0", "NCSA", "ODbL-1.0", "OFL-1.1", "OSL-3.0", "OpenSSL", "PHP-3.01", "PSF-2.0", "PostgreSQL", "Python-2.0",
    "Ruby", "SSPL-1.0", "Sleepycat", "UPL-1.0", "Unicode-3.0", "Vim", "W3C", "WTFPL", "X11", "ZPL-2.1", "curl", "libpng-2.0",
]

_IDENTIFIER = rb"\(*[a-z0-9](?:[a-z0-9.+-]*[a-z0-9+])?(?:\s+with\s+[a-z0-9.-]*[a-z0-9])?\)*"
_MARK = re.compile(
    rb"spdx-license-identifier:[ \t]*(?P<spdx>" + _IDENTIFIER + rb"(?:[ \t]+(?:and|or)[ \t]+" + _IDENTIFIER + rb")*)"
    rb"|creativecommons\.org/licenses/(?P<path>by(?:-nc)?(?:-sa|-nd)?)/(?P<release>\d\.\d)"
    rb"|\bcc[ -](?P<code>by(?:-nc)?(?:-sa|-nd)?)[ -](?P<version>\d\.\d)",
    re.IGNORECASE,
)
_MARK_START = re.compile(rb"spdx-license-identifier:|creativecommons\.org/|\bcc[ -]by", re.IGNORECASE)

_EDGE = np.zeros(256, dtype=bool)
_EDGE[[b for b in range(33, 127) if not chr(b).isalnum()]] = True


@dataclass(frozen=True)
class Template:
    """A notice's name, its shingles in order, the distinct ones, and their size in words."""

    name: str
    run: np.ndarray
    shingles: np.ndarray
    size: int

    @property
    def reach(self) -> int:
        """Words within which an occurrence is looked for; some may be put in between."""
        return len(self.run) + max(2, len(self.run) // 2)


@dataclass(frozen=True)
class Finding:
    """A license in words ``first`` to ``last`` of a text; ``words`` tells how many of them match."""

    text: int
    first: int
    last: int
    words: int
    share: float
    name: str


def license_texts() -> list[tuple[str, str]]:
    """The full license texts that come with the library, by identifier."""
    return [(path.stem, path.read_text(encoding="utf-8")) for path in sorted((Path(__file__).parent / "licenses").glob("*.txt"))]


@cache
def known_identifiers() -> dict[str, str]:
    """Standard spelling of each license identifier by its small letters."""
    names = [name for name, _ in NOTICES + license_texts()] + OTHER_IDENTIFIERS
    names += [f"CC-{code}-{version}" for code in _CREATIVE_COMMONS for version in ("1.0", "2.0", "2.5", "3.0", "4.0")]
    return {name.lower(): name for name in names}


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and place in the text of each word, without punctuation at its edges."""
    starts, ends, first = word_spans(data, offsets)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    place = np.arange(len(starts)) - first[owner]
    inner = np.append(np.flatnonzero(~_EDGE[data]), len(data))
    odd = np.flatnonzero(_EDGE[data[starts]])
    starts[odd] = np.minimum(inner[np.searchsorted(inner, starts[odd])], ends[odd])
    odd = np.flatnonzero((starts < ends) & _EDGE[data[ends - 1]])
    ends[odd] = inner[np.searchsorted(inner, ends[odd]) - 1] + 1
    kept = np.flatnonzero(starts < ends)
    return word_hashes(data, starts[kept], ends[kept]), owner[kept], place[kept]


def template(name: str, text: str) -> Template:
    """Prepare a notice; it needs at least ``SHORT_SHINGLE_WORDS`` words."""
    found = [plain_words(data, at)[0] for _, _, data, at in text_chunks(pa.array([text]))]
    words = found[0] if found else np.zeros(0, dtype=np.uint64)
    size = SHORT_SHINGLE_WORDS if len(words) < SHORT_NOTICE else SHINGLE_WORDS
    shingles = shingle_hashes(words, size)
    if not len(shingles):
        raise ValueError(f"the notice {name} has fewer than {size} words")
    return Template(name, shingles, np.unique(shingles), size)


def window_shingles(length: int, size: int, containment: float) -> int:
    """Shingles in the windows of a template with ``length`` shingles: 1, 2, 4 or 8.

    A copy that keeps enough shingles to count has an unchanged window of this
    width. A change between kept shingles breaks at least ``size`` - 1 of them, so
    the shingles that may be lost allow few changes, and the longest run between
    changes is at least the kept shingles shared out evenly.
    """
    kept = max(1, int(np.ceil(containment * length - 1e-9)))
    run = -(-kept // ((length - kept) // (size - 1) + 1))
    return min(MOST_WINDOW_SHINGLES, 1 << (run.bit_length() - 1))


def window_bands(shingles: np.ndarray, widths: set[int]) -> Iterator[tuple[int, np.ndarray]]:
    """(width, values) for each band and width; value i is that of the window beginning at shingle i."""
    for salts in _SALTS:
        lowest = [shingles * salt for salt in salts]
        width = 1
        while width <= max(widths) and len(lowest[0]):
            if width in widths:
                value = lowest[0]
                for other in lowest[1:]:
                    value = value * np.uint64(0x9E3779B97F4A7C15) + other
                yield width, value
            lowest = [np.minimum(x[:-width], x[width:]) for x in lowest]
            width *= 2


class TemplateIndex:
    """The templates of one shingle size by the band values of their windows."""

    def __init__(self, templates: list[Template], containment: float) -> None:
        self.templates, self.size = templates, templates[0].size
        found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for i, t in enumerate(templates):
            for width, values in window_bands(t.run, {window_shingles(len(t.run), t.size, containment)}):
                values = np.unique(values)
                found.setdefault(width, []).append((values, np.full(len(values), i)))
        self.tables = {}
        for width, parts in found.items():
            values, owners = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(values, kind="stable")
            likely = np.zeros(1 << 20, dtype=bool)
            likely[values >> np.uint64(44)] = True
            self.tables[width] = values[order], owners[order], likely

    def places(self, shingles: np.ndarray) -> dict[int, np.ndarray]:
        """Rising positions of the windows that collide with each template, by the template's number."""
        at, owner = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for width, bands in window_bands(shingles, set(self.tables)):
            values, owners, likely = self.tables[width]
            some = np.flatnonzero(likely[bands >> np.uint64(44)])
            begin, end = (np.searchsorted(values, bands[some], side) for side in ("left", "right"))
            many = end - begin
            each = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            at.append(np.repeat(some, many))
            owner.append(owners[np.repeat(begin, many) + each])
        at, owner = np.concatenate(at), np.concatenate(owner)
        return {int(i): np.unique(at[owner == i]) for i in np.unique(owner)}


def _around(at: np.ndarray, reach: int, end: int) -> np.ndarray:
    """All positions from 0 to ``end`` that are at most ``reach`` from one of ``at``, which rises."""
    new = np.flatnonzero(np.diff(at, prepend=-3 * reach - 1) > 2 * reach)
    first, last = at[new] - reach, at[np.append(new[1:], len(at)) - 1] + reach
    return np.concatenate([np.arange(max(a, 0), min(b + 1, end)) for a, b in zip(first.tolist(), last.tolist())])


def _occurrences(at: np.ndarray, shingles: np.ndarray, t: Template, containment: float) -> Iterator[tuple[int, int, int]]:
    """(first, last, distinct shingles) of each place; ``at`` has the rising positions of the template's shingles."""
    least = int(np.ceil(containment * len(t.shingles) - 1e-9))
    stops = np.searchsorted(at, at + t.reach)
    done = 0
    for i in np.flatnonzero(stops - np.arange(len(at)) >= least).tolist():
        if i < done:
            continue
        new = np.unique(shingles[i : stops[i]], return_index=True)[1]
        if len(new) >= least:
            done = i + int(new.max()) + 1
            yield i, done - 1, len(new)


def _marks(data: np.ndarray, offsets: np.ndarray) -> Iterator[Finding]:
    """Licenses named by an identifier, a code or an address."""
    raw = data.tobytes()
    starts = first = None
    for begin in _MARK_START.finditer(raw):
        text = int(np.searchsorted(offsets, begin.start(), side="right")) - 1
        mark = _MARK.match(raw, begin.start(), int(offsets[text + 1]))
        if mark is None:
            continue
        if starts is None:
            starts, _, first = word_spans(data, offsets)
        words = [int(np.searchsorted(starts, x, side="right") - 1 - first[text]) for x in (mark.start(), mark.end() - 1)]
        if mark["spdx"]:
            # A license with an exception counts as the license.
            names = re.split(r"\s+(?:and|or)\s+", re.sub(r"\s+with\s+[^\s()]+|[()]", "", mark["spdx"].decode(), flags=re.I), flags=re.I)
            names = [re.sub(r"(-only|-or-later|\+)$", "", name, flags=re.I).lower() for name in names]
            # What follows may also be prose.
            names = [known_identifiers()[name] for name in names if name in known_identifiers()]
        else:
            names = [f"CC-{(mark['path'] or mark['code']).decode().upper()}-{(mark['release'] or mark['version']).decode()}"]
        for name in dict.fromkeys(names):
            yield Finding(text, *words, words[1] - words[0] + 1, 1.0, name)


def _without_overlaps(findings: list[Finding]) -> Iterator[Finding]:
    """Of findings that overlap, those that match most words; equal places may name several licenses."""
    group: list[Finding] = []
    end = (-1, -1)

    def best() -> Iterator[Finding]:
        kept: list[Finding] = []
        for f in sorted(group, key=lambda f: (-f.words, -f.share)):
            if all(f.last < k.first or k.last < f.first or ((f.first, f.last) == (k.first, k.last) and f.name != k.name and f.words == k.words) for k in kept):
                kept.append(f)
        yield from kept

    for f in sorted(findings, key=lambda f: (f.text, f.first)):
        if (f.text, f.first) > end:
            yield from best()
            group = []
        group.append(f)
        end = max(end, (f.text, f.last))
    yield from best()


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, containment: float = CONTAINMENT) -> DataFrame:
    """Licenses named or quoted in each document.

    Returns a row for each document and license found: doc_id, license, places
    (how often), word_at (the word where the first begins, from 0) and
    containment (of the best). Documents without a notice, null and empty texts,
    and empty tables give no row; repeated documents give their rows each. Texts
    are read whole, the longest in one piece. ``docs`` needs doc_id and text,
    other columns are left out. ``notices`` are by default ``NOTICES`` and the
    full texts.
    """
    templates = [template(*notice) for notice in (NOTICES + license_texts() if notices is None else notices)]
    indexes = [TemplateIndex([t for t in templates if t.size == size], containment) for size in sorted({t.size for t in templates})]
    gap = max((t.reach for t in templates), default=0)

    def found(data: np.ndarray, offsets: np.ndarray) -> Iterator[Finding]:
        yield from _marks(data, offsets)
        words, owner, place = plain_words(data, offsets)
        for index in indexes:
            size, shingles = index.size, shingle_hashes(words, index.size)
            for i, windows in index.places(shingles).items():
                t = index.templates[i]
                at = _around(windows, t.reach, len(shingles))
                at = at[(owner[at] == owner[at + size - 1]) & np.isin(shingles[at], t.shingles)]
                apart = at + owner[at] * gap  # no occurrence spans two texts
                for i, j, n in _occurrences(apart, shingles[at], t, containment):
                    first, last = at[i], at[j] + size - 1
                    yield Finding(int(owner[first]), int(place[first]), int(place[last]), n + size - 1, n / len(t.shingles), t.name)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[tuple[int, str], list] = {}
            for begin, _, data, offsets in text_chunks(batch.column("text")):
                for f in _without_overlaps(list(found(data, offsets))):
                    row = rows.setdefault((begin + f.text, f.name), [0, f.first, 0.0])
                    row[0] += 1
                    row[1] = min(row[1], f.first)
                    row[2] = max(row[2], f.share)
            if rows:
                ids = batch.column("doc_id").to_pylist()
                yield pa.record_batch(
                    {
                        "doc_id": pa.array([ids[i] for i, _ in rows], pa.int64()), "license": pa.array([name for _, name in rows]),
                        "places": pa.array([r[0] for r in rows.values()], pa.int64()),
                        "word_at": pa.array([r[1] for r in rows.values()], pa.int64()),
                        "containment": pa.array([r[2] for r in rows.values()], pa.float64()),
                    }
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(work, "doc_id long, license string, places long, word_at long, containment double")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses in all ``documents``."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
