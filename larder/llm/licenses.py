"""License notices and license texts in documents, found by patience alignment with templates.

A stretch of text is anchored on the words that occur once in it and once in the template.  The
longest run of anchors in the same order stays, and the gaps between them are aligned the same
way.  The share of the template's words that find a place is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from importlib.resources import files
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.llm.hashing import byte_slices, byte_table, hash_words, utf8_bytes

LEAST_COVERAGE = 0.8

#: In templates of so few words, numbers and the words that no other license has must be there.
SHORT_WORDS = 20
#: Templates of so few words only match words that follow each other.
PHRASE_WORDS = 5

#: Customary notices of one line, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "BSD-2-Clause": "Released under the BSD 2-Clause License",
    "BSD-3-Clause": "Released under the BSD 3-Clause License",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3",
    "MPL-2.0": "This work is subject to the terms of the Mozilla Public License, version 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
}

#: Names of licenses as headings and sentences give them, by SPDX identifier.
NAMES = {
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0"],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "GPL-2.0": ["GNU General Public License v2.0", "GNU GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License v3.0", "GNU GPL v3", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License v2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License v3.0", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License v3.0", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
}

_GNU_HEADER = """This {work} is free software; you can redistribute it and/or modify it under the terms of the
GNU {kind} General Public License as published by the Free Software Foundation; either version {version} of the
License, or (at your option) any later version.  This {work} is distributed in the hope that it will be useful, but
WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU {kind} General Public License for more details.  You should have received a copy of the GNU {kind} General Public
License along with this {work}"""
_GNU_LICENSES = {
    "GPL-1.0": ("", "1"), "GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.0": ("Library", "2"),
    "LGPL-2.1": ("Lesser", "2.1"), "LGPL-3.0": ("Lesser", "3"), "AGPL-3.0": ("Affero", "3"),
}

#: What stands at the head of source files, by SPDX identifier.
HEADERS = {
    **{name: [_GNU_HEADER.format(work=work, kind=kind, version=version) for work in ("program", "library")]
       for name, (kind, version) in _GNU_LICENSES.items()},
    "Apache-2.0": ["""Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License.  You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0  Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.  See the License for the specific language
        governing permissions and limitations under the License."""],
    "MPL-2.0": ["""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.  If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/"""],
}

_BREAKS = byte_table(bytes(c for c in range(128) if not chr(c).isalnum()))


def license_templates() -> dict[str, list[str]]:
    """Names, tags, one-line notices, file headers and whole license texts, by SPDX identifier."""
    whole = {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in files("larder.llm").joinpath("license_texts").iterdir()}
    found = {}
    for name in sorted({*whole, *NOTICES, *NAMES, *HEADERS}):
        tags = [f"SPDX-License-Identifier: {name}", f"License: {name}"]
        single = [texts[name] for texts in (NOTICES, whole) if name in texts]
        found[name] = [*tags, *NAMES.get(name, []), *single[:-1], *HEADERS.get(name, []), *single[-1:]]
    return found


def _longest_rising(values: Sequence[int]) -> list[int]:
    """The places of a longest strictly rising subsequence."""
    lowest: list[int] = []
    holders: list[int] = []
    before = [-1] * len(values)
    for place, value in enumerate(values):
        pile = bisect_left(lowest, value)
        if pile:
            before[place] = holders[pile - 1]
        lowest[pile:pile + 1] = [value]
        holders[pile:pile + 1] = [place]
    chain, at = [], holders[-1] if holders else -1
    while at >= 0:
        chain.append(at)
        at = before[at]
    return chain[::-1]


def patience_align(text: Sequence[int], template: Sequence[int]) -> list[tuple[int, int]]:
    """Places (in text, in template) of words that correspond, in order."""
    matched, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        in_text, in_template = Counter(text[a:a_end]), Counter(template[b:b_end])
        place = {word: i for i, word in enumerate(text[a:a_end], a) if in_text[word] == 1 and in_template[word] == 1}
        shared = [(place[word], j) for j, word in enumerate(template[b:b_end], b) if word in place]
        anchors = [shared[i] for i in _longest_rising([i for i, _ in shared])]
        if not anchors:
            continue
        matched += anchors
        for (i, j), (i_end, j_end) in zip([(a - 1, b - 1), *anchors], [*anchors, (a_end, b_end)], strict=True):
            if i + 1 < i_end and j + 1 < j_end:
                gaps.append((i + 1, i_end, j + 1, j_end))
    return sorted(matched)


def _stretches(inside: np.ndarray, length: int, least: int) -> Iterator[tuple[int, int]]:
    """Overlapping stretches of text that hold enough of the template's words.

    A stretch is half as long again as the template, so it never holds two whole copies, in
    which no word would be unique.
    """
    count, half = np.concatenate([[0], np.cumsum(inside)]), max(1, length // 2)
    starts = np.arange(0, max(1, len(inside) - length + half), half)
    ends = np.minimum(starts + length + half, len(inside))
    for i in np.flatnonzero(count[ends] - count[starts] >= least):
        yield int(starts[i]), int(ends[i])


def _matches(words: np.ndarray, template: np.ndarray, inside: np.ndarray, own: set[int], least_coverage: float) -> Iterator[set[int]]:
    """The places of the words of every match that has all `own` words, in order."""
    distinct, wanted = np.unique(template, return_counts=True)
    for start, end in _stretches(inside, len(template), int(np.ceil(least_coverage * len(template)))):
        # No alignment has more words than both sides share in any order.
        shared = np.bincount(np.searchsorted(distinct, words[start:end][inside[start:end]]), minlength=len(distinct))
        if np.minimum(shared, wanted).sum() / len(template) < least_coverage:
            continue
        matched = patience_align(words[start:end].tolist(), template.tolist())
        together = len(template) > PHRASE_WORDS or matched and matched[-1][0] - matched[0][0] < len(matched)
        if len(matched) / len(template) >= least_coverage and together and own <= {int(template[j]) for _, j in matched}:
            yield {start + i for i, _ in matched}


def _settled(matches: list[tuple[str, int, set[int]]], least_coverage: float) -> dict[str, tuple[float, int, int]]:
    """Coverage and the first and last word of the best match of each license, the one with the most words.

    Every word belongs to the match with the most words, and of those to the one with the
    highest coverage.  What is left of a weaker match must still cover enough of its notice.
    """
    def rank(match: tuple[str, int, set[int]]) -> tuple[int, int]:
        return -len(match[2]), match[1]

    taken: set[int] = set()
    best: dict[str, tuple[int, float, int, int]] = {}
    for _, equal in groupby(sorted(matches, key=rank), rank):
        kept = [(name, length, places) for name, length, places in equal if len(places - taken) / length >= least_coverage]
        for name, length, places in kept:
            taken |= places
            found = len(places), len(places) / length, min(places), max(places)
            best[name] = min(best.get(name, found), found, key=lambda m: (-m[0], -m[1], m[2]))
    return {name: found[1:] for name, found in best.items()}


def find_notices(documents: DataFrame, notices: Mapping[str, Sequence[str]] | None = None,
                 least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """License notices, file headers and license texts in every whole text of `documents` (doc_id, text).

    `notices` holds the templates of each license, `license_templates()` if not given.

    Returns one row per document and license found: doc_id, license, coverage, and start and
    end of its best match in code points, the end exclusive.  In a short template, numbers and
    words that no other license's short ones have must be there, and where matches overlap, the
    one with the most words counts, then that with the highest coverage.  Words are runs
    of letters and digits, and A-Z equal a-z.  Null and empty texts hold no notice; repeated rows
    each count; further columns are ignored.
    """
    def word_hashes(text: str) -> np.ndarray:
        data = np.frombuffer(text.encode(), np.uint8)
        return hash_words(data, np.array([0, len(data)]), _BREAKS).hashes

    templates, numbers = [], set()
    for name, texts in sorted((license_templates() if notices is None else notices).items()):
        for text in texts:
            templates.append((name, word_hashes(text)))
            numbers.update(word_hashes(" ".join(re.findall(r"[^\W_]*[0-9][^\W_]*", text))).tolist())
    vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), *(words for _, words in templates)]))
    users = Counter(word for _, word in {(name, word) for name, words in templates if len(words) <= SHORT_WORDS for word in words.tolist()})
    own = [{word for word in words.tolist() if users[word] == 1 or word in numbers} if len(words) <= SHORT_WORDS else set() for _, words in templates]
    belongs = [np.isin(vocabulary, words) for _, words in templates]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_bytes(batch["text"])
            rows, found = [], []
            for first, last in byte_slices(offsets):
                part = data[offsets[first]:offsets[last]]
                words = hash_words(part, offsets[first:last + 1] - offsets[first], _BREAKS)
                place = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                known = vocabulary[place] == words.hashes
                seen = set(vocabulary[np.unique(place[known])].tolist())
                matches: dict[int, list] = {}
                for (name, template), needed, belonging in zip(templates, own, belongs, strict=True):
                    if not needed <= seen:
                        continue
                    inside = known & belonging[place]
                    count = np.concatenate([[0], np.cumsum(inside)])[words.row_starts]
                    for row in np.flatnonzero(np.diff(count) >= np.ceil(least_coverage * len(template))) if len(template) else ():
                        a, b = words.row_starts[row], words.row_starts[row + 1]
                        matches.setdefault(int(row), []).extend(
                            (name, len(template), places)
                            for places in _matches(words.hashes[a:b], template, inside[a:b], needed, least_coverage))
                for row, held in sorted(matches.items()):
                    begin, first_word = offsets[first + row] - offsets[first], words.row_starts[row]
                    for name, (coverage, start, end) in sorted(_settled(held, least_coverage).items()):
                        rows.append(first + row)
                        found.append((name, coverage, *(int(np.count_nonzero((part[begin:x] & 0xC0) != 0x80))
                                                        for x in (words.starts[first_word + start], words.ends[first_word + end]))))
            columns = list(zip(*found, strict=True)) or [[]] * 4
            types = [pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["doc_id", "license", "coverage", "start", "end"])

    texts = documents.select(documents["doc_id"].cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(scan, "doc_id long, license string, coverage double, start long, end long")
