"""Licence statements in documents by patience alignment.

Words that a statement and a stretch of text both use exactly once are anchors.
The longest run of anchors in equal order is kept, and the gaps between them are
aligned in the same way. The share of a statement's words that find a partner is
its coverage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordweave.llm.texts import alphanumeric_words, id_text_pieces

COVERAGE = 0.8

# Short licence texts, and lines by which authors name a licence.
STATEMENTS = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MIT permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions"
    ),
    "ISC permission": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
}

# Titles by which a licence is named, by its SPDX identifier.
TITLES = {
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "GPL-2.0": "GNU General Public License, version 2",
    "ISC": "ISC License",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "MPL-2.0": "Mozilla Public License, version 2.0",
}
STATEMENTS |= {name: f"Licensed under the {title}" for name, title in TITLES.items()}
STATEMENTS |= {f"{name} identifier": f"SPDX-License-Identifier: {name}" for name in (*TITLES, "Apache-2.0", "CC0-1.0", "GPL-3.0", "MIT")}

STATEMENTS |= {
    "AGPL": "Licensed under the GNU Affero General Public License",
    "Apache": "Licensed under the Apache License",
    "BSD": "Licensed under the BSD License",
    "GPL": "Licensed under the GNU General Public License",
    "LGPL": "Licensed under the GNU Lesser General Public License",
    "MPL": "Licensed under the Mozilla Public License",
}

# Notices that the publishers of the licences ask authors to use.
STATEMENTS |= {
    "Apache-2.0 notice": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        "applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License."
    ),
    "MPL-1.1 notice": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may not use this file except in compliance with the License.",
    "MPL-2.0 notice": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
    "CC0-1.0": "Licensed under CC0 1.0",
    "CC0-1.0 notice": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
}
for _name, _work, _title, _version in (
    ("GPL-2.0", "program", "General", "2"),
    ("GPL-3.0", "program", "General", "3"),
    ("LGPL-2.1", "library", "Lesser General", "2.1"),
    ("LGPL-3.0", "library", "Lesser General", "3"),
    ("AGPL-3.0", "program", "Affero General", "3"),
):
    STATEMENTS[f"{_name} grant"] = (
        f"This {_work} is free software: you can redistribute it and/or modify it under the terms of the GNU {_title} Public "
        f"License as published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version."
    )
    STATEMENTS[f"{_name} notice"] = STATEMENTS[f"{_name} grant"] + (
        f" This {_work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
        f"warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {_title} Public License for more details."
    )
for _version in ("1.2", "1.3"):
    STATEMENTS[f"GFDL-{_version} notice"] = (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation "
        f"License, Version {_version} or any later version published by the Free Software Foundation"
    )
for _short, _title in {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _version, _place in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
        _name = f"CC-{_short}-{_version}"
        _own = _title if _version == "4.0" else _title.replace("NoDerivatives", "NoDerivs")
        STATEMENTS[_name] = f"Licensed under CC {_short} {_version}"
        STATEMENTS[f"{_name} notice"] = f"licensed under a Creative Commons {_own} {_version} {_place} License"
    STATEMENTS[f"CC-{_short}-4.0 text"] = (
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of "
        f"this Creative Commons {_title} 4.0 International Public License"
    )

# Words that tell one licence from another. A notice is not found without those it has.
TELLING = frozenset(
    b"1 2 3 4 5 affero agpl apache bsd cc cc0 creative general gfdl gnu gpl isc lesser lgpl mit mozilla mpl nc nd "
    b"noderivatives noderivs noncommercial sa sharealike".split()
)
NOTICE_WORDS = 150


def full_texts() -> dict[str, str]:
    """Whole licences by name."""
    return {f"{file.name.removesuffix('.txt')} text": file.read_text() for file in files(__package__).joinpath("license_texts").iterdir() if file.name.endswith(".txt")}


def _longest_rise(places: list[int]) -> list[int]:
    """Indices of a longest rising subsequence."""
    tops, ends, before = [], [], []
    for i, place in enumerate(places):
        k = bisect_left(tops, place)
        before.append(ends[k - 1] if k else -1)
        tops[k : k + 1], ends[k : k + 1] = [place], [i]
    rise, i = [], ends[-1] if ends else -1
    while i >= 0:
        rise.append(i)
        i = before[i]
    return rise[::-1]


def align(text: list[bytes], statement: list[bytes]) -> list[tuple[int, int]]:
    """Pairs of places of equal words, rising in both, by patience alignment."""
    pairs, open_ranges = [], [(0, len(text), 0, len(statement))]
    while open_ranges:
        a, b, c, d = open_ranges.pop()
        while a < b and c < d and text[a] == statement[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == statement[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        in_text, in_statement = Counter(text[a:b]), Counter(statement[c:d])
        place = {word: i for i, word in enumerate(text[a:b], a) if in_text[word] == 1}
        anchors = [(place[word], i) for i, word in enumerate(statement[c:d], c) if in_statement[word] == 1 and word in place]
        for i in _longest_rise([x for x, _ in anchors]):
            x, y = anchors[i]
            pairs.append((x, y))
            open_ranges.append((a, x, c, y))
            a, c = x + 1, y + 1
        if anchors:
            open_ranges.append((a, b, c, d))
    return sorted(pairs)


class StatementFinder:
    """Finds statements of which at least ``coverage`` of the words stand in a text in order."""

    def __init__(self, statements: dict[str, str], coverage: float = COVERAGE):
        self.coverage = coverage
        self.statements = {name: alphanumeric_words(text.encode()) for name, text in statements.items()}
        self.counts = {name: Counter(words) for name, words in self.statements.items()}
        self.telling = {name: TELLING & set(words) if len(words) <= NOTICE_WORDS else frozenset() for name, words in self.statements.items()}
        # A telling word that must be there, or enough of the longest words that a statement covered well enough has at least one.
        self.marks = defaultdict(list)
        for name, words in self.statements.items():
            spare = int((1 - coverage) * len(words) + 1e-9)
            missing = 0
            for word in sorted(self.telling[name] or set(words), key=lambda w: (-len(w), w)):
                self.marks[word].append((name, words.index(word)))
                missing += words.count(word)
                if missing > spare or self.telling[name]:
                    break

    def find(self, words: list[bytes]) -> list[tuple[str, float, int, int]]:
        """Name, coverage, first word and one past the last of every statement, in order."""
        found, done = [], dict.fromkeys(self.statements, 0)
        if self.marks.keys().isdisjoint(words):
            return found
        looked = {}
        for i, word in enumerate(words):
            for name, before in self.marks.get(word, ()):
                statement = self.statements[name]
                if i < done[name]:
                    continue
                spare, needed = len(statement) // 4 + 1, self.coverage * len(statement)
                start = max(done[name], i - before - spare)
                end = min(len(words), i - before + len(statement) + spare)
                if end - start < needed:
                    continue
                # A stretch has at most the common words of one looked at before and those it adds to it.
                a, b, common = looked.get(name, (start, start, 0))
                if common + max(0, a - start) + max(0, end - b) < needed:
                    continue
                common = sum((Counter(words[start:end]) & self.counts[name]).values())
                looked[name] = (start, end, common)
                if common < needed:
                    continue
                pairs = align(words[start:end], statement)
                if len(pairs) >= needed and self.telling[name] <= {statement[y] for _, y in pairs}:
                    done[name] = start + pairs[-1][0] + 1
                    found.append((name, len(pairs) / len(statement), start + pairs[0][0], done[name]))
                elif len(statement) > NOTICE_WORDS:
                    # A whole licence is aligned again only where enough words are new.
                    looked[name] = (start, end, len(pairs))
        return sorted(found, key=lambda x: (x[2], x[0]))


def license_statements(docs: DataFrame, statements: dict[str, str] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """``doc_id, license, coverage, first_word, last_word`` for every statement found in ``doc_id, text``.

    Words are runs of letters and digits in lower case; ``last_word`` is one past the
    last. Null and empty texts hold no statement. Of statements that cover the same
    words in part, such as variants of one notice or a notice within a whole licence, the
    one with most words found is given, weighted by its coverage both ways: of its own
    words and of the words between its first and last.
    """
    finder = StatementFinder(statements or STATEMENTS | full_texts(), coverage)

    def best(found: list[tuple[str, float, int, int]]) -> list[tuple[str, float, int, int]]:
        kept = []
        weight = lambda x: x[1] ** 3 * len(finder.statements[x[0]]) ** 2 / (x[3] - x[2])
        for one in sorted(found, key=lambda x: (-weight(x), x[2] - x[3], x[0])):
            if all(one[3] <= other[2] or other[3] <= one[2] for other in kept):
                kept.append(one)
        return sorted(kept, key=lambda x: x[2])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())])
        for ids, texts in id_text_pieces(batches):
            rows = [(doc_id, *one) for doc_id, text in zip(ids.to_pylist(), texts) for one in best(finder.find(alphanumeric_words(text)))]
            yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, row)) for row in rows], kinds)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id bigint, license string, coverage double, first_word bigint, last_word bigint")
