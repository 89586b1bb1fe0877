import random
from itertools import combinations

from larder.llm.licenses import HEADERS, find_notices, license_templates, patience_align


def longest_common(a, b):
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1]


def test_alignment_of_distinct_words_is_a_longest_common_subsequence():
    rng = random.Random(4)
    for _ in range(300):
        a, b = (rng.sample(range(12), rng.randrange(10)) for _ in range(2))
        pairs = patience_align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in combinations(pairs, 2))
        assert len(pairs) == longest_common(a, b)
    assert patience_align([7, 1, 7, 2, 7], [1, 7, 2]) == [(1, 0), (2, 1), (3, 2)]  # the repeated word fits between anchors


def test_notices(spark):
    notice = "This work is licensed under the GNU General Public License, version 3."
    filler = "the work under the tree is the work of a tree "
    texts = [notice, filler * 800 + "ÉÉ " + notice + filler * 5, notice + "\n" + notice, notice.upper().replace("WORK", "BOOK"),
             filler * 10, None, "", "Released under the\n# MIT license!", "Released", "Released under the XYZ License", "Licensed under CC BY-NC 4.0."]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(7, texts[7], "x")], "doc_id long, text string, license string")
    found = find_notices(table).collect()
    best = {}
    for r in sorted(found, key=lambda r: r.coverage):
        assert r.doc_id not in best or r.doc_id == 7
        best[r.doc_id] = (r.license, texts[r.doc_id][r.start:r.end])
    whole = notice[:-1]
    assert best == {0: ("GPL-3.0", whole), 1: ("GPL-3.0", whole), 2: ("GPL-3.0", whole),
                    3: ("GPL-3.0", whole.upper().replace("WORK", "BOOK")), 7: ("MIT", "Released under the\n# MIT license"),
                    10: ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0")}
    assert sum(r.doc_id == 7 and r.license == "MIT" for r in found) == 2
    assert find_notices(table.where("false")).count() == 0
    assert find_notices(table, {}).count() == 0


def test_a_notice_after_a_longer_one_with_the_same_words(spark):
    texts = ["Licensed under CC BY-NC 4.0. Some pictures differ. Licensed under CC BY 4.0.", "Licensed under CC BY 4.0, and licensed under CC BY-SA 4.0"]
    found = find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, texts[r.doc_id][r.start:r.end].lower()) for r in found} == {
        (0, "CC-BY-NC-4.0", "licensed under cc by-nc 4.0"), (0, "CC-BY-4.0", "licensed under cc by 4.0"),
        (1, "CC-BY-4.0", "licensed under cc by 4.0"), (1, "CC-BY-SA-4.0", "licensed under cc by-sa 4.0")}


def test_license_texts_and_file_headers(spark):
    whole = {name: templates[-1] for name, templates in license_templates().items() if len(templates[-1].split()) > 90}
    assert {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "AGPL-3.0", "MPL-2.0"} <= set(whole)
    prose = "The ship left the harbour in the morning and came back at night. " * 40
    rows = [(name, f"{prose}Copyright 2020 A. Person\n\n{text}\n{prose}") for name, text in whole.items()]
    rows += [(name, "/* " + text.replace("\n", "\n * ") + ". */\nint main() {}") for name, texts in HEADERS.items() for text in texts]
    rows.append(("BSD-3-Clause", whole["BSD-3-Clause"].replace("the copyright holder nor", "Example Works nor")))
    rows.append(("GPL-2.0", HEADERS["GPL-2.0"][0] + "; if not, see <https://www.gnu.org/licenses/>."))
    found = find_notices(spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(rows)]


def test_names_and_tags(spark):
    texts = {"Released under the BSD 2-Clause License": "BSD-2-Clause", "Released under the BSD 3-Clause License": "BSD-3-Clause",
             "// SPDX-License-Identifier: Apache-2.0\nint x;": "Apache-2.0", "License: MIT": "MIT", "MIT License\n\nCopyright": "MIT",
             "It has the GNU General Public License v3.0.": "GPL-3.0", "This is GPLv3 code": "GPL-3.0",
             "SPDX-License-Identifier: CC-BY-SA-4.0": "CC-BY-SA-4.0", "SPDX-License-Identifier: LGPL-2.1": "LGPL-2.1",
             "GNU Affero General Public License v3.0": "AGPL-3.0", "a license that people at MIT wrote": None,
             "Released under the BSD 5-Clause License": None, "the general public has a license": None}
    found = find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, name in enumerate(texts.values()) if name]
