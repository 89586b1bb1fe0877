import random
from collections import Counter

import pytest

from larder.llm import spelling


def is_near(a, b):
    """One edit apart, by trying all places."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def brute_force(words, least_length, least_count, times):
    counts = {w: n for w, n in Counter(w for w in words if w is not None).items() if len(w) >= least_length and n >= least_count}
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        top = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = top if top is not None and counts[top] >= times * counts[w] else None
    rows = set()
    for w, n in counts.items():
        root = w
        while forms[root] is not None:
            root = forms[root]
        rows.add((w, forms[w], root, n, len(near[w]), counts.get(forms[w])))
    return rows


def made_up_words(rng, letters, lengths, number):
    words = set()
    while len(words) < number:
        word = [rng.choice(letters) for _ in range(rng.choice(lengths))]
        words.add("".join(word))
        for _ in range(3):  # a few edits on top of each other
            place, kind = rng.randrange(len(word)), rng.randrange(3)
            word[place:place + (kind > 0)] = [] if kind == 1 else [rng.choice(letters)]
            words.add("".join(word))
    return [w for w in sorted(words) for _ in range(rng.choice([1, 2, 3, 20, 30, 300]))]


@pytest.mark.parametrize(("letters", "lengths", "least"), [("abc", [4, 5, 6], 4), ("aé", [7, 8, 9, 12], 7), ("abcdefghijklmnopqrstuvwxyzàñ", [7, 8, 10], 7)])
def test_equals_brute_force(spark, letters, lengths, least):
    words = made_up_words(random.Random(len(letters)), letters, lengths, 500) + [None, "", "a" * 40, "a" * 40, "a" * 41, "a" * 41]
    table = spark.createDataFrame([(w, "x") for w in words], "word string, n string")
    got = [tuple(r) for r in spelling.usual_forms(table, least).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(words, least, 2, 10)


def test_runs_and_empty_tables(spark):
    texts = spark.createDataFrame([(1, "Ärztekammer STRASSE, straße7strasse"), (2, None), (None, "ABCDEFG"), (3, "")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.word) for r in spelling.word_runs(texts).collect()) == [
        (0, "abcdefg"), (1, "strasse"), (1, "strasse"), (1, "Ärztekammer")]
    assert spelling.usual_forms(spelling.word_runs(texts.where("false"))).collect() == []
