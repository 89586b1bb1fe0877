import difflib
import random

import pytest

from larder.functions.similarity import ratio
from larder.operators import names


def brute_force(queries, known, cutoff):
    best = {}
    for q in queries:
        scored = [(ratio(k, q), k) for k in known if k and q]
        top = max(scored, default=(0, ""))
        if top[0] >= cutoff:
            best[q] = (top[1], top[0])
    return best


@pytest.mark.parametrize("block", [8192, 37])
def test_equals_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(names, "QUERY_BLOCK", block)
    monkeypatch.setattr(names, "NAME_BLOCK", block)
    rng = random.Random(7)
    words = ["organic", "olive", "oil", "extra", "virgin", "été", "16oz", "زيت", "tomato", "aaaaaaaaaaaaaaaaaaaaaaaa", "b", "sauce"]

    def name():
        text = " ".join(rng.choice(words) for _ in range(rng.choice([1, 2, 4, 9, 40])))
        return "".join(c for c in text if rng.random() > 0.1)

    known, queries = {name() for _ in range(400)}, {name() for _ in range(150)} | {"", "olive oil"}
    tables = [spark.createDataFrame([(t,) for t in [*side, None]], f"{column} string") for side, column in ((queries, "iname"), (known, "cand"))]
    found = names.closest_names(*tables, 0.72).collect()
    assert {r.iname: (r.cand, r.score) for r in found} == brute_force(queries, known, 0.72)
    assert len(found) == len({r.iname for r in found})


def test_names_of_the_same_letters_are_not_compared(monkeypatch):
    compared = []

    class Matcher(difflib.SequenceMatcher):
        def ratio(self):
            compared.append(self.a)
            return super().ratio()

    monkeypatch.setattr(names.difflib, "SequenceMatcher", Matcher)
    rng = random.Random(3)
    known = ["".join(rng.sample("pickled turnips 400g", 20)) for _ in range(500)] + ["pickld turnips 400g"]
    assert names._best_in_block(["pickled turnips 400g"], known, 0.72) == [("pickled turnips 400g", "pickld turnips 400g", 38 / 39)]
    assert len(compared) == 1


def test_empty_tables(spark):
    queries, known = spark.createDataFrame([("a",)], "iname string"), spark.createDataFrame([("a",)], "cand string")
    assert names.closest_names(queries, known.where("false"), 0.7).collect() == []
    assert names.closest_names(queries.where("false"), known, 0.7).collect() == []
