import random

from larder.operators.matching import texts_containing


def test_equals_a_plain_search(spark):
    rng = random.Random(5)

    def text(longest):
        return "".join(rng.choice("ab é") for _ in range(rng.randint(1, longest)))

    terms, texts = {text(8) for _ in range(150)} | {"%_%"}, {text(30) for _ in range(300)} | {"50%_%", "é"}
    found = texts_containing(spark.createDataFrame([(t,) for t in terms], "term string"), spark.createDataFrame([(t,) for t in texts], "text string"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == {(term, t) for term in terms for t in texts if term in t}
