import random

import pytest

from larder.llm.quality import fit_quality, score_quality

GOOD, BAD = "the cat sat on a warm mat near an open door".split(), "buy!! $$$ NOW### win*** FREE!! %%%".split()


def made_up(seed, words, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for _ in range(n))


def test_held_out_accuracy_and_odd_rows(spark):
    rows = [(i, made_up(i, GOOD if i % 4 else BAD, 5 + i % 40)) for i in range(400)]
    documents = spark.createDataFrame([*rows, (0, rows[0][1]), (1000, None), (1001, ""), (1002, rows[1][1] * 3000), (None, "x")],
                                      "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(0, 300)] + [(5, 1, 0), (6, None, 0), (None, 1, 0)],
                                   "doc_id long, quality int, score int")
    model = fit_quality(documents, labels)
    scores = {r.doc_id: r.score for r in score_quality(documents, model).collect()}
    assert len(scores) == 404 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == (i % 4 > 0) for i in range(300, 400)) >= 97
    assert scores[1000] == scores[1001] and scores[1002] > 0.5
    alone = score_quality(documents.where("doc_id = 7"), model).collect()[0].score
    assert alone == pytest.approx(scores[7])  # neighbours in a batch don't matter
    with pytest.raises(ValueError):
        score_quality(documents.withColumnRenamed("doc_id", "Score"), model)


def test_without_labels_or_rows(spark):
    documents = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = fit_quality(documents, labels)
    assert score_quality(documents, model).collect()[0].score == 0.5
    assert score_quality(documents.where("false"), model).count() == 0
