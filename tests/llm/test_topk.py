import random

from pyspark.sql import functions as F

from larder.llm import topk


def brute_force(rows, asked, k):
    out = set()
    for q in asked:
        scored = sorted((-sum(a * b for a, b in zip(rows[q], v)), i) for i, v in rows.items() if i != q)
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)}
    return out


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "ROW_BLOCK", 40)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 7)
    rng = random.Random(5)
    rows = {i: [rng.choice([0, 0, 0, 1, -2, 300]) for _ in range(rng.choice([3, 6]))] for i in range(150)}
    rows |= {i: [1, 1, 1] for i in range(200, 230)}  # many ties
    table = spark.createDataFrame([(i, v, "x") for i, v in rows.items()] + [(0, rows[0], "x"), (None, [1], "x"), (999, None, "x")],
                                  "vec_id long, vector array<long>, score string")
    asked = table.where("vec_id % 10 = 0")
    got = {tuple(r) for r in topk.top_k(table, asked, 5).collect()}
    assert got == brute_force(rows, [i for i in rows if i % 10 == 0], 5)


def test_quantize_and_small_tables(spark):
    table = spark.createDataFrame(
        [(0, [0.5, -0.001]), (1, [float("nan"), 1.0]), (2, [None, 1.0]), (3, None), (4, [float("inf")]), (5, [1.0, 1.0])],
        "vec_id long, embedding array<float>")
    vectors = table.select("vec_id", topk.quantize(F.col("embedding")).alias("vector"))
    assert {r.vec_id: r.vector for r in vectors.collect()} == {
        0: [128, -1], 1: None, 2: None, 3: None, 4: None, 5: [256, 256]}
    assert [tuple(r) for r in topk.top_k(vectors, vectors.where("vec_id = 0")).collect()] == [(0, 1, 5, 32512)]
    assert topk.top_k(vectors.where("false"), vectors.where("false")).count() == 0
