import random

from larder.operators.graph import connected_components


def test_chain_ring_star_and_repeats(spark):
    rng = random.Random(3)
    nodes = list(range(1000))
    rng.shuffle(nodes)
    edges = list(zip(nodes, nodes[1:]))  # one chain of a thousand nodes in random order
    edges += [(5000, i) for i in range(2000, 2300)] + [(7001, 7002), (7002, 7003), (7003, 7001), (7001, 7002)]
    edges += [(9000, 9000), (None, 1), (9001, None)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = {i: 0 for i in range(1000)} | {i: 2000 for i in [*range(2000, 2300), 5000]} | {i: 7001 for i in (7001, 7002, 7003)}
    assert got == expected


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
