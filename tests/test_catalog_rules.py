"""Renames, uniqueness of active items, and rates without a cost, on small made-up catalogues."""

import random

import pytest

from larder.operators import maintenance as M
from larder.operators import stock as S


def accepted(spark, renames, codes):
    ok, rejected = M.accepted_renames(spark.createDataFrame(renames, "old_code string, new_code string"),
                                      spark.createDataFrame([(c,) for c in codes], "item_code string"))
    return {tuple(r) for r in ok.collect()}, {tuple(r) for r in rejected.collect()}


def test_a_rejected_rename_takes_the_chain_before_it_along(spark):
    chain = [("a", "b"), ("b", "c"), ("c", "d")]
    circle = [("x", "y"), ("y", "x")]
    assert accepted(spark, chain + circle, "abcdxy") == (set(circle), set(chain))
    assert accepted(spark, chain + circle, "abcxy") == (set(chain + circle), set())
    assert accepted(spark, [("a", "n"), ("b", "n"), ("c", "b"), ("d", "d"), ("e", "d")], "abcde") == (
        {("a", "n")}, {("b", "n"), ("c", "b"), ("e", "d")})


@pytest.mark.parametrize("seed", range(4))
def test_no_two_items_end_with_the_same_code(spark, seed):
    rng = random.Random(seed)
    codes = [f"c{i}" for i in range(30)]
    renames = [(old, f"c{rng.randrange(45)}") for old in codes if rng.random() < 0.8]
    ok, _ = accepted(spark, renames, codes)
    new = dict(ok)
    assert len({new.get(c, c) for c in codes}) == len(codes)
    # Taking renames away until none collides leaves the same ones.
    left = {}
    for old, to in sorted(renames):
        if old != to and to not in left.values():
            left[old] = to
    while stuck := [old for old, to in left.items() if to in codes and to not in left]:
        for old in stuck:
            del left[old]
    assert new == left


def test_active_items(spark):
    rows = [("a", "Red  Rice", "s1", None, False), ("b", "red rice ", "s2", "x", False), ("c", "Red Rice", "s3", "x", True),
            ("d", "Oats", " s1", "", False), ("e", " ", "s1", "x", False), ("f", "Salt", None, "x ", False), ("g", "Tea", "", None, None)]
    table = spark.createDataFrame(rows, "item_code string, item_name string, sku string, invoice_alias string, disabled boolean")
    assert {tuple(r) for r in M.validate_active_items(table).collect()} == {
        ("a", "duplicate_name", "b"), ("b", "duplicate_name", "a"), ("d", "duplicate_sku", "a"), ("e", "empty_name", None),
        ("f", "duplicate_alias", "b")}


def test_rates_without_a_cost(spark):
    items = spark.createDataFrame([("a",), ("b",), ("c",), ("c",), (None,)], "item_code string")
    prices = spark.sql("""select * from values ('1', 'a', 'Standard Selling', 2.5, timestamp_ntz '2025-01-01'),
        ('2', 'a', 'Standard Selling', 3.5, timestamp_ntz '2025-02-01'), ('3', 'b', 'Standard Selling', 0.0, timestamp_ntz '2025-01-01'),
        ('4', 'c', 'Standard Buying', 9.0, timestamp_ntz '2025-01-01') t (name, item_code, price_list, price_list_rate, modified)""")
    assert {r.item_code: float(r.valuation_rate) for r in S.item_rates(items, prices).collect()} == {"a": 3.5, "b": 1, "c": 1}
    assert {float(r.valuation_rate) for r in S.item_rates(items, prices, "flat").collect()} == {1}
    with pytest.raises(ValueError):
        S.item_rates(items, prices, "other")
