"""Matching items to a price feed, on made-up rows whose results are worked out by hand."""

import decimal

import pytest

from larder.functions.similarity import ratio
from larder.operators import catalog as C
from larder.operators import matching as J

ITEMS = "item_code string, item_name string, brand string, package_size string, barcodes array<string>, disabled boolean"
FEED = ("feed_row bigint, upc_code string, alt_upc_code string, brand_description string, size_description string, "
        "expanded_description string, pos_description string, active_price string, price string")


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([
        ("exact", "Sadaf Green Lentils", "Sadaf", "16 oz", ["012345678905"], False),
        ("short", "Ziyad Fava Beans", "Ziyad", "2 lb", ["0098765432"], False),
        ("grams", "Alwadi Tahini Paste", "Al-Wadi", "454 g", [], False),
        ("far size", "Puck Cream Cheese", "Puck", "500 g", [], False),
        ("no brand", "Whole Dried Limes", None, "100 g", [], False),
        ("closed", "Sadaf Green Lentils", "Sadaf", "16 oz", ["012345678905"], True),
    ], ITEMS)


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame([
        (1, "999", None, "AL WADI", "16OZ", "TAHINI PASTE 16OZ", "TAHINI", "5.00", "5.00"),
        (2, "12345678905", None, "OTHER", "1 KG", "SOMETHING ELSE", "ELSE", "3.50", "3.50"),
        (3, "777", "012345678905", "SADAF", "16 OZ", "GREEN LENTILS 16 OZ", "LENTILS", "4.00", "4.00"),
        (4, "98765432", None, "ZIYAD", "2 LB", "FAVA BEANS 2 LB", "FAVA", "2.25", "2.25"),
        (5, "555", None, "PUCK", "240 G", "PUCK CREAM CHEESE", "CREAM CHEESE", "6.00", "6.00"),
        (6, "444", None, "GARDEN", "105 G", "WHOLE DRIED LIMES", "LIMES", "1.10", "1.10"),
    ], FEED)


def test_barcode_variants_belong_to_the_first_feed_row(items, feed):
    found = {r.item_code: (r.feed_row, r.variant, r.competing_rows)
             for r in J.match_barcode_variants(items, C.conform_price_feed(feed)).collect()}
    # Row 3 alone has the barcode as it is; only row 4 has the other without its zeros.
    assert found["exact"][0] == 3 and found["exact"][1] == "012345678905"
    assert found["short"][:2] == (4, "98765432")
    assert set(found) == {"exact", "short"}


def test_fuzzy_match_needs_brand_and_size(items, feed):
    found = {r.item_code: r.feed_row for r in J.match_fuzzy_brand_size(items, C.conform_price_feed(feed)).collect()}
    # 16 oz are 453.6 g; 240 g is far from 500 g; an item without a brand fits every brand.
    assert found == {"exact": 3, "short": 4, "grams": 1, "no brand": 6}


def test_fuzzy_match_equals_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(J, "ITEMS_PER_TASK", 3)
    words, brands, sizes = ["lentils", "green", "tea", "dried", ""], ["", "sadaf", "sadaf gold", "puck"], [("100 g", 100), ("105 g", 105), ("1 box", 0)]
    items = [(f"{i}", f"{words[i % 5]} {words[i % 4]}".strip(), brands[i % 4], sizes[i % 3]) for i in range(60)]
    rows = [(i, f"{words[i * 3 % 5]} {words[i % 3]}".strip(), brands[i * 7 % 4], sizes[i // 2 % 3]) for i in range(40)]
    expected = {}
    for code, name, brand, (size, grams) in items:
        fitting = [(ratio(name, text), -n) for n, text, other, (other_size, g) in rows for text in (text, "tea")
                   if (brand in other or other in brand) and (size == other_size or (g and grams))]
        if fitting and max(fitting)[0] >= 0.45:
            expected[code] = (-max(fitting)[1], max(fitting)[0])
    found = J.match_fuzzy_brand_size(
        spark.createDataFrame([(c, n, b, s[0], False) for c, n, b, s in items], "item_code string, item_name string, brand string, package_size string, disabled boolean"),
        spark.createDataFrame([(n, b, s[0], t, t, "tea") for n, t, b, s in rows], "feed_row bigint, brand string, size string, description string, expanded string, pos string"))
    assert {r.item_code: (r.feed_row, r.score) for r in found.collect()} == expected
    assert len(expected) > 40


def test_price_sync_decides_by_the_current_price(spark, items, feed):
    prices = spark.sql("""SELECT * FROM VALUES
        ('a', 'exact', 'Standard Selling', 3.99BD, TIMESTAMP_NTZ '2026-01-02 00:00:00'),
        ('b', 'exact', 'Standard Selling', 9.00BD, TIMESTAMP_NTZ '2026-01-01 00:00:00'),
        ('c', 'short', 'Standard Selling', 2.25BD, TIMESTAMP_NTZ '2026-01-01 00:00:00'),
        ('d', 'grams', 'Wholesale', 5.00BD, TIMESTAMP_NTZ '2026-01-01 00:00:00')
        AS t(name, item_code, price_list, price_list_rate, modified)""")
    found = {r.item_code: (r.method, r.new_rate, r.action) for r in J.sync_pos_prices(items, feed, prices).collect()}
    price = decimal.Decimal
    assert found == {
        "exact": ("barcode", price("4.00"), "update"), "short": ("barcode", price("2.25"), "unchanged"),
        "grams": ("fuzzy", price("5.00"), "insert"), "far size": ("none", None, "unmatched"),
        "no brand": ("fuzzy", price("1.10"), "insert"),
    }


def test_price_sync_matches_barcodes_once(spark, items, feed):
    prices = spark.createDataFrame([], "name string, item_code string, price_list string, price_list_rate decimal(18,4), modified timestamp_ntz")
    plan = J.sync_pos_prices(items, feed, prices)._jdf.queryExecution().optimizedPlan().toString()
    assert "variant" not in plan  # the matches are read back wherever the sync needs them
