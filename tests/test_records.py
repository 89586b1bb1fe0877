"""Generic record operations and CSV readers on small rows built here (odd rows included)."""

import decimal

import pytest
from pyspark.sql import functions as F

from larder.operators import records as R
from larder.sources.sheets import read_inventory_csv, read_price_feed
from larder.sources.snapshots import new_run_dir, write_with_rejects


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame(
        [("a", 1, "x"), ("b", 5, None), ("c", 3, "xy"), ("d", None, "z"), ("e", 9, "x")],
        "k string, n int, t string")


def test_list_records_filters_sorts_and_pages(people):
    got = R.list_records(people, ["k"], [("n", ">=", 3), ("t", "like", "x%")], ["k"], limit=1, offset=1)
    assert [r.k for r in got.collect()] == ["e"]
    assert [r.k for r in R.list_records(people, ["k"], [("n", "between", (2, 5))], ["k"]).collect()] == ["b", "c"]
    assert [r.k for r in R.list_records(people, ["k"], [("t", "is", None)]).collect()] == ["b"]
    with pytest.raises(ValueError):
        R.list_records(people, filters=[("n", "~", 1)])


def test_count_by(people):
    got = R.count_by(people.withColumn("g", F.col("n") > 2), ["g"], {"with_t": F.col("t").isNotNull()})
    assert {(r.g, r.rows, r.with_t) for r in got.collect()} == {(False, 1, 1), (True, 3, 2), (None, 1, 1)}


def test_upsert_overwrites_with_explicit_nulls(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, n int, t string")
    source = spark.createDataFrame([("b", None), ("c", 3)], "k string, n int")
    got = {r.k: (r.n, r.t) for r in R.upsert(target, source, ["k"]).collect()}
    assert got == {"a": (1, "x"), "b": (None, "y"), "c": (3, None)}
    kept = {r.k: (r.n, r.t) for r in R.upsert(target, source, ["k"], "insert_only").collect()}
    assert kept == {"a": (1, "x"), "b": (2, "y"), "c": (3, None)}
    c = R.upsert_counts(target, source, ["k"]).first()
    assert (c.created, c.updated) == (1, 1)


def test_bulk_update_by_predicate_and_by_source(spark, people):
    got = {r.k: r.n for r in R.bulk_update(people, {"n": F.lit(0)}, where=F.col("t") == "x").collect()}
    assert got == {"a": 0, "b": 5, "c": 3, "d": None, "e": 0}
    src = spark.createDataFrame([("c", 30), ("zz", 1)], "k string, new_n int")
    got = {r.k: (r.n, r.flag) for r in R.bulk_update(people, {"n": F.col("new_n"), "flag": F.lit(True)},
                                                       source=src, key=["k"]).collect()}
    assert got["c"] == (30, True) and got["a"] == (1, None) and len(got) == 5


def test_batch_documents_numbers_lines(spark):
    lines = spark.createDataFrame([(i,) for i in range(1, 124)], "i int")
    got = {r.i: (r.doc_seq, r.line_idx, r.doc_name) for r in R.batch_documents(lines, 50, ["i"], "RECO").collect()}
    assert got[1] == (1, 1, "RECO-00001") and got[50] == (1, 50, "RECO-00001")
    assert got[51] == (2, 1, "RECO-00002") and got[123] == (3, 23, "RECO-00003")


def test_assign_series_continues_counters(spark):
    rows = spark.createDataFrame([("LOT", 3), ("LOT", 1), ("SHIP", 2)], "kind string, o int")
    counters = spark.createDataFrame([("LOT-", 4999), ("OLD-", 7)], "series string, current long")
    out, new = R.assign_series(rows, F.concat(F.col("kind"), F.lit("-")), ["o"], counters)
    assert {(r.o, r.code) for r in out.collect()} == {(1, "LOT-5000"), (3, "LOT-5001"), (2, "SHIP-0001")}
    assert {(r.series, r.current) for r in new.collect()} == {("LOT-", 5001), ("SHIP-", 1), ("OLD-", 7)}


def test_select_defaults_prefers_then_orders(spark):
    wh = spark.createDataFrame([("co", "Transit", False, 1), ("co", "Main Store", False, 3), ("co", "Back", False, 2),
                                ("co", "Group", True, 0), ("co2", "Yard", False, 5)],
                               "company string, name string, is_group boolean, src_row int")
    got = R.select_defaults(wh, ["company"], ~F.col("is_group"), [F.lower("name").contains("store")])
    assert {(r.company, r.name) for r in got.collect()} == {("co", "Main Store"), ("co2", "Yard")}


def test_conform_new_items(spark):
    df = spark.createDataFrame([(" Tea ", "Beverages", None, decimal.Decimal("2.5")), ("", "Beverages", "B", None),
                                ("Rice", None, "C", None)],
                               "item_name string, item_group string, brand string, price decimal(18,4)")
    ok, bad = R.conform_new_items(df)
    assert [(r.item_name, r.brand, r.standard_rate) for r in ok.collect()] == [("Tea", "", decimal.Decimal("2.5000"))]
    assert sorted(r.reason for r in bad.collect()) == ["no_group", "no_name"]


def test_write_with_rejects(spark, tmp_path):
    df = spark.createDataFrame([(1, []), (2, ["bad_count"]), (3, ["bad_count", "no_description"])],
                               "id int, reasons array<string>")
    counts = write_with_rejects(df, "reasons", new_run_dir(str(tmp_path)), "rows")
    assert counts == {"rows": 1, "rows_rejected": 2, "rejected:bad_count": 2, "rejected:no_description": 1}


def test_csv_readers_keep_file_order(spark, tmp_path):
    sheets = tmp_path / "sheets"
    sheets.mkdir()
    # made-up count sheet with a byte-order mark, a quoted newline, stray spaces and bad counts
    (sheets / "count_a.csv").write_text(
        "﻿Brand,Description,UPC,Cases On Hand,items Per Case/Unit,Size\n"
        " Acme ,Tea  ,012345678905,2.5,24 cans,16 oz\n"
        ",,,,,\n"
        "Acme,\"Rice\nLong\",,abc,12,1 kg\n", encoding="utf-8")
    got = read_inventory_csv(spark, str(sheets), require_description=False).orderBy("src_row").collect()
    assert [(r.src_row, r.brand, r.description, r.cases) for r in got] == [
        (2, "Acme", "Tea", decimal.Decimal("2.5000")), (3, "", "", decimal.Decimal("0.0000")),
        (4, "Acme", "Rice\nLong", decimal.Decimal("0.0000"))]
    assert read_inventory_csv(spark, str(sheets)).count() == 2
    feeds = tmp_path / "feeds"
    feeds.mkdir()
    # made-up POS export: NULL and $ prices, an empty active price
    (feeds / "feed.csv").write_text(
        "UPCcode,TOAST_UPCCODE,Branddescription,Sizedescription,Expandeddescription,POSdescription,Activeprice,Price\n"
        "`0012345678905,,ACME,16OZ,ACME TEA 16OZ,TEA,3.99,4.50\n"
        "111,,ACME,1L,ACME MILK 1L,MILK,NULL,2.50\n"
        "222,,,,,,,$3.99\n"
        "333,,BRAND,,,SNACK,,1.25\n", encoding="utf-8")
    active = {r.feed_row: (r.upc, r.description, r.price) for r in read_price_feed(spark, str(feeds)).collect()}
    assert active == {1: ("0012345678905", "ACME TEA", decimal.Decimal("3.9900")),
                      4: ("333", "", decimal.Decimal("1.2500"))}
    listed = {r.feed_row: (r.description, r.price) for r in read_price_feed(spark, str(feeds), "list_first").collect()}
    assert listed == {1: ("ACME TEA", decimal.Decimal("4.5000")), 2: ("ACME MILK", decimal.Decimal("2.5000")),
                      4: ("SNACK", decimal.Decimal("1.2500"))}
