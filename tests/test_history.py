"""Stock at past moments and the jobs built on it, on small made-up tables."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from larder.operators import expiry, history, stock
from larder.plans import publish
from larder.sources.tables import load

START = dt.datetime(2026, 1, 1)


def test_stock_at_each_probes_own_time(spark):
    rng = random.Random(3)
    rows = [(i, "hot" if rng.random() < 0.7 else rng.choice(["a", "b", None]), "w", START + dt.timedelta(hours=rng.randrange(200)),
             rng.randint(-9, 9), rng.random() < 0.1) for i in range(600)]
    ledger = spark.createDataFrame(rows, "entry_id long, item_code string, warehouse string, posting_ts timestamp_ntz, n int, is_cancelled boolean") \
        .withColumn("actual_qty", F.col("n").cast("decimal(18,4)"))
    probes = [(i, rng.choice(["hot", "a", "b", "none"]), "w", START + dt.timedelta(hours=rng.randrange(-5, 210))) for i in range(200)]
    asked = spark.createDataFrame(probes, "probe long, item_code string, warehouse string, at timestamp_ntz")
    got = {r.probe: (r.qty_as_of, r.last_entry_id) for r in history.stock_at(asked, ledger, "at").collect()}
    for probe, item, _, at in probes:
        past = [r for r in rows if r[1] == item and not r[5] and r[3] <= at]
        assert got[probe] == (sum(r[4] for r in past), max(((r[3], r[0]) for r in past), default=(0, None))[1])
    assert len(got) == len(probes)


def test_twenty_thousand_users_are_notified(spark):
    users = spark.range(20_000).select(F.concat(F.lit("user"), "id").alias("name"), F.lit(True).alias("enabled"), F.lit("System User").alias("user_type"))
    sweep = spark.createDataFrame([("L1", "A", "expired", 3, dt.date(2026, 6, 1)), ("L2", "B", "expiring", 2, dt.date(2026, 7, 2))],
                                  "name string, item_code string, alert string, days int, expiry_date date")
    sent = expiry.expiry_notifications(sweep, users)
    assert sent.count() == sent.select("lot_name", "user_name").distinct().count() == 40_000
    assert expiry.expiry_notifications(sweep, users.where("false")).count() == 0


def test_opening_counts_are_read_as_numbers(spark):
    # Made-up sheet rows with numbers as spreadsheets store them.
    sheet = spark.createDataFrame(
        [("f", 1, "3.94539E+10", "7.9"), ("f", 2, "0042.0", "+1.2e1"), ("f", 3, "42", "0.9"), ("f", 4, "77", "-3"), ("f", 5, "x1", "5"), ("f", 6, None, "5")],
        "sheet_file string, src_row long, upc string, cases_on_hand string").withColumns({"our_cost": F.lit("2.00005"), "expiry_date": F.lit("")})
    items = spark.createDataFrame([("A", ["39453900000"]), ("B", ["7", "42"]), ("C", ["77"]), ("D", ["x1", "3"])], "item_code string, barcodes array<string>")
    assert {r.item_code: int(r.qty) for r in stock.load_opening_stock(sheet, items).collect()} == {"A": 7, "B": 12}
    assert {r.item_code: int(r.qty) for r in stock.opening_batches(sheet, items).collect()} == {"A": 7, "B": 12}


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def copied(spark, root, run, tables, tmp_path):
    """A table root with some tables taken from a run."""
    for name in ("item_master", "item_prices", "item_lots", "bins", "stock_ledger", "price_feed"):
        source = spark.read.parquet(f"{run}/{name}") if name in tables else load(spark, root, name)
        source.write.parquet(f"{tmp_path}/again/{name}.parquet")
    return f"{tmp_path}/again"


def test_written_prices_and_lots_need_no_second_run(spark, root, tmp_path):
    run = publish.publish_clean_prices(spark, root, str(tmp_path / "prices"))
    lots = publish.publish_consumed_lots(spark, root, str(tmp_path / "lots"))
    items, bins = load(spark, root, "item_master"), load(spark, root, "bins")
    assert history.clean_price_lists(spark.read.parquet(f"{run}/item_prices"), items).count() == 0
    marked = history.mark_consumed_lots(spark.read.parquet(f"{lots}/item_lots"), bins)
    assert marked.where("new_status = 'Consumed'").count() == 0


def test_closest_name_prices_and_rollback_are_written_once(spark, root, tmp_path):
    run = publish.publish_closest_name_prices(spark, root, str(tmp_path / "prices"))
    again = publish.publish_closest_name_prices(spark, copied(spark, root, run, {"item_prices"}, tmp_path), str(tmp_path / "more"))
    assert spark.read.parquet(f"{again}/changes").where("action = 'update'").count() == 0
    run = publish.publish_rollback(spark, root, str(tmp_path / "rollback"))
    left = spark.read.parquet(f"{run}/stock_ledger")
    assert left.where(stock.reconciliation_removal(left)).count() == 0
    removed = {r.voucher_type: r.rows for r in spark.read.parquet(f"{run}/removed").collect()}
    assert left.count() + sum(removed.values()) == load(spark, root, "stock_ledger").count()
