"""Order, schedule, posting and menu jobs on small tables, and their written results."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from larder.operators import catalog as C
from larder.operators import orders as O
from larder.plans import publish as P
from larder.sources.snapshots import read_manifest
from larder.sources.tables import load, price_feed_text

ORDERS = """name string, delivery_date date, docstatus int, on_hold boolean,
    lines array<struct<item_code string, warehouse string, qty decimal(18,4)>>,
    deliveries array<struct<docstatus int, line_no bigint, qty decimal(18,4)>>"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_picks_share_the_stock_by_delivery_date(spark):
    day = dt.date(2026, 7, 1)
    orders = spark.createDataFrame([
        ("C", None, 1, False, [("A", "W", D(5))], None),
        ("B", day, 1, False, [("A", "W", D(4)), ("A", "W", D(3)), ("A", None, D(9))],
         [(1, 1, D(1)), (0, 1, D(2)), (1, 2, D(-1))]),
        ("A", day, 1, True, [("A", "W", D(50))], []),
        ("D", day, 1, False, [("no bin", "W", D(2))], []),
    ], ORDERS)
    bins = spark.createDataFrame([("A", "W", D(8))], "item_code string, warehouse string, actual_qty decimal(18,4)")
    got = {(r.sales_order, r.line_idx): (int(r.pick_qty), int(r.short_qty)) for r in O.allocate_order_picks(orders, bins).collect()}
    assert got == {("B", 1): (3, 0), ("B", 2): (3, 0), ("C", 1): (2, 3), ("D", 1): (0, 2)}


@pytest.mark.parametrize("start, frequency, expected", [
    ("2026-06-30", "Daily", "2026-07-01"), ("2026-06-16", "Weekly", "2026-07-07"), ("2026-01-31", "Monthly", "2026-07-31"),
    ("2026-05-31", "Monthly", "2026-07-31"), ("2025-12-31", "Quarterly", "2026-09-30"), ("2024-02-29", "Yearly", "2027-02-28"),
    ("2026-06-01", "Now and then", None)])
def test_next_date(spark, start, frequency, expected):
    day = F.lit("2026-06-30").cast("date")
    got = spark.range(1).select(O.next_date_after(F.lit(start).cast("date"), F.lit(frequency), day).cast("string")).first()[0]
    assert got == expected


def test_recurring_invoices_are_written_with_their_lines(spark, root, tmp_path):
    run = P.publish_recurring_invoices(spark, root, str(tmp_path))
    tables = {t: spark.read.parquet(f"{run}/{t}") for t in ("created", "sales_invoices", "invoice_lines", "auto_repeats")}
    created = tables["created"].collect()
    assert created and tables["sales_invoices"].count() == len(created)
    assert tables["invoice_lines"].count() == sum(r.line_count for r in created)
    assert read_manifest(spark, run)["series_counter"] == max(r.invoice_no for r in created)
    again = O.create_recurring_invoices(tables["auto_repeats"], load(spark, root, "sales_invoices"), load(spark, root, "invoice_lines"))
    assert again.join(tables["created"].select("schedule"), "schedule", "left_semi").count() == 0


def test_menu_sync_creates_nothing_twice(spark, root, tmp_path):
    run = P.publish_pos_menu(spark, root, str(tmp_path))
    items, feed = spark.read.parquet(f"{run}/item_master"), C.conform_price_feed(price_feed_text(spark, root))
    added = items.join(load(spark, root, "item_master"), "item_code", "left_anti")
    assert added.count() > 0 and added.where(~F.col("is_stock_item")).isEmpty()
    assert C.sync_pos_menu(feed, items).where(F.col("outcome") == "created").isEmpty()


def test_purchase_orders_keep_alerts_without_supplier_apart(spark, root, tmp_path):
    tables = read_manifest(spark, P.publish_purchase_orders(spark, root, str(tmp_path)))["tables"]
    alerts = O.reorder_alerts(load(spark, root, "bins"), load(spark, root, "item_planning"))
    assert tables["purchase_order_lines"] + tables["alerts_without_supplier"] == alerts.count()
