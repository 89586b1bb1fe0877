"""Jobs over stock at past moments, lots, stock values and price records of a table root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import history as H
from larder.sources.tables import load
from larder.streaming import events as E


def sales_without_stock(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines that sold more than their warehouse held at that moment."""
    return H.sales_without_stock(load(spark, root, "stock_ledger"), E.invoice_stock_stream(spark, root),
                                 E.lot_stock_stream(spark, root),
                                 load(spark, root, "doc_events").where(F.col("doctype") == "Item Lot"))


def stock_at_lot_receipt(spark: SparkSession, root: str) -> DataFrame:
    """Stock of each lot's item and warehouse when the lot came in."""
    return H.stock_at_lot_receipt(load(spark, root, "item_lots"), load(spark, root, "stock_ledger"))


def mark_consumed_lots(spark: SparkSession, root: str) -> DataFrame:
    """Lots with what is left of them, marked Consumed when nothing is."""
    return H.mark_consumed_lots(load(spark, root, "item_lots"), load(spark, root, "bins"))


def revalue_bins(spark: SparkSession, root: str) -> DataFrame:
    """Bins valued by first in, first out."""
    return H.revalue_bins(load(spark, root, "bins"), load(spark, root, "stock_ledger"))


def clean_price_lists(spark: SparkSession, root: str) -> DataFrame:
    """Price records that are superseded or belong to no item."""
    return H.clean_price_lists(load(spark, root, "item_prices"), load(spark, root, "item_master"))
