"""Lot expiry jobs over a table root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import expiry as X
from larder.sources.tables import load


def flag_lot_expiry(spark: SparkSession, root: str) -> DataFrame:
    """Every lot flagged expired or expiring within 30 days."""
    return X.flag_lot_expiry(load(spark, root, "item_lots"))


def nearest_expiry(spark: SparkSession, root: str) -> DataFrame:
    """Earliest future expiry per item."""
    return X.nearest_expiry(load(spark, root, "item_lots"))


def daily_expiry_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Active lots to expire and lots to warn about."""
    return X.daily_expiry_sweep(load(spark, root, "item_lots"))


def expiry_notifications(spark: SparkSession, root: str) -> DataFrame:
    """One notification per sweep alert and enabled system user."""
    sweep = X.daily_expiry_sweep(load(spark, root, "item_lots"))
    return X.expiry_notifications(sweep, load(spark, root, "app_users"))


def invoice_expiry_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Draft invoice lines whose item has expired or expiring lots."""
    return X.invoice_expiry_warnings(load(spark, root, "sales_invoices"), load(spark, root, "invoice_lines"),
                                     load(spark, root, "item_lots"))


def receipts_to_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Expiry shipments from received lots."""
    return X.receipts_to_shipments(load(spark, root, "item_lots"), load(spark, root, "item_master"))
