"""Order, schedule, reordering and permission jobs over a table root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import orders as O
from larder.sources.tables import load


def order_status(spark: SparkSession, root: str) -> DataFrame:
    """Status of every sales order, with what is delivered and billed."""
    return O.order_status(load(spark, root, "sales_orders"))


def order_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts on orders, deliveries and invoices of 2026-06-30."""
    return O.order_alerts(load(spark, root, "sales_orders"), load(spark, root, "sales_invoices"))


def allocate_order_picks(spark: SparkSession, root: str) -> DataFrame:
    """Pick list: what stock covers of each open order line."""
    return O.allocate_order_picks(load(spark, root, "sales_orders"), load(spark, root, "bins"))


def recurring_invoices_due(spark: SparkSession, root: str) -> DataFrame:
    """Recurring invoices that come due in the week from 2026-06-30."""
    return O.recurring_invoices_due(load(spark, root, "auto_repeats"))


def create_recurring_invoices(spark: SparkSession, root: str) -> DataFrame:
    """The invoices that recurring schedules owe by 2026-06-30."""
    return O.create_recurring_invoices(load(spark, root, "auto_repeats"), load(spark, root, "sales_invoices"),
                                       load(spark, root, "invoice_lines"))


def reorder_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Items below their reorder level."""
    return O.reorder_alerts(load(spark, root, "bins"), load(spark, root, "item_planning"))


def draft_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    """Purchase order lines per supplier for everything below its reorder level."""
    return O.draft_purchase_orders(reorder_alerts(spark, root), load(spark, root, "item_prices"))


def backflush_ingredients(spark: SparkSession, root: str) -> DataFrame:
    """Ingredients used by what was sold."""
    return O.backflush_ingredients(load(spark, root, "sales_invoices"), load(spark, root, "invoice_lines"),
                                   load(spark, root, "item_planning"))


def permission_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Granted actions per role and document type."""
    return O.permission_matrix(load(spark, root, "role_permissions"))
