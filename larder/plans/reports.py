"""Report jobs over a table root: inventory, sales, receivables and invoice printing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import reports as R
from larder.sources.tables import load


def inventory_report(spark: SparkSession, root: str) -> DataFrame:
    """Inventory manager report for the main store as of 2026-06-30."""
    t = lambda n: load(spark, root, n)
    return R.inventory_report(t("item_master"), t("bins"), t("item_prices"), t("item_lots"))


def inventory_report_all_warehouses(spark: SparkSession, root: str) -> DataFrame:
    """Inventory report with stock summed over every warehouse, to 2 places."""
    t = lambda n: load(spark, root, n)
    return R.inventory_report(t("item_master"), t("bins"), t("item_prices"), t("item_lots"),
                              warehouse=None, stock_places=2)


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_sales(load(spark, root, "sales_invoices"))


def receivables_aging(spark: SparkSession, root: str) -> DataFrame:
    return R.receivables_aging(load(spark, root, "sales_invoices"))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_revenue(load(spark, root, "sales_invoices"))


def overdue_invoices(spark: SparkSession, root: str) -> DataFrame:
    return R.overdue_invoices(load(spark, root, "sales_invoices"))


def top_items_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return R.top_items_by_revenue(load(spark, root, "invoice_lines"), load(spark, root, "sales_invoices"))


def top_items_by_quantity(spark: SparkSession, root: str) -> DataFrame:
    return R.top_items_by_quantity(load(spark, root, "invoice_lines"))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    return R.top_customers(load(spark, root, "sales_invoices"))


def invoice_counts_by_state(spark: SparkSession, root: str) -> DataFrame:
    return R.invoice_counts_by_state(load(spark, root, "sales_invoices"))


def invoices_due_soon(spark: SparkSession, root: str) -> DataFrame:
    return R.invoices_due_soon(load(spark, root, "sales_invoices"))


def weekly_top_items(spark: SparkSession, root: str) -> DataFrame:
    return R.weekly_top_items(load(spark, root, "invoice_lines"), load(spark, root, "sales_invoices"))


def revenue_vs_collections(spark: SparkSession, root: str) -> DataFrame:
    return R.revenue_vs_collections(load(spark, root, "sales_invoices"))


def cost_ratios(spark: SparkSession, root: str) -> DataFrame:
    t = lambda n: load(spark, root, n)
    return R.cost_ratios(t("invoice_lines"), t("sales_invoices"), t("item_master"), t("item_prices"))


def price_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    t = lambda n: load(spark, root, n)
    return R.price_invoice_lines(t("invoice_lines"), t("item_master"), t("item_prices"))


def invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    t = lambda n: load(spark, root, n)
    priced = R.price_invoice_lines(t("invoice_lines"), t("item_master"), t("item_prices"))
    return R.invoice_totals(priced, t("sales_invoices"))


def sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard sales figures as of 2026-06-30."""
    return R.sales_kpis(load(spark, root, "sales_invoices"))


def food_beverage_cost(spark: SparkSession, root: str) -> DataFrame:
    """Monthly food and beverage cost against the target ranges."""
    return R.food_beverage_cost(load(spark, root, "invoice_lines"), load(spark, root, "sales_invoices"),
                                load(spark, root, "item_master"), load(spark, root, "item_prices"))
