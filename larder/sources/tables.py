"""Reading the business tables.

A *table root* is a folder holding one Parquet dataset per table, named
``<table>.parquet``.  Readers only declare what to load; column pruning and
filter pushdown happen in the scan once a job selects and filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BUSINESS_TABLES = (
    "item_master", "item_prices", "price_feed", "stock_sheet", "stock_ledger", "bins",
    "sales_invoices", "invoice_lines", "item_lots", "customer_accounts", "doc_events", "app_users",
)
PLANNING_TABLES = ("sales_orders", "item_planning", "auto_repeats", "role_permissions")

# Raw text sources keep every field as text; typing happens in the cleaning jobs.
STOCK_SHEET_TEXT_COLUMNS = (
    "sheet_file", "src_row", "brand", "description", "upc", "cases_on_hand", "items_per_case",
    "size", "our_cost", "expiry_date", "amount_taken", "date_taken",
)
PRICE_FEED_TEXT_COLUMNS = (
    "feed_row", "upc_code", "alt_upc_code", "brand_description", "size_description",
    "expanded_description", "pos_description", "active_price", "price",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load one table of a table root."""
    return spark.read.parquet(table_path(root, name))


def load_text_table(spark: SparkSession, root: str, name: str, columns: tuple[str, ...],
                    order_column: str) -> DataFrame:
    """Load a raw sheet or feed with a fixed all-text schema.

    Every column is read as a string except the order column (``src_row`` or
    ``feed_row``), which carries meaning for first-wins and last-wins rules.
    """
    df = load(spark, root, name)
    return df.select(*[
        (df[c].cast("bigint") if c == order_column else df[c].cast("string")).alias(c)
        for c in columns
    ])


def stock_sheet_text(spark: SparkSession, root: str) -> DataFrame:
    return load_text_table(spark, root, "stock_sheet", STOCK_SHEET_TEXT_COLUMNS, "src_row")


def price_feed_text(spark: SparkSession, root: str) -> DataFrame:
    return load_text_table(spark, root, "price_feed", PRICE_FEED_TEXT_COLUMNS, "feed_row")
