"""Stock jobs over a table root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import stock as S
from larder.sources.tables import load, stock_sheet_text


def rebuild_bins(spark: SparkSession, root: str) -> DataFrame:
    """Bins reset to their live ledger sums."""
    return S.rebuild_bins(load(spark, root, "bins"), load(spark, root, "stock_ledger"))


def running_balance(spark: SparkSession, root: str) -> DataFrame:
    """Quantity after each live ledger movement."""
    return S.running_balance(load(spark, root, "stock_ledger"))


def stock_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Stock of every bin key at the end of 2026-03-31."""
    return S.stock_as_of(load(spark, root, "bins"), load(spark, root, "stock_ledger"))


def stock_health(spark: SparkSession, root: str) -> DataFrame:
    """Per-warehouse agreement of bins and ledger."""
    return S.stock_health(load(spark, root, "bins"), load(spark, root, "stock_ledger"))


def stock_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Positive bins with item names."""
    return S.stock_lookup(load(spark, root, "bins"), load(spark, root, "item_master"))


def latest_ledger_entries(spark: SparkSession, root: str) -> DataFrame:
    """Five newest ledger entries per item and warehouse."""
    return S.latest_ledger_entries(load(spark, root, "stock_ledger"))


def rollback_reconciliations(spark: SparkSession, root: str) -> DataFrame:
    """Bins after removing the 2025-07-01 reconciliations."""
    return S.rollback_reconciliations(load(spark, root, "stock_ledger"), load(spark, root, "bins"))


def purge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of a purge of cancelled documents."""
    return S.purge_documents(load(spark, root, "sales_invoices"), load(spark, root, "invoice_lines"),
                             load(spark, root, "stock_ledger"), load(spark, root, "bins"))


def compare_stock_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counted against book cases for every sheet row, largest absolute difference first."""
    compared = S.compare_stock_counts(stock_sheet_text(spark, root), load(spark, root, "item_master"))
    return S.stock_variance(compared)[0]


def resolve_valuation_rate(spark: SparkSession, root: str) -> DataFrame:
    """Valuation rate of every sheet row."""
    return S.resolve_valuation_rate(stock_sheet_text(spark, root), load(spark, root, "item_master"))


def resolve_selling_rates(spark: SparkSession, root: str) -> DataFrame:
    """Valuation rate of every item from its selling price."""
    return S.item_rates(load(spark, root, "item_master"), load(spark, root, "item_prices"))


def post_stock_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Main-store reconciliation lines from the count sheet."""
    return S.post_stock_reconciliation(stock_sheet_text(spark, root), load(spark, root, "item_master"),
                                       load(spark, root, "bins"))


def accumulate_counts(spark: SparkSession, root: str) -> DataFrame:
    """Positive counted cases per item, matched by name."""
    return S.accumulate_counts(stock_sheet_text(spark, root), load(spark, root, "item_master"))


def load_opening_stock(spark: SparkSession, root: str) -> DataFrame:
    """Opening entries of the main store from the count sheet."""
    return S.load_opening_stock(stock_sheet_text(spark, root), load(spark, root, "item_master"))


def opening_batches(spark: SparkSession, root: str) -> DataFrame:
    """Opening batches with expiry dates from the count sheet."""
    return S.opening_batches(stock_sheet_text(spark, root), load(spark, root, "item_master"))


def set_case_counts_from_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Items' stored case counts set from the sheet by barcode."""
    return S.set_case_counts_from_sheet(stock_sheet_text(spark, root), load(spark, root, "item_master"))
