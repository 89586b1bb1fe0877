"""Maintenance and audit jobs over a table root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import catalog as C
from larder.operators import maintenance as M
from larder.operators import stock as S
from larder.sources.tables import BUSINESS_TABLES, load, stock_sheet_text


def role_membership(spark: SparkSession, root: str) -> DataFrame:
    """Sorted roles of each enabled desk user."""
    return M.role_membership(load(spark, root, "app_users"))


def merge_role_memberships(spark: SparkSession, root: str) -> DataFrame:
    """Existing memberships plus Stock User for every enabled system user."""
    return M.merge_role_memberships(load(spark, root, "app_users"))


def table_census(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of every business table."""
    return M.table_census({t: (lambda t=t: load(spark, root, t)) for t in BUSINESS_TABLES})


def cascade_delete_customers(spark: SparkSession, root: str) -> DataFrame:
    """Rows deleted and kept when disabled customers go with their documents."""
    return M.cascade_delete_customers(load(spark, root, "customer_accounts"), load(spark, root, "sales_invoices"),
                                      load(spark, root, "invoice_lines"), load(spark, root, "doc_events"))


def rename_item_codes(spark: SparkSession, root: str) -> DataFrame:
    """Rows renamed per table when the catalogue is renumbered."""
    items = load(spark, root, "item_master")
    ok, _ = M.accepted_renames(C.recode_items(items), items)
    tables = {t: load(spark, root, t) for t in
              ("item_master", "item_prices", "invoice_lines", "stock_ledger", "bins", "item_lots")}
    return M.renamed_row_counts(tables, ok)


def change_log(spark: SparkSession, root: str) -> DataFrame:
    """Field changes when stored case counts are set from the count sheet."""
    items = load(spark, root, "item_master")
    counts = S.set_case_counts_from_sheet(stock_sheet_text(spark, root), items)
    after = items.drop("cases_on_hand").join(counts.select("item_code", "cases_on_hand"), "item_code") \
        .select(*items.columns)
    return M.snapshot_diff(items, after, "item_code")


def validate_item_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Each item's first uniqueness violation."""
    return M.validate_item_uniqueness(load(spark, root, "item_master"))


def validate_active_items(spark: SparkSession, root: str) -> DataFrame:
    """The first uniqueness violation of each enabled item among the enabled ones."""
    return M.validate_active_items(load(spark, root, "item_master"))


def duplicate_item_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of items linked by shared barcodes or equal names."""
    return M.duplicate_item_clusters(load(spark, root, "item_master"))


def export_bundle(spark: SparkSession, root: str) -> DataFrame:
    """JSON records of the catalogue and price documents."""
    out, _ = M.export_bundle([("item_master", "item_code", lambda: load(spark, root, "item_master")),
                              ("item_prices", "name", lambda: load(spark, root, "item_prices"))])
    return out
