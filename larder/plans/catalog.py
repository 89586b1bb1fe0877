"""Catalogue jobs over a table root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import catalog as C
from larder.sources.tables import load, price_feed_text, stock_sheet_text


def item_counts_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Items, enabled items and in-stock items per category."""
    return C.item_counts_by_group(load(spark, root, "item_master"))


def case_pack_readings(spark: SparkSession, root: str) -> DataFrame:
    """Report, invoice and sheet readings of each item's case pack."""
    return C.case_pack_readings(load(spark, root, "item_master"))


def standardize_text(spark: SparkSession, root: str) -> DataFrame:
    """Words, space and alphanumeric match keys of item names."""
    return C.standardize_text(load(spark, root, "item_master"))


def standardize_barcodes(spark: SparkSession, root: str) -> DataFrame:
    """Keys, variants and symbology of every feed barcode."""
    return C.standardize_barcodes(price_feed_text(spark, root))


def parse_sizes_to_grams(spark: SparkSession, root: str) -> DataFrame:
    """Package sizes in grams."""
    return C.parse_sizes_to_grams(load(spark, root, "item_master"))


def strip_brand_from_names(spark: SparkSession, root: str) -> DataFrame:
    """Item names without their leading brand."""
    return C.strip_brand_from_names(load(spark, root, "item_master"))


def barcode_index(spark: SparkSession, root: str) -> DataFrame:
    """The item-barcode child table."""
    return C.barcode_index(load(spark, root, "item_master"))


def search_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Enabled Beverages items whose code or name contains 'water'."""
    return C.search_catalog(load(spark, root, "item_master"))


def classify_items(spark: SparkSession, root: str) -> DataFrame:
    """Keyword category of every catalogue item under the description preset."""
    return C.classify_items(load(spark, root, "item_master"), "description")


def conform_stock_sheet(spark: SparkSession, root: str) -> DataFrame:
    """The typed count sheet."""
    return C.conform_stock_sheet(stock_sheet_text(spark, root))


def conform_price_feed(spark: SparkSession, root: str) -> DataFrame:
    """The priced, cleaned POS feed (active price first)."""
    return C.conform_price_feed(price_feed_text(spark, root))


def quarantine_bad_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every count-sheet row with the reasons it cannot load."""
    return C.quarantine_bad_sheet_rows(stock_sheet_text(spark, root))


def disambiguate_item_names(spark: SparkSession, root: str) -> DataFrame:
    """Sheet item names with the size added to repeated brand and description pairs."""
    return C.disambiguate_item_names(stock_sheet_text(spark, root))


def assign_item_codes(spark: SparkSession, root: str) -> DataFrame:
    """Category-prefixed item codes in load order."""
    return C.assign_item_codes(load(spark, root, "item_master"))


def recode_items(spark: SparkSession, root: str) -> DataFrame:
    """Old-to-new code pairs of a full renumbering by category and name."""
    return C.recode_items(load(spark, root, "item_master"))


def recode_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Codes for badly formed items, continuing each prefix's numbering."""
    return C.recode_incremental(load(spark, root, "item_master"))


def missing_brands(spark: SparkSession, root: str) -> DataFrame:
    """Count-sheet brands the catalogue does not know."""
    return C.missing_brands(stock_sheet_text(spark, root), load(spark, root, "item_master"))


def load_catalog_from_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue items built from the count sheet."""
    return C.load_catalog_from_sheet(stock_sheet_text(spark, root))


def resolve_barcode_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """New sheet items whose barcode is already taken lose it."""
    new = C.load_catalog_from_sheet(stock_sheet_text(spark, root))
    return C.resolve_barcode_conflicts(new, load(spark, root, "item_master"))


def resume_missing_items(spark: SparkSession, root: str) -> DataFrame:
    """Sheet items not yet in the catalogue."""
    new = C.load_catalog_from_sheet(stock_sheet_text(spark, root))
    return C.resume_missing_items(new, load(spark, root, "item_master"))


def backfill_zero_prices(spark: SparkSession, root: str) -> DataFrame:
    """Zero selling prices for items missing from the standard selling list."""
    return C.backfill_zero_prices(load(spark, root, "item_master"), load(spark, root, "item_prices"))


def classify_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Keyword category of every count-sheet row under both presets."""
    return C.classify_sheet_rows(stock_sheet_text(spark, root))


def build_item_master_from_workbook(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue items from the count sheet under the workbook load profile."""
    return C.build_item_master_from_workbook(stock_sheet_text(spark, root), load(spark, root, "item_master"))


def sync_pos_menu(spark: SparkSession, root: str) -> DataFrame:
    """Products that the POS sells and the catalogue lacks."""
    return C.sync_pos_menu(C.conform_price_feed(price_feed_text(spark, root)), load(spark, root, "item_master"))
