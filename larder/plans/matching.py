"""Matching and price synchronisation jobs over a table root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import catalog as C
from larder.operators import matching as J
from larder.sources.tables import load, price_feed_text, stock_sheet_text


def match_barcode_exact(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue items to count-sheet rows by exact barcode."""
    return J.match_barcode_exact(load(spark, root, "item_master"), stock_sheet_text(spark, root))


def match_barcode_variants(spark: SparkSession, root: str) -> DataFrame:
    """Enabled items to feed rows through barcode variants."""
    return J.match_barcode_variants(load(spark, root, "item_master"), C.conform_price_feed(price_feed_text(spark, root)))


def match_fuzzy_brand_size(spark: SparkSession, root: str) -> DataFrame:
    """Enabled items to feed rows by brand, size and description similarity."""
    return J.match_fuzzy_brand_size(load(spark, root, "item_master"), C.conform_price_feed(price_feed_text(spark, root)))


def match_closest_name(spark: SparkSession, root: str) -> DataFrame:
    """Enabled items to feed rows by trimmed barcode or closest name."""
    return J.match_closest_name(load(spark, root, "item_master"), price_feed_text(spark, root))


def score_name_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Similarity of item names and feed descriptions sharing a barcode."""
    return J.score_name_pairs(load(spark, root, "item_master"), price_feed_text(spark, root))


def sync_pos_prices(spark: SparkSession, root: str) -> DataFrame:
    """New standard selling prices from the POS feed."""
    return J.sync_pos_prices(load(spark, root, "item_master"), price_feed_text(spark, root),
                             load(spark, root, "item_prices"))


def sync_prices_by_closest_name(spark: SparkSession, root: str) -> DataFrame:
    """Prices moved by the closest-name sync."""
    return J.sync_prices_by_closest_name(load(spark, root, "item_master"), price_feed_text(spark, root),
                                         load(spark, root, "item_prices"))


def brand_alias_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue and feed brands that may name the same brand."""
    return J.brand_alias_candidates(load(spark, root, "item_master"), price_feed_text(spark, root))


def keyword_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows mentioning each catalogue brand term."""
    return J.keyword_coverage(load(spark, root, "item_master"), price_feed_text(spark, root))


def learn_item_category(spark: SparkSession, root: str) -> DataFrame:
    """Predicted category of every priced feed row, learnt from the catalogue."""
    from larder.operators.learning import learn_item_category as learn
    return learn(load(spark, root, "item_master"), C.conform_price_feed(price_feed_text(spark, root)))
