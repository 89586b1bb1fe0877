"""Small building blocks shared by many jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AS_OF = dt.date(2026, 6, 30)
MAIN_STORE = "Main Store - QW"
STANDARD_SELLING = "Standard Selling"
STANDARD_BUYING = "Standard Buying"


def as_date(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def keep_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column], keep: str = "first") -> DataFrame:
    """One row per key: the first (or last) in ``order``.

    Written as an aggregate (``min_by``/``max_by`` over the whole row), so Spark
    combines partially before the shuffle and a hot key never gathers all its rows
    in one task; ``dropDuplicates`` would keep an arbitrary survivor instead.
    """
    cols = [c for c in df.columns]
    row = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(*order)
    pick = F.min_by(row, rank) if keep == "first" else F.max_by(row, rank)
    return df.groupBy(*keys).agg(pick.alias("_row")).select("_row.*")


def latest_rate(prices: DataFrame, price_list: str, name: str = "rate") -> DataFrame:
    """One rate per item on a price list: the latest ``modified``, ties to the smallest ``name``."""
    rank = F.struct((-F.unix_micros(F.col("modified").cast("timestamp"))).alias("m"), F.col("name"))
    return (prices.where(F.col("price_list") == price_list)
            .groupBy("item_code")
            .agg(F.min_by("price_list_rate", rank).alias(name)))


def with_types(df: DataFrame, schema: Sequence[tuple[str, str]]) -> DataFrame:
    """Select and cast output columns in a declared order."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in schema])
