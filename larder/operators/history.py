"""Stock at past moments, and what follows from it: sales without stock, sold-out lots and stock values.

All of it rests on running values over the ledger, which are worked out in slices of time, so one
item with very many movements is shared between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import DEC, round_half_up
from larder.operators.numbering import as_of_join, running_sum
from larder.operators.stock import KEY, live, rebuild_bins, running_balance


def stock_at(probes: DataFrame, ledger: DataFrame, time: str) -> DataFrame:
    """Stock of each probe's item and warehouse at the probe's own time.

    Adds qty_as_of, 0 without an entry, and last_entry_id, the latest live entry at or before it.
    """
    balances = running_balance(ledger).select(*KEY, "posting_ts", "entry_id", "qty_after_transaction")
    found = as_of_join(probes, balances, KEY, time, "posting_ts", "entry_id", "_entry")
    return found.select(*probes.columns, F.coalesce("_entry.qty_after_transaction", F.lit(0)).cast(DEC).alias("qty_as_of"),
                        F.col("_entry.entry_id").alias("last_entry_id"))


def stock_at_lot_receipt(lots: DataFrame, ledger: DataFrame) -> DataFrame:
    """What was still in stock of each lot's item at the start of the day on which the lot came in."""
    received = lots.where(F.col("received_date").isNotNull() & F.col("warehouse").isNotNull()).select(
        F.col("name").alias("lot"), *KEY, "received_date", F.col("received_date").cast("timestamp_ntz").alias("at"))
    return stock_at(received, ledger, "at").drop("at")


def _utc(posting_ts: Column) -> Column:
    """A posting time, which is stored without a zone, as a moment in UTC."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), posting_ts).cast("timestamp")


def sales_without_stock(ledger: DataFrame, invoice: DataFrame, lots: DataFrame, events: DataFrame) -> DataFrame:
    """Submitted invoice lines that sold more than their warehouse held just before.

    `invoice` and `lots` are the movements of the event streams; `events` gives lot movements their
    time.  Sales of the same moment don't count against each other.
    """
    times = events.groupBy("event_id").agg(F.min("ts").alias("ts"))
    is_sale = F.col("action") == "submit"
    moves = (live(ledger).select(*KEY, _utc(F.col("posting_ts")).alias("ts"), F.col("actual_qty").alias("change"))
             .unionByName(invoice.select(*KEY, "ts", F.col("qty_change").alias("change")))
             .unionByName(lots.join(times, "event_id").select(*KEY, "ts", F.col("qty_change").alias("change"))))
    sales = invoice.where(is_sale).select(*KEY, "ts", F.lit(0).cast(DEC).alias("change"),
                                          F.struct("event_id", "doc_name", "line_idx", (-F.col("qty_change")).cast(DEC).alias("qty")).alias("sale"))
    # At equal times sales come before movements, so that they only see what was there before.
    both = moves.unionByName(sales, allowMissingColumns=True).withColumn("kind", F.col("sale").isNull())
    before = running_sum(both, KEY, ["ts", "kind"], "change", "stock").where(~F.col("kind"))
    return before.where(F.col("sale.qty") > F.col("stock")).select(
        "sale.event_id", "sale.doc_name", "sale.line_idx", *KEY, F.col("ts").alias("sold_at"), "sale.qty",
        F.col("stock").cast(DEC).alias("stock_before"),
        (F.col("sale.qty") - F.greatest(F.col("stock"), F.lit(0))).cast(DEC).alias("missing_qty"))


def _share(available: Column, before: Column, qty: Column) -> Column:
    """What is left of `available` for a row of `qty` after rows of `before` in all took theirs."""
    return F.least(F.greatest(available - before, F.lit(0)), qty)


def mark_consumed_lots(lots: DataFrame, bins: DataFrame) -> DataFrame:
    """What is left of each lot, and its new status: Consumed when nothing is.

    Goods that expire first leave first, so the stock of an item and warehouse belongs to the lots
    that expire last.
    """
    stock = bins.groupBy(*KEY).agg(F.max("actual_qty").alias("stock"))
    present = lots.where(F.col("warehouse").isNotNull() & ~F.col("status").eqNullSafe("Consumed")).select(
        "name", *KEY, "expiry_date", "status", F.greatest(F.coalesce("qty", F.lit(0)), F.lit(0)).cast(DEC).alias("held"))
    taken = running_sum(present, KEY, [F.col("expiry_date").desc_nulls_first(), F.col("name").desc()], "held", "taken")
    left = taken.join(stock, KEY, "left").withColumn(
        "remaining_qty", _share(F.coalesce("stock", F.lit(0)), F.col("taken") - F.col("held"), F.col("held")).cast(DEC))
    return left.select("name", *KEY, "expiry_date", "remaining_qty",
                       F.when(F.col("remaining_qty") == 0, F.lit("Consumed")).otherwise(F.col("status")).alias("new_status"))


def revalue_bins(bins: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stock value of every bin by first in, first out: what is there came with the latest receipts."""
    current = rebuild_bins(bins, ledger).select(*KEY, "actual_qty")
    stock = current.groupBy(*KEY).agg(F.max("actual_qty").alias("stock")).where(F.col("stock") > 0)
    receipts = live(ledger).where(F.col("actual_qty") > 0).select(*KEY, "posting_ts", "entry_id", "valuation_rate", F.col("actual_qty").alias("came"))
    summed = running_sum(receipts, KEY, [F.col("posting_ts").desc(), F.col("entry_id").desc()], "came", "until")
    used = summed.join(stock, KEY).withColumn("used", _share(F.col("stock"), F.col("until") - F.col("came"), F.col("came")).cast(DEC)).where(F.col("used") > 0)
    values = used.groupBy(*KEY).agg(
        F.sum(F.col("used") * F.coalesce("valuation_rate", F.lit(0).cast(DEC))).cast("decimal(30,8)").alias("value"),
        F.sum(F.when(F.col("valuation_rate").isNull(), F.col("used"))).alias("unrated"), F.min("posting_ts").alias("oldest_receipt"))
    stored = bins.select(*KEY, F.col("stock_value").cast(DEC).alias("old_stock_value")).join(current.distinct(), KEY)
    none = F.lit(0).cast(DEC)
    return stored.join(values, KEY, "left").select(
        *KEY, "actual_qty", "old_stock_value", F.coalesce(round_half_up(F.col("value"), 4), none).alias("stock_value"),
        F.coalesce(round_half_up(F.try_divide("value", "actual_qty"), 4), none).alias("valuation_rate"),
        F.coalesce(F.col("unrated").cast(DEC), none).alias("qty_without_rate"), "oldest_receipt")


def clean_price_lists(prices: DataFrame, items: DataFrame) -> DataFrame:
    """Price records to remove, with the reason and the record that stays instead.

    Of the records of an item, list, unit and currency (in any case) the newest stays; of equally
    new ones the smallest name.
    """
    known = items.select("item_code").distinct().withColumn("known", F.lit(True))
    group = ["item_code", "price_list", "uom", "money"]
    rows = prices.withColumn("money", F.lower("currency"))
    newest = (rows.groupBy(*group, "modified").agg(F.min(F.struct("name", "price_list_rate")).alias("first"))
              .groupBy(*[F.col(c).alias(f"kept_{c}") for c in group]).agg(F.max_by("first", F.struct("modified")).alias("kept")))
    found = rows.join(newest, [F.col(c).eqNullSafe(F.col(f"kept_{c}")) for c in group]).join(known, "item_code", "left")
    removed = found.where(F.col("known").isNull() | (F.col("name") != F.col("kept.name")))
    return removed.select(
        "name", "item_code", "price_list", F.col("price_list_rate").cast(DEC).alias("price_list_rate"),
        F.when(F.col("known").isNull(), F.lit("unknown_item")).otherwise(F.lit("superseded")).alias("reason"),
        F.when(F.col("known"), F.col("kept.name")).alias("kept_name"), F.when(F.col("known"), F.col("kept.price_list_rate")).cast(DEC).alias("kept_rate"))
