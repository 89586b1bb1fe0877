"""Sales, receivables and catalogue reports over invoices, lines, items and prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.numbers import leading_number, round_half_up, whole_number
from larder.functions.text import trimmed
from larder.operators.common import (AS_OF, MAIN_STORE, STANDARD_SELLING, as_date, latest_rate,
                                     with_types)

def _submitted():
    return F.col("docstatus") == 1


def inventory_report(items: DataFrame, bins: DataFrame, prices: DataFrame, lots: DataFrame,
                     warehouse: str | None = MAIN_STORE, as_of: dt.date = AS_OF,
                     stock_places: int | None = None) -> DataFrame:
    """One row per enabled item with barcode, pack, stock, piece and case price and nearest expiry.

    Each child table is reduced to one row per item first (partial aggregation
    before the shuffle), then joined to the items; no correlated lookups.
    ``warehouse=None`` sums stock over every warehouse.
    """
    b = bins if warehouse is None else bins.where(F.col("warehouse") == warehouse)
    stock = b.groupBy("item_code").agg(F.sum("actual_qty").alias("stock"))
    rate = latest_rate(prices, STANDARD_SELLING)
    expiry = (lots.where(F.col("expiry_date") >= as_date(as_of))
              .groupBy("item_code").agg(F.min("expiry_date").alias("nearest_expiry")))
    pack = F.coalesce(leading_number(F.col("items_per_case")), F.lit(1))
    stock_col = F.coalesce(F.col("stock"), F.lit(0))
    if stock_places is not None:
        stock_col = F.round(stock_col, stock_places)
    out = (items.where(~F.col("disabled"))
           .select("item_code", "item_name", "brand", "item_group", "items_per_case", "package_size",
                   F.coalesce(F.try_element_at("barcodes", F.lit(1)), F.lit("")).alias("barcode"))
           .join(stock, "item_code", "left")
           .join(rate, "item_code", "left")
           .join(expiry, "item_code", "left")
           .select("item_code", "item_name", "brand", "item_group", "barcode",
                   F.coalesce("items_per_case", F.lit("")).alias("items_per_case"),
                   F.coalesce("package_size", F.lit("")).alias("package_size"),
                   stock_col.alias("cases_on_hand"),
                   F.coalesce(F.round("rate", 2), F.lit(0)).alias("price_per_item"),
                   F.coalesce(F.round(F.col("rate") * pack, 2), F.lit(0)).alias("price_per_case"),
                   "nearest_expiry"))
    stock_type = "decimal(18,4)" if stock_places is None else f"decimal(18,{stock_places})"
    return with_types(out, [
        ("item_code", "string"), ("item_name", "string"), ("brand", "string"), ("item_group", "string"),
        ("barcode", "string"), ("items_per_case", "string"), ("package_size", "string"),
        ("cases_on_hand", stock_type), ("price_per_item", "decimal(18,2)"),
        ("price_per_case", "decimal(18,2)"), ("nearest_expiry", "date"),
    ]).orderBy("item_group", "item_name", "item_code")


def daily_sales(invoices: DataFrame, as_of: dt.date = AS_OF, days: int = 30) -> DataFrame:
    """Submitted totals per posting day from ``as_of - days`` on, with no upper bound."""
    return (invoices.where(_submitted() & (F.col("posting_date") >= F.date_sub(as_date(as_of), days)))
            .groupBy(F.col("posting_date").alias("day"))
            .agg(round_half_up(F.sum("grand_total"), 2).alias("sales_total")))


def receivables_aging(invoices: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Outstanding per customer in 0-30 (not yet due included), 31-60, 61-90 and 90+ day buckets."""
    d = F.datediff(as_date(as_of), F.col("due_date"))
    amt = F.col("outstanding_amount")

    def bucket(cond):
        return round_half_up(F.coalesce(F.sum(F.when(cond, amt)), F.lit(0)), 2)

    return (invoices.where(_submitted() & (amt > 0))
            .groupBy("customer")
            .agg(bucket(d <= 30).alias("bucket_0_30"),
                 bucket(d.between(31, 60)).alias("bucket_31_60"),
                 bucket(d.between(61, 90)).alias("bucket_61_90"),
                 bucket(d > 90).alias("bucket_90_plus"),
                 round_half_up(F.sum(amt), 2).alias("total_outstanding"))
            .orderBy(F.col("total_outstanding").desc(), "customer"))


def monthly_revenue(invoices: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Submitted revenue per calendar month within (as_of - 12 months, as_of]."""
    a = as_date(as_of)
    return (invoices.where(_submitted() & (F.col("posting_date") > F.add_months(a, -12))
                           & (F.col("posting_date") <= a))
            .groupBy(F.trunc("posting_date", "month").alias("month"))
            .agg(round_half_up(F.sum("grand_total"), 2).alias("revenue"),
                 F.count(F.lit(1)).alias("invoices")))


def overdue_invoices(invoices: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Submitted invoices with money outstanding past their due date, oldest due first."""
    a = as_date(as_of)
    return (invoices.where(_submitted() & (F.col("outstanding_amount") > 0) & (F.col("due_date") < a))
            .select(F.col("name").alias("invoice"), "customer", "posting_date", "due_date",
                    round_half_up(F.col("grand_total"), 2).alias("grand_total"),
                    round_half_up(F.col("outstanding_amount"), 2).alias("outstanding_amount"),
                    F.datediff(a, F.col("due_date")).alias("days_overdue"))
            .orderBy("due_date", "invoice"))


def _top_k(df: DataFrame, k: int, order: list, partition: list | None = None) -> DataFrame:
    w = Window.partitionBy(*(partition or [])).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_items_by_revenue(lines: DataFrame, invoices: DataFrame, as_of: dt.date = AS_OF, k: int = 10) -> DataFrame:
    """Top items by revenue on submitted invoices posted in the calendar month of ``as_of``."""
    start = F.trunc(as_date(as_of), "month")
    inv = invoices.where(_submitted() & (F.col("posting_date") >= start)
                         & (F.col("posting_date") < F.add_months(start, 1))).select(F.col("name").alias("parent"))
    agg = (lines.join(inv, "parent", "left_semi")
           .groupBy("item_code", "item_name")
           .agg(round_half_up(F.sum("amount"), 2).alias("revenue"),
                round_half_up(F.sum("qty"), 2).alias("qty_sold")))
    top = agg.orderBy(F.col("revenue").desc(), "item_code", "item_name").limit(k)
    return _top_k(top, k, [F.col("revenue").desc(), "item_code", "item_name"]).select(
        F.col("rank").cast("int"), "item_code", "item_name", "revenue", "qty_sold")


def top_items_by_quantity(lines: DataFrame, k: int = 10) -> DataFrame:
    """Item names with the largest quantity on all invoice lines, any invoice state."""
    agg = lines.groupBy("item_name").agg(F.sum("qty").cast("decimal(18,4)").alias("qty"))
    top = agg.orderBy(F.col("qty").desc(), "item_name").limit(k)
    return _top_k(top, k, [F.col("qty").desc(), "item_name"]).select(
        F.col("rank").cast("int"), "item_name", "qty")


def top_customers(invoices: DataFrame, k: int = 10) -> DataFrame:
    """Customers with the largest submitted totals, any date, returns included."""
    agg = invoices.where(_submitted()).groupBy("customer").agg(round_half_up(F.sum("grand_total"), 2).alias("total"))
    top = agg.orderBy(F.col("total").desc(), "customer").limit(k)
    return _top_k(top, k, [F.col("total").desc(), "customer"]).select(
        F.col("rank").cast("int"), "customer", "total")


def invoice_counts_by_state(invoices: DataFrame) -> DataFrame:
    """Invoices, returns and stock-updating invoices per document state."""
    state = (F.when(F.col("docstatus") == 0, "Draft").when(F.col("docstatus") == 1, "Submitted")
             .when(F.col("docstatus") == 2, "Cancelled").otherwise("Unknown"))
    return (invoices.groupBy("docstatus")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.count_if(F.col("is_return")).alias("returns"),
                 F.count_if(F.col("update_stock")).alias("stock_updating"))
            .select(F.col("docstatus").cast("int"), state.alias("state"), "invoices", "returns",
                    "stock_updating"))


def invoices_due_soon(invoices: DataFrame, as_of: dt.date = AS_OF, days: int = 7) -> DataFrame:
    """Submitted non-return invoices due by ``as_of + days``, with no lower bound."""
    return (invoices.where(_submitted() & ~F.col("is_return")
                           & (F.col("due_date") <= F.date_add(as_date(as_of), days)))
            .select("name", "customer", "due_date", "grand_total", "outstanding_amount"))


def weekly_top_items(lines: DataFrame, invoices: DataFrame, k: int = 20) -> DataFrame:
    """Top items by revenue in each Monday-started week of submitted invoices.

    ``row_number`` under a rank filter becomes a per-partition group limit, so only
    the top ``k`` rows of each week survive the partial stage.
    """
    inv = invoices.where(_submitted()).select(F.col("name").alias("parent"),
                                           F.date_trunc("week", "posting_date").cast("date").alias("week"))
    agg = (lines.select("parent", "item_code", "amount").join(inv, "parent")
           .groupBy("week", "item_code").agg(round_half_up(F.sum("amount"), 2).alias("revenue")))
    return _top_k(agg, k, [F.col("revenue").desc(), "item_code"], ["week"]).select(
        "week", F.col("rank").cast("int"), "item_code", "revenue")


def revenue_vs_collections(invoices: DataFrame) -> DataFrame:
    """Revenue, paid and outstanding per posting month of submitted invoices."""
    rev = F.sum("grand_total")
    outst = F.sum(F.coalesce("outstanding_amount", F.lit(0)))
    return (invoices.where(_submitted())
            .groupBy(F.trunc("posting_date", "month").alias("month"))
            .agg(round_half_up(rev, 2).alias("revenue"), round_half_up(rev - outst, 2).alias("paid"),
                 round_half_up(outst, 2).alias("outstanding")))


def cost_ratios(lines: DataFrame, invoices: DataFrame, items: DataFrame, prices: DataFrame) -> DataFrame:
    """Revenue, cost at the buying price, gross profit and cost ratio per item."""
    from larder.operators.common import STANDARD_BUYING
    inv = invoices.where(_submitted()).select(F.col("name").alias("parent"))
    sold = (lines.join(inv, "parent", "left_semi").groupBy("item_code")
            .agg(F.sum("amount").alias("revenue"), F.sum("qty").alias("qty")))
    buying = latest_rate(prices, STANDARD_BUYING, "buying_rate")
    groups = items.select("item_code", "item_group").dropDuplicates(["item_code"])
    cost = F.col("qty") * F.col("buying_rate")
    out = (sold.join(buying, "item_code", "left").join(groups, "item_code", "left")
           .select("item_code", "item_group",
                   round_half_up(F.col("revenue"), 2).alias("revenue"),
                   round_half_up(cost, 2).alias("cost"),
                   round_half_up(F.col("revenue") - cost, 2).alias("gross_profit"),
                   F.when(F.col("revenue") != 0, cost.cast("double") / F.col("revenue").cast("double")).alias("cost_ratio")))
    return out


#: Target cost as a percentage of revenue, and item groups that are neither food nor beverage.
COST_TARGETS = {"food": (28, 32), "beverage": (18, 24)}
NOT_FOOD = ("Personal Care", "Charcoal", "General")


def food_beverage_cost(lines: DataFrame, invoices: DataFrame, items: DataFrame, prices: DataFrame) -> DataFrame:
    """Monthly cost of food and of beverages as a percentage of revenue, against the target range.

    Lines are summed per month and item before they meet items and prices.  Items without a
    buying rate stay out of both sums; their lines are counted.
    """
    from larder.operators.common import STANDARD_BUYING
    months = invoices.where(_submitted()).select(F.col("name").alias("parent"), F.trunc("posting_date", "month").alias("month"))
    sold = lines.join(months, "parent").groupBy("month", "item_code").agg(
        F.sum("amount").alias("amount"), F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("lines"))
    group = F.col("item_group")
    kinds = items.groupBy("item_code").agg(F.min("item_group").alias("item_group")).select(
        "item_code", F.when(group == "Beverages", "beverage").when(~group.isin(*NOT_FOOD), "food").alias("category"))
    priced = (sold.join(kinds.where(F.col("category").isNotNull()), "item_code")
              .join(latest_rate(prices, STANDARD_BUYING), "item_code", "left"))
    has_rate = F.col("rate").isNotNull()
    sums = priced.groupBy("month", "category").agg(
        F.coalesce(F.sum(F.when(has_rate, F.col("amount"))), F.lit(0)).alias("revenue"),
        F.coalesce(F.sum(F.col("qty") * F.col("rate")), F.lit(0)).alias("cost"),
        F.coalesce(F.sum(F.when(~has_rate, F.col("lines"))), F.lit(0)).alias("lines_without_cost"))
    share = F.when(F.col("revenue") > 0, F.col("cost").cast("double") * 100 / F.col("revenue").cast("double"))
    low, high = (F.when(F.col("category") == "food", COST_TARGETS["food"][i]).otherwise(COST_TARGETS["beverage"][i]) for i in (0, 1))
    verdict = F.when(share < low, "below").when(share > high, "above").when(share.isNotNull(), "within")
    return sums.select("month", "category", round_half_up(F.col("revenue"), 2).alias("revenue"),
                       round_half_up(F.col("cost"), 2).alias("cost"), share.alias("cost_pct"), verdict.alias("verdict"),
                       "lines_without_cost")


def price_invoice_lines(lines: DataFrame, items: DataFrame, prices: DataFrame) -> DataFrame:
    """Re-price every invoice line from the selling price list and the whole-text case pack."""
    rate = latest_rate(prices, STANDARD_SELLING)
    packs = items.select("item_code", "items_per_case").dropDuplicates(["item_code"])
    pack = whole_number(F.col("items_per_case"))
    piece = F.coalesce(F.col("rate"), F.lit(0)).cast("decimal(18,4)")
    case = F.when(pack > 0, piece * pack).otherwise(piece).cast("decimal(18,4)")
    label = F.when(pack > 0, F.concat(F.lit("Case of "), trimmed(F.col("items_per_case"))))\
        .otherwise(F.lit("Each"))
    return (lines.select("parent", "idx", "item_code", "qty")
            .join(packs, "item_code", "left").join(rate, "item_code", "left")
            .select("parent", F.col("idx").cast("int"), "item_code", F.col("qty").cast("decimal(18,4)"),
                    piece.alias("piece_price"), case.alias("case_price"),
                    round_half_up(F.col("qty") * case, 2).alias("amount"), label.alias("pack_label")))


def invoice_totals(priced_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Printed totals: subtotal of re-priced lines, grand total, weight in pounds, invoice number."""
    sub = priced_lines.groupBy("parent").agg(F.sum("amount").alias("subtotal"))
    subtotal = F.coalesce(F.col("subtotal"), F.lit(0))
    grand = subtotal - F.coalesce("discount_amount", F.lit(0)) + F.coalesce("total_taxes_and_charges", F.lit(0))
    return (invoices.join(sub, invoices["name"] == sub["parent"], "left")
            .select("name", round_half_up(subtotal, 2).alias("subtotal"),
                    round_half_up(grand, 2).alias("grand_total"),
                    round_half_up(F.col("total_net_weight") * F.lit(2.20462).cast("decimal(10,5)"), 2)
                    .alias("weight_lb"),
                    F.substring_index("name", "-", -1).try_cast("bigint").alias("invoice_number")))


def sales_kpis(invoices: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Dashboard figures as of a day: sales that day and month to date, amount collected on
    this month's invoices, total outstanding and the average submitted invoice."""
    a = as_date(as_of)
    month = F.trunc(a, "month")
    sub = invoices.where(_submitted())
    in_month = (F.col("posting_date") >= month) & (F.col("posting_date") <= a)
    gt, out = F.col("grand_total"), F.coalesce(F.col("outstanding_amount"), F.lit(0))
    return sub.groupBy().agg(
        round_half_up(F.coalesce(F.sum(F.when(F.col("posting_date") == a, gt)), F.lit(0)), 2).alias("sales_today"),
        round_half_up(F.coalesce(F.sum(F.when(in_month, gt)), F.lit(0)), 2).alias("sales_month_to_date"),
        round_half_up(F.coalesce(F.sum(F.when(in_month, gt - out)), F.lit(0)), 2).alias("collected_month_to_date"),
        round_half_up(F.coalesce(F.sum(F.when(out > 0, out)), F.lit(0)), 2).alias("total_outstanding"),
        round_half_up(F.avg(gt), 2).alias("average_invoice"),
        F.count(F.lit(1)).alias("submitted_invoices"))
