"""Sales orders, recurring schedules, reordering, ingredient use and role permissions.

An order carries its lines and deliveries as lists, so progress is worked out inside each row
without a shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import round_half_up
from larder.operators.common import AS_OF, STANDARD_BUYING, as_date, latest_rate
from larder.operators.numbering import ordinal, running_sum

DEC = "decimal(18,4)"


def _total(values: Column) -> Column:
    """The sum of a list of quantities or amounts; nulls count as 0, and so does a null list."""
    zero = F.lit(0).cast("decimal(38,4)")
    added = F.aggregate(values, zero, lambda total, v: (total + F.coalesce(v, F.lit(0))).cast("decimal(38,4)"))
    return F.coalesce(added, zero)


def delivered_quantity(line_no: Column) -> Column:
    """What submitted delivery notes brought of one order line, less what came back, at least 0."""
    notes = F.filter("deliveries", lambda d: (d["docstatus"] == 1) & (d["line_no"] == line_no))
    return F.greatest(_total(F.transform(notes, lambda d: d["qty"])), F.lit(0))


def order_progress(orders: DataFrame) -> DataFrame:
    """Add per_delivered and per_billed: the shares of quantity and amount that are done, 0 to 100.

    A line counts at most in full, so too much of one line never stands in for another.  Where
    nothing was ordered, the share is 0.
    """
    done = F.transform("lines", lambda line, i: F.least(delivered_quantity(i + 1), line["qty"]))
    billed = F.transform("lines", lambda line: F.least(F.coalesce(line["billed_amount"], F.lit(0)), line["amount"]))

    def percentage(part: Column, whole: Column) -> Column:
        whole = _total(whole)
        return F.when(whole > 0, _total(part).cast("double") * 100 / whole.cast("double")).otherwise(F.lit(0.0))

    return orders.withColumns({"per_delivered": percentage(done, F.col("lines.qty")),
                               "per_billed": percentage(billed, F.col("lines.amount"))})


def order_status(orders: DataFrame) -> DataFrame:
    """Draft, Cancelled, On Hold, or one of four states from what is delivered and billed."""
    delivered, billed = F.col("per_delivered") >= 100, F.col("per_billed") >= 100
    status = (F.when(F.col("docstatus") == 0, "Draft").when(F.col("docstatus") == 2, "Cancelled")
              .when(F.col("on_hold"), "On Hold").when(delivered & billed, "Completed")
              .when(delivered, "To Bill").when(billed, "To Deliver").otherwise("To Deliver and Bill"))
    return order_progress(orders).select("name", "customer", F.round("per_delivered", 2).alias("per_delivered"),
                                         F.round("per_billed", 2).alias("per_billed"), status.alias("status"))


def order_alerts(orders: DataFrame, invoices: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Alerts of one day: orders and invoices submitted, deliveries due the next day or a day late
    and not complete, and unpaid invoices due that day."""
    day = as_date(as_of)
    placed = order_progress(orders.where((F.col("docstatus") == 1) & (
        (F.col("order_date") == day) | F.abs(F.date_diff("delivery_date", day)).eqNullSafe(1))))
    sent = invoices.where((F.col("docstatus") == 1) & ((F.col("posting_date") == day) | (F.col("due_date") == day)))
    unfinished = F.col("per_delivered") < 100

    def alert(when: Column, name: str, audience: str, subject: Column) -> Column:
        return F.when(when, F.struct(F.lit(name).alias("alert"), F.lit(audience).alias("audience"), subject.alias("subject")))

    def rows(documents: DataFrame, doctype: str, *alerts: Column) -> DataFrame:
        return documents.select(F.lit(doctype).alias("doctype"), F.col("name").alias("doc_name"), "customer",
                                F.inline(F.array_compact(F.array(*alerts))))

    return rows(
        placed, "Sales Order",
        alert(F.col("order_date") == day, "order_submitted", "internal",
              F.format_string("%s was ordered by %s", "name", "customer")),
        alert(F.col("order_date") == day, "order_confirmation", "customer",
              F.format_string("We have received your order %s", "name")),
        alert((F.date_diff("delivery_date", day) == 1) & unfinished, "delivery_due_tomorrow", "internal",
              F.format_string("%s has to be delivered tomorrow", "name")),
        alert((F.date_diff("delivery_date", day) == -1) & unfinished, "delivery_overdue", "internal",
              F.format_string("%s should have been delivered yesterday", "name")),
    ).unionByName(rows(
        sent, "Sales Invoice",
        alert(F.col("posting_date") == day, "invoice_ready", "customer",
              F.format_string("%s: please pay %s", "name", F.col("grand_total").cast("string"))),
        alert((F.col("due_date") == day) & (F.col("outstanding_amount") > 0), "invoice_overdue", "internal",
              F.format_string("%s of %s has to be paid today", "name", "customer"))))


def allocate_order_picks(orders: DataFrame, bins: DataFrame) -> DataFrame:
    """How much of each open order line the stock covers, earliest promised delivery first.

    The lines of an item and warehouse queue for its stock.  What a line gets follows from the
    quantity queued up to it, a running sum that spreads a hot item over many tasks.
    """
    lines = (orders.where((F.col("docstatus") == 1) & ~F.col("on_hold"))
             .select("name", "delivery_date", "deliveries", F.posexplode("lines").alias("position", "line"))
             .select(F.col("name").alias("sales_order"), (F.col("position") + 1).cast("long").alias("line_idx"),
                     "line.item_code", "line.warehouse", "delivery_date",
                     (F.col("line.qty") - delivered_quantity(F.col("position") + 1)).cast(DEC).alias("pending_qty"))
             .where(F.col("warehouse").isNotNull() & (F.col("pending_qty") > 0)))
    queued = running_sum(lines, ["item_code", "warehouse"],
                         [F.col("delivery_date").asc_nulls_last(), F.col("sales_order"), F.col("line_idx")], "pending_qty", "queued")
    stock = bins.groupBy("item_code", "warehouse").agg(F.greatest(F.max("actual_qty"), F.lit(0)).alias("stock"))
    left = F.coalesce("stock", F.lit(0)) - (F.col("queued") - F.col("pending_qty"))
    pick = F.greatest(F.least(left, F.col("pending_qty")), F.lit(0))
    return queued.join(stock, ["item_code", "warehouse"], "left").select(
        "sales_order", "line_idx", "item_code", "warehouse", "delivery_date", "pending_qty",
        pick.cast(DEC).alias("pick_qty"), (F.col("pending_qty") - pick).cast(DEC).alias("short_qty"))


# ----------------------------------------------------------------------------------
# Recurring invoices

def _active_schedules(schedules: DataFrame) -> DataFrame:
    return schedules.where(~F.col("disabled") & (F.col("status") == "Active") & (F.col("reference_doctype") == "Sales Invoice"))


def recurring_invoices_due(schedules: DataFrame, as_of: dt.date = AS_OF, days: int = 7) -> DataFrame:
    """Active sales-invoice schedules whose next date falls within ``days`` of ``as_of``."""
    day = as_date(as_of)
    return _active_schedules(schedules).where(F.col("next_schedule_date").between(day, F.date_add(day, days))).select(
        "name", "reference_document", "frequency", "next_schedule_date", "owner")


def next_date_after(start: Column, frequency: Column, day: Column) -> Column:
    """The first date after ``day`` that lies one or more whole periods after ``start`` (``start <= day``).

    Months are added to ``start`` itself, so a schedule of the 31st returns to the 31st after a
    shorter month.
    """
    def by_days(length: int) -> Column:
        return F.date_add(start, (F.floor(F.date_diff(day, start) / length).cast("int") + 1) * length)

    def by_months(length: int) -> Column:
        apart = (F.year(day) - F.year(start)) * 12 + F.month(day) - F.month(start)
        periods = F.floor(apart / length).cast("int")
        date = F.add_months(start, periods * length)
        return F.when((periods > 0) & (date > day), date).otherwise(F.add_months(start, (periods + 1) * length))

    return (F.when(frequency == "Daily", by_days(1)).when(frequency == "Weekly", by_days(7))
            .when(frequency == "Monthly", by_months(1)).when(frequency == "Quarterly", by_months(3))
            .when(frequency == "Yearly", by_months(12)))


def owed_schedules(schedules: DataFrame, invoices: DataFrame, as_of: dt.date = AS_OF) -> tuple[DataFrame, DataFrame]:
    """Schedules that owe an invoice by ``as_of``, with the customer and total of their reference
    invoice, and those whose reference invoice is missing."""
    due = _active_schedules(schedules).where(F.col("next_schedule_date") <= as_date(as_of))
    known = invoices.groupBy(F.col("name").alias("reference_document")).agg(
        F.min(F.struct("customer", "grand_total")).alias("reference"))
    return (due.join(known, "reference_document").select(*due.columns, "reference.customer", "reference.grand_total"),
            due.join(known, "reference_document", "left_anti").select(due.columns))


def create_recurring_invoices(schedules: DataFrame, invoices: DataFrame, lines: DataFrame, as_of: dt.date = AS_OF,
                              counter: int = 4999) -> DataFrame:
    """One new invoice per owed schedule, numbered on from the counter by date and name."""
    owed, _ = owed_schedules(schedules, invoices, as_of)
    numbered = ordinal(owed, [], ["next_schedule_date", "name"], "number")
    copied = (lines.join(owed.select(F.col("reference_document").alias("parent")), "parent", "left_semi")
              .groupBy(F.col("parent").alias("reference_document")).agg(F.count(F.lit(1)).alias("line_count")))
    return numbered.join(copied, "reference_document", "left").select(
        F.col("name").alias("schedule"), (F.col("number") + counter).alias("invoice_no"), "reference_document", "customer",
        "grand_total", F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
        next_date_after(F.col("next_schedule_date"), F.col("frequency"), as_date(as_of)).alias("next_date"))


# ----------------------------------------------------------------------------------
# Reordering and ingredients

def reorder_alerts(bins: DataFrame, planning: DataFrame) -> DataFrame:
    """Items whose stock in a warehouse is below its reorder level, with supplier and shortfall.

    Without a bin there is no stock; stock below zero adds to the shortfall.
    """
    levels = planning.select("item_code", F.inline("reorder_levels"))
    stock = bins.groupBy("item_code", "warehouse").agg(F.max("actual_qty").alias("stock"))
    held = F.coalesce("stock", F.lit(0)).cast(DEC)
    return (levels.join(stock, ["item_code", "warehouse"], "left").where(held < F.col("reorder_level"))
            .select("item_code", "warehouse", "supplier", held.alias("stock"), "reorder_level",
                    (F.col("reorder_level") - held).cast(DEC).alias("shortfall"), "reorder_qty"))


def has_supplier() -> Column:
    return F.coalesce(F.trim("supplier") != "", F.lit(False))


def draft_purchase_orders(alerts: DataFrame, prices: DataFrame) -> DataFrame:
    """Order lines that bring every alert with a supplier back to its reorder level or above."""
    lines = alerts.where(has_supplier()).withColumn(
        "qty", F.greatest("shortfall", F.coalesce("reorder_qty", F.lit(0))).cast(DEC))
    numbered = ordinal(lines, ["supplier"], ["item_code", "warehouse"], "line_no")
    return numbered.join(latest_rate(prices, STANDARD_BUYING), "item_code", "left").select(
        "supplier", "line_no", "item_code", "warehouse", "qty", F.col("rate").cast(DEC).alias("rate"),
        round_half_up(F.col("qty") * F.col("rate"), 2).alias("amount"))


def backflush_ingredients(invoices: DataFrame, lines: DataFrame, planning: DataFrame) -> DataFrame:
    """Ingredient use: quantity sold on submitted invoices times the active parts of each recipe.

    Lines are summed per item first, so a hot item meets its recipe once.  Ingredients with a
    recipe of their own are used as they are.
    """
    sold = (lines.join(invoices.where(F.col("docstatus") == 1).select(F.col("name").alias("parent")), "parent", "left_semi")
            .groupBy("item_code").agg(F.sum("qty").alias("sold")))
    parts = planning.select("item_code", F.inline("recipe")).where("is_active")
    return (sold.join(parts, "item_code").groupBy("ingredient_code", "uom")
            .agg(F.sum(F.col("sold") * F.col("qty_per_unit")).cast(DEC).alias("quantity_used"),
                 F.count_distinct("item_code").alias("items")))


# ----------------------------------------------------------------------------------
# Permissions

ACTIONS = ("read", "write", "create", "delete", "submit", "cancel", "report", "export", "import", "print", "email")


def permission_matrix(permissions: DataFrame) -> DataFrame:
    """Granted actions per enabled role and document type, custom and built-in grants apart.

    An action is granted when any level grants it; ``granted`` lists the actions in a fixed order.
    """
    grants = [F.coalesce(F.bool_or(f"can_{action}"), F.lit(False)) for action in ACTIONS]
    granted = F.array_compact(F.array(*[F.when(g, action) for g, action in zip(grants, ACTIONS, strict=True)]))
    return permissions.where(~F.col("role_disabled")).groupBy("role", "doctype", "origin").agg(granted.alias("granted"))
