"""Lot expiry: flags, nearest expiry, the daily sweep and its notifications."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.common import AS_OF, as_date


def flag_lot_expiry(lots: DataFrame, as_of: dt.date = AS_OF, days: int = 30) -> DataFrame:
    """Every lot with days to expiry and an expired / expiring flag."""
    d = F.datediff(F.col("expiry_date"), as_date(as_of))
    flag = F.when(d < 0, F.lit("expired")).when(d <= days, F.lit("expiring"))
    return lots.select("name", "item_code", "expiry_date", d.cast("int").alias("days_to_expiry"),
                       flag.alias("flag"))


def nearest_expiry(lots: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Earliest expiry on or after ``as_of`` per item, with the number of such lots."""
    return (lots.where(F.col("expiry_date") >= as_date(as_of))
            .groupBy("item_code")
            .agg(F.min("expiry_date").alias("nearest_expiry"), F.count(F.lit(1)).alias("lots")))


def daily_expiry_sweep(lots: DataFrame, as_of: dt.date = AS_OF, days: int = 14) -> DataFrame:
    """Active lots past expiry become Expired; active lots expiring within ``days`` warn."""
    a = as_date(as_of)
    exp = F.col("expiry_date")
    active = lots.where((F.col("status") == "Active") & exp.isNotNull()
                        & (exp <= F.date_add(a, days)))
    expired = exp < a
    return active.select(
        "name", "item_code", "warehouse", "expiry_date",
        F.when(expired, F.lit("expired")).otherwise(F.lit("expiring")).alias("alert"),
        F.when(expired, F.lit("Expired")).otherwise(F.lit("Active")).alias("new_status"),
        F.when(expired, F.datediff(a, exp)).otherwise(F.datediff(exp, a)).cast("int").alias("days"))


def swept_lots(lots: DataFrame, sweep: DataFrame) -> DataFrame:
    """The lot table with the sweep's new statuses applied."""
    s = sweep.select("name", F.col("new_status"))
    return (lots.join(s, "name", "left")
            .withColumn("status", F.coalesce(F.col("new_status"), F.col("status"))).drop("new_status"))


SYSTEM_USER = "System User"


#: System users that one row of the audience holds.
USERS_PER_PART = 500


def expiry_notifications(sweep: DataFrame, users: DataFrame) -> DataFrame:
    """One notification per sweep alert and enabled system user.

    Every alert goes to every system user.  The users are dealt into parts of bounded size, each
    alert is repeated once per part and joined with it, and only then with the users in it.
    """
    audience = users.where(F.col("enabled") & (F.col("user_type") == SYSTEM_USER)).select(F.col("name").alias("user_name"))
    parts = -(-audience.count() // USERS_PER_PART) or 1
    dealt = audience.groupBy(F.pmod(F.xxhash64("user_name"), F.lit(parts)).alias("part")).agg(F.collect_list("user_name").alias("user_names"))
    subject = F.format_string("Lot %s of %s: %s", "name", "item_code", "alert")
    body = F.when(F.col("alert") == "expired",
                  F.format_string("Lot %s of item %s expired %d days ago (on %s).", "name", "item_code",
                                  "days", F.col("expiry_date").cast("string"))) \
        .otherwise(F.format_string("Lot %s of item %s expires in %d days (on %s).", "name", "item_code",
                                   "days", F.col("expiry_date").cast("string")))
    alerts = sweep.select(F.col("name").alias("lot_name"), "alert", "days", subject.alias("subject"), body.alias("body"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))
    return alerts.join(dealt, "part").select("lot_name", F.explode("user_names").alias("user_name"), "alert", "days", "subject", "body")


def invoice_expiry_warnings(invoices: DataFrame, lines: DataFrame, lots: DataFrame,
                            as_of: dt.date = AS_OF, days: int = 30, lots_per_item: int = 10) -> DataFrame:
    """Draft invoice lines whose item has an expired or expiring lot among its earliest ten.

    The per-item top ten is a rank filter, which Spark turns into a group limit
    applied before the shuffle, so a hot item never ships all its lots.
    """
    a = as_date(as_of)
    cand = lots.where(F.col("status").isin("Active", "Expired") & F.col("expiry_date").isNotNull())
    w = Window.partitionBy("item_code").orderBy("expiry_date", "name")
    top = cand.select("item_code", F.col("name").alias("lot_name"), "expiry_date",
                      F.row_number().over(w).alias("_r")).where(F.col("_r") <= lots_per_item)
    flag = F.when(F.col("expiry_date") < a, F.lit("expired")) \
        .when(F.col("expiry_date") <= F.date_add(a, days), F.lit("expiring"))
    flagged = top.select("item_code", "lot_name", "expiry_date", flag.alias("flag")).where(F.col("flag").isNotNull())
    drafts = invoices.where(F.col("docstatus") == 0).select(F.col("name").alias("parent"))
    draft_lines = lines.join(drafts, "parent", "left_semi").select("parent", "idx", "item_code")
    return draft_lines.join(flagged, "item_code").select(
        "parent", F.col("idx").cast("int"), "item_code", "lot_name", "expiry_date", "flag")


def receipts_to_shipments(lots: DataFrame, items: DataFrame) -> DataFrame:
    """An Active expiry shipment for each lot received with a receipt, an expiry date and a warehouse.

    The daily sweep expires shipments later, also those whose date has already passed.
    """
    names = items.groupBy("item_code").agg(F.max("item_name").alias("item_name"))
    received = (F.col("stock_entry") != "") & F.col("expiry_date").isNotNull() & (F.col("warehouse") != "")
    return lots.where(received).join(names, "item_code", "left").select(
        F.col("name").alias("lot"), F.col("stock_entry").alias("reference"), "item_code", "item_name", "expiry_date",
        "received_date", F.col("qty").cast("decimal(18,4)").alias("qty"), "warehouse", F.lit("Active").alias("status"))
