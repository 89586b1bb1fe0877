"""Stock jobs over the ledger, bins, the catalogue and count sheets.

The ledger is the largest table and one item carries a large share of it, so
per-key results are aggregates (partial before the shuffle) and ordered running
values use :mod:`larder.operators.numbering`, never a window over a whole key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.numbers import DEC, count_value, parse_sheet_date, plain_decimal, round_half_up, whole_part
from larder.functions.text import space_key, trimmed
from larder.operators.common import MAIN_STORE, STANDARD_SELLING, latest_rate
from larder.operators.numbering import ordinal, running_sum

KEY = ["item_code", "warehouse"]
OPENING_TS = dt.datetime(2025, 7, 1, 8, 0, 0)


def _t(c: str) -> Column:
    return trimmed(F.coalesce(F.col(c), F.lit("")))


def live(ledger: DataFrame) -> DataFrame:
    return ledger.where(~F.col("is_cancelled"))


def ledger_sums(ledger: DataFrame) -> DataFrame:
    """Per (item, warehouse): live quantity, live entries and all entries."""
    return ledger.groupBy(*KEY).agg(
        F.coalesce(F.sum(F.when(~F.col("is_cancelled"), F.col("actual_qty"))), F.lit(0)).cast(DEC).alias("ledger_qty"),
        F.count_if(~F.col("is_cancelled")).alias("live_entries"),
        F.count(F.lit(1)).alias("all_entries"))


def rebuild_bins(bins: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each bin's actual and projected quantity reset to its live ledger sum."""
    sums = ledger_sums(ledger).select(*KEY, "ledger_qty")
    q = F.coalesce(F.col("ledger_qty"), F.lit(0)).cast(DEC)
    return bins.join(sums, KEY, "left").select(
        *KEY, F.col("actual_qty").cast(DEC).alias("old_actual_qty"), q.alias("actual_qty"), q.alias("projected_qty"))


def rebuilt_bin_table(bins: DataFrame, ledger: DataFrame) -> DataFrame:
    """The bin table with quantities rebuilt and other columns kept."""
    r = rebuild_bins(bins, ledger).select(*KEY, F.col("actual_qty").alias("_a"))
    return (bins.join(r, KEY, "left")
            .withColumn("actual_qty", F.col("_a")).withColumn("projected_qty", F.col("_a")).drop("_a"))


def bins_from_ledger(bins: DataFrame, ledger: DataFrame) -> DataFrame:
    """Bins in line with the ledger: existing bins rebuilt, and a bin created for every
    ledger key that has none (other bin columns null)."""
    rebuilt = rebuilt_bin_table(bins, ledger)
    sums = ledger_sums(ledger).select(*KEY, "ledger_qty")
    missing = sums.join(bins.select(*KEY), KEY, "left_anti").select(
        *KEY, F.col("ledger_qty").alias("actual_qty"), F.col("ledger_qty").alias("projected_qty"))
    return rebuilt.unionByName(missing, allowMissingColumns=True)


def running_balance(ledger: DataFrame) -> DataFrame:
    """Quantity after each live movement per (item, warehouse), in posting order."""
    rows = live(ledger).select("entry_id", *KEY, "posting_ts", "actual_qty")
    out = running_sum(rows, KEY, ["posting_ts", "entry_id"], "actual_qty", "qty_after_transaction")
    return out.select("entry_id", *KEY, "posting_ts", "actual_qty",
                      F.col("qty_after_transaction").cast(DEC).alias("qty_after_transaction"))


def stock_as_of(bins: DataFrame, ledger: DataFrame,
                at: dt.datetime = dt.datetime(2026, 3, 31, 23, 59, 59)) -> DataFrame:
    """Stock of every bin key at ``at``, with the latest live entry at or before it."""
    past = live(ledger).where(F.col("posting_ts") <= F.lit(at).cast("timestamp_ntz"))
    agg = past.groupBy(*KEY).agg(
        F.sum("actual_qty").alias("q"),
        F.max_by("entry_id", F.struct("posting_ts", "entry_id")).alias("last_entry_id"))
    probes = bins.select(*KEY).distinct()
    return probes.join(agg, KEY, "left").select(
        *KEY, F.coalesce(F.col("q"), F.lit(0)).cast(DEC).alias("qty_as_of"), "last_entry_id")


def stock_health(bins: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per warehouse: positive bins, live entries and keys where bins and ledger disagree."""
    b = bins.select(*KEY, F.col("actual_qty").alias("bin_qty"), F.lit(True).alias("has_bin"))
    lg = ledger_sums(ledger).withColumn("has_ledger", F.lit(True))
    j = b.join(lg, KEY, "full")
    has_b, has_l = F.col("has_bin").isNotNull(), F.col("has_ledger").isNotNull()
    return j.groupBy("warehouse").agg(
        F.count_if(has_b & (F.col("bin_qty") > 0)).alias("positive_bins"),
        F.coalesce(F.sum("live_entries"), F.lit(0)).cast("bigint").alias("live_entries"),
        F.count_if(has_b & has_l & (F.col("bin_qty") != F.col("ledger_qty"))).alias("mismatched_keys"),
        F.count_if(has_b & ~has_l).alias("bins_without_ledger"),
        F.count_if(has_l & ~has_b).alias("ledger_without_bin"))


def stock_lookup(bins: DataFrame, items: DataFrame) -> DataFrame:
    """Positive bins with item names, by item code then warehouse."""
    names = items.select("item_code", "item_name")
    return (bins.where(F.col("actual_qty") > 0).join(names, "item_code", "left")
            .select("item_code", "item_name", "warehouse", F.col("actual_qty").cast(DEC))
            .orderBy("item_code", "warehouse"))


def latest_ledger_entries(ledger: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest entries per (item, warehouse), cancelled included.

    A rank filter over a window becomes a group limit applied before the
    shuffle, so each map task forwards at most ``n`` rows per key.
    """
    w = Window.partitionBy(*KEY).orderBy(F.col("posting_ts").desc(), F.col("entry_id").desc())
    return (ledger.select("entry_id", *KEY, "posting_ts", "actual_qty", "is_cancelled",
                          F.row_number().over(w).cast("int").alias("rank"))
            .where(F.col("rank") <= n))


def reconciliation_removal(ledger: DataFrame, voucher_type: str = "Stock Reconciliation",
                           day: dt.date = dt.date(2025, 7, 1)) -> Column:
    return (F.col("voucher_type") == voucher_type) & (F.to_date("posting_ts") == F.lit(day))


def rollback_reconciliations(ledger: DataFrame, bins: DataFrame, voucher_type: str = "Stock Reconciliation",
                             day: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Per bin: ledger rows removed for one day's reconciliations and the rebuilt quantity."""
    gone = reconciliation_removal(ledger, voucher_type, day)
    agg = ledger.groupBy(*KEY).agg(
        F.count_if(gone).alias("removed_entries"),
        F.sum(F.when(~gone & ~F.col("is_cancelled"), F.col("actual_qty"))).alias("q"))
    return bins.select(*KEY).join(agg, KEY, "left").select(
        *KEY, F.coalesce("removed_entries", F.lit(0)).cast("bigint").alias("removed_entries"),
        F.coalesce("q", F.lit(0)).cast(DEC).alias("actual_qty"))


def _purge_opening() -> Column:
    return (F.col("voucher_type") == "Stock Reconciliation") & \
        (F.col("posting_ts") == F.lit(OPENING_TS).cast("timestamp_ntz"))


def purged_tables(invoices: DataFrame, lines: DataFrame, ledger: DataFrame, bins: DataFrame):
    """The tables after a purge: cancelled invoices, their lines and cancelled ledger rows
    removed (opening entries kept), bins rebuilt from what remains."""
    gone_inv = invoices.where(F.col("docstatus") == 2).select(F.col("name").alias("parent"))
    keep_ledger = ledger.where(~F.col("is_cancelled") | _purge_opening())
    return (invoices.where(F.col("docstatus") != 2), lines.join(gone_inv, "parent", "left_anti"),
            keep_ledger, rebuilt_bin_table(bins, keep_ledger))


def purge_documents(invoices: DataFrame, lines: DataFrame, ledger: DataFrame, bins: DataFrame) -> DataFrame:
    """Row counts before and after purging cancelled documents; bins are rebuilt, not deleted.

    Each table is one aggregate counting all rows and the rows the purge deletes.
    """
    gone_inv = invoices.where(F.col("docstatus") == 2).select(F.col("name").alias("parent"), F.lit(True).alias("g"))

    def counts(name: str, df: DataFrame, gone: Column) -> DataFrame:
        return df.groupBy().agg(F.count(F.lit(1)).alias("before_rows"), F.count_if(gone).alias("deleted_rows")) \
            .select(F.lit(name).alias("table_name"), "before_rows", "deleted_rows",
                    (F.col("before_rows") - F.col("deleted_rows")).alias("after_rows"))

    return (counts("sales_invoices", invoices, F.col("docstatus") == 2)
            .unionByName(counts("invoice_lines", lines.join(gone_inv, "parent", "left"), F.col("g").isNotNull()))
            .unionByName(counts("stock_ledger", ledger, F.col("is_cancelled") & ~_purge_opening()))
            .unionByName(counts("bins", bins, F.lit(False))))


# ----------------------------------------------------------------------------------
# Count sheets against the catalogue

def _word_set(c: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(trimmed(F.coalesce(c, F.lit("")))), r"\s+"),
                                     lambda w: w != ""))


def sheet_counts(sheet: DataFrame) -> DataFrame:
    """Sheet rows with trimmed upc and description, counted cases and cost text."""
    return sheet.select("sheet_file", F.col("src_row").cast("bigint"), _t("upc").alias("upc"),
                        _t("description").alias("sdesc"), _t("brand").alias("sbrand"),
                        count_value(F.col("cases_on_hand")).alias("counted"),
                        F.col("our_cost"), F.col("expiry_date"))


def match_sheet_to_items(sheet: DataFrame, items: DataFrame) -> DataFrame:
    """Each sheet row's catalogue item: by barcode first, then by exact description.

    With several barcode matches the item whose description word set differs
    least from the row's wins (ties to the smallest src_row); without one, the
    item with the same lower-cased trimmed description and the largest src_row.
    """
    rows = sheet_counts(sheet)
    bc = items.select("item_code", F.col("src_row").alias("i_src"), F.explode("barcodes").alias("upc"),
                      _word_set(F.col("description")).alias("iw")).where(F.col("upc") != "")
    rw = rows.select("sheet_file", "src_row", "upc", _word_set(F.col("sdesc")).alias("rw"))
    by_bc = (rw.join(bc, "upc")
             .withColumn("dist", F.size(F.array_union("rw", "iw")) - F.size(F.array_intersect("rw", "iw")))
             .groupBy("sheet_file", "src_row")
             .agg(F.min_by("item_code", F.struct("dist", "i_src", "item_code")).alias("bc_item")))
    by_desc = (items.select(F.lower(_t("description")).alias("dkey"), "item_code", "src_row")
               .groupBy("dkey").agg(F.max_by("item_code", F.struct("src_row", "item_code")).alias("d_item")))
    return (rows.join(by_bc, ["sheet_file", "src_row"], "left")
            .join(by_desc, F.lower(rows["sdesc"]) == by_desc["dkey"], "left")
            .select(*rows.columns, F.coalesce("bc_item", "d_item").alias("item_code")))


def compare_stock_counts(sheet: DataFrame, items: DataFrame) -> DataFrame:
    """Every sheet row's count against the catalogue's book count: in_sync, update or unmatched."""
    m = match_sheet_to_items(sheet, items)
    book = items.select("item_code", F.coalesce(F.col("cases_on_hand"), F.lit(0)).cast(DEC).alias("book"))
    j = m.join(book, "item_code", "left")
    matched = F.col("item_code").isNotNull()
    diff = (F.col("counted") - F.col("book")).cast(DEC)
    status = F.when(~matched, F.lit("unmatched")).when(diff == 0, F.lit("in_sync")).otherwise(F.lit("update"))
    return j.select("sheet_file", "src_row", "item_code", F.col("counted").cast(DEC),
                    F.when(matched, F.col("book")).alias("book"), F.when(matched, diff).alias("diff"),
                    status.alias("status"))


def valuation_rate(cost: Column, standard_rate: Column, qty: Column) -> Column:
    """Cost when positive, else the item's standard rate when positive, else 1 with stock, else 0."""
    return (F.when(cost > 0, round_half_up(cost, 4))
            .when(standard_rate > 0, standard_rate.cast(DEC))
            .when(qty > 0, F.lit(1).cast(DEC)).otherwise(F.lit(0).cast(DEC))).cast(DEC)


def resolve_valuation_rate(sheet: DataFrame, items: DataFrame) -> DataFrame:
    """Valuation rate of every count-sheet row under the posting cost policy."""
    m = match_sheet_to_items(sheet, items)
    rates = items.select("item_code", "standard_rate")
    cost = plain_decimal(F.col("our_cost"))
    return m.join(rates, "item_code", "left").select(
        "sheet_file", "src_row", "item_code",
        valuation_rate(cost, F.col("standard_rate"), F.col("counted")).alias("valuation_rate"))


def item_rates(items: DataFrame, prices: DataFrame, policy: str = "selling") -> DataFrame:
    """The valuation rate of each item for stock posted without a known cost: item_code, valuation_rate.

    `selling` takes the latest standard selling price if it is above zero, else 1; `flat` takes 1.
    """
    codes = items.select("item_code").where(F.col("item_code").isNotNull()).distinct()
    one = F.lit(1).cast(DEC)
    if policy == "flat":
        return codes.select("item_code", one.alias("valuation_rate"))
    if policy != "selling":
        raise ValueError(f"unknown rate policy {policy!r}")
    rates = codes.join(latest_rate(prices, STANDARD_SELLING), "item_code", "left")
    return rates.select("item_code", F.when(F.col("rate") > 0, F.col("rate").cast(DEC)).otherwise(one).alias("valuation_rate"))


def post_stock_reconciliation(sheet: DataFrame, items: DataFrame, bins: DataFrame,
                              warehouse: str = MAIN_STORE, lines_per_voucher: int = 50) -> DataFrame:
    """Reconciliation lines setting absolute stock per matched item, numbered 50 per voucher."""
    m = match_sheet_to_items(sheet, items).where(F.col("item_code").isNotNull())
    rates = items.select("item_code", "standard_rate")
    cost = plain_decimal(F.col("our_cost"))
    last = (m.join(rates, "item_code", "left")
            .select("item_code", "sheet_file", "src_row", "counted",
                    valuation_rate(cost, F.col("standard_rate"), F.col("counted")).alias("valuation_rate"))
            .groupBy("item_code")
            .agg(F.max_by(F.struct("counted", "valuation_rate"), F.struct("sheet_file", "src_row")).alias("r"))
            .select("item_code", "r.*"))
    current = bins.where(F.col("warehouse") == warehouse).groupBy("item_code") \
        .agg(F.sum("actual_qty").alias("cur"))
    j = last.join(current, "item_code", "left").select(
        "item_code", F.lit(warehouse).alias("warehouse"),
        F.coalesce("cur", F.lit(0)).cast(DEC).alias("current_qty"), F.col("counted").cast(DEC).alias("target_qty"),
        "valuation_rate")
    j = j.withColumn("delta_qty", (F.col("target_qty") - F.col("current_qty")).cast(DEC)).where(F.col("delta_qty") != 0)
    n = ordinal(j, [], ["item_code"], "n")
    return n.select("item_code", "warehouse", "current_qty", "target_qty", "delta_qty", "valuation_rate",
                    (F.floor((F.col("n") - 1) / lines_per_voucher) + 1).cast("int").alias("voucher_seq"),
                    ((F.col("n") - 1) % lines_per_voucher + 1).cast("int").alias("line_idx"))


def reconciliation_ledger_rows(lines: DataFrame, posting_ts: dt.datetime, first_entry_id: int) -> DataFrame:
    """Reconciliation lines as ledger deltas (ledger rows are always deltas)."""
    return lines.select(
        (F.lit(first_entry_id) + (F.col("voucher_seq") - 1) * 1000 + F.col("line_idx")).cast("bigint").alias("entry_id"),
        "item_code", "warehouse", F.lit(posting_ts).cast("timestamp_ntz").alias("posting_ts"),
        F.col("delta_qty").alias("actual_qty"), F.col("valuation_rate"),
        F.lit("Stock Reconciliation").alias("voucher_type"),
        F.format_string("MAT-RECO-%05d", F.col("voucher_seq")).alias("voucher_no"),
        F.lit(False).alias("is_cancelled"), F.lit(posting_ts).cast("timestamp_ntz").alias("creation"))


def accumulate_counts(sheet: DataFrame, items: DataFrame) -> DataFrame:
    """Sum positive counted cases per item, matching sheet rows by a cascade of name keys."""
    rows = sheet.select("sheet_file", F.col("src_row").cast("bigint"), _t("upc").alias("upc"),
                        space_key(F.concat_ws(" ", F.coalesce("brand", F.lit("")), F.coalesce("description", F.lit(""))))
                        .alias("k_full"),
                        space_key(F.col("description")).alias("k_desc"),
                        count_value(F.col("cases_on_hand")).alias("cases"))
    rows = rows.where(F.col("cases") > 0)

    def lookup(key: Column, k: str, name: str) -> DataFrame:
        return (items.select(key.alias(k), "item_code", "src_row").groupBy(k)
                .agg(F.max_by("item_code", F.struct("src_row", "item_code")).alias(name)))

    name_key = space_key(F.col("item_name"))
    brand_name_key = space_key(F.concat_ws(" ", F.coalesce("brand", F.lit("")), F.coalesce("item_name", F.lit(""))))
    j = (rows.join(lookup(name_key, "k1", "m1"), F.col("k_full") == F.col("k1"), "left")
         .join(lookup(brand_name_key, "k2", "m2"), F.col("k_full") == F.col("k2"), "left")
         .join(lookup(name_key, "k3", "m3"), F.col("k_desc") == F.col("k3"), "left"))
    matched = j.select("*", F.coalesce("m1", "m2", "m3").alias("item_code")).where(F.col("item_code").isNotNull())
    return matched.groupBy("item_code").agg(
        F.sum("cases").cast(DEC).alias("total_cases"), F.count(F.lit(1)).alias("rows_summed"),
        F.min_by(F.when(F.col("upc") != "", F.col("upc")),
                 F.struct((F.col("upc") == "").alias("e"), "sheet_file", "src_row")).alias("barcode"))


def opening_rows(sheet: DataFrame, items: DataFrame) -> DataFrame:
    """Per matched item: the last sheet row of its barcode with a count of at least 1, for opening stock.

    Barcodes and counts are read as numbers and truncated, since sheets store them as floats; what
    doesn't read is skipped.
    """
    rows = sheet.select("sheet_file", F.col("src_row").cast("bigint"), whole_part(F.col("upc")).alias("key"),
                        whole_part(F.col("cases_on_hand")).alias("qty"), "our_cost", "expiry_date")
    last = (rows.where((F.col("qty") >= 1) & F.col("key").isNotNull())
            .groupBy("key").agg(F.max_by(F.struct("qty", "our_cost", "expiry_date"),
                                         F.struct("sheet_file", "src_row")).alias("r"))
            .select("key", "r.*"))
    bc = items.select("item_code", F.posexplode("barcodes").alias("pos", "barcode")) \
        .select("item_code", "pos", whole_part(F.col("barcode")).alias("key"))
    return (bc.join(last, "key")
            .groupBy("item_code").agg(F.max_by(F.struct("qty", "our_cost", "expiry_date"), F.col("pos")).alias("r"))
            .select("item_code", "r.*"))


def load_opening_stock(sheet: DataFrame, items: DataFrame, warehouse: str = MAIN_STORE,
                       opening_ts: dt.datetime = OPENING_TS) -> DataFrame:
    """Opening entries for one warehouse: one positive count per matched item, valued."""
    r = opening_rows(sheet, items)
    cost = plain_decimal(F.col("our_cost"))
    rate = F.when(cost > 0, round_half_up(cost, 4)).otherwise(F.lit(1).cast(DEC))
    return r.select("item_code", F.lit(warehouse).alias("warehouse"),
                    F.lit(opening_ts).cast("timestamp_ntz").alias("posting_ts"),
                    F.col("qty").cast(DEC).alias("qty"), rate.cast(DEC).alias("valuation_rate"))


def opening_batches(sheet: DataFrame, items: DataFrame, opening_date: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """One opening batch per stocked item with the sheet row's expiry date."""
    r = opening_rows(sheet, items)
    return r.select(F.concat(F.lit("BTCH-"), "item_code").alias("batch_name"), "item_code",
                    parse_sheet_date(F.col("expiry_date")).alias("expiry_date"),
                    F.col("qty").cast(DEC).alias("qty"), F.lit(opening_date).alias("opening_date"))


def set_case_counts_from_sheet(sheet: DataFrame, items: DataFrame) -> DataFrame:
    """Items' stored case counts set from the sheet by exact barcode; others unchanged."""
    t = _t("cases_on_hand")
    count = F.coalesce(F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"),
                              t.try_cast("decimal(38,10)")).cast("bigint"), F.lit(0).cast("bigint"))
    last = (sheet.select(_t("upc").alias("barcode"), "sheet_file", F.col("src_row").cast("bigint"), count.alias("c"))
            .where(F.col("barcode") != "")
            .groupBy("barcode").agg(F.max_by("c", F.struct("sheet_file", "src_row")).alias("c")))
    bc = items.select("item_code", F.posexplode("barcodes").alias("pos", "barcode"))
    firsts = bc.join(last, "barcode").groupBy("item_code").agg(F.min_by("c", "pos").alias("new"))
    j = items.select("item_code", "cases_on_hand").join(firsts, "item_code", "left")
    matched = F.col("new").isNotNull()
    return j.select("item_code", F.when(matched, F.col("new")).otherwise(F.col("cases_on_hand")).cast("bigint")
                    .alias("cases_on_hand"),
                    (matched & ~F.col("cases_on_hand").eqNullSafe(F.col("new"))).alias("changed"))


def stock_variance(compared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The comparison in report order (largest absolute difference first) and the row
    count per status."""
    ordered = compared.orderBy(F.abs(F.col("diff")).desc_nulls_last(), "sheet_file", "src_row")
    return ordered, compared.groupBy("status").count()


def opening_ledger_rows(opening: DataFrame, first_entry_id: int) -> DataFrame:
    """Opening entries as ledger rows, numbered after ``first_entry_id`` in item order."""
    n = ordinal(opening, [], ["item_code"], "n")
    return n.select((F.lit(first_entry_id) + F.col("n") - 1).cast("bigint").alias("entry_id"), "item_code",
                    "warehouse", "posting_ts", F.col("qty").alias("actual_qty"), "valuation_rate",
                    F.lit("Stock Reconciliation").alias("voucher_type"),
                    F.format_string("OPENING-%s", F.date_format("posting_ts", "yyyyMMdd")).alias("voucher_no"),
                    F.lit(False).alias("is_cancelled"), F.col("posting_ts").alias("creation"))
