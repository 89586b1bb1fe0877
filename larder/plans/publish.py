"""Jobs that write their results: new snapshots of the tables they change, rejects
kept apart with their reasons, and a manifest written last.

Each takes (spark, root, out_root) and returns the run folder it wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import catalog as C
from larder.operators import expiry as X
from larder.operators import history as H
from larder.operators import maintenance as M
from larder.operators import matching as J
from larder.operators import orders as O
from larder.operators import stock as S
from larder.operators.common import AS_OF, STANDARD_SELLING, as_date
from larder.session import work_dir
from larder.sources.snapshots import new_run_dir, read_manifest, write_manifest, write_tables
from larder.sources.tables import load, price_feed_text, stock_sheet_text
from larder.streaming import events as E


#: The tables of an export bundle and their keys, in the order in which an import loads them.
BUNDLED = (("item_master", "item_code"), ("item_prices", "name"))


def publish_bundle(spark: SparkSession, root: str, out_root: str) -> str:
    """Export the catalogue and prices as one JSON file set per table, manifest last."""
    run = new_run_dir(out_root)
    counts, failed = {}, []
    for name, key in BUNDLED:
        try:
            counts.update(write_tables(run, {name: M.bundle_records(load(spark, root, name), name, key).select("name", "record")}, "json"))
        except Exception:  # a table that cannot be read or written is recorded and the export goes on
            failed.append(name)
    write_manifest(spark, run, counts, failed)
    return run


def publish_import(spark: SparkSession, root: str, out_root: str, bundle: str) -> str:
    """The tables under `root` with the records of an exported bundle, the run folder `bundle`, merged into them.

    Records replace the row of their key or add one, and unreadable ones are left out; the
    manifest counts all three.  Rows keep the time of their last change, and new ones get the
    time of the import.
    """
    exported = read_manifest(spark, bundle)["tables"]
    targets = [(name, key, load(spark, root, name)) for name, key in BUNDLED if name in exported]
    if not targets:
        raise ValueError(f"{bundle} holds none of the tables {', '.join(name for name, _ in BUNDLED)}")
    records = reduce(DataFrame.unionByName, [
        spark.read.schema("name string, record string").json(f"{bundle}/{name}").withColumn("table_name", F.lit(name)) for name, _, _ in targets])
    counted, merged = M.import_bundle(records, targets)
    tables = {}
    for name, key, target in targets:
        changed = target.groupBy(key).agg(F.max("modified").alias("modified"))
        now = F.current_timestamp().cast("timestamp_ntz")
        tables[name] = merged[name].join(changed, key, "left").withColumn("modified", F.coalesce("modified", now)).select(target.columns)
    return _publish(spark, out_root, tables, records={r.table_name: {k: r[k] for k in ("created", "updated", "failed")} for r in counted.collect()})


def publish_sheet_quarantine(spark: SparkSession, root: str, out_root: str) -> str:
    """Valid count-sheet rows and rejected rows (with every reason) to separate outputs."""
    sheet = stock_sheet_text(spark, root)
    checked = C.quarantine_bad_sheet_rows(sheet).join(sheet, ["sheet_file", "src_row"])
    run = new_run_dir(out_root)
    counts = write_tables(run, {"valid": checked.where("valid").drop("valid", "reasons"),
                                "rejected": checked.where(~F.col("valid")).drop("valid")})
    per_reason = {r.reason: r["count"] for r in checked.select(F.explode("reasons").alias("reason"))
                  .groupBy("reason").count().collect()}
    write_manifest(spark, run, counts, extra={"rejected_by_reason": per_reason})
    return run


def apply_price_sync(prices: DataFrame, sync: DataFrame, price_list: str = STANDARD_SELLING) -> DataFrame:
    """The price table with the sync's inserts and updates applied to ``price_list``.

    Updates replace the rate of every row of the item on the list; inserts add a
    row keyed by a name derived from the item.
    """
    changes = sync.where(F.col("action").isin("insert", "update")).select("item_code", "new_rate", "action")
    upd = changes.where(F.col("action") == "update").select("item_code", "new_rate")
    on_list = F.col("price_list") == price_list
    updated = (prices.join(upd, "item_code", "left")
               .withColumn("price_list_rate", F.when(on_list & F.col("new_rate").isNotNull(), F.col("new_rate"))
                           .otherwise(F.col("price_list_rate"))).drop("new_rate"))
    inserts = changes.where(F.col("action") == "insert").select(
        F.substr(F.sha2(F.concat(F.lit("price:"), "item_code"), 256), F.lit(1), F.lit(16)).alias("name"),
        "item_code", F.lit(price_list).alias("price_list"), F.col("new_rate").alias("price_list_rate"),
        F.lit("USD").alias("currency"), F.lit("Nos").alias("uom"), F.lit(True).alias("selling"),
        F.current_timestamp().cast("timestamp_ntz").alias("modified"))
    return updated.unionByName(inserts.select(*prices.columns))


def publish_price_sync(spark: SparkSession, root: str, out_root: str) -> str:
    """New item price snapshot from the POS sync, items whose standard rate moves, and counts."""
    items, prices = load(spark, root, "item_master"), load(spark, root, "item_prices")
    sync = J.sync_pos_prices(items, price_feed_text(spark, root), prices).persist()
    new_prices = apply_price_sync(prices, sync)
    rates = (items.join(sync.select("item_code", "new_rate"), "item_code", "left")
             .withColumn("standard_rate", F.when(F.col("new_rate").isNotNull()
                                                 & (F.abs(F.col("new_rate") - F.coalesce("standard_rate", F.lit(0))) > 0.01),
                                                 F.col("new_rate")).otherwise(F.col("standard_rate")))
             .drop("new_rate"))
    run = new_run_dir(out_root)
    counts = write_tables(run, {"item_prices": new_prices, "item_master": rates})
    by_action = {r.action: r["count"] for r in sync.groupBy("action").count().collect()}
    write_manifest(spark, run, counts, extra={"actions": by_action})
    sync.unpersist()
    return run


def publish_catalog_load(spark: SparkSession, root: str, out_root: str) -> str:
    """Item table and barcode child table from the count sheet, rejects and unknown brands."""
    sheet, items = stock_sheet_text(spark, root), load(spark, root, "item_master")
    new = C.load_catalog_from_sheet(sheet)
    barcodes = new.where(F.col("barcode").isNotNull()).select(
        "item_code", F.lit(1).alias("idx"), "barcode", "barcode_type")
    run = new_run_dir(out_root)
    counts = write_tables(run, {"items": new, "item_barcodes": barcodes, "rejected": C.sheet_rejects(sheet),
                                "missing_brands": C.missing_brands(sheet, items)})
    write_manifest(spark, run, counts)
    return run


def publish_reconciliation(spark: SparkSession, root: str, out_root: str, posting_ts=None) -> str:
    """Append the reconciliation deltas to a new ledger snapshot and rebuild the bins from it.

    Bins are first brought in line with the ledger (stored bins lag it), so the
    deltas move the ledger balance exactly to the counted quantity.
    """
    import datetime as dt
    posting_ts = posting_ts or dt.datetime(2026, 6, 30, 23, 0, 0)
    sheet, items = stock_sheet_text(spark, root), load(spark, root, "item_master")
    ledger, bins = load(spark, root, "stock_ledger"), load(spark, root, "bins")
    lines = S.post_stock_reconciliation(sheet, items, S.bins_from_ledger(bins, ledger))
    first_id = ledger.agg(F.max("entry_id")).first()[0] or 0
    new_rows = S.reconciliation_ledger_rows(lines, posting_ts, first_id + 1).select(*ledger.columns)
    new_ledger = ledger.unionByName(new_rows)
    run = new_run_dir(out_root)
    counts = write_tables(run, {"reconciliation_lines": lines, "stock_ledger": new_ledger})
    written = spark.read.parquet(f"{run}/stock_ledger")
    counts.update(write_tables(run, {"bins": S.bins_from_ledger(bins, written)}))
    write_manifest(spark, run, counts)
    return run


def _publish(spark: SparkSession, out_root: str, tables: dict[str, DataFrame], **extra) -> str:
    run = new_run_dir(out_root)
    counts = write_tables(run, tables)
    write_manifest(spark, run, counts, extra=extra or None)
    return run


def publish_rebuilt_bins(spark: SparkSession, root: str, out_root: str) -> str:
    """Bins rebuilt from the live ledger, as a new snapshot."""
    return _publish(spark, out_root, {"bins": S.rebuilt_bin_table(load(spark, root, "bins"),
                                                                   load(spark, root, "stock_ledger"))})


def publish_expiry_sweep(spark: SparkSession, root: str, out_root: str) -> str:
    """The lot table with the sweep's statuses and one notification per alert and system user."""
    lots = load(spark, root, "item_lots")
    sweep = X.daily_expiry_sweep(lots)
    return _publish(spark, out_root, {"item_lots": X.swept_lots(lots, sweep),
                                      "notifications": X.expiry_notifications(sweep, load(spark, root, "app_users"))})


def publish_role_memberships(spark: SparkSession, root: str, out_root: str) -> str:
    """The merged user-role membership table."""
    merged = M.merge_role_memberships(load(spark, root, "app_users"))
    return _publish(spark, out_root, {"user_roles": merged.select("user_name", "role")},
                    added=merged.where("added").count())


def publish_backfilled_prices(spark: SparkSession, root: str, out_root: str) -> str:
    """The price table with a zero selling price added for every unpriced item."""
    prices = load(spark, root, "item_prices")
    added = C.price_rows_to_add(C.backfill_zero_prices(load(spark, root, "item_master"), prices))
    return _publish(spark, out_root, {"item_prices": prices.unionByName(added.select(*prices.columns))})


def publish_case_counts(spark: SparkSession, root: str, out_root: str) -> str:
    """The item table with stored case counts set from the count sheet."""
    items = load(spark, root, "item_master")
    counts = S.set_case_counts_from_sheet(stock_sheet_text(spark, root), items)
    new = items.drop("cases_on_hand").join(counts.select("item_code", "cases_on_hand"), "item_code") \
        .select(*items.columns)
    return _publish(spark, out_root, {"item_master": new}, changed=counts.where("changed").count())


def publish_opening_stock(spark: SparkSession, root: str, out_root: str) -> str:
    """Replace the main store's stock with opening entries: its earlier ledger rows removed,
    opening rows appended, its bins zeroed then set, other warehouses untouched, and the
    items' case counters set; opening batches and lines written apart."""
    sheet, items = stock_sheet_text(spark, root), load(spark, root, "item_master")
    ledger, bins = load(spark, root, "stock_ledger"), load(spark, root, "bins")
    opening = S.load_opening_stock(sheet, items)
    warehouse = S.MAIN_STORE
    first_id = (ledger.agg(F.max("entry_id")).first()[0] or 0) + 1
    here = F.col("warehouse").eqNullSafe(warehouse)
    new_ledger = ledger.where(~here).unionByName(
        S.opening_ledger_rows(opening, first_id).select(*ledger.columns))
    run = new_run_dir(out_root)
    counts = write_tables(run, {"stock_ledger": new_ledger, "opening_batches": S.opening_batches(sheet, items),
                                "opening_lines": opening})
    written = spark.read.parquet(f"{run}/stock_ledger")
    new_bins = bins.where(~here).unionByName(S.bins_from_ledger(bins.where(here), written.where(here)))
    counters = items.join(opening.select("item_code", F.col("qty").cast("bigint").alias("_q")), "item_code", "left") \
        .withColumn("cases_on_hand", F.coalesce("_q", "cases_on_hand")).drop("_q")
    counts.update(write_tables(run, {"bins": new_bins, "item_master": counters}))
    write_manifest(spark, run, counts)
    return run


def publish_purge(spark: SparkSession, root: str, out_root: str) -> str:
    """Purged invoices, lines and ledger with rebuilt bins, as new snapshots."""
    inv, lines, ledger, bins = S.purged_tables(load(spark, root, "sales_invoices"), load(spark, root, "invoice_lines"),
                                               load(spark, root, "stock_ledger"), load(spark, root, "bins"))
    return _publish(spark, out_root, {"sales_invoices": inv, "invoice_lines": lines, "stock_ledger": ledger,
                                      "bins": bins})


def publish_renames(spark: SparkSession, root: str, out_root: str) -> str:
    """Every table that refers to items with the catalogue renumbering applied; rejected
    renames written apart."""
    items = load(spark, root, "item_master")
    ok, rejected = M.accepted_renames(C.recode_items(items), items)
    names = ("item_master", "item_prices", "invoice_lines", "stock_ledger", "bins", "item_lots")
    tables = {t: M.apply_renames(load(spark, root, t), ok) for t in names}
    tables["rejected_renames"] = rejected
    return _publish(spark, out_root, tables)


def publish_cascade_delete(spark: SparkSession, root: str, out_root: str) -> str:
    """Remaining customers, invoices, lines and events after deleting disabled customers,
    checked for rows that still refer to a removed key before the manifest is written."""
    t = {n: load(spark, root, n) for n in ("customer_accounts", "sales_invoices", "invoice_lines", "doc_events")}
    customers, invoices, lines, events = M.cascade_remaining(*t.values())
    run = new_run_dir(out_root)
    counts = write_tables(run, {"customer_accounts": customers, "sales_invoices": invoices,
                                "invoice_lines": lines, "doc_events": events})
    gone_customers = t["customer_accounts"].where("disabled").select(F.col("name").alias("k"))
    kept_inv = spark.read.parquet(f"{run}/sales_invoices")
    gone_inv = t["sales_invoices"].join(kept_inv.select("name"), "name", "left_anti").select(F.col("name").alias("k"))
    gone = gone_customers.unionByName(gone_inv)
    kept_lines = spark.read.parquet(f"{run}/invoice_lines")
    kept_events = spark.read.parquet(f"{run}/doc_events")
    orphans = (kept_lines.join(gone_inv, kept_lines["parent"] == gone_inv["k"], "left_semi").count()
               + kept_inv.join(gone_customers, kept_inv["customer"] == gone_customers["k"], "left_semi").count()
               + kept_events.join(gone, kept_events["doc_name"] == gone["k"], "left_semi").count()
               + kept_events.join(gone_customers, kept_events["customer"] == gone_customers["k"], "left_semi").count())
    if orphans:
        raise RuntimeError(f"{orphans} remaining rows refer to removed keys")
    write_manifest(spark, run, counts, extra={"orphans": orphans})
    return run


def publish_validated_items(spark: SparkSession, root: str, out_root: str) -> str:
    """Catalogue items without uniqueness violations, and the violating rows apart."""
    items = load(spark, root, "item_master")
    bad = M.validate_item_uniqueness(items)
    return _publish(spark, out_root, {"item_master": items.join(bad.select("item_code"), "item_code", "left_anti"),
                                      "rejected": items.join(bad, "item_code")})


def publish_stock_variance(spark: SparkSession, root: str, out_root: str) -> str:
    """The count comparison in report order, with the row count per status in the manifest."""
    compared = S.compare_stock_counts(stock_sheet_text(spark, root), load(spark, root, "item_master"))
    ordered, per_status = S.stock_variance(compared)
    return _publish(spark, out_root, {"stock_variance": ordered},
                    statuses={r.status: r["count"] for r in per_status.collect()})


def publish_price_feed(spark: SparkSession, root: str, out_root: str, profile: str = "active_first") -> str:
    """The cleaned price feed, with the dropped rows counted per reason in the manifest."""
    feed = price_feed_text(spark, root)
    drops = {r.reason: r["count"] for r in C.feed_drop_counts(feed, profile).collect()}
    return _publish(spark, out_root, {"price_feed": C.conform_price_feed(feed, profile)}, dropped=drops)


def publish_conformed_sheet(spark: SparkSession, root: str, out_root: str) -> str:
    """The typed count sheet, with the dropped rows counted in the manifest."""
    sheet = stock_sheet_text(spark, root)
    drops = {r.reason: r["count"] for r in C.sheet_drop_counts(sheet).collect()}
    return _publish(spark, out_root, {"stock_sheet": C.conform_stock_sheet(sheet)}, dropped=drops)


def publish_barcode_index(spark: SparkSession, root: str, out_root: str) -> str:
    """The item-barcode child table as JSON records of item_code and barcode."""
    run = new_run_dir(out_root)
    index = C.barcode_index(load(spark, root, "item_master")).select("item_code", "barcode")
    counts = write_tables(run, {"item_barcodes": index}, "json")
    write_manifest(spark, run, counts)
    return run


def publish_pos_documents(spark: SparkSession, root: str, out_root: str) -> str:
    """Invoices with their lines, payments and stock issues from the closed POS orders in the event stream."""
    orders = E.pos_order_stream(spark, root, work_dir(spark, "streams", "pos_documents"))
    lines = E.pos_order_lines(orders, load(spark, root, "item_master"))
    booked = E.booked_orders(orders, lines)
    tables = {f"{kind}s": booked.where(F.col("doc_type") == kind) for kind in ("invoice", "payment", "stock_issue")}
    return _publish(spark, out_root, tables | {"invoice_lines": lines})


def publish_event_movements(spark: SparkSession, root: str, out_root: str) -> str:
    """The stock ledger with the movements of the event streams, bins that equal it, and the
    movements set aside for want of an item or a warehouse.

    A ledger that already holds the movements stays as it is.
    """
    ledger = load(spark, root, "stock_ledger")
    entries = E.movement_entries(E.invoice_stock_stream(spark, root), E.lot_stock_stream(spark, root))
    new, aside = E.split_movements(entries, ledger)
    times = load(spark, root, "doc_events").groupBy("event_id").agg(
        F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.min("ts").cast("timestamp_ntz")).alias("posting_ts"),
        F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.min("received_ts").cast("timestamp_ntz")).alias("creation"))
    rows = new.join(times, "event_id").withColumn("is_cancelled", F.lit(False)).withColumn(
        "valuation_rate", F.when(F.col("voucher_type") == "Purchase Receipt", F.lit(1)).cast("decimal(18,4)"))
    run = new_run_dir(out_root)
    counts = write_tables(run, {"stock_ledger": ledger.unionByName(rows.select(ledger.columns)), "movements_set_aside": aside})
    written = spark.read.parquet(f"{run}/stock_ledger")
    counts.update(write_tables(run, {"bins": S.bins_from_ledger(load(spark, root, "bins"), written)}))
    write_manifest(spark, run, counts)
    return run


def publish_recurring_invoices(spark: SparkSession, root: str, out_root: str, counter: int = 4999) -> str:
    """Draft invoices that recurring schedules owe, with copied lines, the schedules moved on, and
    due schedules whose reference invoice is missing.  The manifest holds the new counter."""
    schedules, invoices, lines = (load(spark, root, t) for t in ("auto_repeats", "sales_invoices", "invoice_lines"))
    run, day = new_run_dir(out_root), as_date(AS_OF)
    counts = write_tables(run, {"created": O.create_recurring_invoices(schedules, invoices, lines, AS_OF, counter)})
    created = spark.read.parquet(f"{run}/created")
    named = created.select(F.format_string("REC-SINV-%d-%05d", F.year(day), "invoice_no").alias("new_name"), "reference_document")
    copies = invoices.dropDuplicates(["name"]).join(named, F.col("name") == F.col("reference_document")).withColumns({
        "name": F.col("new_name"), "due_date": F.date_add(day, F.date_diff("due_date", "posting_date")), "posting_date": day,
        "docstatus": F.lit(0), "outstanding_amount": F.col("grand_total"), "modified": day.cast("timestamp_ntz")})
    copied_lines = lines.join(named, F.col("parent") == F.col("reference_document")).withColumn("parent", F.col("new_name"))
    moved = schedules.join(created.select(F.col("schedule").alias("name"), "next_date", F.lit(True).alias("billed")).dropDuplicates(["name"]), "name", "left")
    next_date = F.when(F.col("billed"), F.col("next_date")).otherwise(F.col("next_schedule_date"))
    counts.update(write_tables(run, {
        "sales_invoices": copies.select(invoices.columns), "invoice_lines": copied_lines.select(lines.columns),
        "auto_repeats": moved.withColumn("next_schedule_date", next_date).select(schedules.columns),
        "missing_references": O.owed_schedules(schedules, invoices)[1]}))
    write_manifest(spark, run, counts, extra={"series_counter": counter + counts["created"]})
    return run


def publish_purchase_orders(spark: SparkSession, root: str, out_root: str) -> str:
    """Draft purchase order lines, and reorder alerts without a supplier."""
    alerts = O.reorder_alerts(load(spark, root, "bins"), load(spark, root, "item_planning"))
    return _publish(spark, out_root, {"purchase_order_lines": O.draft_purchase_orders(alerts, load(spark, root, "item_prices")),
                                      "alerts_without_supplier": alerts.where(~O.has_supplier())})


def publish_pos_menu(spark: SparkSession, root: str, out_root: str) -> str:
    """The item master with the products that only the POS knew, and rejected products with their reason."""
    items = load(spark, root, "item_master")
    synced = C.sync_pos_menu(C.conform_price_feed(price_feed_text(spark, root)), items)
    return _publish(spark, out_root, {
        "item_master": items.unionByName(C.menu_items(synced, items), allowMissingColumns=True),
        "rejected_products": synced.where(F.col("outcome") != "created")})


def publish_clean_prices(spark: SparkSession, root: str, out_root: str) -> str:
    """The price table without superseded records and those of unknown items, which are kept apart."""
    prices = load(spark, root, "item_prices")
    removed = H.clean_price_lists(prices, load(spark, root, "item_master"))
    return _publish(spark, out_root, {"item_prices": prices.join(removed, "name", "left_anti").select(prices.columns), "removed": removed})


def publish_consumed_lots(spark: SparkSession, root: str, out_root: str) -> str:
    """The lot table with sold-out lots marked Consumed."""
    lots = load(spark, root, "item_lots")
    gone = H.mark_consumed_lots(lots, load(spark, root, "bins")).where(F.col("new_status") == "Consumed").select("name").distinct()
    marked = lots.join(gone.withColumn("gone", F.lit(True)), "name", "left")
    return _publish(spark, out_root, {"item_lots": marked.withColumn(
        "status", F.when(F.col("gone") & F.col("warehouse").isNotNull(), F.lit("Consumed")).otherwise(F.col("status"))).select(lots.columns)})


def publish_revalued_bins(spark: SparkSession, root: str, out_root: str) -> str:
    """The bins with quantities from the ledger and values by first in, first out."""
    bins = load(spark, root, "bins")
    new = H.revalue_bins(bins, load(spark, root, "stock_ledger")).select(
        *S.KEY, *[F.col(c).alias(f"new_{c}") for c in ("actual_qty", "stock_value", "valuation_rate")]).distinct()
    values = {"actual_qty": "new_actual_qty", "projected_qty": "new_actual_qty", "stock_value": "new_stock_value",
              "valuation_rate": "new_valuation_rate"}
    return _publish(spark, out_root, {"bins": bins.join(new, S.KEY).withColumns({k: F.col(v) for k, v in values.items()}).select(bins.columns)})


def publish_closest_name_prices(spark: SparkSession, root: str, out_root: str) -> str:
    """A new price snapshot from the closest-name sync: moved prices updated, items without one added."""
    prices = load(spark, root, "item_prices")
    sync = J.sync_prices_by_closest_name(load(spark, root, "item_master"), price_feed_text(spark, root), prices)
    listed = prices.where(F.col("price_list") == STANDARD_SELLING).select("item_code").distinct().withColumn("listed", F.lit(True))
    changes = sync.join(listed, "item_code", "left").withColumn(
        "action", F.when((F.col("action") == "update") & F.col("listed").isNull(), F.lit("insert")).otherwise(F.col("action"))).drop("listed")
    return _publish(spark, out_root, {"item_prices": apply_price_sync(prices, changes), "changes": sync})


def publish_rollback(spark: SparkSession, root: str, out_root: str) -> str:
    """The ledger without the rolled-back reconciliations, bins that equal it, and removed rows per voucher type."""
    ledger = load(spark, root, "stock_ledger")
    removal = F.coalesce(S.reconciliation_removal(ledger), F.lit(False))
    run = new_run_dir(out_root)
    counts = write_tables(run, {"stock_ledger": ledger.where(~removal),
                                "removed": ledger.where(removal).groupBy("voucher_type").agg(F.count(F.lit(1)).alias("rows"))})
    written = spark.read.parquet(f"{run}/stock_ledger")
    counts.update(write_tables(run, {"bins": S.bins_from_ledger(load(spark, root, "bins"), written)}))
    write_manifest(spark, run, counts)
    return run


def publish_shipments(spark: SparkSession, root: str, out_root: str) -> str:
    """The expiry shipments that follow from received lots."""
    return _publish(spark, out_root, {"expiry_shipments": X.receipts_to_shipments(load(spark, root, "item_lots"), load(spark, root, "item_master"))})
