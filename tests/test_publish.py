"""Jobs that write snapshots: idempotence and manifests."""

import os

import pytest
from pyspark.sql import functions as F

from larder.operators import matching as J
from larder.operators import stock as S
from larder.plans import publish as P
from larder.sources.snapshots import read_manifest
from larder.sources.tables import load, price_feed_text, stock_sheet_text


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_price_sync_is_idempotent(spark, root, tmp_path):
    run = P.publish_price_sync(spark, root, str(tmp_path / "out"))
    m = read_manifest(spark, run)
    assert m["tables"]["item_prices"] == spark.read.parquet(f"{run}/item_prices").count()
    again = J.sync_pos_prices(load(spark, root, "item_master"), price_feed_text(spark, root),
                              spark.read.parquet(f"{run}/item_prices"))
    assert again.where(F.col("action").isin("insert", "update")).count() == 0


def test_reconciliation_leaves_no_difference(spark, root, tmp_path):
    run = P.publish_reconciliation(spark, root, str(tmp_path / "out"))
    lines = spark.read.parquet(f"{run}/reconciliation_lines")
    assert lines.count() > 0
    again = S.post_stock_reconciliation(stock_sheet_text(spark, root), load(spark, root, "item_master"),
                                        spark.read.parquet(f"{run}/bins"))
    assert again.count() == 0


def test_bundle_and_quarantine_manifests(spark, root, tmp_path):
    run = P.publish_bundle(spark, root, str(tmp_path / "bundle"))
    m = read_manifest(spark, run)
    assert m["failed"] == []
    assert m["tables"]["item_master"] == load(spark, root, "item_master").count()
    q = P.publish_sheet_quarantine(spark, root, str(tmp_path / "quarantine"))
    mq = read_manifest(spark, q)
    assert mq["tables"]["valid"] + mq["tables"]["rejected"] == load(spark, root, "stock_sheet").count()
    c = P.publish_catalog_load(spark, root, str(tmp_path / "catalog"))
    assert read_manifest(spark, c)["tables"]["items"] > 0


@pytest.mark.parametrize("job", ["publish_rebuilt_bins", "publish_expiry_sweep", "publish_role_memberships",
                                 "publish_backfilled_prices", "publish_case_counts", "publish_opening_stock",
                                 "publish_purge", "publish_renames", "publish_cascade_delete",
                                 "publish_validated_items", "publish_stock_variance", "publish_price_feed",
                                 "publish_conformed_sheet", "publish_pos_documents"])
def test_publish_jobs_write_manifests(spark, root, tmp_path, job):
    run = getattr(P, job)(spark, root, str(tmp_path / job))
    m = read_manifest(spark, run)
    for name, n in m["tables"].items():
        assert spark.read.parquet(f"{run}/{name}").count() == n


def test_second_backfill_adds_nothing(spark, root, tmp_path):
    from larder.operators import catalog as C
    run = P.publish_backfilled_prices(spark, root, str(tmp_path / "b"))
    again = C.backfill_zero_prices(load(spark, root, "item_master"), spark.read.parquet(f"{run}/item_prices"))
    assert again.count() == 0


def test_opening_stock_sets_main_store(spark, root, tmp_path):
    run = P.publish_opening_stock(spark, root, str(tmp_path / "o"))
    bins = spark.read.parquet(f"{run}/bins").where(F.col("warehouse") == "Main Store - QW")
    opening = {r.item_code: r.qty for r in S.load_opening_stock(stock_sheet_text(spark, root),
                                                                 load(spark, root, "item_master")).collect()}
    got = {r.item_code: r.actual_qty for r in bins.collect()}
    assert all(got.get(k) == v for k, v in opening.items())
    assert all(v == 0 for k, v in got.items() if k not in opening)


def test_barcode_index_json_round_trip(spark, root, tmp_path):
    run = P.publish_barcode_index(spark, root, str(tmp_path / "bc"))
    got = sorted((r.item_code, r.barcode) for r in spark.read.json(f"{run}/item_barcodes").collect())
    from larder.operators import catalog as C
    want = sorted((r.item_code, r.barcode) for r in C.barcode_index(load(spark, root, "item_master")).collect())
    assert got == want and read_manifest(spark, run)["tables"]["item_barcodes"] == len(want)


def test_pos_documents_balance(spark, root, tmp_path):
    run = P.publish_pos_documents(spark, root, str(tmp_path / "pos"))
    inv = spark.read.parquet(f"{run}/invoices")
    pay = spark.read.parquet(f"{run}/payments")
    issues = spark.read.parquet(f"{run}/stock_issues")
    assert inv.count() == pay.count() == inv.join(pay, "order_guid").count() > 0
    assert issues.join(inv, "order_guid", "left_anti").isEmpty() and not issues.isEmpty()
    lines = spark.read.parquet(f"{run}/invoice_lines").groupBy("order_guid").agg(F.sum("amount").alias("total"))
    assert inv.join(lines, "order_guid", "left").where(F.col("amount") != F.coalesce("total", F.lit(0))).isEmpty()


def test_import_writes_the_merged_tables_and_a_second_one_adds_nothing(spark, root, tmp_path):
    bundle = P.publish_bundle(spark, root, str(tmp_path / "bundle"))
    smaller = tmp_path / "smaller"
    for name, key in P.BUNDLED:
        load(spark, root, name).where(~F.col(key).endswith("0")).write.parquet(f"{smaller}/{name}.parquet")
    once = P.publish_import(spark, str(smaller), str(tmp_path / "once"), bundle)
    for name, key in P.BUNDLED:
        source = load(spark, root, name).where(F.col(key).isNotNull()).drop("modified")
        got = spark.read.parquet(f"{once}/{name}")
        assert sorted(map(str, got.where(F.col(key).isNotNull()).select(source.columns).collect())) == sorted(map(str, source.collect()))
        assert got.where("modified is null").isEmpty()
        got.write.parquet(f"{tmp_path}/merged/{name}.parquet")
    counts = read_manifest(spark, once)["records"]
    assert counts["item_master"]["created"] > 0 and counts["item_master"]["updated"] > 0
    twice = P.publish_import(spark, str(tmp_path / "merged"), str(tmp_path / "twice"), bundle)
    assert all(c["created"] == 0 for c in read_manifest(spark, twice)["records"].values())
    assert all(read_manifest(spark, run)["tables"] == read_manifest(spark, once)["tables"] for run in (once, twice))


def test_export_goes_on_after_a_table_that_fails_while_it_is_written(spark, root, tmp_path, monkeypatch):
    written = P.write_tables

    def failing(run, tables, fmt="parquet"):
        if "item_master" in tables:
            raise OSError("made up for this test")
        return written(run, tables, fmt)

    monkeypatch.setattr(P, "write_tables", failing)
    manifest = read_manifest(spark, P.publish_bundle(spark, root, str(tmp_path / "bundle")))
    assert manifest["failed"] == ["item_master"] and manifest["tables"]["item_prices"] > 0


def test_opening_stock_leaves_other_warehouses_alone(spark, root, tmp_path):
    run = P.publish_opening_stock(spark, root, str(tmp_path / "o"))
    after, before = spark.read.parquet(f"{run}/bins"), load(spark, root, "bins")
    elsewhere = F.col("warehouse") != "Main Store - QW"
    assert after.where(elsewhere).exceptAll(before.where(elsewhere)).isEmpty()
    assert before.where(elsewhere).exceptAll(after.where(elsewhere)).isEmpty()
    rated = ~elsewhere & F.col("valuation_rate").isNotNull()
    assert after.where(rated).count() == before.where(rated).count()


def test_import_counts_unreadable_records_and_loads_the_rest(spark):
    from larder.operators import maintenance as M
    target = spark.createDataFrame([("a", 1), ("b", 2)], "code string, n int")
    # Deliberately broken records, made up for this test.
    bundle = spark.createDataFrame([("t", "a", '{"code": "a", "n": 5}'), ("t", "b", '{"code": "b", "n": "x"}'),
                                    ("t", "c", '{"code": "c", "n": 7}'), ("t", "d", '{"code": ')], "table_name string, name string, record string")
    counts, tables = M.import_bundle(bundle, [("t", "code", target)])
    assert [tuple(r) for r in counts.collect()] == [("t", 1, 1, 2)]
    assert sorted(map(tuple, tables["t"].collect())) == [("a", 5), ("b", 2), ("c", 7)]
