"""Maintenance jobs: access audit, census, deletes, renames, snapshot diffs, bundles
and catalogue integrity checks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from larder.functions.text import alnum_key, space_key
from larder.operators.graph import connected_components
from larder.session import ensure_checkpoint_dir


# ----------------------------------------------------------------------------------
# Access

def role_membership(users: DataFrame) -> DataFrame:
    """Sorted distinct roles of each enabled desk user."""
    roles = F.array_sort(F.array_distinct(F.coalesce("roles", F.array().cast("array<string>"))))
    return (users.where(F.col("enabled") & (F.col("user_type") != "Website User") & (F.col("name") != "Guest"))
            .select(F.col("name").alias("user_name"), "role_profile_name", roles.alias("roles"),
                    F.size(roles).cast("int").alias("role_count")))


def merge_role_memberships(users: DataFrame, role: str = "Stock User") -> DataFrame:
    """Existing user-role pairs united with the wanted role for enabled system users."""
    existing = users.select(F.col("name").alias("user_name"), F.explode("roles").alias("role")).distinct() \
        .withColumn("old", F.lit(True))
    wanted = users.where(F.col("enabled") & (F.col("user_type") == "System User")) \
        .select(F.col("name").alias("user_name"), F.lit(role).alias("role"))
    return (existing.join(wanted, ["user_name", "role"], "full")
            .select("user_name", "role", F.col("old").isNull().alias("added")))


# ----------------------------------------------------------------------------------
# Census and deletes

def table_census(loaders: Mapping[str, Callable[[], DataFrame]]) -> DataFrame:
    """Row counts of every table, largest first; a table that cannot be read is flagged.

    All counts run as one job: each readable table contributes a one-row aggregate.
    """
    parts = []
    spark = None
    for name, load in loaders.items():
        try:
            df = load()
            spark = df.sparkSession
            parts.append(df.groupBy().agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(name).alias("table_name"), "rows", F.lit(False).alias("error")))
        except Exception:  # an unreadable table is reported, the others continue
            parts.append(name)
    frames = [p for p in parts if not isinstance(p, str)]
    failed = [p for p in parts if isinstance(p, str)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    if failed:
        bad = spark.createDataFrame([(n, None, True) for n in failed], "table_name string, rows bigint, error boolean")
        out = out.unionByName(bad)
    return out.orderBy(F.col("rows").desc_nulls_last(), "table_name")


def cascade_delete_customers(customers: DataFrame, invoices: DataFrame, lines: DataFrame,
                             events: DataFrame) -> DataFrame:
    """Deleted and remaining rows per table when disabled customers go with their documents."""
    roots = customers.where(F.col("disabled")).select(F.col("name").alias("root"))
    gone_inv = invoices.join(roots, invoices["customer"] == roots["root"], "left_semi") \
        .select(F.col("name").alias("gone_invoice"))
    keys = roots.select(F.col("root").alias("k")).unionByName(gone_inv.select(F.col("gone_invoice").alias("k"))).distinct()

    def counts(name: str, df: DataFrame, gone: Column) -> DataFrame:
        return df.groupBy().agg(F.count_if(gone).alias("deleted_rows"), F.count_if(~gone).alias("remaining_rows")) \
            .select(F.lit(name).alias("table_name"), "deleted_rows", "remaining_rows")

    c = customers.select(F.col("disabled").alias("g"))
    i = invoices.join(roots.withColumn("g", F.lit(True)), invoices["customer"] == F.col("root"), "left")
    ln = lines.join(gone_inv.withColumn("g", F.lit(True)), lines["parent"] == F.col("gone_invoice"), "left")
    ev = (events.join(roots.withColumn("g1", F.lit(True)), events["customer"] == F.col("root"), "left")
          .join(keys.withColumn("g2", F.lit(True)), events["doc_name"] == F.col("k"), "left"))
    return (counts("customer_accounts", c, F.col("g"))
            .unionByName(counts("sales_invoices", i, F.col("g").isNotNull()))
            .unionByName(counts("invoice_lines", ln, F.col("g").isNotNull()))
            .unionByName(counts("doc_events", ev, F.col("g1").isNotNull() | F.col("g2").isNotNull())))


def cascade_remaining(customers: DataFrame, invoices: DataFrame, lines: DataFrame, events: DataFrame):
    """The four tables after the cascade delete."""
    roots = customers.where(F.col("disabled")).select(F.col("name").alias("root"))
    inv = invoices.join(roots, invoices["customer"] == roots["root"], "left_anti")
    gone_inv = invoices.join(roots, invoices["customer"] == roots["root"], "left_semi").select(F.col("name").alias("k"))
    keys = roots.select(F.col("root").alias("k")).unionByName(gone_inv).distinct()
    ln = lines.join(gone_inv, lines["parent"] == gone_inv["k"], "left_anti")
    ev = (events.join(roots, events["customer"] == roots["root"], "left_anti")
          .join(keys, events["doc_name"] == keys["k"], "left_anti"))
    return customers.where(~F.col("disabled")), inv, ln, ev


# ----------------------------------------------------------------------------------
# Renames

def accepted_renames(renames: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split renames into accepted and rejected, so that no two items end with the same code.

    A rename is rejected if its new code belongs to an item that keeps it.  An item whose own
    rename is rejected keeps its code too, so a whole chain of renames may go.  Of several
    renames to one code, that of the smallest old code counts; of several of one item, that to
    the smallest new code.  A rename to the same code is neither.
    """
    ensure_checkpoint_dir(items.sparkSession)
    moves = renames.where(~F.col("old_code").eqNullSafe(F.col("new_code"))).select("old_code", "new_code")
    of_item = moves.groupBy("old_code").agg(F.min("new_code").alias("new_code"))
    first = of_item.groupBy("new_code").agg(F.min("old_code").alias("old_code")).select("old_code", "new_code").checkpoint()
    kept = items.select(F.col("item_code").alias("node")).distinct().join(first.select(F.col("old_code").alias("node")), "node", "left_anti")
    ok = first
    if not first.join(kept, first["new_code"] == kept["node"], "left_semi").isEmpty():
        # Each code has one rename from it and one to it at most, so connected renames are a chain or a circle.
        chains = connected_components(first, "old_code", "new_code")
        stuck = chains.join(chains.join(kept, "node", "left_semi").select("component").distinct(), "component", "left_semi")
        ok = first.join(stuck.select(F.col("node").alias("old_code")), "old_code", "left_anti").select("old_code", "new_code")
    return ok, moves.join(ok, ["old_code", "new_code"], "left_anti")


def apply_renames(df: DataFrame, renames: DataFrame, column: str = "item_code") -> DataFrame:
    """Replace every value equal to an old code by its new code, all at once."""
    r = renames.select(F.col("old_code").alias("_old"), F.col("new_code").alias("_new"))
    return (df.join(r, df[column] == r["_old"], "left")
            .withColumn(column, F.coalesce(F.col("_new"), F.col(column))).drop("_old", "_new"))


def renamed_row_counts(tables: Mapping[str, DataFrame], renames: DataFrame) -> DataFrame:
    """Rows whose item code a rename changes, per table."""
    r = renames.select(F.col("old_code").alias("item_code"))
    out = None
    for name, df in tables.items():
        part = df.select("item_code").join(r, "item_code", "left_semi").groupBy() \
            .agg(F.count(F.lit(1)).alias("renamed_rows")).select(F.lit(name).alias("table_name"), "renamed_rows")
        out = part if out is None else out.unionByName(part)
    return out


# ----------------------------------------------------------------------------------
# Snapshots

def snapshot_diff(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row per changed field between two snapshots matched on ``key``.

    Records only on one side give a single row with field '*'.  Values are compared
    null-safely and reported as text.
    """
    cols = [c for c in before.columns if c != key and c in after.columns]
    b = before.select(key, F.struct(*cols).alias("b"), F.lit(True).alias("in_b"))
    a = after.select(key, F.struct(*cols).alias("a"), F.lit(True).alias("in_a"))
    j = b.join(a, key, "full")
    text = lambda c: F.when(c.isNotNull(), c.cast("string"))
    diffs = F.array(*[F.when(~F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")),
                             F.struct(F.lit(c).alias("field"), text(F.col(f"b.{c}")).alias("old_value"),
                                      text(F.col(f"a.{c}")).alias("new_value"))) for c in cols])
    both = j.where(F.col("in_b").isNotNull() & F.col("in_a").isNotNull()) \
        .select(key, F.explode(F.array_compact(diffs)).alias("d")).select(key, "d.*")
    one_side = j.where(F.col("in_b").isNull() | F.col("in_a").isNull()).select(
        key, F.lit("*").alias("field"),
        F.when(F.col("in_b").isNotNull(), F.to_json("b")).alias("old_value"),
        F.when(F.col("in_a").isNotNull(), F.to_json("a")).alias("new_value"))
    return both.unionByName(one_side)


def verify_replica(expected: DataFrame, replica: DataFrame, key: str = "item_code",
                   children: str = "barcodes") -> DataFrame:
    """Every expected record: missing from the replica, with a different child count, or present."""
    e = expected.select(key, F.size(F.coalesce(children, F.array())).cast("int").alias("expected_children"))
    r = replica.select(key, F.size(F.coalesce(children, F.array())).cast("int").alias("replica_children"))
    j = e.join(r, key, "left")
    status = F.when(F.col("replica_children").isNull(), F.lit("missing")) \
        .when(F.col("replica_children") != F.col("expected_children"), F.lit("children_differ")) \
        .otherwise(F.lit("present"))
    return j.select(key, status.alias("status"), "expected_children", "replica_children")


# ----------------------------------------------------------------------------------
# Bundles

AUDIT_FIELDS = ("modified", "creation", "owner", "modified_by", "parent", "parenttype", "parentfield")


def bundle_records(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """One JSON record per row without audit fields; nulls written as JSON null."""
    cols = [c for c in df.columns if c not in AUDIT_FIELDS]
    return df.select(F.lit(table_name).alias("table_name"), F.col(key).alias("name"),
                     F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("record"))


def export_bundle(tables: Sequence[tuple[str, str, Callable[[], DataFrame]]]) -> tuple[DataFrame, list[str]]:
    """Records of every table that can be read; the names of those that cannot."""
    out, failed = None, []
    for name, key, load in tables:
        try:
            part = bundle_records(load(), name, key)
        except Exception:  # a failing table is recorded and the export goes on
            failed.append(name)
            continue
        out = part if out is None else out.unionByName(part)
    return out, failed


def import_bundle(bundle: DataFrame, targets: Sequence[tuple[str, str, DataFrame]]) -> tuple[DataFrame, dict]:
    """Upsert bundle records into targets in the given (dependency) order.

    Returns counts of created, updated and failed records per table, and the
    upserted tables.  A record that does not parse into the target's schema fails.
    """
    counts, results = None, {}
    for name, key, target in targets:
        schema: StructType = StructType([f for f in target.schema.fields if f.name not in AUDIT_FIELDS])
        marked = StructType([*schema.fields, StructField("_unreadable", StringType())])
        recs = bundle.where(F.col("table_name") == name).select(
            F.col("name").alias("_key"), F.from_json("record", marked, {"columnNameOfCorruptRecord": "_unreadable"}).alias("r"))
        readable = F.col("r")[key].isNotNull() & F.col("r._unreadable").isNull()
        parsed = recs.select("_key", F.when(readable, F.col("r").dropFields("_unreadable")).alias("r"))
        tk = target.select(F.col(key).alias("_key"), F.lit(True).alias("_exists"))
        flagged = parsed.join(tk, "_key", "left")
        part = flagged.groupBy().agg(
            F.count_if(F.col("r").isNotNull() & F.col("_exists").isNull()).alias("created"),
            F.count_if(F.col("r").isNotNull() & F.col("_exists").isNotNull()).alias("updated"),
            F.count_if(F.col("r").isNull()).alias("failed")).select(F.lit(name).alias("table_name"), "*")
        counts = part if counts is None else counts.unionByName(part)
        good = parsed.where(F.col("r").isNotNull()).select("r.*")
        kept = target.select(*schema.fieldNames()).join(good.select(F.col(key).alias("_k")),
                                                        F.col(key) == F.col("_k"), "left_anti")
        results[name] = kept.unionByName(good)
    return counts, results


# ----------------------------------------------------------------------------------
# Catalogue integrity

def _other_min(df: DataFrame, key: str, code: str = "item_code") -> DataFrame:
    """For each row, the smallest other ``code`` sharing ``key`` (null when alone).

    Two aggregates (the smallest code, then the smallest code besides it) instead
    of collecting each group, so a large group stays spread over tasks.
    """
    m1 = df.groupBy(key).agg(F.min(code).alias("_m1"))
    j = df.join(m1, key)
    m2 = j.where(F.col(code) != F.col("_m1")).groupBy(key).agg(F.min(code).alias("_m2"))
    return j.join(m2, key, "left").select(
        *df.columns, F.when(F.col(code) == F.col("_m1"), F.col("_m2")).otherwise(F.col("_m1")).alias("_other"))


def validate_item_uniqueness(items: DataFrame) -> DataFrame:
    """Each item's first violation: empty name, near-duplicate name or reused invoice alias."""
    base = items.select("item_code", alnum_key(F.col("item_name")).alias("nk"),
                        F.lower(F.regexp_replace(F.coalesce("invoice_alias", F.lit("")), " +$", "")).alias("ak"))
    by_name = _other_min(base.where(F.col("nk") != ""), "nk").select("item_code", F.col("_other").alias("name_dup"))
    by_alias = _other_min(base.where(F.col("ak") != ""), "ak").select("item_code", F.col("_other").alias("alias_dup"))
    j = base.join(by_name, "item_code", "left").join(by_alias, "item_code", "left")
    violation = (F.when(F.col("nk") == "", F.lit("empty_name"))
                 .when(F.col("name_dup").isNotNull(), F.lit("duplicate_name"))
                 .when(F.col("alias_dup").isNotNull(), F.lit("duplicate_alias")))
    conflict = (F.when(F.col("nk") == "", F.lit(None).cast("string"))
                .when(F.col("name_dup").isNotNull(), F.col("name_dup"))
                .otherwise(F.col("alias_dup")))
    return j.select("item_code", violation.alias("violation"), conflict.alias("conflict_with")) \
        .where(F.col("violation").isNotNull())


def validate_active_items(items: DataFrame) -> DataFrame:
    """The first violation of each enabled item against the other enabled ones: item_code, violation, conflict_with.

    Checked in turn: an empty name, then a name (white space and case apart), SKU or invoice
    alias that another item has.  `conflict_with` is the smallest such item.
    """
    rules = {"duplicate_name": space_key("item_name"), "duplicate_sku": F.trim(F.coalesce("sku", F.lit(""))),
             "duplicate_alias": F.trim(F.coalesce("invoice_alias", F.lit("")))}
    base = items.where(~F.coalesce("disabled", F.lit(False))).select("item_code", *[key.alias(rule) for rule, key in rules.items()])
    empty = base.where(F.col("duplicate_name") == "").select("item_code", F.lit(0).alias("at"), F.lit("empty_name").alias("violation"),
                                                             F.lit(None).cast("string").alias("conflict_with"))
    found = [_other_min(base.select("item_code", rule).where(F.col(rule) != ""), rule).where(F.col("_other").isNotNull())
             .select("item_code", F.lit(at).alias("at"), F.lit(rule).alias("violation"), F.col("_other").alias("conflict_with"))
             for at, rule in enumerate(rules, 1)]
    return reduce(DataFrame.unionByName, found, empty).groupBy("item_code").agg(
        F.min(F.struct("at", "violation", "conflict_with")).alias("v")).select("item_code", "v.violation", "v.conflict_with")


def duplicate_item_clusters(items: DataFrame) -> DataFrame:
    """Connected clusters of items linked by a shared barcode or equal name key.

    Every item is linked to the smallest code that shares the barcode or name, so a
    large group adds one link per item and is combined partially before each shuffle.
    """
    members = (items.select("item_code", F.explode("barcodes").alias("g")).select("item_code", F.concat(F.lit("b:"), "g").alias("g"))
               .unionByName(items.select("item_code", F.concat(F.lit("n:"), space_key(F.col("item_name"))).alias("g"))))
    first = members.groupBy("g").agg(F.min("item_code").alias("first"))
    clusters = connected_components(members.join(first, "g").select("item_code", "first"), "item_code", "first")
    size = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clusters.join(size, "component").select(
        F.col("node").alias("item_code"), F.col("component").alias("cluster_id"), "cluster_size")


# ----------------------------------------------------------------------------------
# Migration between environments

PROTECTED_FIELDS = ("modified", "creation", "modified_by", "owner")


def migrate_documents(source: DataFrame, target: DataFrame, key: str, builtin: Column | None = None,
                      protected: tuple[str, ...] = PROTECTED_FIELDS) -> tuple[DataFrame, DataFrame]:
    """Copy customised records from ``source`` into ``target``.

    Records matching ``builtin`` are skipped.  A record whose key exists in the
    target replaces it, except that the target keeps its own ``protected``
    fields; list (child) columns are replaced whole.  Other records are created
    with protected fields empty.  Returns the migrated target table and one
    report row per source record (key, action, child counts before and after).
    """
    skip = builtin if builtin is not None else F.lit(False)
    src = source.withColumn("_builtin", skip)
    cols = target.columns
    lists = [f.name for f in target.schema.fields if f.dataType.typeName() == "array"]
    moving = src.where(~F.col("_builtin"))
    tgt = target.select(*[F.col(c).alias(f"_t_{c}") for c in cols])
    j = moving.join(tgt, moving[key] == tgt[f"_t_{key}"], "left")
    exists = F.col(f"_t_{key}").isNotNull()
    merged = j.select(*[
        (F.when(exists, F.col(f"_t_{c}")).otherwise(F.lit(None).cast(target.schema[c].dataType))
         if c in protected else F.col(c).cast(target.schema[c].dataType)).alias(c) for c in cols])
    untouched = target.join(moving.select(F.col(key).alias("_k")), target[key] == F.col("_k"), "left_anti")
    migrated = untouched.unionByName(merged)
    size = lambda c: F.size(F.coalesce(F.col(c), F.array())) if lists else F.lit(None)
    report = (src.join(tgt.select(f"_t_{key}", *[f"_t_{c}" for c in lists[:1]]),
                       src[key] == F.col(f"_t_{key}"), "left")
              .select(F.col(key).alias(key),
                      F.when(F.col("_builtin"), F.lit("skipped_builtin"))
                      .when(F.col(f"_t_{key}").isNotNull(), F.lit("updated")).otherwise(F.lit("created")).alias("action"),
                      (F.when(F.col(f"_t_{key}").isNotNull(), size(f"_t_{lists[0]}")) if lists else F.lit(None))
                      .cast("int").alias("target_children"),
                      (F.when(~F.col("_builtin"), size(lists[0])) if lists else F.lit(None)).cast("int")
                      .alias("migrated_children")))
    return migrated, report
