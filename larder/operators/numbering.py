"""Gap-free numbering in a stated order, without gathering a group into one task.

``row_number()`` over ``Window.partitionBy(key)`` sends every row of a key to one
task; with a handful of keys (category prefixes, one barcode) a single key can
hold a third of the table.  ``ordinal`` instead range-partitions on
``(key, order)``, numbers rows inside each range partition, and adds the counts
of the earlier partitions of the same key.  The count table has at most one row
per (partition, key) pair, so it stays small however large the input grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import ensure_checkpoint_dir


def _slices(df: DataFrame, keys: Sequence[str], order_cols: list[Column]) -> DataFrame:
    """Range-partition on (keys, order) and tag each row with its partition id.

    Every run of a range exchange may draw other boundaries, so the tagged rows are written
    once (``checkpoint``, in the shared folder) and all later steps read those.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *[F.col(k) for k in keys], *order_cols) \
        .withColumn("_pid", F.spark_partition_id()).checkpoint()


def ordinal(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
            name: str = "n") -> DataFrame:
    """Add ``name``: 1, 2, 3 ... within each ``keys`` group in ``order``.

    ``order`` must be a total order within a group (end it with a unique column),
    otherwise the numbering of ties is arbitrary.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = _slices(df, keys, order_cols)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", *keys).orderBy(*order_cols)))
    counts = local.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_cnt"))
    joined = _add_offsets(local, counts, keys, "_cnt")
    return joined.select(*df.columns, (F.col("_local") + F.col("_off")).cast("bigint").alias(name))


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: str,
                name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over each ``keys`` group up to and including the row.

    Same layout as :func:`ordinal`: a range partition per slice of the order, a
    running sum inside each slice and the totals of the earlier slices added, so a
    hot key is spread over many tasks.  ``order`` must be total within a group.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = _slices(df, keys, order_cols)
    w = Window.partitionBy("_pid", *keys).orderBy(*order_cols) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum(value).over(w))
    totals = local.groupBy("_pid", *keys).agg(F.sum(value).alias("_tot"))
    joined = _add_offsets(local, totals, keys, "_tot")
    return joined.select(*df.columns, (F.col("_local") + F.col("_off")).alias(name))


def running_last(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: str, name: str) -> DataFrame:
    """Add ``name``: the last non-null ``value`` of a ``keys`` group up to and including the row.

    Same layout as :func:`running_sum`: each slice of the order carries on the last value of the
    slices before it.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = _slices(df, keys, order_cols)
    w = Window.partitionBy("_pid", *keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.last(value, ignorenulls=True).over(w))
    held = local.where(F.col(value).isNotNull())
    lasts = held.groupBy("_pid", *keys).agg(F.max_by(value, F.struct(*order_cols)).alias("_last"))
    counted = local.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_rows"))
    per_slice = counted.join(lasts, [counted["_pid"] == lasts["_pid"], *[counted[k].eqNullSafe(lasts[k]) for k in keys]], "left") \
        .select(counted["_pid"], *[counted[k] for k in keys], "_last")
    joined = _add_offsets(local, per_slice, keys, "_last", carry=True)
    return joined.select(*df.columns, F.coalesce("_local", "_off").alias(name))


def as_of_join(probes: DataFrame, rows: DataFrame, keys: Sequence[str], probe_time: str, row_time: str,
               tie: str, name: str) -> DataFrame:
    """Add ``name`` to every probe: the latest row of its ``keys`` at or before the probe's own time.

    ``name`` is a struct of the row's columns, null where there is none; of rows at the same time
    the one with the largest ``tie`` counts.  Rows and probes are ordered together by time, so a
    key with very many of either is spread over many tasks.
    """
    past = rows.select(*keys, F.col(row_time).alias("_time"), F.lit(0).alias("_kind"), F.col(tie).alias("_tie"),
                       F.struct(*rows.columns).alias("_row"))
    asked = probes.select(*keys, F.col(probe_time).alias("_time"), F.lit(1).alias("_kind"), F.struct(*probes.columns).alias("_probe"))
    found = running_last(past.unionByName(asked, allowMissingColumns=True), keys, ["_time", "_kind", "_tie"], "_row", name)
    return found.where(F.col("_kind") == 1).select("_probe.*", name)


def _add_offsets(local: DataFrame, per_slice: DataFrame, keys: Sequence[str], amount: str, carry: bool = False) -> DataFrame:
    """Add ``_off``: the summed ``amount`` of the earlier slices of the row's key (0 for most rows).

    With ``carry`` it is their last non-null ``amount`` instead, or null.

    Range slices split at most one key at each slice boundary (a hot key may span
    many slices), so only (slice, key) pairs of keys seen in several slices need an
    offset; there are at most about two per slice, which bounds the broadcast
    table by the partition count whatever the data size.
    """
    spread = Window.partitionBy(*keys)
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    split = (per_slice.withColumn("_slices", F.count(F.lit(1)).over(spread)).where(F.col("_slices") > 1)
             .select(F.col("_pid").alias("_opid"), *[F.col(k).alias(f"_ok{i}") for i, k in enumerate(keys)],
                     (F.last(amount, ignorenulls=True).over(before) if carry else F.coalesce(F.sum(amount).over(before), F.lit(0))).alias("_off")))
    joined = local.join(F.broadcast(split), on=[F.col("_pid") == F.col("_opid")]
                        + [F.col(k).eqNullSafe(F.col(f"_ok{i}")) for i, k in enumerate(keys)], how="left")
    return joined if carry else joined.withColumn("_off", F.coalesce(F.col("_off"), F.lit(0)))
