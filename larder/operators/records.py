"""Generic record operations used across the jobs: listing, counting, upserting,
bulk updates, document batches, number series, default picks and item intake."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.text import trimmed
from larder.operators.numbering import ordinal

Filter = tuple[str, str, Any]


def _condition(field: str, op: str, value: Any) -> Column:
    c = F.col(field)
    if op == "=":
        return c == value
    if op == "!=":
        return c != value
    if op == "<":
        return c < value
    if op == "<=":
        return c <= value
    if op == ">":
        return c > value
    if op == ">=":
        return c >= value
    if op == "in":
        return c.isin(list(value))
    if op == "not in":
        return ~c.isin(list(value))
    if op == "like":
        return c.like(value)
    if op == "between":
        lo, hi = value
        return c.between(lo, hi)
    if op == "is":
        return c.isNull() if value in (None, "not set") else c.isNotNull()
    raise ValueError(f"unknown filter operator {op!r}")


def list_records(df: DataFrame, fields: Sequence[str] | None = None, filters: Sequence[Filter] = (),
                 order_by: Sequence[str | Column] = (), limit: int | None = None, offset: int = 0) -> DataFrame:
    """Projection, ANDed (field, op, value) filters, sort and page.

    Operators: =, !=, <, <=, >, >=, in, not in, like, between, is.  Filters run
    before the projection so they can use any column and reach the scan.
    """
    out = df
    for f in filters:
        out = out.where(_condition(*f))
    if fields:
        out = out.select(*fields)
    if order_by:
        out = out.orderBy(*order_by)
    if offset:
        out = out.offset(offset)
    if limit is not None:
        out = out.limit(limit)
    return out


def count_by(df: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column] | None = None) -> DataFrame:
    """Rows per group, with one count per named condition."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.count_if(c).alias(n) for n, c in (conditions or {}).items()]
    return df.groupBy(*keys).agg(*aggs)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], mode: str = "upsert") -> DataFrame:
    """Rows of ``source`` update the supplied columns of matching ``target`` rows (explicit
    nulls included) and the rest are inserted; ``insert_only`` leaves existing rows alone.

    A full outer join with presence flags, so a null in the source is told apart
    from a missing row.
    """
    supplied = [c for c in source.columns if c not in keys]
    s = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in supplied], F.lit(True).alias("_in_s"))
    t = target.withColumn("_in_t", F.lit(True))
    j = t.join(s, list(keys), "full")
    in_s, in_t = F.col("_in_s").isNotNull(), F.col("_in_t").isNotNull()
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in supplied:
            take_source = in_s & (~in_t if mode == "insert_only" else F.lit(True))
            cols.append(F.when(take_source, F.col(f"_s_{c}")).otherwise(F.col(c)).cast(target.schema[c].dataType).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def upsert_counts(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """How many source rows an upsert creates and how many it updates."""
    t = target.select(*keys).distinct().withColumn("_in_t", F.lit(True))
    return source.select(*keys).join(t, list(keys), "left").groupBy().agg(
        F.count_if(F.col("_in_t").isNull()).alias("created"), F.count_if(F.col("_in_t").isNotNull()).alias("updated"))


def bulk_update(df: DataFrame, assignments: Mapping[str, Column], where: Column | None = None,
                source: DataFrame | None = None, key: Sequence[str] = ()) -> DataFrame:
    """Set columns on the rows matching ``where`` (or matching a keyed ``source``), others unchanged.

    With ``source``, assignments may use the source's columns; rows without a
    source row keep their values.  New columns are added.
    """
    out = df
    hit = where if where is not None else F.lit(True)
    if source is not None:
        marked = source.withColumn("_hit", F.lit(True))
        out = out.join(marked, list(key), "left")
        hit = hit & F.col("_hit").isNotNull()
    for name, value in assignments.items():
        old = F.col(name) if name in df.columns else F.lit(None)
        out = out.withColumn(f"_new_{name}", F.when(hit, value).otherwise(old))
    keep = [F.col(f"_new_{c}").alias(c) if c in assignments else F.col(c) for c in df.columns]
    added = [F.col(f"_new_{c}").alias(c) for c in assignments if c not in df.columns]
    return out.select(*keep, *added)


def batch_documents(lines: DataFrame, size: int, order: Sequence[str | Column], prefix: str = "DOC",
                    partition: Sequence[str] = ()) -> DataFrame:
    """Number ordered lines into documents of ``size`` lines: document number, line index and name.

    The numbering is the distributed ordinal, so no task sees all lines.
    """
    n = ordinal(lines, list(partition), list(order), "_n")
    doc = (F.floor((F.col("_n") - 1) / size) + 1).cast("int")
    return n.select(*lines.columns, doc.alias("doc_seq"), ((F.col("_n") - 1) % size + 1).cast("int").alias("line_idx"),
                    F.format_string(f"{prefix}-%05d", doc).alias("doc_name"))


def assign_series(df: DataFrame, series: Column, order: Sequence[str | Column], counters: DataFrame,
                  width: int = 4) -> tuple[DataFrame, DataFrame]:
    """Gap-free numbers per series continuing from stored counters (4999 gives 5000).

    ``counters`` holds (series, current); series without a counter start at 1.
    Returns the rows with ``number`` and ``code`` (series + zero-padded number)
    and the new counters.
    """
    tagged = df.withColumn("series", series)
    n = ordinal(tagged, ["series"], list(order), "_n").join(counters, "series", "left")
    number = (F.coalesce(F.col("current"), F.lit(0)) + F.col("_n")).cast("bigint")
    out = n.select(*tagged.columns, number.alias("number"),
                   F.format_string(f"%s%0{width}d", F.col("series"), number).alias("code"))
    new_counters = (out.groupBy("series").agg(F.max("number").alias("current"))
                    .unionByName(counters.join(out.select("series").distinct(), "series", "left_anti"))
                    .select("series", "current"))
    return out, new_counters


def select_defaults(df: DataFrame, by: Sequence[str], eligible: Column, prefer: Sequence[Column],
                    order: str = "src_row") -> DataFrame:
    """One pick per group among eligible rows: the first by preference, then ``order``.

    ``prefer`` are boolean columns, most important first; true is preferred.
    """
    rank = F.struct(*[(~p).alias(f"_p{i}") for i, p in enumerate(prefer)], F.col(order))
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.where(eligible).groupBy(*by).agg(F.min_by(row, rank).alias("_r")).select("_r.*")


def conform_new_items(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bulk intake of new items: name and group are required; other text defaults to
    empty and price to 0, and the price is copied to the standard rate.

    Returns the accepted items and the rejected rows with their reason.
    """
    name, group = trimmed(F.coalesce("item_name", F.lit(""))), trimmed(F.coalesce("item_group", F.lit("")))
    reason = F.when(name == "", F.lit("no_name")).when(group == "", F.lit("no_group"))
    text = [c for c, t in df.dtypes if t == "string" and c not in ("item_name", "item_group")]
    price = F.coalesce(F.col("price"), F.lit(0)).cast("decimal(18,4)") if "price" in df.columns \
        else F.lit(0).cast("decimal(18,4)")
    ok = df.where(reason.isNull()).select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) if c in text else F.col(c) for c in df.columns if c != "price"],
        price.alias("price"), price.alias("standard_rate"))
    return ok.withColumn("item_name", name).withColumn("item_group", group), \
        df.where(reason.isNotNull()).withColumn("reason", reason)
