"""Exact top-k search by inner product over integer vectors, one block of rows at a time.

Every query meets every row.  A block of rows is turned into postings (for each dimension the
rows with a weight there); each query adds its weighted postings, dimension by dimension, into
one array of scores, picks its best rows by partial selection, and the best of all blocks are
merged.  Spark deals out the pairs of query blocks and row blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows and queries that meet in one task step.
ROW_BLOCK = 8192
QUERY_BLOCK = 2048

_SCORES = "query_id long, vec_id long, score long"


def quantize(vector: Column, scale: int = 256) -> Column:
    """Turn a vector into whole numbers, floor(scale * x); null if any component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _postings(vectors: pa.ListArray) -> list[tuple[object, np.ndarray]]:
    """For each dimension, the rows with a weight there and their weights.

    A dimension used by most rows is kept as a full column, so adding it needs no row numbers.
    """
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy()
    row = np.repeat(np.arange(len(lengths)), lengths)
    dimension = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    found = np.flatnonzero(values)
    order = found[np.argsort(dimension[found], kind="stable")]
    bounds = np.searchsorted(dimension[order], np.arange(lengths.max(initial=0) + 1))
    postings = []
    for start, end in zip(bounds, bounds[1:], strict=False):
        rows, weights = row[order[start:end]], values[order[start:end]]
        if 2 * len(rows) > len(lengths):
            column = np.zeros(len(lengths), np.int64)
            column[rows] = weights
            postings.append((slice(None), column))
        else:
            postings.append((rows, weights))
    return postings


def _search_block(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The k best rows of one block for each query of one block; ties go to the smaller id."""
    rows = rows.sort_by("vec_id")
    ids = rows["vec_id"].to_numpy()
    found: list[tuple[np.ndarray, ...]] = []
    if len(ids) and len(queries):
        postings = _postings(rows["vector"].combine_chunks())
        lists = queries["vector"].combine_chunks()
        offsets, values = lists.offsets.to_numpy(), lists.flatten().to_numpy()
        offsets = offsets - offsets[0]
        for i, query in enumerate(queries["vec_id"].to_numpy()):
            scores = np.zeros(len(ids), np.int64)
            for weight, (at, weights) in zip(values[offsets[i]:offsets[i + 1]], postings, strict=False):
                if weight:
                    scores[at] += weight * weights
            others = ids != query
            candidates = np.flatnonzero(others)
            if len(candidates) > k:
                kept = scores[candidates]
                least = np.partition(kept, len(kept) - k)[len(kept) - k]
                candidates = candidates[kept >= least]
            best = candidates[np.argsort(-scores[candidates], kind="stable")][:k]
            found.append((np.full(len(best), query), ids[best], scores[best]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k rows of `vectors` with the highest inner product for each row of `queries`.

    Both tables have vec_id and vector (array of long); a component that one vector lacks
    counts as 0.  Rows with a null id or vector take no part.  A query never finds its own id.
    An id that occurs more than once counts once, with its largest vector.  Returns query_id,
    rank from 1, vec_id and score; ties go to the smaller vec_id.  Further columns are ignored.
    """
    def prepared(table: DataFrame) -> DataFrame:
        usable = table.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
        return usable.groupBy("vec_id").agg(F.max("vector").alias("vector"))

    rows, asked = prepared(vectors), prepared(queries)
    row_blocks = -(-vectors.count() // ROW_BLOCK) or 1
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return table.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(own),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    left = dealt(rows, "row_block", row_blocks, "query_block", query_blocks)
    right = dealt(asked, "query_block", query_blocks, "row_block", row_blocks)
    found = (
        left.groupBy("row_block", "query_block").cogroup(right.groupBy("row_block", "query_block"))
        .applyInArrow(lambda a, b: _search_block(a, b, k), _SCORES)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
