"""Packing pieces into sequences of fixed capacity, by best fit in a tree of rounds.

Each task packs its own pieces: largest first, each into the fullest sequence that still takes
it.  Nearly full sequences are done.  The others go on as items of the next round, where fewer
tasks pack them again, until one task has seen all that is left or a round merges next to none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import work_dir

#: Items that one task packs at a time.
TASK_ITEMS = 100_000
#: A sequence with less room than this share of its capacity is done.
SPARE_SHARE = 1 / 64


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack items, largest first, each where it leaves the least room.

    Returns each item's sequence (numbered from 0) and its offset there, and the filled size of
    every sequence.  An item above the capacity gets a sequence of its own.
    """
    sequence, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    filled: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some sequence has room r
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            chosen, room = len(filled), max(capacity, size)
            filled.append(0)
        sequence[item], offset[item] = chosen, filled[chosen]
        filled[chosen] += size
        room -= size
        with_room[room].append(chosen)
        rooms |= 1 << room
    return sequence, offset, np.array(filled, np.int64)


def _packed(items: DataFrame, size: str, capacity: int, into: str, offset: str) -> DataFrame:
    """Pack the rows of a table; adds `into`, `offset` and `_filled`, the size of the whole sequence."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        held: list[pa.RecordBatch] = []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal number
            rows = pa.Table.from_batches(held)
            sequence, at, filled = best_fit(rows[size].to_numpy(), capacity)
            rows = rows.append_column(into, pa.array(sequence + number)).append_column(offset, pa.array(at))
            number += len(filled)
            held.clear()
            yield from rows.append_column("_filled", pa.array(filled[sequence])).to_batches()

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= 2 * TASK_ITEMS:
                yield from packed()
        if held:
            yield from packed()

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema)
    tasks = -(-items.count() // TASK_ITEMS) or 1
    return items.repartition(tasks).mapInArrow(pack, f"{fields}, `{into}` long, `{offset}` long, _filled long")


def pack_sequences(pieces: DataFrame, capacity: int = 2048, size: str = "length") -> DataFrame:
    """Deal pieces to as few sequences as best fit finds, none above `capacity`.

    Adds sequence_id (any numbers) and offset, the place in the sequence; the pieces of a
    sequence lie in it without gaps from 0.  All rows and other columns stay; columns already
    named so are replaced.  A null or negative size counts as 0, and a piece above the capacity
    gets a sequence of its own.  Rows are moved between tasks, so keep wide columns out.
    """
    spark = pieces.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        path = work_dir(spark, "packing", name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    items = stored(pieces.select(*columns, F.greatest(F.coalesce(F.col(size), F.lit(0)), F.lit(0)).cast("long").alias("_size")), "items")
    placed = stored(_packed(items, "_size", capacity, "_first", "_at"), "placed")
    is_open = F.col("_filled") < capacity - int(capacity * SPARE_SHARE)
    # One row per open sequence: where it is now and how far its start has moved.
    heads = placed.where(is_open).groupBy("_first").agg(F.max("_filled").alias("_filled"))
    moved = stored(heads.select("_first", F.col("_first").alias("sequence_id"), F.lit(0).cast("long").alias("_shift"), "_filled"), "open")
    merging = moved
    while True:
        before = merging.count()
        if before < 2:
            break
        merged = stored(_packed(merging.select(F.col("sequence_id").alias("_old"), F.col("_filled").alias("_size")),
                                "_size", capacity, "_new", "_by"), "merged")
        # Numbers of this round could meet those of the first, so a merged sequence keeps a member's number.
        first = merged.where(F.col("_by") == 0).groupBy("_new").agg(F.min("_old").alias("_kept"))
        steps = merged.join(first, "_new").select(F.col("_old").alias("sequence_id"), "_kept", "_by", F.col("_filled").alias("_now"))
        moved = stored(moved.join(steps, "sequence_id", "left").select(
            "_first", F.coalesce("_kept", "sequence_id").alias("sequence_id"), (F.col("_shift") + F.coalesce("_by", F.lit(0))).alias("_shift"),
            F.coalesce("_now", "_filled").alias("_filled")), "open")
        merging = moved.where(is_open).groupBy("sequence_id").agg(F.max("_filled").alias("_filled"))
        if before <= TASK_ITEMS or merging.count() > 0.99 * before:
            break
    done = placed.where(~is_open).select(*columns, F.col("_first").alias("sequence_id"), F.col("_at").alias("offset"))
    rest = placed.where(is_open).drop("_filled").join(moved, "_first").select(
        *columns, "sequence_id", (F.col("_at") + F.col("_shift")).alias("offset"))
    return done.unionByName(rest)
