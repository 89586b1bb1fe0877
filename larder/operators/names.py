"""The closest name for each of many names, without comparing every pair in full.

The sequence-matching ratio of two names is at most twice their shared characters over their
total length.  One matrix product gives that bound for a block of names against another, and a
pairs that pass get a closer one from their longest common subsequence, since matched characters
keep their order.  A name's candidates are then compared from the highest bound down, until no
bound can beat the best ratio found.  Most names need no more than a few comparisons.
Blocks hold names of similar length, and only blocks whose lengths can reach the cutoff meet.
"""

from __future__ import annotations

import difflib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Queries and names that meet in one task step.
QUERY_BLOCK = 2048
NAME_BLOCK = 8192
#: Queries whose bounds are worked out at once.
_ROWS = 256
#: Pairs whose common subsequences are worked out at once; so many stay in a core's cache.
_PAIRS = 1 << 14
#: Occurrences of one character that are told apart; further ones only count by their number.
_OCCURRENCES = 12


def _characters(queries: list[str], names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A row of numbers for each text, one for each of its characters; equal characters have equal ones, zero is beyond its end."""
    tables = []
    for texts in (queries, names):
        lengths = np.array([len(text) for text in texts], np.int64)
        table = np.zeros((len(texts), max(lengths, default=0)), np.uint32)
        table[np.arange(table.shape[1]) < lengths[:, None]] = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32) + 1
        tables.append(table)
    alphabet = np.unique(np.concatenate([np.zeros(1, np.uint32), *[np.unique(table) for table in tables]]))
    return tuple(np.searchsorted(alphabet, table) for table in tables)


def _occurrences(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and mark of each character occurrence that is told apart, and how many there are beyond these."""
    texts = np.sort(texts, axis=1)
    place = np.arange(texts.shape[1])
    begins = np.ones(texts.shape, bool)
    begins[:, 1:] = texts[:, 1:] != texts[:, :-1]
    number = place - np.maximum.accumulate(np.where(begins, place, 0), axis=1)
    marked = (texts > 0) & (number < _OCCURRENCES)
    return np.nonzero(marked)[0], (texts * _OCCURRENCES + number)[marked], ((texts > 0) & ~marked).sum(axis=1).astype(np.float32)


def _bounds(queries: np.ndarray, names: np.ndarray) -> Iterator[np.ndarray]:
    """For some queries after others, how similar each of the names can be to each of them at most."""
    marks = [_occurrences(side) for side in (queries, names)]
    places = np.intersect1d(marks[0][1], marks[1][1])  # what only one side has is never shared
    tables = [np.zeros((len(side), len(places) + 1), np.float32) for side in (queries, names)]
    for table, (rows, marked, _) in zip(tables, marks, strict=True):
        common = np.isin(marked, places)
        table[rows[common], np.searchsorted(places, marked[common])] = 1
    lengths = [(side > 0).sum(axis=1).astype(np.float32) for side in (queries, names)]
    for first in range(0, len(queries), _ROWS):
        rows = slice(first, first + _ROWS)
        bounds = tables[0][rows] @ tables[1].T
        if marks[0][2][rows].any() and marks[1][2].any():
            bounds += np.minimum(marks[0][2][rows, None], marks[1][2])
        bounds *= 2
        bounds /= np.maximum(lengths[0][rows, None] + lengths[1], 1)
        bounds += 1e-5  # single precision may round a bound down by a hair
        yield bounds


def ratio_bounds(queries: list[str], names: list[str]) -> Iterator[np.ndarray]:
    """For each query, how similar each of the names can be to it at most."""
    for bounds in _bounds(*_characters(queries, names)):
        yield from bounds


def _in_order(queries: np.ndarray, names: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """For each pair of a query and a name, how many characters they share in the same order at most.

    This is the length of the longest common subsequence, found for all pairs at once with one
    bit for each character of the query.  Of longer queries, each 64 characters are counted apart.
    `names` has a column for each name.
    """
    shared, size = np.zeros(len(rows), np.int64), max(queries.max(), names.max()) + 1
    for start in range(0, queries.shape[1], 64):
        places = np.zeros((len(queries), size), np.uint64)
        for bit, characters in enumerate(queries[:, start:start + 64].T):
            places[np.arange(len(queries)), characters] |= np.uint64(1 << bit)
        places[:, 0] = 0
        flat, offsets = places.ravel(), rows * size
        free = np.full(len(rows), ~np.uint64(0))
        for characters in names:
            met = free & flat[offsets + characters[columns]]
            free = (free + met) | (free - met)
        shared += np.bitwise_count(~free)
    return shared


def _best_in_block(queries: list[str], names: list[str], cutoff: float) -> list[tuple[str, str, float]]:
    """For each query the name of highest ratio, of those that reach the cutoff; ties go to the greatest name."""
    if not queries or not names:
        return []
    names = sorted(names, reverse=True)  # so that of equal bounds the greatest name comes first
    asked, known = _characters(queries, names)
    lengths = [(side > 0).sum(axis=1) for side in (asked, known)]
    by_place = np.ascontiguousarray(known.T)
    matcher, found = difflib.SequenceMatcher(None), []
    for first, bounds in zip(range(0, len(queries), _ROWS), _bounds(asked, known)):
        rows, columns = np.nonzero(bounds >= cutoff)
        closer = np.empty(len(rows))
        for start in range(0, len(rows), _PAIRS):
            some = slice(start, start + _PAIRS)
            closer[some] = 2.0 * _in_order(asked[first:first + _ROWS], by_place, rows[some], columns[some])
        closer /= lengths[0][first + rows] + lengths[1][columns]
        near = closer >= cutoff
        rows, columns, closer = rows[near], columns[near], closer[near]
        ends = np.searchsorted(rows, np.arange(len(bounds) + 1))
        for query, start, end in zip(queries[first:first + _ROWS], ends[:-1], ends[1:], strict=True):
            best = (cutoff, "")
            matcher.set_seq2(query)
            for i in start + np.argsort(-closer[start:end], kind="stable"):
                name = names[columns[i]]
                if (closer[i], name) <= best:
                    break
                matcher.set_seq1(name)
                best = max(best, (matcher.ratio(), name))
            if best[1]:
                found.append((query, best[1], best[0]))
    return found


def closest_names(queries: DataFrame, names: DataFrame, cutoff: float) -> DataFrame:
    """The most similar of `names` (column cand) for each of `queries` (column iname), if it reaches `cutoff`.

    Both tables hold distinct texts; nulls and empty texts match nothing.  Returns iname, cand
    and score.  The result equals that of comparing all pairs, candidate first; ties go to the
    greatest candidate.
    """
    # Lengths that can reach the cutoff differ by this factor at most, so bands that far apart never meet.
    width = math.log((2 - cutoff) / cutoff) + 1e-9

    def band(name: str) -> Column:
        return F.floor(F.log(F.length(name).cast("double")) / width)

    asked = queries.where(F.length("iname") > 0).select("iname", band("iname").alias("query_band"))
    known = names.where(F.length("cand") > 0).select("cand", band("cand").alias("name_band"))

    def query_block(band: int) -> int:
        # Comparing long names takes far longer, so fewer of them share a task.
        return min(QUERY_BLOCK, max(32, int(QUERY_BLOCK * (32 / math.exp(band * width)) ** 3)))

    # One row per band of lengths, and there are few: names twice as long are two bands further at most.
    sizes = [{row[0]: -(-row[1] // block(row[0])) for row in table.groupBy(column).count().collect()}
             for table, column, block in ((asked, "query_band", query_block), (known, "name_band", lambda _: NAME_BLOCK))]
    meeting = [(q, i, n, j) for q, query_blocks in sizes[0].items() for n in (q - 1, q, q + 1) if n in sizes[1]
               for i in range(query_blocks) for j in range(sizes[1][n])]
    schema = "iname string, cand string, score double"
    spark = queries.sparkSession
    if not meeting:
        return spark.createDataFrame([], schema)
    blocks = spark.createDataFrame(meeting, "query_band long, query_block long, name_band long, name_block long")

    key = ["query_band", "query_block", "name_band", "name_block"]
    # A stated number of partitions keeps adaptive execution from folding these small rows into one slow task.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def dealt(table: DataFrame, text: str, own: str, counts: dict[int, int]) -> DataFrame:
        count = F.create_map(*[F.lit(x).cast("long") for pair in counts.items() for x in pair])
        return table.withColumn(f"{own}_block", F.pmod(F.xxhash64(text), count[F.col(f"{own}_band")])).join(
            blocks, [f"{own}_band", f"{own}_block"]).repartition(tasks, *key)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = _best_in_block(left["iname"].to_pylist(), right["cand"].to_pylist(), cutoff)
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.table(dict(zip(("iname", "cand", "score"), map(list, columns), strict=True)),
                        pa.schema([("iname", pa.string()), ("cand", pa.string()), ("score", pa.float64())]))

    found = dealt(asked, "iname", "query", sizes[0]).groupBy(*key).cogroup(
        dealt(known, "cand", "name", sizes[1]).groupBy(*key)).applyInArrow(search, schema)
    best = found.groupBy("iname").agg(F.max(F.struct("score", "cand")).alias("best"))
    return best.select("iname", "best.cand", "best.score")
