"""Grouping of spelling variants: words that differ by one letter, led to their usual form.

Pivotal grams find the pairs.  All letter pairs (grams) of the vocabulary are ranked, rare ones
first.  A word's prefix is its three rarest grams; two of them that don't overlap, chosen by
dynamic programming, are its pivots.  One edit breaks one pivot at most, so of two near words the
one whose prefix ends earlier has a pivot among the other's prefix.  The edit lies on one side of
that gram, so the other side is the same in both words up to its end.  Words are therefore
joined on a pivot together with one side, and every pair found is verified.  Where that side is
short, one half of the rest is the same as well and joins with it, so that common beginnings and
endings don't bring many words together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.hashing import hash_ranges, mix
from larder.session import work_dir

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Grams are told apart by this many bits of their hash.
GRAM_BITS = 16
_PREFIX_GRAMS = 3
#: Sides up to this many letters, the gram included, are joined together with half of the rest.
SHORT_SIDE = 4


def word_runs(documents: DataFrame, least_length: int = 7) -> DataFrame:
    """Runs of at least `least_length` Latin letters in all texts, with A-Z in lower case: doc_id, word."""
    runs = F.regexp_extract_all("text", F.lit(f"([A-Za-z\\u00C0-\\u00FF]{{{least_length},}})"), F.lit(1))
    return documents.select("doc_id", F.explode(runs).alias("run")).select(
        "doc_id", F.translate("run", CAPITALS, CAPITALS.lower()).alias("word"))


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in one run, and where each word begins and ends in it."""
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4").astype(np.uint64)
    return codes, np.append(0, np.cumsum(pc.utf8_length(words).to_numpy())).astype(np.int64)


def _grams(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every gram of every word, in order: its word, its place in the run and its number."""
    word = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at = np.flatnonzero(word[1:] == word[:-1])
    return word[at], at, (mix((codes[at] << np.uint64(32)) | codes[at + 1]) >> np.uint64(64 - GRAM_BITS)).astype(np.int64)


def _gram_ranks(words: DataFrame) -> np.ndarray:
    """The rank of every gram number, from the rarest."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << GRAM_BITS, np.int64)
        for batch in batches:
            total += np.bincount(_grams(*_letters(batch["word"]))[2], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"gram": used, "n": total[used]})

    counts = np.zeros(1 << GRAM_BITS, np.int64)
    for gram, n in words.select("word").mapInArrow(counted, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect():
        counts[gram] = n
    ranks = np.empty(len(counts), np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    return ranks


def _pivots(word: np.ndarray, at: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Which prefix grams are pivots: per word, the two of least total rank that don't overlap."""
    index = np.arange(len(word))
    # The rarest gram up to each place of a word, and where it is; later words start afresh below.
    value = rank - (word << (GRAM_BITS + 1))
    lowest = np.minimum.accumulate(value)
    rarest = np.maximum.accumulate(np.where(value == lowest, index, 0))
    before = np.where(at - np.roll(at, 1) >= 2, index - 1, index - 2)
    paired = np.flatnonzero((before >= 0) & (word[before] == word))
    partner = rarest[before[paired]]
    order = np.lexsort((rank[paired] + rank[partner], word[paired]))
    first = order[np.flatnonzero(np.diff(word[paired][order], prepend=-1))]
    chosen = np.zeros(len(word), bool)
    chosen[paired[first]] = chosen[partner[first]] = True
    return chosen


def _side_keys(codes: np.ndarray, side: tuple[np.ndarray, np.ndarray], rest: tuple[np.ndarray, np.ndarray],
               kind: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of the same side of every gram, each with the rows it belongs to; `rest` holds the edit."""
    key = mix(hash_ranges(codes, *side) + np.uint64(kind))
    short = side[1] - side[0] <= SHORT_SIDE
    yield np.flatnonzero(~short), key[~short]
    size = rest[1] - rest[0]
    # The other word's rest may be a letter shorter; both then halve the shorter length.
    for fewer in (0, 1):
        rows = np.flatnonzero(short & (size >= fewer))
        least = size[rows] - fewer
        low, high, half = rest[0][rows], rest[1][rows], least // 2
        base = key[rows] + (2 * least).astype(np.uint64)
        yield rows, mix(mix(base) ^ hash_ranges(codes, low, low + half))
        yield rows, mix(mix(base + np.uint64(1)) ^ hash_ranges(codes, high - least + half, high))


def _signatures(words: pa.Array, ranks: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keys of the prefix grams of words: word, rank of its prefix's last gram, whether a pivot, and key."""
    codes, bounds = _letters(words)
    word, at, gram = _grams(codes, bounds)
    rank = ranks[gram]
    order = np.lexsort((rank, word))
    last = rank[order][np.searchsorted(word, np.arange(len(words))) + _PREFIX_GRAMS - 1]
    # Grams equal to the last one belong to the prefix as well.
    inside = rank <= last[word]
    word, at, rank = word[inside], at[inside], rank[inside]
    start, end = bounds[word], bounds[word + 1]
    parts = [*_side_keys(codes, (start, at + 2), (at + 2, end), 0), *_side_keys(codes, (at, end), (start, at), 1)]
    rows, keys = (np.concatenate(p) for p in zip(*parts, strict=True))
    return word[rows], last[word[rows]], _pivots(word, at, rank)[rows], keys.view(np.int64)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, each both ways round.

    `words` has distinct words of at least four letters, and n.  Returns word, n, near and near_n.
    """
    ranks = _gram_ranks(words)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                word, *found = _signatures(batch["word"], ranks)
                rows = batch.select(["word", "n"]).take(pa.array(word))
                yield pa.RecordBatch.from_arrays([*rows.columns, *map(pa.array, found)], ["word", "n", "last", "pivot", "key"])

    signatures = words.select("word", F.col("n").cast("long")).mapInArrow(signed, "word string, n long, last long, pivot boolean, key long")
    asked = signatures.where("pivot").select("key", F.col("word").alias("a"), F.col("n").alias("a_n"), F.col("last").alias("a_last"))
    met = signatures.select("key", F.col("word").alias("b"), F.col("n").alias("b_n"), F.col("last").alias("b_last"))
    pairs = (asked.join(met, "key").where((F.col("a_last") <= F.col("b_last")) & (F.abs(F.length("a") - F.length("b")) <= 1))
             .where(F.levenshtein("a", "b", 1) == 1))
    ways = F.array(F.struct(F.col("a").alias("word"), F.col("a_n").alias("n"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("b_n").alias("n"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    return pairs.select(F.explode(ways).alias("way")).select("way.*").distinct()


def usual_forms(words: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Lead each word to its usual spelling.

    `words` has one row per occurrence, in column word.  Words shorter than `least_length`
    (at least 4) or rarer than `least_count` are left out, as are nulls.  Returns word, its count
    n, n_near (words one letter away), form (the commonest of those, if at least `times` as
    common; ties go to the first in code-point order), form_n, and root, reached by following
    forms to the last (the word itself without a form).  Further columns are ignored.
    """
    if least_length < 4:
        raise ValueError("words need at least 4 letters")
    spark = words.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        path = work_dir(spark, "spelling", name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    common = stored(words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") >= least_count), "words")
    found = near_words(common).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.first("n").alias("n"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("top"))
    is_usual = -F.col("top.rank") >= times * F.col("n")
    found = stored(found.select("word", "n_near", F.when(is_usual, F.col("top.near")).alias("form"),
                                F.when(is_usual, -F.col("top.rank")).alias("form_n")), "near")
    links = found.where(F.col("form").isNotNull()).select(F.col("word").alias("root"), F.col("form").alias("next"))
    roots = links.select(F.col("root").alias("word"), F.col("next").alias("root"))
    # A form is several times as common as its word, so chains are short.
    while True:
        roots = stored(roots.join(links, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return (common.join(found, "word", "left").join(roots.drop("moved"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
