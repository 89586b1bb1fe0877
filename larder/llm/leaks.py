"""Benchmark decontamination by question templates.

Numbers, units and names become typed placeholders, so a question with other numbers or names
keeps the template of the original.  Runs of a few template words are joined by hash.  Where
enough of a benchmark item lines up with a document, the placeholders are compared: the text is
a copy if they are equal, and the same question with other values if each value of the item
always stands for one value of the document.  Two values of the item may become equal.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from larder.llm.hashing import WHITE_SPACE, byte_slices, byte_table, hash_windows, hash_words, mix, utf8_bytes

#: Template words that are looked up together.  Items with fewer words are only found as a whole line
#: or sentence with equal values, and a single word says too little to be looked up at all.
WINDOW = 4
FEWEST_WORDS = 2
#: The share of an item's template words that a document must hold, in place.
LEAST_SHARE = 0.5
#: Words that may be added or left out inside a passage before it counts as two.
SLACK = 16
#: A window is only looked up if its place in a table of this many marks is set by some item.
MARK_BITS = 22

#: Units of measure and money, which are placeholders after a number.
UNITS = """%
    mm cm m km in inch inches ft foot feet yd yard yards mi mile miles
    mg g kg t gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml cl l liter liters litre litres pt pint pints qt quart quarts gal gallon gallons
    s sec second seconds min minute minutes h hr hrs hour hours day days week weeks month months year years
    c f k degrees v w kw kwh j kj cal kcal hz khz mhz ghz
    cent cents dollar dollars euro euros usd eur gbp""".split()

_NUMBER, _NAME, _UNIT = 1, 2, 3
_BREAKS = byte_table(bytes(c for c in range(128) if not chr(c).isalnum()))
_DIGITS = byte_table(b"0123456789")
_CAPITALS = byte_table(bytes(range(65, 91)))
_STOPS = byte_table(b".!?:;")
_PLACEHOLDERS = mix(np.arange(1, 5, dtype=np.uint64))


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    return hash_words(data, np.array([0, len(data)]), _BREAKS).hashes


@dataclass
class Templates:
    """Template words of several texts: hashes, the values in placeholders (else 0), each row's range,
    and which words begin a line or sentence (with one more entry, true, for the end)."""

    words: np.ndarray
    values: np.ndarray
    row_starts: np.ndarray
    opens: np.ndarray


def _sentence_starts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, row_starts: np.ndarray) -> np.ndarray:
    """Which words come first in their text or after a line break or the end of a sentence."""
    before_space = np.append(WHITE_SPACE[data[1:]], True)
    stops = np.append(0, np.cumsum((_STOPS[data] & before_space) | (data == 10)))
    opens = np.ones(len(starts) + 1, bool)
    opens[1:-1] = stops[starts[1:]] > stops[ends[:-1]]
    opens[row_starts] = True
    return opens


def templates(data: np.ndarray, offsets: np.ndarray) -> Templates:
    """Replace numbers, names and units.

    A number begins with a digit, a unit follows a number, and a name is a word inside a
    sentence of which only the first letter is a capital.  Neighbouring numbers or names, as in 1,250.5 or two names, are one.
    """
    found = hash_words(data, offsets, _BREAKS)
    if not len(found.starts):
        return Templates(found.hashes, found.hashes.astype(np.int64), found.row_starts, np.ones(1, bool))
    follows = np.zeros(len(found.starts), bool)
    follows[1:] = found.starts[1:] == found.ends[:-1] + 1
    follows[found.row_starts[found.row_starts < len(follows)]] = False
    after_space = follows & (data[found.starts - 1] == 32)
    kind = np.zeros(len(found.starts), np.int64)
    kind[_DIGITS[data[found.starts]]] = _NUMBER
    second = data[np.minimum(found.starts + 1, len(data) - 1)]
    capitalised = _CAPITALS[data[found.starts]] & (found.ends > found.starts + 1) & ~_CAPITALS[second]
    kind[capitalised & after_space] = _NAME
    after_number = np.zeros(len(kind), bool)
    after_number[1:] = (kind[:-1] == _NUMBER) & follows[1:]
    kind[after_number & (kind != _NUMBER) & np.isin(found.hashes, _unit_hashes())] = _UNIT
    joined = np.zeros(len(kind), bool)
    joined[1:] = follows[1:] & (kind[1:] > 0) & (kind[1:] == kind[:-1])
    first = np.flatnonzero(~joined)
    values = np.add.reduceat(mix(found.hashes), first).astype(np.int64)
    kind = kind[first]
    opens = _sentence_starts(data, found.starts, found.ends, found.row_starts)
    return Templates(np.where(kind > 0, _PLACEHOLDERS[kind], found.hashes[first]), np.where(kind > 0, values, 0),
                     np.searchsorted(first, found.row_starts), np.append(opens[first], True))


_SCHEMA = "window long, id long, text long, place int, n_words int, values array<long>"


def _windows(marks: np.ndarray | None = None, sizes: Sequence[int] = range(FEWEST_WORDS, WINDOW + 1)):
    """Make the function that emits the windows of texts (id, text, fingerprint).

    With marks these are the marked windows of the given sizes, those smaller than `WINDOW` only
    as whole lines or sentences; else a smaller window is a whole text.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_bytes(batch["text"])
            ids, fingerprints = batch["id"], batch["fingerprint"]
            for first, last in byte_slices(offsets):
                low = offsets[first]
                found = templates(data[low:offsets[last]], offsets[first:last + 1] - low)
                lengths = np.diff(found.row_starts)
                for size in sizes:
                    windows = hash_windows(found.words, size)
                    row = np.repeat(np.arange(len(lengths)), lengths)[:len(windows)]
                    place = np.arange(len(windows)) - found.row_starts[row]
                    kept = place + size <= lengths[row]
                    if marks is not None:
                        kept &= marks[windows & np.uint64(len(marks) - 1)]
                        if size < WINDOW:
                            kept &= found.opens[:len(windows)] & found.opens[size:len(windows) + size]
                    elif size < WINDOW:
                        kept &= lengths[row] == size
                    at = np.flatnonzero(kept)
                    values = found.values[at[:, None] + np.arange(size)].ravel()
                    rows = pa.array(first + row[at])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(windows[at].astype(np.int64)), ids.take(rows), fingerprints.take(rows), pa.array(place[at], pa.int32()),
                         pa.array(lengths[row[at]], pa.int32()),
                         pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * size, pa.int32()), pa.array(values))],
                        ["window", "id", "text", "place", "n_words", "values"])
    return emit


def _agreeing_share(n_words: int, windows: Sequence[Row] | None) -> float:
    """The largest share of an item's words that stand in order in a document, with values that agree.

    Windows (text, shift, place, item, document) of one shift that touch form a run.  Starting
    from each run, the others are added by length, as far as they fit before or after those
    already there.  A run whose values disagree doesn't count, and if it is longer than a
    window and continues one that counts without a shift, it is another question.
    """
    alignments: dict[tuple[int, int], dict[int, tuple[int, int]]] = defaultdict(dict)
    for w in windows or ():
        alignments[w.text, w.shift].update(enumerate(zip(w.item, w.document, strict=True), w.place))
    runs = []
    for (text, shift), words in alignments.items():
        firsts = sorted(w for w in words if w - 1 not in words)
        lasts = sorted(w + 1 for w in words if w + 1 not in words)
        runs += [(first, last, text, shift) for first, last in zip(firsts, lasts, strict=True)]
    runs.sort(key=lambda r: (r[0] - r[1], r))
    best, whole = 0, set()
    for seed in runs:
        if seed in whole:
            continue
        chain: list[tuple[int, int, int, int]] = []
        for run in [seed, *runs]:
            first, last, text, shift = run
            for a, b, other, moved in chain:
                apart = moved - shift if other == text else 0
                before, after = min(last, a + min(apart, 0)), max(first, b + max(apart, 0))
                first, last = (first, before) if before - first >= last - after else (after, last)
            if first < last:
                chain.append((first, last, text, shift))
                if (first, last) == run[:2]:
                    whole.add(run)
        stands_for: dict[int, int] = {}
        count, counted = 0, set()
        for first, last, text, shift in chain:
            pairs = {p for p in (alignments[text, shift][w] for w in range(first, last)) if p[0]}
            if len(dict(pairs)) == len(pairs) and all(stands_for.get(i, d) == d for i, d in pairs):
                stands_for.update(pairs)
                count += last - first
                counted.add((text, shift))
            elif last - first > WINDOW and (text, shift) in counted:
                break
        else:
            best = max(best, count)
    return best / n_words


def find_leaks(documents: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Benchmark items (item_id, text) that documents (doc_id, text) hold, with the same or other values.

    Returns one row per document and item found: doc_id, item_id, share (of the item's
    template words that stand in the document in their place), verbatim_share (of those in
    windows with the same values) and reworded (true if only the template with other values
    reaches `least_share`).  Rows without an id, and null or empty texts, take no part.  Items
    shorter than a window are found only as a whole line or sentence, and those of a single word
    never; :func:`unsearched_items` lists these.
    Repeated rows and a document's texts count together; an item's texts are looked up one by one.  Further columns are ignored.
    """
    def texts(table: DataFrame, key: str) -> DataFrame:
        return table.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), "text", F.xxhash64("text").alias("fingerprint"))

    items = texts(benchmark, "item_id").mapInArrow(_windows(), _SCHEMA)
    # The marks have a fixed size, however many items there are.
    set_marks = items.select(F.col("window").bitwiseAND((1 << MARK_BITS) - 1).alias("mark"), F.size("values").alias("size")).distinct().toArrow()
    marks = np.zeros(1 << MARK_BITS, bool)
    marks[set_marks["mark"].to_numpy()] = True
    sizes = np.unique(set_marks["size"].to_numpy()).tolist()
    seen = texts(documents, "doc_id").mapInArrow(_windows(marks, sizes), _SCHEMA)

    shift = F.col("d.place") - F.col("i.place")
    # Each shift lies well inside one of two overlapping ranges, so a passage stays together.
    ranges = F.array(F.floor(shift / (2 * SLACK)) * 2, F.floor((shift + SLACK) / (2 * SLACK)) * 2 + 1)
    same = F.forall(F.arrays_zip(F.col("i.values").alias("item"), F.col("d.values").alias("document")),
                    lambda p: (p["item"] == 0) | (p["item"] == p["document"]))
    window = F.struct(F.col("d.text").alias("text"), shift.alias("shift"), F.col("i.place").alias("place"),
                      F.col("i.values").alias("item"), F.col("d.values").alias("document"))
    met = seen.alias("d").join(items.alias("i"), "window").select(
        F.col("d.id").alias("doc_id"), F.col("i.id").alias("item_id"), F.col("i.text").alias("item_text"),
        F.col("i.n_words").alias("n_words"), F.explode(ranges).alias("range"), same.alias("same"), window.alias("window"))
    aligned = met.groupBy("doc_id", "item_id", "item_text", "n_words", "range").agg(
        F.collect_set("window.place").alias("places"), F.collect_set(F.when(F.col("same"), F.col("window.place"))).alias("same_places"),
        F.collect_set("window").alias("windows"))

    def share(places: str) -> Column:
        words = F.flatten(F.transform(places, lambda p: F.sequence(p, F.least(p + WINDOW, "n_words") - 1)))
        return F.size(F.array_distinct(words)) / F.col("n_words")

    shares = aligned.select("doc_id", "item_id", "n_words", share("places").alias("share"),
                            share("same_places").alias("verbatim_share"), "windows").where(F.col("share") >= least_share)
    # Copies need no comparison of values, and items shorter than a window count only as copies.
    compared = F.when((F.col("verbatim_share") < least_share) & (F.col("n_words") >= WINDOW), F.col("windows"))
    agreeing = F.udf(lambda n_words, windows: _agreeing_share(n_words, windows), "double")("n_words", compared)
    leaks = shares.withColumn("agreeing", agreeing).where(F.greatest("verbatim_share", "agreeing") >= least_share)
    return leaks.groupBy("doc_id", "item_id").agg(
        F.max("share").alias("share"), F.max("verbatim_share").alias("verbatim_share"),
        (F.max("verbatim_share") < least_share).alias("reworded"))


def unsearched_items(benchmark: DataFrame) -> DataFrame:
    """Benchmark items (item_id, text) that are too short for `find_leaks` to look for: null, empty or one word."""
    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(templates(*utf8_bytes(batch["text"])).row_starts)
            yield batch.filter(pa.array(lengths < FEWEST_WORDS))

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", "text").mapInArrow(short, f"item_id {kind}, text string")
