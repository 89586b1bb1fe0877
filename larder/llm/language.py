"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are bound into one
vector (each letter's vector rotated by its place, then multiplied), and a text is the sum of
its letter runs' vectors.  A language's prototype is the sum of its documents' vectors; the
prototype with the highest cosine names the language of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from larder.llm.hashing import byte_table, mix, utf8_bytes

DIMENSIONS = 1024
UNDETERMINED = "und"
#: Texts are profiled so many rows or bytes at a time; a longer text is cut between words.
_SLICE_ROWS, _SLICE_BYTES = 256, 1 << 20
_RUNS = 4096  # distinct letter runs turned into vectors at once
_BREAKS = byte_table(bytes(c for c in range(128) if not chr(c).isalpha()))
_UNIT = 1_000_000  # prototypes are sums of whole numbers, so they don't depend on the order of rows


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it isn't a letter."""
    table = np.zeros(0x110000, np.int32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            lower = letter.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def _letter_vectors(letters: np.ndarray) -> np.ndarray:
    """The random vector of each letter, made from its code point; 0 stands for the edge of a word."""
    words = np.arange(DIMENSIONS // 64, dtype=np.uint64)
    bits = mix((letters.astype(np.uint64)[:, None] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + words)
    return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.int8) * np.int8(2) - np.int8(1)


def _run_sums(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each text's letter runs; a text without a letter has the zero vector."""
    rows = len(offsets) - 1
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    # One mark before and after each word, so that every letter is the middle of a run in its own text.
    letters = np.insert(_letters()[points], begins, 0)
    row = np.insert(np.repeat(np.arange(rows), np.diff(begins)), begins, 0)
    kept = letters > 0
    kept[1:] |= letters[:-1] > 0
    kept[0] = True
    letters, row = letters[kept], row[kept]
    alphabet, number = np.unique(letters, return_inverse=True)
    size = len(alphabet)
    runs = (number[:-2] * size + number[1:-1]) * size + number[2:]
    inside = letters[1:-1] > 0
    # Equal runs of one text stand together, and so do those of all texts.
    found, times = np.unique(runs[inside] * rows + row[1:-1][inside], return_counts=True)
    run, row = found // rows, found % rows
    first = np.flatnonzero(np.diff(run, prepend=-1))
    ends = np.append(first, len(run))
    vectors = _letter_vectors(alphabet)
    total = np.zeros((rows, DIMENSIONS), np.float32)
    for start in range(0, len(first), _RUNS):
        part = run[first[start:start + _RUNS]]
        held = slice(ends[start], ends[start + len(part)])
        counts = np.zeros((rows, len(part)), np.float32)
        counts[row[held], np.repeat(np.arange(len(part)), np.diff(ends[start:start + len(part) + 1]))] = times[held]
        bound = np.roll(vectors, 2, axis=1)[part // (size * size)] * np.roll(vectors, 1, axis=1)[part // size % size]
        bound *= vectors[part % size]
        total += counts @ bound.astype(np.float32)
    return total


def _cuts(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of a text of about `_SLICE_BYTES`, each but the last one ending with an ASCII character that is no letter."""
    start = 0
    while start < len(data):
        end = start + _SLICE_BYTES
        while end < len(data):
            breaks = np.flatnonzero(_BREAKS[data[end:end + _SLICE_BYTES]])
            if len(breaks):
                end += int(breaks[0]) + 1
                break
            end += _SLICE_BYTES
        yield start, min(end, len(data))
        start = end


def _profile(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The vector of each text, of length 1; a text without a letter has the zero vector."""
    if len(offsets) == 2 and len(data) > _SLICE_BYTES:
        total = sum(_run_sums(data[a:b], np.array([0, b - a])) for a, b in _cuts(data))
    else:
        total = _run_sums(data, offsets)
    return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)


def _profiles(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    data, offsets = utf8_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + _SLICE_BYTES, "right")) - 1
        last = min(max(first + 1, last), first + _SLICE_ROWS, len(texts))
        yield first, last, _profile(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def fit_languages(documents: DataFrame) -> dict[str, np.ndarray]:
    """The prototype of each language in `documents` (text, lang), from all rows with both.

    What reaches the driver is one vector per language.
    """
    known = documents.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for first, last, vectors in _profiles(batch["text"]):
                whole = np.rint(vectors * _UNIT).astype(np.int64)
                for lang in set(langs[first:last]):
                    sums[lang] = sums.get(lang, 0) + whole[langs[first:last] == lang].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array(list(sums.values()), pa.list_(pa.int64()))],
                                         ["lang", "vector"])

    parts = known.mapInArrow(summed, "lang string, vector array<long>").select("lang", F.posexplode("vector").alias("at", "value"))
    rows = parts.groupBy("lang", "at").agg(F.sum("value").alias("value")).toArrow().sort_by([("lang", "ascending"), ("at", "ascending")])
    langs = rows["lang"].to_pylist()[::DIMENSIONS]
    vectors = rows["value"].to_numpy().reshape(-1, DIMENSIONS).astype(np.float64)
    return {lang: vector / max(np.linalg.norm(vector), 1e-9) for lang, vector in zip(langs, vectors, strict=True)}


def identify_language(documents: DataFrame, prototypes: dict[str, np.ndarray], into: str = "lang_pred",
                      score: str = "score") -> DataFrame:
    """Add the language of each whole text and its cosine, 0 to 1, with that prototype.

    A text that is null or has no letter, or any text without prototypes, is "und" with score
    0; equal cosines go to the language first in order.  All columns and repeated rows stay;
    columns already named as `into` or `score` are an error.
    """
    taken = {into.lower(), score.lower()} & {c.lower() for c in documents.columns}
    if taken:
        raise ValueError(f"the table already has a column named {', '.join(sorted(taken))}")
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names], np.float32).reshape(len(names), DIMENSIONS).T

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = [], []
            for _, _, vectors in _profiles(batch["text"]):
                cosines = vectors @ matrix if names else np.zeros((len(vectors), 1))
                best = cosines.argmax(axis=1)
                written = vectors.any(axis=1) & bool(names)
                found += [names[b] if w else UNDETERMINED for b, w in zip(best, written, strict=True)]
                scores.append(np.where(written, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.string()), pa.array(np.concatenate(scores or [np.zeros(0)]), pa.float64())],
                [*batch.schema.names, into, score])

    fields = [*documents.schema.fields, StructField(into, StringType()), StructField(score, DoubleType())]
    return documents.mapInArrow(named, StructType(fields))
