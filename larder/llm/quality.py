"""Document quality from supervised subword embeddings.

Each word and each run of a few characters has a hashed vector; a document is the average of
its vectors, and a softmax layer over it tells good from bad text.  The vectors are learned
with NumPy by stochastic gradient descent from a bounded sample of labelled documents.  As the
layer is linear, a trained model is one number per hash bucket, which scores whole texts as a
few sums over their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from larder.llm.hashing import BLOCK_BYTES, BYTE_CODES, byte_slices, hash_words, utf8_bytes

BUCKET_BITS = 16
GRAM_SIZES = (2, 3, 4)
#: Labelled documents used for training at most, picked by a hash of their id.
TRAINING_DOCUMENTS = 4000
#: A labelled document with more distinct buckets than this is not trained on, which bounds the sample's size.
TRAINING_BUCKETS = 1 << 14
_REPEAT = np.uint64(0)  # shared by every word that repeats the one before it


@dataclass(frozen=True)
class QualityModel:
    """The trained weight of each bucket, and the score of a text without any."""

    weights: np.ndarray
    bias: float


def _features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of one kind of feature after another, each with the range that belongs to each row."""
    shift = np.uint64(64 - BUCKET_BITS)
    for block in range(0, len(data), BLOCK_BYTES):
        for size in GRAM_SIZES:
            codes = BYTE_CODES[data[block:block + BLOCK_BYTES + size - 1]]
            grams = np.full(max(0, len(codes) - size + 1), size, np.uint64)
            for k in range(size):
                grams *= np.uint64(0xD6E8FEB86659FD93)
                grams += codes[k:len(codes) - size + 1 + k]
            grams *= np.uint64(0x9E3779B97F4A7C15)
            starts = np.clip(offsets[:-1] - block, 0, len(grams))
            yield (grams >> shift).astype(np.int32), starts, np.clip(offsets[1:] - size + 1 - block, starts, len(grams))
    words = hash_words(data, offsets, fold_case=False)
    hashes = words.hashes.copy()
    repeated = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    hashes[repeated[~np.isin(repeated, words.row_starts)]] = _REPEAT
    yield (hashes >> shift).astype(np.int32), words.row_starts[:-1], words.row_starts[1:]


def _bucket_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct buckets of each text and how often each occurs."""
    data, offsets = utf8_bytes(texts)
    for i in range(len(texts)):
        row = data[offsets[i]:offsets[i + 1]]
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for buckets, _, _ in _features(row, np.array([0, len(row)])):
            counts += np.bincount(buckets, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield used.astype(np.uint16), counts[used].astype(np.min_scalar_type(counts.max()))


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], size: int = 8, epochs: int = 6,
          layer_rate: float = 0.2, vector_rate: float = 40.0, seed: int = 7) -> QualityModel:
    """Learn bucket vectors and the softmax layer from (buckets, counts, label) examples."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (1 << BUCKET_BITS, size)).astype(np.float32)
    layer, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    steps, done = max(1, epochs * len(examples)), 0
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            buckets, counts, label = examples[i]
            left = 1 - done / steps
            done += 1
            share = (counts / max(1, counts.sum())).astype(np.float32)
            text = share @ vectors[buckets]
            logits = text @ layer + bias
            chances = np.exp(logits - logits.max())
            error = -chances / chances.sum()
            error[label] += 1
            back = layer @ error
            layer += layer_rate * left * np.outer(text, error)
            bias += 0.1 * layer_rate * left * error
            vectors[buckets] += vector_rate * left * share[:, None] * back
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def _scores(texts: pa.Array, model: QualityModel) -> np.ndarray:
    data, offsets = utf8_bytes(texts)
    scores = np.empty(len(texts))
    for first, last in byte_slices(offsets):
        low = offsets[first]
        rows = offsets[first:last + 1] - low
        total, number = np.zeros(last - first), np.zeros(last - first)
        for buckets, starts, ends in _features(data[low:offsets[last]], rows):
            sums = np.zeros(len(buckets) + 1)
            np.cumsum(model.weights[buckets], dtype=np.float64, out=sums[1:])
            total += sums[ends] - sums[starts]
            number += ends - starts
        scores[first:last] = 1 / (1 + np.exp(-(total / np.maximum(number, 1) + model.bias)))
    return scores


def fit_quality(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Train on up to `limit` labelled documents (doc_id, text; doc_id, quality 0 or 1).

    The sample is the first documents by a hash of their id, so it spreads over all of them.
    Null labels and ids are left out; an id labelled twice counts once, with its lower label,
    and of a repeated document the largest text counts.  Texts of more than `TRAINING_BUCKETS`
    distinct buckets are passed over.
    Without any labelled document every text scores 0.5.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    chosen = (usable.groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    # At most `limit` rows of two numbers, so sending them to every task is safe.
    texts = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .groupBy("doc_id", "quality").agg(F.max("text").alias("text")))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(b, c) if len(b) <= TRAINING_BUCKETS else (None, None) for b, c in _bucket_counts(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["quality"].cast(pa.int32()),
                 *(pa.array([x if x is None else x.tobytes() for x in column], pa.binary()) for column in zip(*pairs, strict=True))],
                ["doc_id", "quality", "buckets", "counts"])

    found = texts.mapInArrow(counted, "doc_id long, quality int, buckets binary, counts binary").where("buckets is not null").toArrow()
    examples = []
    for row in np.argsort(found["doc_id"].to_numpy()):
        buckets = np.frombuffer(found["buckets"][row].as_buffer(), np.uint16)
        counts = found["counts"][row].as_buffer()
        width = counts.size // max(1, len(buckets))
        examples.append((buckets, np.frombuffer(counts, f"u{max(1, width)}"), found["quality"][row].as_py()))
    return train(examples)


def score_quality(documents: DataFrame, model: QualityModel, into: str = "score") -> DataFrame:
    """Add the chance, 0 to 1, that a document's whole text is good; null counts as empty.

    All columns and repeated rows stay; a column already named as `into` is an error.
    """
    if into.lower() in (c.lower() for c in documents.columns):
        raise ValueError(f"the table already has a column named {into}")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_scores(batch["text"], model))],
                                             [*batch.schema.names, into])

    return documents.mapInArrow(scored, StructType([*documents.schema.fields, StructField(into, DoubleType())]))
