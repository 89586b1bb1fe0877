"""Token ids of whole texts, cut into pieces that fit a training sequence.

A byte-level BPE tokenizer never joins a visible character and white space after it into one
token.  So a text can be cut there, and every distinct chunk of a task is encoded once.  The
chunks are slices of the Arrow text column itself, without a Python string for each word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from larder.llm.hashing import WHITE_SPACE, byte_slices, utf8_bytes

#: Text handled at once, and distinct chunks that a worker process remembers.
SLICE_BYTES = 8 << 20
REMEMBERED_CHUNKS = 1_000_000
#: Chunks longer than this are split into the tokenizer's own units first, to bound the memory.
LONG_CHUNK = 1 << 16

_UNITS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
# First bytes of characters of two and three bytes that are never white space.
_TWO_BYTES = np.zeros(256, bool)
_TWO_BYTES[0xC3:0xE0] = True
_THREE_BYTES = np.zeros(256, bool)
_THREE_BYTES[[0xE0, *range(0xE4, 0xF0)]] = True


def _chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks begin: at each text and at white space right after a visible character."""
    at = np.flatnonzero(WHITE_SPACE[data])
    at = at[at >= 3]
    one, two, three = data[at - 1], data[at - 2], data[at - 3]
    inner = (one & 0xC0) == 0x80
    seen = _VISIBLE[one] | (inner & _TWO_BYTES[two]) | (inner & ((two & 0xC0) == 0x80) & _THREE_BYTES[three])
    starts = np.zeros(len(data), bool)
    starts[at[seen]] = True
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(starts)


class TokenEncoder:
    """Encodes text columns with a byte-level BPE tokenizer, given as its JSON definition."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark gives each task one core
        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self.chunks = pa.array([], pa.large_binary())
        self.ids = np.zeros(0, np.uint32)
        self.bounds = np.zeros(1, np.int64)

    def _encode(self, chunk: str) -> list[int]:
        if len(chunk) <= LONG_CHUNK:
            return self.tokenizer.encode(chunk, add_special_tokens=False).ids
        ids, units, size = [], [], 0
        for unit in _UNITS.finditer(chunk):
            units.append(unit[0])
            size += len(unit[0])
            if size > LONG_CHUNK:
                ids += [i for e in self.tokenizer.encode_batch_fast(units, add_special_tokens=False) for i in e.ids]
                units, size = [], 0
        return ids + [i for e in self.tokenizer.encode_batch_fast(units, add_special_tokens=False) for i in e.ids]

    def _learn(self, chunks: pa.Array) -> None:
        """Remember the ids of further chunks."""
        texts = chunks.cast(pa.large_string()).to_pylist()
        found, lengths = [self.ids], []
        for first in range(0, len(texts), 10_000):
            part = texts[first:first + 10_000]
            if max(map(len, part)) > LONG_CHUNK:
                lists = [self._encode(chunk) for chunk in part]
            else:
                lists = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            lengths += map(len, lists)
            found.append(np.fromiter(chain.from_iterable(lists), np.uint32))
        self.chunks = pa.concat_arrays([self.chunks, chunks])
        self.ids = np.concatenate(found)
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(lengths)])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one run, and where each text's ids begin and end in it."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts = _chunk_starts(data, offsets)
        edges = np.append(starts, len(data))
        column = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(data)])
        coded = column.dictionary_encode()
        if len(self.chunks) > REMEMBERED_CHUNKS:
            self._forget()
        known = pc.index_in(coded.dictionary, self.chunks)
        new = coded.dictionary.filter(pc.is_null(known))
        places = known.fill_null(-1).to_numpy().copy()
        places[places < 0] = len(self.chunks) + np.arange(len(new))
        if len(new):
            self._learn(new)
        chunk = places[coded.indices.to_numpy()]
        lengths = np.diff(self.bounds)[chunk]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.bounds[chunk] - ends + lengths, lengths) + np.arange(ends[-1])]
        return ids, np.append(0, ends)[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> TokenEncoder:
    return TokenEncoder(definition)


def _cut(ids: np.ndarray, bounds: np.ndarray, capacity: int, end_id: int) -> dict[str, np.ndarray | pa.Array]:
    """Close every text with the end id and cut it from its end into pieces of full capacity."""
    closed = np.insert(ids, bounds[1:], end_id)
    sizes = np.diff(bounds) + 1
    pieces = -(-sizes // capacity)
    row = np.repeat(np.arange(len(sizes)), pieces)
    piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    end = sizes[row] - capacity * (pieces[row] - 1 - piece)
    start = np.where(piece == 0, 0, end - capacity)
    edges = 4 * np.append(0, np.cumsum(end - start))
    values = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(edges), pa.py_buffer(closed.astype("<u4"))])
    return {"row": row, "piece": piece.astype(np.int32), "start": start, "length": end - start, "ids": values.cast(pa.binary())}


def token_pieces(documents: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of every document (doc_id, text), in pieces of at most `capacity` tokens.

    `definition` is the JSON text of a byte-level BPE tokenizer.  Each document's ids are
    followed by `end_id`, so an empty or null text is one piece with that id alone.  Only longer
    documents are cut: their first piece may be shorter, all others are full.  Returns doc_id,
    piece (from 0), start (ids before it), length and ids (unsigned 32-bit numbers, little-endian,
    for `numpy.frombuffer`).  Repeated rows and null ids stay; further columns are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in batches:
            data, offsets = utf8_bytes(batch["text"])
            for first, last in byte_slices(offsets, SLICE_BYTES):
                low = offsets[first]
                found = _cut(*encoder.encode(data[low:offsets[last]], offsets[first:last + 1] - low), capacity, end_id)
                doc_ids = batch["doc_id"].take(pa.array(found.pop("row") + first))
                yield pa.RecordBatch.from_pydict({"doc_id": doc_ids, **found})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary")
