"""SentencePiece encoding and decoding by best total piece score.

An Aho-Corasick automaton over the pieces reads a word once.  At every character its output
links name all pieces that end there, and each may improve the best score of that position
(Viterbi); the best path gives the piece ids.  Characters outside the vocabulary become byte
pieces, so decoding returns the exact text.

For a unigram model this is the library's own encoding.  For a model trained by merging pairs
the ids may differ from the merge order's, as the total score decides, and decode alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

#: Words whose ids a worker process remembers, twice: those met lately and those met before them.
REMEMBERED_WORDS = 250_000
SPACE_MARK = "▁"
_WORD = re.compile(" *[^ ]+| +")


class PieceEncoder:
    """Encodes and decodes texts with the pieces and scores of a SentencePiece model.

    Texts start with one added space, as the models expect.  The space mark U+2581 inside a
    text is kept apart from a space by writing it as byte pieces.
    """

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        self.unknown = vocabulary.unk_id()
        self.byte_ids = {}
        self.bytes_of = [b""] * size
        self.automaton = ahocorasick.Automaton()
        self.length_of = [0] * size
        self.characters = set()
        # Words can be encoded one by one unless a piece reaches from a word over the next space.
        self.by_word = True
        for i in range(size):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self.bytes_of[i] = bytes([int(piece[1:-1], 16)])
                self.byte_ids[self.bytes_of[i][0]] = i
            elif not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i)):
                text, score = piece.replace(SPACE_MARK, " "), vocabulary.get_score(i)
                self.bytes_of[i] = text.encode()
                self.automaton.add_word(text, (len(text), score, i))
                self.length_of[i] = len(text)
                if len(text) == 1:
                    self.characters.add(text)
                self.by_word &= " " not in text.lstrip(" ")
        self.automaton.make_automaton()
        self.known: dict[str, tuple[int, ...]] = {}
        self.known_before = self.known

    def _best_path(self, word: str) -> tuple[int, ...]:
        """The piece ids of one word along its path of highest total score."""
        if not self.characters.issuperset(word):
            return self._path_with_unknown(word)
        best = [0.0] + [-inf] * len(word)
        piece_at = [0] * len(best)
        for last, (length, score, piece) in self.automaton.iter(word):
            score += best[last + 1 - length]
            if score > best[last + 1]:
                best[last + 1] = score
                piece_at[last + 1] = piece
        ids, end = [], len(word)
        while end:
            ids.append(piece_at[end])
            end -= self.length_of[piece_at[end]]
        ids.reverse()
        return tuple(ids)

    def _path_with_unknown(self, word: str) -> tuple[int, ...]:
        # No piece reaches over a character outside the vocabulary, so the parts between are separate.
        ids: list[int] = []
        for known, part in groupby(word, self.characters.__contains__):
            part = "".join(part)
            ids += self._best_path(part) if known else [self.byte_ids.get(b, self.unknown) for b in part.encode()]
        return tuple(ids)

    def _word_ids(self, word: str) -> tuple[int, ...]:
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known, self.known_before = {}, self.known
            found = self.known_before.get(word) or self._best_path(word)
            if len(word) < 100:
                self.known[word] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """The piece ids of a text; an empty text has none."""
        if not text:
            return np.zeros(0, np.int32)
        words = _WORD.findall(" " + text) if self.by_word else [" " + text]
        return np.fromiter(chain.from_iterable(map(self._word_ids, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space added in front."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def _with_column(batches: Iterator[pa.RecordBatch], source: str, name: str, make) -> Iterator[pa.RecordBatch]:
    """Add a column made from each value of another one, some rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            yield pa.RecordBatch.from_arrays([*part.columns, make(part[source])], [*part.schema.names, name])


def _check_new(table: DataFrame, *names: str) -> None:
    taken = {c.lower() for c in table.columns} & {n.lower() for n in names}
    if taken:
        raise ValueError(f"the table already has a column named {', '.join(sorted(taken))}")


def encode_pieces(table: DataFrame, model: bytes, text: str = "text", into: str = "piece_ids") -> DataFrame:
    """Add the piece ids of a text column; a null text gives null, an empty one no ids.

    `model` holds the bytes of a SentencePiece model file.  All other columns and repeated
    rows stay; a column already named as `into` is an error.
    """
    _check_new(table, into)

    def ids(texts: pa.Array) -> pa.Array:
        encoder = _encoder(model)
        rows = [None if t is None else encoder.encode(t) for t in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.int32()))

    schema = StructType([*table.schema.fields, StructField(into, ArrayType(IntegerType()))])
    return table.mapInArrow(lambda batches: _with_column(batches, text, into, ids), schema)


def decode_pieces(table: DataFrame, model: bytes, ids: str = "piece_ids", into: str = "decoded") -> DataFrame:
    """Add the text of a column of piece ids; the inverse of `encode_pieces`."""
    _check_new(table, into)

    def texts(column: pa.ListArray) -> pa.Array:
        encoder = _encoder(model)
        return pa.array([None if not x.is_valid else encoder.decode(x.values.to_numpy()) for x in column], pa.string())

    schema = StructType([*table.schema.fields, StructField(into, StringType())])
    return table.mapInArrow(lambda batches: _with_column(batches, ids, into, texts), schema)


def tokenized(documents: DataFrame, model: bytes) -> DataFrame:
    """doc_id, piece_ids, n_pieces and whether decoding gives back the text, for each document."""
    encoded = encode_pieces(documents.select("doc_id", "text"), model)
    decoded = decode_pieces(encoded, model)
    return decoded.select("doc_id", "piece_ids", F.coalesce(F.size("piece_ids"), F.lit(0)).cast("long").alias("n_pieces"),
                          F.col("decoded").eqNullSafe(F.col("text")).alias("exact"))
