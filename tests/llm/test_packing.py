import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm import packing, tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def definition():
    with open(FILE, encoding="utf-8") as file:
        return file.read()


def odd_texts():
    """Made-up texts with all kinds of white space, scripts and lengths."""
    rng = random.Random(3)
    parts = ["word", "don't", "C'est", "été", " ", "  ", "\n", "\t\n ", " ", " ", "　", "12", "3.5", "...", "你好，世界。",
             "हिन्दी", "\U0001f600", "Привет", "ok  ", "\x1c", "\x00", "<|endoftext|>", "'s", " "]
    return [None, "", " ", "\n\n", "a", "x" * 5000, "好" * 3000, " ".join(["same words again"] * 2000)] + [
        "".join(rng.choice(parts) + rng.choice(["", "", " "]) for _ in range(rng.choice([3, 40, 900]))) for _ in range(120)]


def test_pieces_hold_the_tokenizers_ids(spark, definition, monkeypatch):
    monkeypatch.setattr(tokens, "LONG_CHUNK", 500)
    texts = odd_texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "twice", "x"), (None, "twice", "x")]
    found = tokens.token_pieces(spark.createDataFrame(rows, "doc_id long, text string, ids string"), definition, 64).collect()
    plain = Tokenizer.from_file(FILE)
    assert sum(r.doc_id is None for r in found) == 2
    for i, text in enumerate(texts):
        want = plain.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted((r for r in found if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert [x for r in own for x in np.frombuffer(r.ids, "<u4").tolist()] == want, repr(text)
        assert all(r.length == 64 for r in own[1:]) and 1 <= own[0].length <= 64
        assert all(r.start == sum(p.length for p in own[:r.piece]) for r in own)


def test_remembered_chunks_are_looked_up_once(definition, monkeypatch):
    calls, look_up = [], tokens.pc.index_in
    monkeypatch.setattr(tokens.pc, "index_in", lambda *args: calls.append(1) or look_up(*args))
    encoder, plain = tokens.TokenEncoder(definition), Tokenizer.from_file(FILE)
    for text in ("one two one", "two three one"):
        data = np.frombuffer(text.encode(), np.uint8)
        ids, bounds = encoder.encode(data, np.array([0, len(data)]))
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids and bounds.tolist() == [0, len(ids)]
    assert len(calls) == 2


def check_packing(rows, capacity):
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length or 0))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity or len([1 for _, length in parts if length]) == 1
    return len(sequences)


@pytest.mark.parametrize("task_items", [100_000, 150])
def test_sequences_are_gapless_and_few(spark, monkeypatch, task_items):
    monkeypatch.setattr(packing, "TASK_ITEMS", task_items)
    rng = random.Random(8)
    sizes = [rng.choice([1, 3, rng.randint(1, 100), rng.randint(1, 100)]) for _ in range(3000)]
    table = spark.createDataFrame([(i, s, "x") for i, s in enumerate(sizes)], "id long, length long, offset string")
    rows = packing.pack_sequences(table, 100).collect()
    assert sorted((r.id, r.length) for r in rows) == list(enumerate(sizes))
    least = -(-sum(sizes) // 100)
    assert check_packing(rows, 100) <= least * (1.01 if task_items > 3000 else 1.05) + 1


def test_small_sequences_merge_over_rounds(spark, monkeypatch):
    monkeypatch.setattr(packing, "TASK_ITEMS", 4)
    table = spark.range(64).select("id", F.lit(10).cast("long").alias("length"))
    assert check_packing(packing.pack_sequences(table, 160).collect(), 160) <= 6


def test_odd_sizes_and_empty_table(spark):
    table = spark.createDataFrame([(1, None), (2, -5), (3, 30), (4, 10), (5, 0), (6, 4)], "id long, length long")
    rows = packing.pack_sequences(table, 10).collect()
    assert len(rows) == 6
    assert sum(r.sequence_id == next(x.sequence_id for x in rows if x.id == 3) and (r.length or 0) > 0 for r in rows) == 1
    assert packing.pack_sequences(table.where("false"), 10).collect() == []
