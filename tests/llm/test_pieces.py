import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as formats

from larder.llm.pieces import PieceEncoder, decode_pieces, encode_pieces, tokenized

ODD = ["", " ", "  two  spaces ", "line\nbreak\ttab", "mark ▁ inside", "emoji 😀 and ﷽ 漢字", "x" * 3000, "a\x00b",
       "ÉTÉ déjà-vu", "word " * 2000]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_equals_the_library_on_the_same_pieces_as_a_unigram_model(model):
    proto = formats.ModelProto.FromString(model)
    proto.trainer_spec.model_type = formats.TrainerSpec.UNIGRAM
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    encoder, rng = PieceEncoder(model), random.Random(1)
    texts = ["".join(rng.choice(["th", "er", "é", " ", "in", "g", "漢", ",", "A"]) for _ in range(12)) for _ in range(500)]
    for text in [*texts, "Hello world", "déjà vu 😀"]:
        assert encoder.encode(text).tolist() == (library.encode(text) if text else [])


def test_round_trip_of_odd_texts(spark, model):
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*ODD, None, "twice", "twice"])],
                                  "doc_id long, text string, Exact string")
    rows = decode_pieces(encode_pieces(table, model), model).collect()
    assert len(rows) == len(ODD) + 3
    assert all(r.decoded == r.text for r in rows)
    assert all(r.exact and (r.n_pieces > 0) == bool(table and r.doc_id not in (0, len(ODD)))
               for r in tokenized(table, model).collect())
    assert tokenized(table.where("false"), model).count() == 0
    with pytest.raises(ValueError):
        encode_pieces(table, model, into="EXACT")
