import random

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import language
from larder.llm.language import fit_languages, identify_language

SYLLABLES = {"aa": ["ka", "lo", "mi", "tuu"], "bb": ["sch", "ung", "er", "ß"], "cc": ["при", "вет", "ов"]}


def made_up(seed, lang):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(3)) for _ in range(30))


def test_held_out_accuracy_and_odd_rows(spark):
    rows = [(i, made_up(i, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    prototypes = fit_languages(table.where("doc_id < 60").union(spark.createDataFrame([(1, None, "aa"), (2, "x", None)], table.schema)))
    assert set(prototypes) == set(SYLLABLES)
    found = identify_language(table.where("doc_id >= 60"), prototypes).collect()
    assert len(found) == 60 and all(r.lang_pred == r.lang and 0 < r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 3!\n"), (4, "ka"), (4, "ka"), (5, made_up(1, "cc") * 5000), (6, "k"), (7, "\x00")],
                                "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in identify_language(odd, prototypes).collect()}
    assert [got[i] for i in (1, 2, 3, 7)] == ["und"] * 4 and got[5] == "cc" and got[4] == "aa" and got[6] != "und"


def test_short_texts_do_not_depend_on_their_neighbours(spark):
    prototypes = fit_languages(spark.createDataFrame([(made_up(i, lang), lang) for i, lang in enumerate(SYLLABLES)], "text string, lang string"))
    texts = ["A.", "", "k", "ok", "!", "a b", "ka", None, "в"]
    together = identify_language(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), prototypes).collect()
    assert [r.text for r in together if r.lang_pred == "und"] == ["", "!", None]
    for row in together:
        alone = identify_language(spark.createDataFrame([(row.text,)], "text string"), prototypes).collect()[0]
        assert alone.lang_pred == row.lang_pred and abs(alone.score - row.score) < 1e-6


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert fit_languages(table) == {}
    assert identify_language(table, {}).collect()[0].lang_pred == "und"
    assert identify_language(table.where("false"), {}).count() == 0


def test_a_long_text_is_profiled_in_parts(monkeypatch):
    text = pa.array([made_up(1, "bb") * 50 + " ", "при-вет " * 900])
    whole = [vectors for _, _, vectors in language._profiles(text)]
    monkeypatch.setattr(language, "_SLICE_BYTES", 1000)
    parts = [vectors for _, _, vectors in language._profiles(text)]
    assert len(parts) == 2 and np.allclose(np.concatenate(whole), np.concatenate(parts))


def test_columns_that_are_taken(spark):
    with pytest.raises(ValueError):
        identify_language(spark.createDataFrame([("a", 1.0)], "text string, Score double"), {})
