"""Sequence-matching similarity of text pairs.

The ratio is Ratcliff-Obershelp as implemented by Python's ``difflib``
(2M / (len(a) + len(b)), asymmetric, 1.0 for two empty strings, with the
automatic junk heuristic for texts of 200 characters or more).  It runs in an
Arrow-batched pandas UDF over *distinct* pairs only; callers generate candidate
pairs with joins first, so the UDF never sees a cross product.
"""

from __future__ import annotations

import difflib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def ratio(a: str | None, b: str | None) -> float:
    return difflib.SequenceMatcher(None, a or "", b or "").ratio()


@F.pandas_udf(DoubleType())
def _ratio_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    matcher = difflib.SequenceMatcher(None)
    out = []
    for x, y in zip(a, b):
        matcher.set_seqs(x if isinstance(x, str) else "", y if isinstance(y, str) else "")
        out.append(matcher.ratio())
    return pd.Series(out, dtype="float64")


# Marked non-deterministic so the optimizer neither copies a filter on the score
# below cheaper filters nor evaluates the UDF twice; the score itself is a pure
# function of its inputs.
_ratio = _ratio_udf.asNondeterministic()


def similarity(a: Column, b: Column) -> Column:
    """Column expression for ``ratio(a, b)``."""
    return _ratio(a, b)
