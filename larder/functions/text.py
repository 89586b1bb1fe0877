"""Text match keys, as Spark column expressions.

All keys are lower-cased and treat null as ''.  They run inside whole-stage
codegen; no Python is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: Column | str) -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))


def words_key(c: Column | str) -> Column:
    """Lower-case; anything but a Unicode letter, digit or '_' becomes a space; collapse; trim."""
    t = F.regexp_replace(F.lower(_text(c)), r"[^\p{L}\p{N}_]", " ")
    return F.trim(F.regexp_replace(t, " +", " "))


def space_key(c: Column | str) -> Column:
    """Lower-case, white-space runs collapsed to one space, trimmed; punctuation kept."""
    return F.trim(F.regexp_replace(F.lower(_text(c)), r"(?U)\s+", " "))


def alnum_key(c: Column | str) -> Column:
    """Trim, lower-case, collapse white space, then keep only ASCII a-z, 0-9 and space.

    Deleting characters after collapsing means double spaces can remain.
    """
    collapsed = F.trim(F.regexp_replace(F.lower(_text(c)), r"(?U)\s+", " "))
    return F.regexp_replace(collapsed, "[^a-z0-9 ]", "")


def trimmed(c: Column | str) -> Column:
    """Trim spaces and other white space at both ends (Spark's trim only removes spaces)."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^(?U)\s+|(?U)\s+$", "")


def empty_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def strip_leading(text: Column, prefix: Column) -> Column:
    """Remove ``prefix`` from the start of ``text`` when it is there, ignoring case."""
    n = F.length(prefix)
    starts = (n > 0) & F.lower(text).startswith(F.lower(prefix))
    return F.when(starts, F.substr(text, n + 1)).otherwise(text)


def strip_trailing(text: Column, suffix: Column) -> Column:
    """Remove ``suffix`` from the end of ``text`` when it is there, ignoring case."""
    n = F.length(suffix)
    ends = (n > 0) & F.lower(text).endswith(F.lower(suffix))
    return F.when(ends, F.substr(text, F.lit(1), F.length(text) - n)).otherwise(text)


def substrings(c: Column, max_len: Column | int) -> Column:
    """Every substring of ``c`` no longer than ``max_len``, as an array (duplicates kept).

    Used to turn "a contains b" into an equi-join on b: explode the substrings of a
    and join them to the values of b.  The array grows with len(c) * max_len.
    """
    m = F.lit(max_len) if isinstance(max_len, int) else max_len
    n = F.length(c)
    return F.when(n == 0, F.array().cast("array<string>")).otherwise(
        F.flatten(F.transform(
            F.sequence(F.lit(1), n),
            lambda i: F.transform(F.sequence(i, F.least(n, i + m - 1)),
                                  lambda j: F.substr(c, i, j - i + 1)))))
