"""Reading numbers and dates out of free text, without ever raising.

ANSI mode stays on; every conversion checks its text with a regular expression
first and then uses ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import trimmed

DEC = "decimal(18,4)"
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]*)?$|^\.[0-9]+$"
SIGNED_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def plain_decimal(c: Column, dtype: str = "decimal(38,10)") -> Column:
    """Unsigned decimal text (no sign, currency or exponent), else null."""
    t = trimmed(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(dtype))


def signed_decimal(c: Column, dtype: str = "decimal(38,10)") -> Column:
    """Optionally signed decimal text, else null."""
    t = trimmed(c)
    return F.when(t.rlike(SIGNED_DECIMAL), t.try_cast(dtype))


def count_value(c: Column) -> Column:
    """A counted quantity: signed decimal text, 0 when empty or not a number; fractions kept."""
    return F.coalesce(signed_decimal(c).try_cast(DEC), F.lit(0).cast(DEC))


def leading_number(c: Column) -> Column:
    """Leading number after optional spaces (digits, optional fraction); 0 when none; null stays null."""
    m = F.regexp_extract(c, r"^\s*([0-9]+(\.[0-9]+)?)", 1)
    return F.when(c.isNull(), F.lit(None).cast(DEC)).otherwise(
        F.when(m == "", F.lit(0).cast(DEC)).otherwise(m.try_cast(DEC)))


def whole_number(c: Column) -> Column:
    """The whole trimmed text read as a decimal, 0 when it is not one or null."""
    return F.coalesce(signed_decimal(c).try_cast(DEC), F.lit(0).cast(DEC))


def truncated_or(c: Column, default: int) -> Column:
    """The whole trimmed text as a number truncated toward zero, ``default`` otherwise."""
    return F.coalesce(signed_decimal(c).try_cast("bigint"), F.lit(default).cast("bigint"))


def whole_part(c: Column) -> Column:
    """A number with optional sign, fraction and exponent, truncated toward zero; null for other text."""
    t = trimmed(c)
    value = F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"), t.try_cast("decimal(38,10)"))
    return F.when(value < 0, F.ceil(value)).otherwise(F.floor(value))


def round_half_up(c: Column, places: int) -> Column:
    """Decimal half-up rounding, typed to DECIMAL(18, places)."""
    return F.round(c, places).cast(f"decimal(18,{places})")


def parse_sheet_date(c: Column) -> Column:
    """'YYYY-MM-DD' (optionally followed by a time) or 'MM/DD/YYYY' as a date, else null."""
    t = trimmed(c)
    iso = F.regexp_extract(t, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$", 1)
    us = F.regexp_extract(t, r"^([0-9]{2}/[0-9]{2}/[0-9]{4})$", 1)
    return F.coalesce(
        F.when(iso != "", F.try_to_timestamp(iso, F.lit("yyyy-MM-dd")).cast("date")),
        F.when(us != "", F.try_to_timestamp(us, F.lit("MM/dd/yyyy")).cast("date")),
    )
