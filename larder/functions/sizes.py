"""Package sizes to grams, with volume read as mass (1 ml = 1 g)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import trimmed

# Grams per unit, as the size matcher uses them (unit text lower-cased and trimmed).
GRAMS_PER_UNIT = {
    "g": 1.0, "gr": 1.0, "gram": 1.0, "grams": 1.0, "kg": 1000.0,
    "oz": 28.3495, "oz.": 28.3495, "lb": 453.592, "lbs": 453.592,
    "ml": 1.0, "l": 1000.0, "fl oz": 29.5735,
}

_SIZE = r"^([0-9.]+)\s*([A-Za-z\s]+)"


def grams(c: Column) -> Column:
    """Leading number and unit read as grams; null when absent, unreadable or unlisted."""
    t = trimmed(c)
    num = F.regexp_extract(t, _SIZE, 1)
    unit = F.lower(trimmed(F.regexp_extract(t, _SIZE, 2)))
    factor = F.try_element_at(
        F.create_map(*[x for k, v in GRAMS_PER_UNIT.items() for x in (F.lit(k), F.lit(v))]), unit)
    value = F.when(num.rlike(r"^[0-9]*\.?[0-9]*$") & num.rlike("[0-9]"), num.try_cast("double"))
    return F.when(t.isNotNull() & (num != ""), value * factor)


def gram_bucket(g: Column, tol: float) -> Column:
    """Log-scale bucket such that sizes within ``tol`` (relative) land in equal or adjacent buckets."""
    import math
    width = -math.log(1.0 - tol)
    return F.floor(F.log(g) / F.lit(width)).cast("bigint")
