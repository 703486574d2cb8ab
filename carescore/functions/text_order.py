"""Greatest value of an integer column in text order, as a hash aggregate.

The scoring rules take the maximum of pillar values that are stored as
text, so '9' beats '85' and '100'.  `max` over a string column forces Spark
into a sort-based aggregate, so each integer instead gets a BIGINT key whose
numeric order equals the text order of its decimal digits, computed with
integer arithmetic only:

* a non-negative v with d digits is scaled to ten digits, v * 10^(10 - d),
  so that its leading digits line up with every other value's; a shorter
  text that is a prefix of a longer one sorts first, hence the final
  `* 16 + d`;
* a negative value's text starts with '-', which sorts before every digit:
  it gets the key of its absolute value shifted below all non-negative keys.

`max_by(value, key)` then stays a partial hash aggregate, combined map-side
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = 10  # an INT has at most ten digits
_NEGATIVE_SHIFT = 1 << 40  # greater than every non-negative key (< 1.6e11)


def _unsigned_key(magnitude: Column, most_digits: int = _DIGITS) -> Column:
    key = None
    for digits in range(1, most_digits + 1):
        branch = magnitude * F.lit(10 ** (most_digits - digits) * 16) + F.lit(digits)
        limit = F.lit(10**digits)
        key = F.when(magnitude < limit, branch) if key is None else key.when(magnitude < limit, branch)
    return key


def int_text_key(value: Column) -> Column:
    """BIGINT whose order equals the text order of `value` (an INT); NULL stays NULL."""
    magnitude = F.abs(value.cast("bigint"))
    key = _unsigned_key(magnitude)
    return F.when(value >= 0, key).when(value < 0, key - F.lit(_NEGATIVE_SHIFT))


def decimal_text_key(value: Column) -> Column:
    """Decimal whose order equals the text order of `value`, a DECIMAL(18, 6); NULL stays NULL.

    The point sorts before every digit, so the whole part decides as the text
    of an integer does, and the fraction, always spelled in full, decides ties.
    """
    magnitude = F.abs(value)
    whole = magnitude.cast("bigint")
    key = _unsigned_key(whole, 12).cast("decimal(14,0)") + (magnitude - whole)
    return F.when(value >= 0, key).when(value < 0, key - F.lit(16 * 10**12))


def text_max_int(value: Column) -> Column:
    """Aggregate: the value whose text is greatest; NULLs are ignored."""
    return F.max_by(value, int_text_key(value))


def pillar_max(value: Column, text_order: bool) -> Column:
    """Aggregate maximum of an integer pillar, in text order or numerically."""
    return text_max_int(value) if text_order else F.max(value)


def pillar_array_max(values: Column, text_order: bool) -> Column:
    """Maximum of an array of integer pillars, as pillar_max takes it over rows; NULL when all are."""
    if not text_order:
        return F.array_max(values)
    keyed = F.transform(values, lambda v: F.struct(int_text_key(v).alias("key"), v.alias("value")))
    return F.array_max(keyed)["value"]
