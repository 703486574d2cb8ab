"""Small column helpers for text keys and deterministic means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_blank(value: Column) -> Column:
    """A value as text with '' for NULL, the roster's spelling of a missing attribute."""
    return F.coalesce(value.cast("string"), F.lit(""))


def exact_mean(value: Column, precision: int = 38, scale: int = 6) -> Column:
    """Mean of an exact-decimal column: decimal sum, one division in double.

    The sum is exact, so the mean does not depend on how rows are split over
    partitions or in what order they arrive.  A double input is converted
    through its shortest decimal spelling, which round-trips.
    """
    total = F.sum(value.cast(f"decimal({precision},{scale})"))
    return total.cast("double") / F.count(value)
