"""Column expressions shared by the operators; all built-in Spark functions."""

from carescore.functions.columns import exact_mean, text_or_blank
from carescore.functions.text_order import decimal_text_key, int_text_key, pillar_array_max, pillar_max, text_max_int

__all__ = [
    "decimal_text_key", "exact_mean", "int_text_key", "pillar_array_max", "pillar_max", "text_max_int", "text_or_blank",
]
