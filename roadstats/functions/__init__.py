"""Scalar column functions used by the reports."""

from roadstats.functions.numbers import (
    DECIMAL_TEXT,
    FIRST_DIGITS,
    INTEGER_TEXT,
    add_numbers,
    decimal_value,
    exact_total,
    first_digits,
    integer_above,
    integer_part,
    level_above,
)

__all__ = [
    "DECIMAL_TEXT",
    "FIRST_DIGITS",
    "INTEGER_TEXT",
    "add_numbers",
    "decimal_value",
    "exact_total",
    "first_digits",
    "integer_above",
    "integer_part",
    "level_above",
]
