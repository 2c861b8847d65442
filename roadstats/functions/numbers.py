"""Lenient reading of numbers stored as text.

The inputs hold counts and damage levels as free text (``'3'``, ``'3.0'``,
``' 3 '``, ``'NA'``, ``'x'``, ``''``).  Spark's ANSI casts fail on such text,
so every parse here first checks the text against an explicit grammar and only
then casts; anything else becomes NULL.  All of it is built from JVM-side
expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional surrounding whitespace, optional sign, digits, optional dot and more
# digits.  Group 1 is the signed integer part.  The patterns end in \z (the
# very end of the text) rather than $, which would also accept a trailing
# line separator.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*\z"

# A decimal number with optional surrounding whitespace: '1', '1.0', '1.', '.5', '-2'.
# Group 1 is the number without the whitespace.
DECIMAL_TEXT = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*\z"

# The first maximal run of ASCII digits.
FIRST_DIGITS = "[0-9]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_part(c: str | Column) -> Column:
    """The integer a text denotes, truncating any fraction: ``'3.0'`` is 3, ``'2.5'`` is 2.

    Text outside the grammar (``'NA'``, ``''``, ``'1e3'``) and NULL give NULL,
    as do values beyond the 64-bit range; nothing raises.
    """
    c = _col(c)
    digits = F.regexp_extract(c, INTEGER_TEXT, 1)
    return F.when(c.rlike(INTEGER_TEXT), digits.try_cast("bigint"))


def decimal_value(c: str | Column) -> Column:
    """The decimal number a text denotes as a double, or NULL when it is not one."""
    c = _col(c)
    number = F.regexp_extract(c, DECIMAL_TEXT, 1)
    return F.when(c.rlike(DECIMAL_TEXT), number.try_cast("double"))


def integer_above(c: str | Column, threshold: int) -> Column:
    """Whether a text denotes an integer above ``threshold``, however long it is; NULL when it is no integer.

    The threshold must fit into 64 bits.  A number that doesn't fit is beyond it, on the side its sign tells.
    """
    c = _col(c)
    beyond = F.when(c.rlike(INTEGER_TEXT), ~c.contains("-"))
    return F.coalesce(integer_part(c) > threshold, beyond)


def exact_total(*columns: str | Column) -> Column:
    """Aggregate: the sum of all numbers in text columns, cut to a 64-bit integer only at the end.

    A row counts if every column holds a number.  Whole parts (up to 38 digits)
    and fractions (27 digits) are summed apart, so none is rounded.  The total is
    truncated toward zero; it is NULL beyond 64 bits or when no row counts.
    """
    numeric, wholes, fractions = F.lit(True), F.lit(0).cast("decimal(38,0)"), F.lit(0).cast("decimal(28,27)")
    for c in map(_col, columns):
        number = F.regexp_extract(c, DECIMAL_TEXT, 1)
        whole = F.substring_index(number, ".", 1)
        numeric &= c.rlike(DECIMAL_TEXT)
        wholes += F.when(whole.isin("", "+", "-"), 0).otherwise(whole.try_cast("decimal(38,0)"))
        places = F.substring(F.regexp_extract(number, r"\.([0-9]+)", 1), 1, 27)
        sign = F.when(whole.startswith("-"), "-0.").otherwise("0.")
        fractions += F.when(number.contains("."), F.concat(sign, places, F.lit("0")).cast("decimal(28,27)")).otherwise(0)
    counts = numeric & wholes.isNotNull()
    whole, fraction = F.try_sum(F.when(counts, wholes)), F.try_sum(F.when(counts, fractions))
    below = whole + F.floor(fraction)
    return (below + F.when((below < 0) & (fraction > F.floor(fraction)), 1).otherwise(0)).try_cast("bigint")


def add_numbers(a: str | Column, b: str | Column) -> Column:
    """Sum of two numbers stored as text; NULL when either side is not a number."""
    return decimal_value(a) + decimal_value(b)


def first_digits(c: str | Column) -> Column:
    """First run of digits as text; ``''`` when there is none, NULL for NULL."""
    return F.regexp_extract(_col(c), FIRST_DIGITS, 0)


def level_above(c: str | Column, threshold: int, sentinels: tuple[str, ...] = ("NA", "NO DAMAGE", "INVALID VALUE")) -> Column:
    """True when a damage-level text is not a sentinel and its first digits exceed ``threshold``.

    NULL text and text without digits give false, never an error, so one
    unusable scale never blocks another under OR.
    """
    c = _col(c)
    level = first_digits(c).try_cast("decimal(38,0)")
    test = c.isNotNull() & ~c.isin(*sentinels) & (level > F.lit(threshold))
    return F.coalesce(test, F.lit(False))
