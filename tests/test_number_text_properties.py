"""The text-number parsers agree with a plain Python reading of the same grammar on random text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from roadstats.functions import decimal_value, first_digits, integer_part

# Surrounding whitespace is ASCII whitespace: space, tab, line feed, vertical tab, form feed, return.
INTEGER = re.compile(r"\s*([+-]?[0-9]+)(\.[0-9]*)?\s*", re.ASCII)
DECIMAL = re.compile(r"\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*", re.ASCII)

# Made-up count texts: digits, signs, dots, spaces, tabs, letters and a no-break space.
texts = st.one_of(
    st.none(),
    st.text(alphabet=list("0123456789+-. \tNAxe\u00a0\x85\u2028\n"), max_size=12),
    st.from_regex(re.compile(r"\s?[+-]?[0-9]{1,20}(\.[0-9]{0,3})?\s?", re.ASCII), fullmatch=True),
)


def python_integer(t):
    if t is None:
        return None
    m = INTEGER.fullmatch(t)
    if not m:
        return None
    n = int(m.group(1))
    return n if -(2**63) <= n < 2**63 else None


def python_decimal(t):
    if t is None:
        return None
    m = DECIMAL.fullmatch(t)
    return float(m.group(1)) if m else None


def python_digits(t):
    if t is None:
        return None
    m = re.search(r"[0-9]+", t)
    return m.group(0) if m else ""


@settings(max_examples=40, deadline=None)
@given(st.lists(texts, min_size=1, max_size=30))
def test_parsers_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(integer_part("t").alias("i"), decimal_value("t").alias("d"), first_digits("t").alias("f")).collect()
    for v, r in zip(values, rows):
        assert r.i == python_integer(v), v
        assert r.d == python_decimal(v), v
        assert r.f == python_digits(v), v
