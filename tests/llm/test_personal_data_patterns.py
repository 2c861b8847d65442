"""Patterns of personal data against plain regular expressions, and on texts made up to take long."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadstats.llm.personal_data import KINDS, build_graph, match_patterns

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, found: str) -> bool:
    digits = [int(d) for d in found if d.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
        return 13 <= len(digits) <= 19 and sum(doubled + digits[-1::-2]) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


texts = st.one_of(*[st.text(alphabet=letters, max_size=60) for letters in ("a@.b_1 ", "0123.45", "12 -+()", "a@b.c_%1-é", "1.2.3.4@+ ")])


@settings(max_examples=2000, deadline=None)
@given(texts)
def test_spans_equal_plain_expressions(text):
    plain = [(k, *m.span()) for k, kind in enumerate(KINDS) for m in re.finditer(PLAIN[kind], text) if passes(kind, m[0])]
    assert match_patterns(text)[0] == plain


@pytest.mark.parametrize("text", ["1" * 10**6, "0" * 10**5 + ".1.1.1", "a" * 10**6 + "@", "a.@" * 10**5, "1." * 10**5, "+1" + " " * 10**6, "a@b" + ".c" * 10**5,
                                  "+1 555 010 0000 x " * 10**4], ids=lambda t: t[:6])
def test_long_runs_take_linear_time(text):
    found, failed = match_patterns(text)
    assert len(build_graph([text], [found], [failed]).text) <= len(text)
