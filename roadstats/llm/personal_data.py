"""Personal data in texts: exact patterns, widened by a skip-chain random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers that are
complete and pass their checks.  A conditional random field then labels every
word with a digit or an at sign.  It sees the word's shape, links neighbouring
words, and links words of a document that repeat or resemble each other, however
far apart.  Messages passed along these links, loops included, make the labels of
a document agree.  Words that the field is sure of and no pattern covers, such as
a phone number without its country code, are added to the findings.

What the field knows comes from the patterns' findings in all documents: how
often a shape, a pair of neighbours and a pair of similar words have which label.
A word that no pattern covers counts like a finding that it resembles in its document.
These tables have a fixed size, and only the proportions in them matter, so a larger
corpus of the same kind gives the same field.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
# Matching takes time in proportion to a text's length, however long its runs of digits or letters.
# An IP address starts where a run of digits does: what follows the run decides whether there is one.
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
# The two sides of an e-mail address.
_MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Least probability at which the field adds a word to the findings.
LEAST_PROBABILITY = 0.95

# Share of all words, or pairs of words, that a shape or pair of labels needs to say much.
_SELDOM = 1e-4
_LABELS = len(KINDS) + 1  # 0: none of them
_SHAPES = 1 << 12
_ROUNDS = 10
_TEXTS_AT_ONCE = 512
_TELLING = re.compile(r"[0-9@]")
_WORD = re.compile(r"[^\s]+")
_EDGE = ".,;:!?\"'"

SPANS = "array<struct<kind:string,start:int,end:int,pattern:boolean>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.bool_())]))


def _luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in (part.lstrip("0") for part in found.split(".")))
    digits = re.sub("[^0-9]", "", found)
    return 13 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def _email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every e-mail address, found from its at sign."""
    low, at = 0, text.find("@")
    while at >= 0:
        before = text[low:at]
        start = low + len(before.rstrip(_MAILBOX))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        low = domain.end() if domain else at + 1
        at = text.find("@", low)


def match_patterns(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Spans (kind number, start, end) that pass their checks, by kind and start; and those that failed."""
    found, failed = [], []
    for number, kind in enumerate(KINDS):
        if kind == "email":
            found += [(number, *span) for span in _email_spans(text)]
            continue
        for match in PATTERNS[kind].finditer(text):
            if _valid(kind, match[0]):
                found.append((number, *match.span()))
            elif sum(c.isdigit() for c in match[0]) > 6:
                failed.append((number, *match.span()))
    return found, failed


@dataclass(frozen=True)
class Graph:
    """Words with a digit or an at sign of several texts, and the links between them."""

    text: np.ndarray  # which text a word is in
    span: np.ndarray  # its start and end there
    shape: np.ndarray
    label: np.ndarray  # by the patterns
    near: np.ndarray  # pairs of neighbours
    alike: np.ndarray  # pairs of similar words


def _touching(spans: list[tuple[int, int, int]]) -> Callable[[int, int], list[int]]:
    """A function that tells which kinds of spans a stretch of text touches; spans of one kind don't overlap."""
    by_kind = [(kind, [low for k, low, _ in spans if k == kind], [high for k, _, high in spans if k == kind]) for kind in sorted({k for k, _, _ in spans})]

    def touched(start: int, end: int) -> list[int]:
        places = [(kind, lows, bisect_right(highs, start)) for kind, lows, highs in by_kind]
        return [kind for kind, lows, place in places if place < len(lows) and lows[place] < end]

    return touched


def _shape(word: str, failed: bool) -> int:
    """A number for the word's pattern of digits, letters and signs, and for whether a check refused it."""
    outline = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "0", word))
    return zlib.crc32(f"{outline}{failed}".encode()) % _SHAPES


def build_graph(texts: list[str | None], found: list, failed: list) -> Graph:
    """The graph of several texts, given what the patterns found and refused in each."""
    of_text, spans, shapes, labels, near, alike = [], [], [], [], [], []
    for number, text in enumerate(texts):
        if not text or not _TELLING.search(text):
            continue
        last_place, last_like = -2, {}
        found_at, failed_at = _touching(found[number]), _touching(failed[number])
        for place, match in enumerate(_WORD.finditer(text)):
            if not _TELLING.search(match[0]):
                continue
            word = match[0].strip(_EDGE)
            start = match.start() + match[0].find(word)
            end, node = start + len(word), len(spans)
            inside = found_at(start, end)
            of_text.append(number)
            spans.append((start, end))
            shapes.append(_shape(word, bool(failed_at(start, end))))
            labels.append(inside[0] + 1 if inside else 0)
            if place == last_place + 1:
                near.append((node - 1, node))
            last_place = place
            core = re.sub(r"[\W_]", "", word).lower()[-7:]
            if core in last_like:
                alike.append((last_like[core], node))
            last_like[core] = node
    return Graph(np.array(of_text, dtype=np.int64), np.array(spans, dtype=np.int64).reshape(-1, 2), np.array(shapes, dtype=np.int64),
                 np.array(labels, dtype=np.int64), np.array(near, dtype=np.int64).reshape(-1, 2), np.array(alike, dtype=np.int64).reshape(-1, 2))


def _graphs(column: pa.Array) -> Iterator[tuple[int, list, Graph]]:
    """First row, pattern findings and graph of every few texts."""
    for low in range(0, len(column), _TEXTS_AT_ONCE):
        texts = column.slice(low, _TEXTS_AT_ONCE).to_pylist()
        matches = [match_patterns(t) if t and _TELLING.search(t) else ([], []) for t in texts]
        found = [m[0] for m in matches]
        yield low, found, build_graph(texts, found, [m[1] for m in matches])


def _taught(graph: Graph) -> np.ndarray:
    """The patterns' labels, passed on to similar words of the same text that have none."""
    label = graph.label.copy()
    for pairs in (graph.alike, graph.alike[::-1, ::-1]):
        for known, other in pairs.tolist():
            if not label[other]:
                label[other] = label[known]
    return label


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labels by shape, and label pairs of neighbours and of similar words, in a partition."""
    counts = np.zeros(_SHAPES * _LABELS + 2 * _LABELS**2, dtype=np.int64)
    for batch in batches:
        for _, _, graph in _graphs(batch.column(0)):
            label = _taught(graph)
            np.add.at(counts, graph.shape * _LABELS + label, 1)
            for part, pairs in enumerate((graph.near, graph.alike)):
                a, b = label[pairs].T
                np.add.at(counts, _SHAPES * _LABELS + part * _LABELS**2 + a * _LABELS + b, 1)
    cells = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(counts[cells], pa.int64())], ["cell", "uses"])


@dataclass(frozen=True)
class Field:
    """Potentials of the random field, as logarithms."""

    shape: np.ndarray
    near: np.ndarray
    alike: np.ndarray


def _pair_potential(counts: np.ndarray) -> np.ndarray:
    """How much more often than by chance two linked words have a pair of labels."""
    counts = counts + _SELDOM * max(1, counts.sum())
    share = counts / counts.sum()
    return np.log(share / share.sum(axis=1, keepdims=True) / share.sum(axis=0))


def fit_field(documents: DataFrame, text_column: str = "text") -> Field:
    """Learn the field from what the patterns find in all documents."""
    rows = documents.select(text_column).mapInArrow(_count, "cell int, uses long").groupBy("cell").agg(F.sum("uses").alias("uses")).collect()
    counts = np.zeros(_SHAPES * _LABELS + 2 * _LABELS**2)
    for row in rows:
        counts[row.cell] = row.uses
    shape = counts[:_SHAPES * _LABELS].reshape(_SHAPES, _LABELS)
    # A shape seen seldom or never says "none of them".
    prior = _SELDOM * max(1, shape.sum()) * np.array([1.0] + [0.01] * (_LABELS - 1))
    shape = (shape + prior) / (shape + prior).sum(axis=1, keepdims=True)
    near, alike = counts[_SHAPES * _LABELS:].reshape(2, _LABELS, _LABELS)
    return Field(np.log(shape), _pair_potential(near), _pair_potential(alike))


def label_probabilities(graph: Graph, field: Field, rounds: int = _ROUNDS) -> np.ndarray:
    """Probability of each label for every word, by loopy message passing with damping."""
    own = field.shape[graph.shape]
    pairs = np.concatenate([graph.near, graph.alike])
    if len(pairs):
        links = np.concatenate([np.repeat(field.near[None], len(graph.near), 0), np.repeat(field.alike[None], len(graph.alike), 0)])
        source, target = np.concatenate([pairs, pairs[:, ::-1]]).T
        links = np.concatenate([links, links.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(pairs))
        messages = np.zeros((len(source), _LABELS))
        for _ in range(rounds):
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + links, axis=1)
            sent -= np.logaddexp.reduce(sent, axis=1)[:, None]
            messages = (messages + sent) / 2
        own = own.copy()
        np.add.at(own, target, messages)
    return np.exp(own - np.logaddexp.reduce(own, axis=1)[:, None])


def _added(graph: Graph, found: list, field: Field, least: float) -> dict[int, list[tuple[int, int, int]]]:
    """By text, spans that only the field finds; neighbours with one label make one span."""
    spans: dict[int, list[tuple[int, int, int]]] = {}
    if not len(graph.text):
        return spans
    chance = label_probabilities(graph, field)
    label = np.where((chance.max(axis=1) >= least) & (graph.label == 0), chance.argmax(axis=1), 0)
    follows = {int(b) for a, b in graph.near if label[a] == label[b]}
    for node in np.flatnonzero(label).tolist():
        own = spans.setdefault(int(graph.text[node]), [])
        start, end = graph.span[node].tolist()
        if node in follows and own:
            own[-1] = (own[-1][0], own[-1][1], end)
        else:
            own.append((int(label[node]) - 1, start, end))
    return spans


def _search(field: Field, least: float, finish: Callable[[pa.RecordBatch, list], pa.RecordBatch]):
    """Find the spans of a partition's texts (first column) and let ``finish`` make the output."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, found, graph in _graphs(batch.column(0)):
                added = _added(graph, found, field, least)
                spans = [sorted([(*s, True) for s in own] + [(*s, False) for s in added.get(i, ())]) for i, own in enumerate(found)]
                yield finish(batch.slice(low, len(found)), spans)

    return run


def _types(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def find_personal_data(documents: DataFrame, field: Field, id_column: str = "doc_id", text_column: str = "text",
                       least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """The id and ``spans`` of every row: kind, start and end in code points, and whether a pattern found it.

    Spans are ordered by kind and start.  A null, empty or plain text has an
    empty list.  Every row gives one row, repeated ones too.
    """
    rows = documents.select(F.col(text_column).alias("_text"), F.col(id_column))

    def finish(batch: pa.RecordBatch, spans: list) -> pa.RecordBatch:
        values = [[{"kind": KINDS[k], "start": a, "end": b, "pattern": p} for k, a, b, p in own] for own in spans]
        return pa.RecordBatch.from_arrays([batch.column(1), pa.array(values, _SPAN_TYPE)], [id_column, "spans"])

    return rows.mapInArrow(_search(field, least_probability, finish), f"{_types(rows.drop('_text'))}, spans {SPANS}")


def mask(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """The text with every span replaced by its kind in angle brackets; spans that overlap become one."""
    parts, done = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b, _ in spans):
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_personal_data(documents: DataFrame, field: Field, text_column: str = "text", least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """The same rows and columns with personal data masked in the text; a null text stays null."""
    others = [F.col(f"`{c}`") for c in documents.columns if c != text_column]
    rows = documents.select(F.col(text_column), *others)

    def finish(batch: pa.RecordBatch, spans: list) -> pa.RecordBatch:
        texts = [mask(t, own) if own else t for t, own in zip(batch.column(0).to_pylist(), spans)]
        return pa.RecordBatch.from_arrays([pa.array(texts, batch.schema.field(0).type), *batch.columns[1:]], batch.schema.names)

    return rows.mapInArrow(_search(field, least_probability, finish), _types(rows)).select(*[F.col(f"`{c}`") for c in documents.columns])
