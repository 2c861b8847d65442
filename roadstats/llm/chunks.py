"""Passages that occur in more than one document, found by content-defined chunks.

A rolling "gear" hash looks at eight words.  Every run of as many words as a passage
needs has a mark where this hash is smallest, and the runs that share a mark form a
chunk.  Marks depend on the words of the run alone: a passage is cut the same way
wherever it stands, and each copy of it has at least one mark in common with the others.

Marks that a single document has are dropped before anything about their chunks is
kept.  Of the others, a chunk that several documents have is repeated as a whole.
Where the chunks of a mark differ, as at the ends of a shared text, their runs are
compared one by one, each distinct chunk once, so a passage ends with the last word
that its copies share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.llm.words import Words, hash_runs, hash_words, mix, split_words, text_bytes
from roadstats.sources.staging import stage

# Words that the gear hash looks at.
GEAR_WORDS = 8
# Least length of a repeated passage in words.
LEAST_WORDS = 30

_BLOCK = 1 << 18


def _exact_words(column: pa.Array) -> Iterator[tuple[Words, np.ndarray]]:
    """The words of every few texts with upper and lower case as they are, and their hashes."""
    raw, offsets = text_bytes(column)
    for words in split_words(column, _BLOCK):
        exact = replace(words, data=raw[offsets[words.rows.start]:offsets[words.rows.stop]])
        yield exact, hash_words(exact)


def gear_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The gear hash of every ``width`` words: the sum of their hashes, each shifted by a byte per step."""
    total = np.zeros(max(0, len(hashes) - width + 1), dtype=np.uint64)
    for step in range(width):
        total = (total << np.uint64(8)) + hashes[step:step + len(total)]
    return mix(total)


def chunks(words: Words, hashes: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first run, number of runs and mark of every chunk; a run is ``least_words`` words long."""
    width = min(GEAR_WORDS, least_words)
    sizes = np.maximum(np.diff(words.first) - least_words + 1, 0)
    text = np.repeat(np.arange(len(sizes)), sizes)
    if not len(text):
        return text, text, text, text
    runs = words.first[text] + np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    gear = gear_hashes(hashes, width)
    place = runs + sliding_window_view(gear, least_words - width + 1).argmin(axis=1)[runs]
    begins = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    return text[begins], runs[begins], np.diff(np.append(begins, len(runs))), gear[place[begins]]


def _chunk(least_words: int):
    """Place, number of runs, mark and digest of every chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, hashes in _exact_words(batch.column("text")):
                text, low, runs, mark = chunks(words, hashes, least_words)
                if len(text):
                    digest = hash_runs(hashes, low, low + runs - 1 + least_words)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array(text + words.rows.start)), pa.array((low - words.first[text]).astype(np.int32)),
                         pa.array(runs.astype(np.int32)), pa.array(mark.view(np.int64)), pa.array(digest.view(np.int64))],
                        ["id", "low", "runs", "mark", "digest"])

    return run


def _flat(column: pa.Array) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """The row that each struct of a list column is in, and the structs' fields."""
    rows = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy(zero_copy_only=False))
    return rows, dict(zip((f.name for f in column.type.value_type), column.flatten().flatten()))


def _join_spans(row: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the spans, and where in it new passages begin: spans of a row that touch or overlap are one."""
    order = np.lexsort((low, row))
    offset = row[order].astype(np.int64) << 32
    reach = np.maximum.accumulate(offset + high[order])
    return order, np.flatnonzero(np.append(True, (offset + low[order])[1:] > reach[:-1])[:len(order)])


def _compare(least_words: int):
    """Chunks repeated as a whole (no digest), and each run of those to compare with its digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, hashes in _exact_words(batch.column("text")):
                part = words.rows.start, words.rows.stop - words.rows.start
                row, found = _flat(batch.column("chunks").slice(*part))
                low, runs, digest, whole, first, apart = (
                    found[name].to_numpy(zero_copy_only=False) for name in ("low", "runs", "digest", "whole", "first", "apart"))
                low, high = words.first[row] + low, words.first[row] + low + runs - 1 + least_words
                # Rows with one id may have different texts: a chunk belongs to those that hold it.
                own = np.flatnonzero(high <= words.first[row + 1])
                own = own[hash_runs(hashes, low[own], high[own]).view(np.int64) == digest[own]]
                entire, split = own[whole[own].astype(bool)], own[apart[own].astype(bool)]
                parts = runs[split].astype(np.int64)
                place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                chunk = np.concatenate([entire, np.repeat(split, parts)])
                if not len(chunk):
                    continue
                single = np.arange(len(chunk)) >= len(entire)
                low = low[chunk] + np.concatenate([np.zeros(len(entire), np.int64), place])
                high, row = np.where(single, low + least_words, high[chunk]), row[chunk]
                # Bytes that begin a character, counted from the start of the block.
                letters = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
                before = letters[text_bytes(batch.column("text").slice(*part))[1][row]]
                text = pa.array(row + words.rows.start)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(text), batch.column("version").take(text), pa.array(hash_runs(hashes, low, high).view(np.int64), mask=~single),
                     found["most"].take(pa.array(chunk)),
                     *(pa.array(x.astype(np.int32)) for x in (
                         low - words.first[row], high - words.first[row], letters[words.start[low]] - before, letters[words.end[high - 1]] - before)),
                     pa.array(first[chunk].astype(bool) & ~single)],
                    ["id", "version", "digest", "most", "low", "high", "start", "end", "first"])

    return run


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the repeated spans of every text into passages."""
    for batch in batches:
        row, fields = _flat(batch.column("spans"))
        found = {name: values.to_numpy(zero_copy_only=False) for name, values in fields.items()}
        order, begins = _join_spans(row, found["low"], found["high"])
        if len(begins):
            low, start = (found[name][order][begins] for name in ("low", "start"))
            high, end = (np.maximum.reduceat(found[name][order], begins) for name in ("high", "end"))
            first = np.logical_or.reduceat(found["first"][order].astype(bool), begins)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row[order][begins])), *(pa.array(x.astype(np.int32)) for x in (start, end, high - low)), pa.array(first)],
                ["id", "start", "end", "words", "first"])


def repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages that another document has, too: the id, ``start`` and ``end`` in characters, ``words`` and ``first``.

    Every ``least_words`` words in a row that another document has are found, and
    those that touch or overlap make one passage.  Spaces and line ends only part
    words.  ``first`` marks a passage with words whose smallest id is this one:
    leaving out all others keeps one copy.  Ids identify documents: repeats within
    one id don't count, and rows without an id take no part.
    """
    docs = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    id_type = docs.schema["id"].dataType.simpleString()
    cut = docs.mapInArrow(_chunk(least_words), f"id {id_type}, low int, runs int, mark long, digest long")
    least, most = F.min("id").alias("least"), F.max("id").alias("most")

    # Grouped tables are stored before they are joined, so that adaptive execution can split a passage that very many documents have.
    marks = stage(cut.groupBy("mark").agg(least, most).where("least < most").select("mark"), "marks")
    shared = stage(cut.join(marks, "mark"), "chunks")
    varied = stage(shared.groupBy("mark").agg((F.min("digest") < F.max("digest")).alias("varied")), "varied")
    owners = stage(shared.groupBy("mark", "digest").agg(least, most), "owners")
    # Of the documents with the same chunk, the first one speaks for all when runs are compared.
    places = stage(shared.join(owners, ["mark", "digest"]).join(varied, "mark").groupBy("id").agg(F.collect_list(F.struct(
        "low", "runs", "digest", "most", F.expr("least < most").alias("whole"), F.expr("id = least AND NOT varied").alias("first"),
        F.expr("id = least AND varied").alias("apart"))).alias("chunks")), "places")

    spans = stage(docs.withColumn("version", F.xxhash64("text")).join(places, "id").mapInArrow(
        _compare(least_words),
        f"id {id_type}, version long, digest long, most {id_type}, low int, high int, start int, end int, first boolean"), "spans")
    runs = spans.where("digest IS NOT NULL")
    repeated = stage(runs.groupBy("digest").agg(least, F.max("most").alias("most")).where("least < most").select("digest", "least"), "runs")
    compared = runs.join(repeated, "digest").withColumn("first", F.expr("id = least"))
    found = [x.select("id", "version", F.struct("low", "high", "start", "end", "first").alias("span")) for x in (spans.where("digest IS NULL"), compared)]
    return found[0].unionByName(found[1]).groupBy("id", "version").agg(F.collect_set("span").alias("spans")).mapInArrow(
        _passages, f"id {id_type}, start int, end int, words int, first boolean").withColumnRenamed("id", id_column)
