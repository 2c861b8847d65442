"""Choosing documents that read like a target collection, by importance resampling.

A text is described by its runs of one to three words, each hashed by CRC-32 into
one of a fixed number of buckets.  A bucket that is more frequent in the target
than in the corpus has a positive gain; a document's weight is the sum of its
features' gains.  Adding Gumbel noise to the weights and taking the highest sums
draws documents without replacement, in proportion to how well they fit.

CRCs are computed for many features at once: the distinct features of a block of
text are grouped by length into byte matrices, and all checksums of a matrix move
on one byte position at a time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.llm.words import blocks, text_bytes
from roadstats.operators.ranking import number_rows
from roadstats.sources.staging import stage

BUCKETS = 10_000
LONGEST_RUN = 3
# Bytes of text taken apart at once; a longer text is taken alone.
BLOCK_BYTES = 1 << 22
# Words of a text that are hashed together; a longer text takes several turns.
BLOCK_WORDS = 1 << 18
# Features of one length that are worth a matrix; fewer are checked one by one.
LEAST_ROWS = 48

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Digits, letters and every byte of characters beyond ASCII.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


_CRC = _crc_table()


def crc_of_slices(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of every slice ``data[start:end]``, slices of equal length at once."""
    found = np.zeros(len(start), np.uint32)
    size = end - start
    order = np.argsort(size, kind="stable")
    cuts = np.flatnonzero(np.diff(size[order])) + 1
    for rows in np.split(order, cuts):
        if len(rows) < LEAST_ROWS:
            found[rows] = [zlib.crc32(data[start[r]:end[r]]) for r in rows]
            continue
        # One row per byte position, so that each step reads memory in order.
        matrix = data[start[rows] + np.arange(size[rows[0]])[:, None]]
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in matrix:
            crc = _CRC[(crc ^ column) & 0xFF] ^ (crc >> np.uint32(8))
        found[rows] = ~crc
    return found


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key the number of its value, and for each value a place where it occurs."""
    coded = pa.array(keys).dictionary_encode()
    number = coded.indices.to_numpy(zero_copy_only=False)
    place = np.zeros(len(coded.dictionary), np.int64)
    place[number] = np.arange(len(keys))
    return number, place


def _feature_buckets(data: np.ndarray, start: np.ndarray, end: np.ndarray, text: np.ndarray,
                     low: int, high: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts and buckets of the features that begin at words ``low`` to ``high``, by number of words."""
    stop = min(len(start), high + LONGEST_RUN - 1)
    spelled = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), stop - low,
        [None, pa.py_buffer(np.append(start[low:stop], end[stop - 1] + 1)), pa.py_buffer(data)])
    # Each entry is a word and the space after it, so equal entries are equal words.
    words = spelled.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    kinds, keys = int(words.max()) + 1, np.zeros(stop - low, np.int64)
    for run in range(1, LONGEST_RUN + 1):
        count = min(high - low, stop - low - run + 1)
        if count <= 0:
            return
        keys = keys[:count] * kinds + words[run - 1:run - 1 + count]
        first = low + np.flatnonzero(text[low:low + count] == text[low + run - 1:low + run - 1 + count])
        number, place = _distinct(keys[first - low])
        crc = crc_of_slices(data, start[first[place]], end[first[place] + run - 1])
        yield text[first], (crc % BUCKETS)[number]


def _word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word and the byte after it; no word goes beyond one of the ``bounds``."""
    inside = _IN_WORD[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def text_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of texts: the number of words of each text of the column, and (text, bucket) of every feature.

    A block that only adds features has no words to add.
    """
    raw, offsets = text_bytes(column)
    for low, high in blocks(offsets, BLOCK_BYTES):
        data = _LOWER[raw[offsets[low]:offsets[high]]]
        bounds = offsets[low:high + 1] - offsets[low]
        start, end = _word_bounds(data, bounds)
        text = low + np.searchsorted(bounds, start, side="right") - 1
        yield np.bincount(text, minlength=len(column)), np.zeros(0, np.int64), np.zeros(0, np.int64)
        # The words again, with exactly one space after each.
        ends = np.cumsum(end - start + 1)
        joined = np.full(int(ends[-1]) if len(ends) else 0, 32, np.uint8)
        spelled = np.ones(len(joined), bool)
        spelled[ends - 1] = False
        joined[spelled] = data[_IN_WORD[data]]
        begin = ends - (end - start + 1)
        for first in range(0, len(begin), BLOCK_WORDS):
            for texts, buckets in _feature_buckets(joined, begin, ends - 1, text, first, min(first + BLOCK_WORDS, len(begin))):
                yield np.zeros(len(column), np.int64), texts, buckets


def bucket_counts(texts: DataFrame, text_column: str = "text") -> DataFrame:
    """How many features of all texts fall into each bucket: ``bucket``, ``n``.

    Every task adds up its own texts, so at most ``BUCKETS`` rows leave it.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, buckets in text_features(batch.column(0)):
                total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["bucket", "n"])

    return texts.select(F.col(text_column).cast("string")).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, text_column: str = "text") -> np.ndarray:
    """Thousandths of a nat that a feature in each bucket speaks for the target.

    A fixed number of ``BUCKETS`` counts reaches the driver, whatever the size of the tables.
    """
    def counts(texts: DataFrame) -> np.ndarray:
        total = np.zeros(BUCKETS, np.int64)
        for bucket, n in bucket_counts(texts, text_column).collect():
            total[bucket] = n
        return total

    own, wanted = counts(corpus), counts(target)
    return np.floor(1000 * np.log((wanted + 1.0) * (own.sum() + float(BUCKETS)) / ((own + 1.0) * (wanted.sum() + float(BUCKETS))))).astype(np.int64)


def weigh_documents(documents: DataFrame, gains: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``n_words``, ``n_features`` and ``weight`` (the sum of its features' gains) of every document."""
    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.num_rows
            words, features, weight = np.zeros((3, size), np.int64)
            for counted, text, bucket in text_features(batch.column(1)):
                words += counted
                features += np.bincount(text, minlength=size)
                # Sums of whole numbers this small are exact in doubles.
                weight += np.bincount(text, weights=gains[bucket], minlength=size).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words), pa.array(features), pa.array(weight)],
                                             [id_column, "n_words", "n_features", "weight"])

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, F.col(text_column).cast("string")).mapInArrow(
        weigh, f"`{id_column}` {kind}, n_words long, n_features long, weight long")


def gumbel_noise(id_column: str, seed: int) -> Column:
    """Thousandths of standard Gumbel noise, fixed by the document's id and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def draw_like_target(documents: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Draw ``percent`` % of the documents with at least ``min_words`` words, preferring those that read like ``target``.

    The result has every document's id, ``n_features``, ``weight``, ``score``
    (weight and noise) and ``rank`` among the drawn, null for the others; ties go to
    the smaller id.  Every feature of every text counts, repeats included.

    A null or empty text has no features and weight 0.  Repeated rows are
    documents of their own; rows without an id share one noise value and rank last
    among ties.  Other columns are ignored.  An empty table gives no rows, and with
    an empty target the weights only tell rare features from frequent ones.
    """
    gains = bucket_gains(documents, target, text_column)
    score = F.col("weight") + gumbel_noise(id_column, seed)
    scored = stage(weigh_documents(documents, gains, id_column, text_column).withColumn("score", score), "scored")
    eligible = F.col("n_words") >= min_words
    drawn = scored.where(eligible).count() * percent // 100
    # Documents that are too short have no measure and so come last.
    ranked = number_rows(scored.withColumn("measure", F.when(eligible, F.col("score"))), "measure", id_column, "place", kind="long")
    return ranked.select(id_column, "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
