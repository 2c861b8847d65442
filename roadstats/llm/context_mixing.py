"""Probability of texts under a context-mixing language model.

A text is a sequence of words and a final end mark.  The words before it predict
the class of each word, bit by bit (see ``word_order``).  Two experts share the
probability of the word within its class: its own count in the corpus, and its
spelling.

The spelling is predicted bit by bit.  Each bit has several predictors, which
look at hashed contexts of different length inside the word and know how often
a 0 and a 1 followed there in the corpus.  Their log-odds are added with
weights.  A gate, the longest context that is known, picks the set of weights.
A last table refines the sum by how predictions of that kind turned out.
Weights and table learn online from all words that train the model: every
prediction is made before its bit is learned from, with the word's own counts
taken out.  Parts of the words are learned from side by side, and what they
found is averaged by how often each weight and cell was used.

Texts of different kinds, such as languages, use different words.  If the rows
that train the model name their kind, each kind counts its words for itself and
falls back on the whole corpus.  A text's kind is never given: all kinds predict
it side by side, and those that predict its words well gain weight as it goes on.

Every distinct word is spelled once, however often it occurs, so the work grows
more slowly than the corpus.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.llm.word_order import CLASSES, PIECE, count_bits, count_word_order, lexicon_classes, pack_counts, score_word_order, symbol_bits, unpack_counts
from roadstats.llm.words import mix
from roadstats.sources.staging import stage

# Bytes of the word that each predictor sees; the last one sees the word from its start.
CONTEXTS = (1, 2, 3, 4, 6, None)
# Binary logarithm of the slots that hold the predictors' counts.
TABLE_BITS = 22
# Words that one task learns weights and refinement from.
WORDS_PER_LEARNER = 1 << 17
# The commonest words are looked up where the texts are read; all others are joined.
COMMON_WORDS = 1 << 16
# Kinds of text told apart; the rarest ones share the last.
MOST_KINDS = 6
# Part of a count that a known word gives up for the spelling expert.
DISCOUNT = 0.75

_WORDS_AT_ONCE = 1 << 11
_BYTES_AT_ONCE = 1 << 14
_GATHER = 1 << 20
_LEVELS = 33
# Bytes after which weights change.
_STEP = 1024


@dataclass(frozen=True)
class Speller:
    """Log-odds of a 1 bit by context slot, mixing weights by context and gate, and refined probabilities by gate and level."""

    odds: np.ndarray
    weights: np.ndarray
    refined: np.ndarray


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-odds of a 1 after these counts; 0 where there are none."""
    return np.log((ones + 0.3) / (zeros + 0.3)).astype(np.float32)


def _spelling(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the words, each word closed by a space; the word each byte is of; a hash per context and byte."""
    data = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8)
    sizes = np.array([len(w) + 1 for w in words])
    word = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    hashes, seen = [], np.zeros(len(data), dtype=np.uint64)
    longest = int(place.max())
    at = np.arange(len(data))
    for back in range(1, longest + 1):
        at = at[place[at] >= back]
        seen[at] = (seen[at] + data[at - back] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        if back in CONTEXTS:
            hashes.append(mix(seen + np.uint64(back)))
    hashes += [mix(seen + np.uint64(n)) for n in CONTEXTS if n and n > longest]
    return data, word, np.stack([*hashes, mix(seen + place.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))])


def _gate(odds: np.ndarray) -> np.ndarray:
    """The longest known context of every bit, 0 if none is known."""
    gate = np.zeros(odds.shape[1], dtype=np.int8)
    for k, known in enumerate(odds != 0, 1):
        np.maximum(gate, known.view(np.int8) * np.int8(k), out=gate)
    return gate.astype(np.int64)


def _levels(x: np.ndarray) -> np.ndarray:
    return np.clip(np.round(2 * x) + _LEVELS // 2, 0, _LEVELS - 1).astype(np.int64)


def spelled(words: list[bytes], speller: Speller) -> np.ndarray:
    """log10 of the probability of every word's spelling, its end included."""
    total = np.zeros(len(words))
    table_bits = len(speller.odds).bit_length() - 1
    for low in range(0, len(words), _WORDS_AT_ONCE):
        data, word, contexts = _spelling(words[low:low + _WORDS_AT_ONCE])
        bits_of = np.zeros(len(data))
        for first in range(0, len(data), _BYTES_AT_ONCE):
            now = slice(first, first + _BYTES_AT_ONCE)
            bits, slots = symbol_bits(data[now], contexts[:, now], table_bits)
            odds = speller.odds[slots].reshape(len(contexts), -1)
            gate = _gate(odds)
            mixed = np.einsum("kn,kn->n", odds, speller.weights.take(gate, axis=1))
            one = (_squash(mixed) + speller.refined[gate, _levels(mixed)]) / 2
            right = np.log10(np.clip(np.where(bits.ravel() == 1, one, 1 - one), 1e-6, 1))
            bits_of[now] = right.reshape(-1, 8).sum(axis=1)
        total[low:low + _WORDS_AT_ONCE] = np.bincount(word, bits_of)
    return total


def _count_contexts(table_bits: int):
    """How often a 0 and a 1 followed each context slot in a partition's words, in pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << table_bits, dtype=np.int32)
        for batch in batches:
            words = batch.column("word").to_pylist()
            for low in range(0, len(words), _WORDS_AT_ONCE):
                data, _, contexts = _spelling(words[low:low + _WORDS_AT_ONCE])
                count_bits(counts, data, contexts, table_bits)
        pieces = counts.reshape(-1, PIECE)
        used = np.flatnonzero(pieces.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([pack_counts(pieces[i]) for i in used], pa.binary())], ["piece", "counts"])

    return run


def _add_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum a partition's pieces, holding one total per piece."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, counts in zip(batch.column("piece").to_pylist(), batch.column("counts")):
            totals[piece] = totals.get(piece, 0) + unpack_counts(counts.as_buffer())
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(totals), pa.int32()), pa.array([t.astype(np.float32).tobytes() for t in totals.values()], pa.binary())],
        ["piece", "counts"])


def _first_mixing() -> tuple[np.ndarray, np.ndarray]:
    """Weights by context and gate, and refined probabilities by gate and level, before anything is learned."""
    inputs = len(CONTEXTS)
    return (np.full((inputs, inputs + 1), 1.5 / inputs, dtype=np.float32),
            np.tile(_squash((np.arange(_LEVELS) - _LEVELS // 2) / 2.0), (inputs + 1, 1)))


def _odds_without(counts: np.ndarray) -> np.ndarray:
    """Log-odds by slot once a 0, or a 1, is taken out of its counts."""
    zeros, ones = counts.T
    return np.stack([_odds(np.maximum(zeros - 1, 0), ones), _odds(zeros, np.maximum(ones - 1, 0))], axis=1).ravel()


def _learn_mixing(others: np.ndarray, rate: float = 0.02):
    """Learn weights and refinement online from a partition's words; ``others`` holds log-odds by slot and bit without the word's own.

    Returns every weight and refined probability, multiplied by its number of uses, and that number.
    """
    table_bits = len(others).bit_length() - 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, refined = _first_mixing()
        gates = weights.shape[1]
        uses, cells = np.zeros(gates), np.zeros(refined.size)
        for batch in batches:
            words = batch.column("word").to_pylist()
            for low in range(0, len(words), _WORDS_AT_ONCE):
                data, _, contexts = _spelling(words[low:low + _WORDS_AT_ONCE])
                for first in range(0, len(data), _STEP):
                    bits, slots = symbol_bits(data[first:first + _STEP], contexts[:, first:first + _STEP], table_bits)
                    odds, bit = others[2 * slots + bits].reshape(len(contexts), -1), bits.ravel()
                    gate = _gate(odds)
                    mixed = np.einsum("kn,kn->n", odds, weights.take(gate, axis=1))
                    miss, used = bit - _squash(mixed), np.bincount(gate, minlength=gates)
                    step = (odds * miss.astype(np.float32)) @ (gate[:, None] == np.arange(gates)).astype(np.float32)
                    weights += (rate * step / np.sqrt(np.maximum(used, 1))).astype(np.float32)
                    cell = gate * _LEVELS + _levels(mixed)
                    seen, ones = np.bincount(cell, minlength=refined.size), np.bincount(cell, bit, refined.size)
                    refined = (refined * 200 + ones.reshape(refined.shape)) / (200 + seen.reshape(refined.shape))
                    uses += used
                    cells += seen
        number = np.concatenate([np.tile(uses, len(weights)), cells])
        value = np.concatenate([weights.ravel(), refined.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(value)), pa.int32()), pa.array(value * number), pa.array(number)], ["place", "value", "uses"])

    return run


def _add_counts(pieces: DataFrame, table_bits: int) -> np.ndarray:
    """The zeros and ones per slot of all partitions together, in a table of fixed size."""
    counts = np.zeros(((2 << table_bits) // PIECE, PIECE), dtype=np.float32)
    for row in pieces.repartition("piece").mapInArrow(_add_pieces, "piece int, counts binary").toLocalIterator():
        counts[row.piece] = np.frombuffer(row.counts, dtype=np.float32)
    return counts.reshape(-1, 2)


def fit_speller(words: DataFrame, table_bits: int = TABLE_BITS, sample_words: int | None = None) -> Speller:
    """Count contexts over all distinct words (column ``word``, binary) and learn to mix them from all of these words.

    The count table has a fixed size and is all that reaches the driver beside
    the weights.  Mixing is learned from fewer words, those with the smallest
    hashes, only if ``sample_words`` asks for it.
    """
    words = words.select("word")
    counts = _add_counts(words.mapInArrow(_count_contexts(table_bits), "piece int, counts binary"), table_bits)
    order = F.xxhash64("word"), F.col("word")
    learned = words if sample_words is None else words.orderBy(*order).limit(sample_words)
    # Equal tables give equal weights: the words of every part and their order depend on the words alone.
    dealt = learned.repartition(-(-learned.count() // WORDS_PER_LEARNER) or 1, "word").sortWithinPartitions(*order)
    found = dealt.mapInArrow(_learn_mixing(_odds_without(counts)), "place int, value double, uses double").groupBy("place").agg(
        F.sum("value").alias("value"), F.sum("uses").alias("uses")).where("uses > 0")
    weights, refined = _first_mixing()
    mixing = np.concatenate([weights.ravel(), refined.ravel()])
    for row in found.collect():
        mixing[row.place] = row.value / row.uses
    return Speller(_odds(counts[:, 0], counts[:, 1]), mixing[:weights.size].reshape(weights.shape).astype(np.float32),
                   mixing[weights.size:].reshape(refined.shape))


def _words(text: str | None) -> list[bytes]:
    """The words of a text; the empty word is its end."""
    return [*(text or "").encode().lower().split(), b""]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of a partition by kind, with their number in texts that train the model, summed before they are sent."""
    held: dict[int, Counter] = defaultdict(Counter)

    def send() -> Iterator[pa.RecordBatch]:
        for kind, counts in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.binary()), pa.array([kind] * len(counts), pa.int32()), pa.array(list(counts.values()), pa.int64())],
                ["word", "kind", "uses"])
        held.clear()

    for batch in batches:
        for text, trains, kind in zip(batch.column("text"), batch.column("trains").to_pylist(), batch.column("kind").to_pylist()):
            words = _words(text.as_py())
            if trains:
                held[kind].update(words)
            else:
                held[kind].update(dict.fromkeys(words, 0))
            if sum(map(len, held.values())) >= _GATHER:
                yield from send()
    yield from send()


def _sum_classes(kinds: int):
    """Discounted uses of a partition's words by class, for the whole corpus and each kind."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((kinds + 1, CLASSES))
        for batch in batches:
            own = lexicon_classes(batch.column("word"))
            for k in range(kinds + 1):
                sums[k] += np.bincount(own, np.maximum(batch.column(f"uses{k}").to_numpy() - DISCOUNT, 0), CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(range(CLASSES), pa.int32()), *map(pa.array, sums)], ["class", *(f"uses{k}" for k in range(kinds + 1))])

    return run


def _class_shares(lexicon: DataFrame, tokens: list[int], types: list[int]) -> np.ndarray:
    """The part of all words that each class has, for the whole corpus and each kind.

    What known words give up for the spelling expert is taken as even over the classes.
    """
    names = [f"uses{k}" for k in range(len(tokens))]
    sums = lexicon.mapInArrow(_sum_classes(len(tokens) - 1), "class int, " + ", ".join(f"{n} double" for n in names)).groupBy("class").agg(
        *[F.sum(n).alias(n) for n in names])
    shares = np.zeros((len(tokens), CLASSES))
    for row in sums.collect():
        shares[:, row["class"]] = [row[n] for n in names]
    fallback = np.full(CLASSES, 1 / CLASSES)
    for k, total in enumerate(tokens):
        shares[k] = (shares[k] + fallback * DISCOUNT * types[k]) / total if total else fallback
        fallback = shares[0]
    return shares


def _score_words(speller: Speller, tokens: list[int], types: list[int], shares: np.ndarray):
    """Base log10 probability of every word, and that within its class by each kind's model; the first entries are for the whole corpus."""

    def share(uses: np.ndarray, k: int, fallback: np.ndarray) -> np.ndarray:
        if not tokens[k]:
            return fallback
        return np.maximum(uses - DISCOUNT, 0) / tokens[k] + fallback * DISCOUNT * types[k] / tokens[k]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uses = [batch.column(f"uses{k}").to_numpy() for k in range(len(tokens))]
            whole = share(uses[0], 0, 10 ** spelled(batch.column("word").to_pylist(), speller))
            own = lexicon_classes(batch.column("word"))
            models = [np.log10(np.maximum(share(uses[k], k, whole) / shares[k, own], 1e-300)).astype(np.float32) for k in range(1, len(tokens))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("uses0"), pa.array(np.log10((uses[0] + 1) / (tokens[0] + types[0] + 1))), *map(pa.array, models)],
                ["word", "uses", "base", *(f"model{k}" for k in range(1, len(tokens)))])

    return run


def _score_texts(common: dict[bytes, int], values: np.ndarray, odds: np.ndarray):
    """Per text one row with its order's score and the sums over its common words, and one for every other word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, order = batch.column("id"), score_word_order(batch.column("text"), odds)
            for low in range(0, batch.num_rows, 256):
                rare_at, rare, rare_count, sums = [], [], [], []
                part = ids.slice(low, 256)
                for i, text in enumerate(batch.column("text").slice(low, 256)):
                    value = text.as_py()
                    uses = Counter(_words(value))
                    counts = np.fromiter(uses.values(), np.int64, len(uses))
                    places = np.fromiter(map(common.get, uses, repeat(-1)), np.int64, len(uses))
                    found = places >= 0
                    rare += compress(uses, (~found).tolist())
                    rare_count.append(counts[~found])
                    rare_at.append(np.full(len(rare_count[-1]), i))
                    counts = counts[found]
                    sums.append([counts.sum(), *(counts.astype(np.float64) @ values[places[found]]), len((value or "").encode())])
                number, known, *scores, size = np.array(sums).T
                scores.insert(0, order[low:low + 256])
                names = ["id", "word", "number", "known", "bytes", "order", "base", *(f"model{k}" for k in range(1, len(scores) - 1))]
                yield pa.RecordBatch.from_arrays(
                    [part, pa.nulls(len(part), pa.binary()), *(pa.array(x.astype(np.int64)) for x in (number, known, size)), *map(pa.array, scores)], names)
                if rare:
                    empty = [pa.nulls(len(rare), pa.int64())] * 2 + [pa.nulls(len(rare), pa.float64())] * len(scores)
                    yield pa.RecordBatch.from_arrays([part.take(pa.array(np.concatenate(rare_at))), pa.array(rare, pa.binary()), pa.array(np.concatenate(rare_count)), *empty], names)

    return run


def _kind(documents: DataFrame, trains: Column, kind_column: str | None, most_kinds: int) -> tuple[Column, int]:
    """The number of a row's kind, from 1, the commonest first, and how many there are."""
    if kind_column is None:
        return F.lit(1), 1
    names = documents.where(trains & F.col(kind_column).isNotNull()).groupBy(F.col(kind_column).alias("name")).count()
    common = [r.name for r in names.orderBy(F.desc("count"), "name").limit(most_kinds - 1).collect()]
    number = F.lit(len(common) + 1)
    for k, name in enumerate(common, 1):
        number = F.when(F.col(kind_column) == name, k).otherwise(number)
    return number, len(common) + 1


def score_texts(documents: DataFrame, trains: Column, id_column: str = "doc_id", text_column: str = "text",
                kind_column: str | None = None, table_bits: int = TABLE_BITS, sample_words: int | None = None,
                common_words: int = COMMON_WORDS, most_kinds: int = MOST_KINDS) -> DataFrame:
    """Score every text by a model learned from the rows where ``trains`` holds.

    Returns per id: ``n_tokens`` (words and the end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by smoothed
    word counts), ``score`` (log10 probability by the model) and
    ``bits_per_byte``.  ``kind_column`` names the kind of the training texts; it
    isn't looked at when a text is scored.

    A null or wordless text is its end alone.  Rows that share an id, null
    included, are scored together as one text.  Without training rows every bit
    of a spelling is even.  Other columns are ignored.
    """
    trains = F.coalesce(trains, F.lit(False))
    kind, kinds = _kind(documents, trains, kind_column, most_kinds)
    docs = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), trains.alias("trains"), kind.alias("kind"))
    lexicon = stage(docs.select("text", "trains", "kind").mapInArrow(_count_words, "word binary, kind int, uses long").groupBy("word").agg(
        F.sum("uses").alias("uses0"), *[F.sum(F.when(F.col("kind") == k, F.col("uses")).otherwise(0)).alias(f"uses{k}") for k in range(1, kinds + 1)]), "lexicon")
    every = range(kinds + 1)
    totals = lexicon.agg(*[F.coalesce(F.sum(f"uses{k}"), F.lit(0)) for k in every], *[F.count_if(F.col(f"uses{k}") > 0) for k in every]).first()
    tokens, types = list(totals[:kinds + 1]), list(totals[kinds + 1:])
    speller = fit_speller(lexicon.where("uses0 > 0"), table_bits, sample_words)
    slots = _add_counts(docs.where("trains").select("text").mapInArrow(count_word_order(table_bits), "piece int, counts binary"), table_bits)
    models = [f"model{k}" for k in every[1:]]
    scored = stage(lexicon.mapInArrow(
        _score_words(speller, tokens, types, _class_shares(lexicon, tokens, types)), f"word binary, uses long, base double, {', '.join(f'{m} float' for m in models)}"), "scored")
    top = scored.orderBy(F.desc("uses"), "word").limit(common_words).collect()
    values = np.array([[r.uses > 0, r.base, *(r[m] for m in models)] for r in top], dtype=np.float64).reshape(len(top), kinds + 2)

    # Stored, since both kinds of rows are read from it and scoring texts costs most.
    parts = stage(docs.select("id", "text").mapInArrow(
        _score_texts({bytes(r.word): i for i, r in enumerate(top)}, values, _odds(slots[:, 0], slots[:, 1])),
        f"id {docs.schema['id'].dataType.simpleString()}, word binary, number long, known long, bytes long, order double, base double, "
        + ", ".join(f"{m} double" for m in models)), "text-scores")
    words = scored.select("word", "uses", *[F.col(c).alias(f"word_{c}") for c in ("base", *models)])
    rare = parts.where("word IS NOT NULL").select("id", "word", "number").join(words, "word").select(
        "id", "number", F.when(F.col("uses") > 0, F.col("number")).otherwise(0).alias("known"), F.lit(0).cast("long").alias("bytes"), F.lit(0.0).alias("order"),
        *[(F.col("number") * F.col(f"word_{c}")).alias(c) for c in ("base", *models)])
    sums = parts.where("word IS NULL").drop("word").unionByName(rare).groupBy("id").agg(
        *[F.sum(c).alias(c) for c in ("number", "known", "bytes", "order", "base", *models)])
    # Kinds start with their share of the corpus; a sum over whole texts weighs them by how well they predicted all words.
    best = F.greatest(*models) if kinds > 1 else F.col("model1")
    weighed = sum((F.lit((tokens[k] + 1) / (tokens[0] + kinds)) * F.pow(F.lit(10.0), F.col(f"model{k}") - best) for k in every[1:]), F.lit(0.0))
    return sums.withColumn("score", F.col("order") + best + F.log10(weighed)).select(
        F.col("id").alias(id_column), F.col("number").alias("n_tokens"), F.col("known").alias("n_known"),
        F.lit(tokens[0]).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score",
        (-F.col("score") * F.lit(float(np.log2(10))) / (F.col("bytes") + 1)).alias("bits_per_byte"))
