"""What the words before it tell about the next word of a text.

Every word belongs to one of 256 classes, given by eight bits of its hash.  The
bits are predicted one by one.  Each predictor looks at another hashed context,
up to two words back, and knows how often a 0 and a 1 followed there in the
corpus.  Their log-odds are added with weights.  A gate, the longest context that
is known, picks the set of weights.  A last table refines the sum by the bit and
by how sure the prediction is.

Weights and refinement learn while a text is read: each word is predicted before
it is learned from.  They begin anew every ``SPAN`` words, so that the parts of a
long text can be read side by side; contexts reach across parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from roadstats.llm.words import Words, hash_words, mix, split_words

# Words after which weights begin anew.
SPAN = 256
CLASSES = 256
# Hashed contexts: nothing, the last word, the word before it, both.
CONTEXTS = 4
PIECE = 1 << 14
# Symbols whose slots are held at once.
AT_ONCE = 1 << 11

_BITS = 8
# By symbol: its bits, and the place of each among the slots of its four bits.
_BIT_OF = (np.arange(256)[:, None] >> np.arange(7, -1, -1)) & 1
_NODE_OF = np.concatenate([half[:, None] >> np.array([4, 3, 2, 1]) | np.array([1, 2, 4, 8]) for half in (np.arange(256) >> 4, np.arange(256) & 15)], axis=1)
_BLOCK = 1 << 19
# First weights of each gate; a longer context counts for more than those that it contains.
_FIRST_WEIGHTS = np.array([[1.0, 0, 0, 0], [0.3, 0.7, 0, 0], [0.4, 0.3, 0.5, 0], [0.15, 0.3, 0.15, 0.6]], dtype=np.float32)
_WEIGHT_RATE = 0.004
_REFINE_RATE = 0.02
_LEVELS = 9


def word_classes(hashes: np.ndarray) -> np.ndarray:
    """The class of every word hash; the end of a text has hash 0."""
    return (mix(hashes + np.uint64(0x589965CC75374CC3)) >> np.uint64(56)).astype(np.int64)


def lexicon_classes(column: pa.Array) -> np.ndarray:
    """The class of every row of a column that holds one word each, or nothing for the end of a text."""
    found = np.zeros(len(column), dtype=np.uint64)
    for words in split_words(column):
        found[words.rows][np.diff(words.first) > 0] = hash_words(words)
    return word_classes(found)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with each text's end among them, and where every text begins."""
    return np.insert(hash_words(words), words.first[1:], np.uint64(0)), words.first + np.arange(len(words.first))


def symbol_bits(symbols: np.ndarray, contexts: np.ndarray, table_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The bits of 8-bit symbols (symbol, bit), highest first, and the slot of every context for them (context, symbol, bit).

    The slots of four bits in a row are neighbours, so that they are read from memory together.
    """
    near = np.empty((*contexts.shape, 2), dtype=np.int64)
    for half, known in enumerate((1, (symbols >> 4).astype(np.uint64) + np.uint64(16))):
        hashes = (contexts + known * np.uint64(0xA0761D6478BD642F)) * np.uint64(0xE7037ED1A0B428DB)
        near[..., half] = hashes >> np.uint64(64 - table_bits)
    slots = np.repeat(near.reshape(len(contexts), -1), 4, axis=1)
    slots ^= _NODE_OF.take(symbols, axis=0).ravel()
    return _BIT_OF.take(symbols, axis=0), slots.reshape(*contexts.shape, 8)


def count_bits(counts: np.ndarray, symbols: np.ndarray, contexts: np.ndarray, table_bits: int) -> None:
    """Add the zeros and ones that followed each context slot to ``counts``."""
    for low in range(0, len(symbols), AT_ONCE):
        bits, slots = symbol_bits(symbols[low:low + AT_ONCE], contexts[:, low:low + AT_ONCE], table_bits)
        np.add.at(counts, (2 * slots + bits).ravel(), np.int32(1))


def pack_counts(counts: np.ndarray) -> bytes:
    """32-bit counts as all their first bytes, then all second ones and so on; the mostly empty last ones compress to nothing."""
    return counts.view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_counts(packed: bytes | pa.Buffer) -> np.ndarray:
    """The counts that ``pack_counts`` packed, as 64-bit integers."""
    return np.ascontiguousarray(np.frombuffer(packed, dtype=np.uint8).reshape(4, -1).T).view(np.int32).ravel().astype(np.int64)


def _contexts(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash per context and word."""
    back = np.zeros((3, len(tokens)), dtype=np.uint64)
    back[1, 1:], back[2, 2:] = tokens[:-1], tokens[:-2]
    back[1:, first[:-1]] = 1
    back[2, np.minimum(first[:-1] + 1, len(tokens) - 1)] = 1
    return np.stack([mix(c + np.uint64(k)) for k, c in enumerate((back[0], back[1], back[2] * np.uint64(3), back[1] * np.uint64(5) + mix(back[2])))])


def count_word_order(table_bits: int):
    """How often a 0 and a 1 followed each context slot in a partition's texts, in pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << table_bits, dtype=np.int32)
        for batch in batches:
            for words in split_words(batch.column("text"), _BLOCK):
                tokens, first = _tokens(words)
                count_bits(counts, word_classes(tokens), _contexts(tokens, first), table_bits)
        pieces = counts.reshape(-1, min(PIECE, len(counts)))
        used = np.flatnonzero(pieces.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([pack_counts(pieces[i]) for i in used], pa.binary())], ["piece", "counts"])

    return run


def _reading_order(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All words in the order in which they are read, and how many parts of texts are read at each step.

    Every step takes the next word of each part that has one left, the longest part first.
    """
    parts = -(-np.diff(first) // SPAN)
    start = np.repeat(first[:-1], parts) + SPAN * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    size = np.minimum(np.repeat(first[1:], parts) - start, SPAN)
    longest = np.argsort(-size, kind="stable")
    start, size = start[longest], size[longest]
    live = np.searchsorted(-size, -np.arange(size[0]), side="left")
    part = np.arange(live.sum()) - np.repeat(np.cumsum(live) - live, live)
    return start[part] + np.repeat(np.arange(len(live)), live), live


def _mixed(inputs: np.ndarray, bits: np.ndarray, live: np.ndarray) -> np.ndarray:
    """Log-odds of a 1 for every bit and word, from each context's log-odds (bit, context, word in reading order)."""
    count = int(live[0])
    gates = ((inputs[0] != 0) * np.arange(CONTEXTS)[:, None]).max(axis=0) * count
    weights = np.repeat(_FIRST_WEIGHTS.T, count, axis=1)
    refined = np.zeros(_BITS * _LEVELS * count, dtype=np.float32)
    part, place = np.arange(count), np.arange(_BITS)[:, None] * _LEVELS * count
    result = np.empty(bits.shape, dtype=np.float32)
    low = 0
    for number in live.tolist():
        now = slice(low, low + number)
        x, own = inputs[:, :, now], gates[now] + part[:number]
        used = weights[:, own]
        total = np.einsum("bkn,kn->bn", x, used)
        cell = np.clip(total + np.float32(_LEVELS / 2), 0, _LEVELS - 1).astype(np.int64) * count + (place + part[:number])
        correction = refined[cell]
        total += correction
        result[:, now] = total
        miss = bits[:, now] - 1 / (1 + np.exp(-total))
        refined[cell] = correction + np.float32(_REFINE_RATE) * miss
        weights[:, own] = used + np.float32(_WEIGHT_RATE) * np.einsum("bkn,bn->kn", x, miss)
        low += number
    return result


def score_word_order(column: pa.Array, odds: np.ndarray) -> np.ndarray:
    """log10 probability of the classes of every text's words and end, in order; ``odds`` holds log-odds by slot."""
    scores = np.zeros(len(column))
    table_bits = len(odds).bit_length() - 1
    for words in split_words(column, _BLOCK):
        tokens, first = _tokens(words)
        order, live = _reading_order(first)
        inputs, bits = np.empty((_BITS, CONTEXTS, len(tokens)), dtype=np.float32), np.empty((_BITS, len(tokens)), dtype=np.float32)
        classes, contexts = word_classes(tokens[order]), _contexts(tokens, first)[:, order]
        for low in range(0, len(order), AT_ONCE):
            now = slice(low, low + AT_ONCE)
            own, slots = symbol_bits(classes[now], contexts[:, now], table_bits)
            bits[:, now], inputs[:, :, now] = own.T, odds[slots].transpose(2, 0, 1)
        against = (1 - 2 * bits) * _mixed(inputs, bits, live)
        surprise = (np.maximum(against, 0) + np.log1p(np.exp(-np.abs(against)))).sum(axis=0, dtype=np.float64)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))[order]
        scores[words.rows] = -np.bincount(text, surprise, len(first) - 1) / np.log(10)
    return scores
