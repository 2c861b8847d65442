"""Similarity join of documents on their word shingles, with a prefix tree.

Two documents link when the Jaccard similarity of their shingle sets reaches
a threshold; linked documents form classes.  The join is exact: no candidate
is sampled, capped or dropped.

1. Documents with equal sets share one key and are compared once.
2. Fingerprints of all shingles, dealt out by hash range, show which shingles
   more than one set may hold.  Copies of a text count once.  The answer is kept as
   a bit table, one bit for every few bytes of text.
   A set with too many shingles of its own can't link with any other and is done.
3. A global order puts the rarest shingles of the remaining sets first.  Sets can
   only reach the threshold if they share one of their first few shingles in that
   order.  Sets that do, directly or through others, form a family.
4. In each family the sets are stored in a prefix tree.  One walk over the tree
   counts overlaps with all sets at once, sharing the count of a common
   beginning, and leaves out subtrees whose remaining length cannot reach the
   threshold.  A large family is dealt out in blocks, every pair of blocks being
   one group of bounded size.

The bit table and the counts that order the shingles only save work: a table too
small for the corpus leaves more sets to compare, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstats.llm.components import connected_components
from roadstats.llm.words import mix, shingle_sets, split_words
from roadstats.operators.groups import with_repeats
from roadstats.sources.staging import stage

# Binary logarithm of the least number of bits that tell shared shingles from single
# ones (8 MB).  About ten bits per shared shingle let few single ones pass, so a larger
# corpus gets a bit for every TEXT_BYTES bytes of text.
SHARED_BITS = 26
TEXT_BYTES = 16
# Binary logarithm of the slots that count shingles to order them, one byte each.
COUNT_BITS = 22
# Shingles gathered before their fingerprints are sent off.
_GATHER = 1 << 20
_PIECE = 1 << 14
# A block of a family holds about this many sets and shingles.
BLOCK_SETS = 512
BLOCK_SHINGLES = 1 << 20
# Cells of the membership table that one walk over a tree works with.
_CELLS = 1 << 24


def _top(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The leading bits of 64-bit hashes."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _set_key(shingles: np.ndarray) -> int:
    """A 64-bit key of a set, the same whatever document it comes from."""
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])


def _binary(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), dtype=np.uint64) for value in column]


def _fingerprints(width: int, range_bits: int):
    """32-bit fingerprints of all shingles by hash range; one that occurs again in the same partition comes twice."""

    def send(sets: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.sort(np.concatenate(sets))
        again = np.zeros(len(hashes), dtype=bool)
        again[2:] = hashes[2:] == hashes[:-2]
        hashes = hashes[~again]
        prints = (hashes >> np.uint64(32 - range_bits)).astype(np.uint32)
        cuts = np.searchsorted(_top(hashes, range_bits), np.arange((1 << range_bits) + 1))
        used = np.flatnonzero(np.diff(cuts))
        return pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([prints[cuts[i]:cuts[i + 1]].tobytes() for i in used], pa.binary())], ["part", "prints"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        held, count = [], 0
        for batch in batches:
            for words in split_words(batch.column("text")):
                for shingles in shingle_sets(words, width):
                    if len(shingles) and (key := _set_key(shingles)) not in done:
                        done.add(key)
                        held.append(shingles)
                        count += len(shingles)
                if count >= _GATHER:
                    yield send(held)
                    held, count = [], 0
        if held:
            yield send(held)

    return run


def _shared_part(bits: int):
    """The part of the bit table that belongs to one hash range."""

    def run(table: pa.Table) -> pa.Table:
        prints = np.sort(np.concatenate([np.frombuffer(p.as_buffer(), dtype=np.uint32) for p in table.column("prints")]))
        flags = np.zeros(1 << bits, dtype=bool)
        flags[prints[1:][prints[1:] == prints[:-1]] >> np.uint32(32 - bits)] = True
        return pa.table({"part": table.column("part")[:1], "bits": pa.array([np.packbits(flags).tobytes()], pa.binary())})

    return run


def _table_bits(docs: DataFrame) -> int:
    """Binary logarithm of the bits that the table of shared shingles needs for these texts."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(SHARED_BITS, (size // TEXT_BYTES).bit_length())


def _shared_shingles(docs: DataFrame, width: int, bits: int) -> np.ndarray:
    """A packed bit table, by leading hash bits, of the shingles that more than one set may hold."""
    range_bits = min(bits - 3, max(4, (2 * docs.rdd.getNumPartitions()).bit_length()))
    texts = with_repeats(docs.select("text"), docs.count())
    # Copies share all their shingles, so each of them would be kept for comparison.
    once = texts.where("NOT _repeated").select("text").unionByName(texts.where("_repeated").select("text").distinct())
    prints = once.mapInArrow(_fingerprints(width, range_bits), "part int, prints binary")
    parts = prints.groupBy("part").applyInArrow(_shared_part(bits - range_bits), "part int, bits binary")
    table = np.zeros((1 << range_bits, 1 << (bits - range_bits - 3)), dtype=np.uint8)
    for row in parts.toLocalIterator():
        table[row.part] = np.frombuffer(row.bits, dtype=np.uint8)
    return table.ravel()


def _longest_prefix(size: int, percent: int) -> int:
    """How many of its first shingles a set must compare."""
    return size - -(-percent * size // 100) + 1


def _describe(width: int, shared: np.ndarray, percent: int):
    """Size and key of every document's set; its possibly shared shingles, if it may link with another set."""
    bits = (8 * len(shared)).bit_length() - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            sizes, keys, open_sets = [], [], []
            for words in split_words(batch.column("text")):
                for shingles in shingle_sets(words, width):
                    key = _set_key(shingles) if len(shingles) else None
                    sizes.append(len(shingles))
                    keys.append(key)
                    open_sets.append(None)
                    if key is not None and key not in done:
                        done.add(key)
                        at = _top(shingles, bits)
                        several = (shared[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
                        if len(shingles) - several.sum() < _longest_prefix(len(shingles), percent):
                            open_sets[-1] = shingles[several].tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(open_sets, pa.binary())],
                ["row", "size", "key", "shingles"])

    return run


def _count(bits: int):
    """Shingle counts of a partition, in pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, dtype=np.int32)
        for batch in batches:
            for shingles in _binary(batch.column("shingles")):
                np.add.at(counts, _top(shingles, bits), 1)
        pieces = counts.reshape(-1, min(_PIECE, len(counts)))
        used = np.flatnonzero(pieces.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([pieces[i].tobytes() for i in used], pa.binary())], ["piece", "counts"])

    return run


def _add_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the count pieces of a partition, holding one total per piece."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, counts in zip(batch.column("piece").to_pylist(), batch.column("counts")):
            values = np.frombuffer(counts.as_buffer(), dtype=np.int32)
            if piece in totals:
                totals[piece] += values
            else:
                totals[piece] = values.astype(np.int64)
    levels = [np.round(8 * np.log2(1 + t)).clip(0, 255).astype(np.uint8).tobytes() for t in totals.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(levels, pa.binary())], ["piece", "levels"])


def _shingle_levels(sets: DataFrame, bits: int) -> np.ndarray:
    """How common each slot's shingles are, one byte per slot on a logarithmic scale."""
    pieces = sets.select("shingles").mapInArrow(_count(bits), "piece int, counts binary").repartition("piece")
    levels = np.zeros((max(1, (1 << bits) // _PIECE), min(_PIECE, 1 << bits)), dtype=np.uint8)
    for row in pieces.mapInArrow(_add_pieces, "piece int, levels binary").toLocalIterator():
        levels[row.piece] = np.frombuffer(row.levels, dtype=np.uint8)
    return levels.ravel()


def _prefixes(levels: np.ndarray, percent: int, hot_level: int):
    """The first shingles of every set, rarest first; ``hot`` marks the very common ones."""
    bits = len(levels).bit_length() - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, lengths = [], []
            for size, shingles in zip(batch.column("size").to_pylist(), _binary(batch.column("shingles"))):
                alone = size - len(shingles)
                order = np.argsort(levels[_top(shingles, bits)], kind="stable")
                tokens.append(shingles[order][:_longest_prefix(size, percent) - alone])
                lengths.append(len(tokens[-1]))
            if tokens:
                flat = np.concatenate(tokens)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(flat.view(np.int64)), pa.array(np.repeat(batch.column("key").to_numpy(), lengths)),
                     pa.array(levels[_top(flat, bits)] >= hot_level)], ["token", "key", "hot"])

    return run


def _least_overlap(total, percent: int):
    """Shared shingles that two sets with ``total`` shingles together need."""
    return -(-percent * total // (100 + percent))


class PrefixTree:
    """Ordered sequences stored by their common beginnings, one node per branch or end."""

    def __init__(self, sequences: list[np.ndarray], sizes: np.ndarray):
        packed = [s.astype(">u4").tobytes() for s in sequences]
        self.parent, self.low, self.high, self.source = [-1], [0], [0], [0]
        self.node_of = np.zeros(len(sequences), dtype=np.int64)
        path, last = [0], None
        for doc in sorted(range(len(sequences)), key=packed.__getitem__):
            own = sequences[doc]
            shared = 0
            if last is not None:
                reach = min(len(own), len(sequences[last]))
                differs = own[:reach] != sequences[last][:reach]
                shared = int(differs.argmax()) if differs.any() else reach
            below = None
            while self.high[path[-1]] > shared:
                below = path.pop()
            if self.high[path[-1]] < shared:
                branch = self._add(path[-1], self.high[path[-1]], shared, last)
                self.parent[below], self.low[below] = branch, shared
                path.append(branch)
            if len(own) > shared:
                path.append(self._add(path[-1], shared, len(own), doc))
            self.node_of[doc] = path[-1]
            last = doc
        self._bounds(sequences, sizes)

    def _add(self, parent: int, low: int, high: int, source: int) -> int:
        for values, value in ((self.parent, parent), (self.low, low), (self.high, high), (self.source, source)):
            values.append(value)
        return len(self.parent) - 1

    def _bounds(self, sequences: list[np.ndarray], sizes: np.ndarray) -> None:
        """Per node, the most that can follow it and the smallest set below it."""
        count = len(self.parent)
        self.deepest, self.smallest = list(self.high), [np.iinfo(np.int64).max] * count
        for node, size in zip(self.node_of.tolist(), sizes.tolist()):
            self.smallest[node] = min(self.smallest[node], size)
        self.children: list[list[int]] = [[] for _ in range(count)]
        for node in sorted(range(1, count), key=self.high.__getitem__, reverse=True):
            up = self.parent[node]
            self.children[up].append(node)
            self.deepest[up] = max(self.deepest[up], self.deepest[node])
            self.smallest[up] = min(self.smallest[up], self.smallest[node])

    def overlaps(self, sequences: list[np.ndarray], member: np.ndarray, sizes: np.ndarray, percent: int):
        """Walk the tree level by level; yields nodes and their overlap with every probe.

        ``member[t, p]`` tells whether probe ``p`` holds token ``t``; ``sizes``
        are the probes' set sizes.  Subtrees in which no probe can still reach
        the threshold are left out.
        """
        level, shared = [0], np.zeros((1, member.shape[1]), dtype=np.int32)
        while level:
            yield level, shared
            follow = [(at, child) for at, node in enumerate(level) for child in self.children[node]]
            if not follow:
                return
            nodes = [child for _, child in follow]
            tokens = np.concatenate([sequences[self.source[n]][self.low[n]:self.high[n]] for n in nodes])
            starts = np.cumsum([0] + [self.high[n] - self.low[n] for n in nodes[:-1]])
            shared = shared[[at for at, _ in follow]] + np.add.reduceat(member[tokens], starts, axis=0, dtype=np.int32)
            left = np.array([self.deepest[n] - self.high[n] for n in nodes])
            needed = _least_overlap(np.array([self.smallest[n] for n in nodes])[:, None] + sizes, percent)
            alive = (shared + left[:, None] >= needed).any(axis=1)
            level, shared = [n for n, ok in zip(nodes, alive) if ok], shared[alive]


def linked_sets(sets: list[np.ndarray], sizes: np.ndarray, percent: int = 80) -> np.ndarray:
    """For each set, the smallest index among the sets it is linked with, directly or through others.

    ``sizes`` counts all shingles of a set; those that no other set holds may be left out of ``sets``.
    """
    count = len(sets)
    _, token, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A shingle that only one set holds adds nothing to an overlap; the others go by falling use, which shares the longest beginnings.
    order = np.argsort(-uses, kind="stable")
    rank = np.empty(len(uses), dtype=np.int64)
    rank[order] = np.arange(len(uses))
    shared = int((uses > 1).sum())
    ranked = np.where(uses[token] > 1, rank[token], -1)
    owner = np.repeat(np.arange(count), [len(s) for s in sets])
    keep = ranked >= 0
    ranked, owner = ranked[keep], owner[keep]
    by_doc = np.lexsort((ranked, owner))
    ranked, owner = ranked[by_doc], owner[by_doc]
    sequences = np.split(ranked, np.searchsorted(owner, np.arange(1, count)))
    tree = PrefixTree(sequences, sizes)
    at_node: dict[int, list[int]] = {}
    for doc, node in enumerate(tree.node_of.tolist()):
        at_node.setdefault(node, []).append(doc)
    label = np.arange(count)
    links: list[tuple[np.ndarray, np.ndarray]] = []
    step = max(1, _CELLS // max(1, shared))
    for low in range(0, count, step):
        probes = slice(low, min(count, low + step))
        member = np.zeros((shared, probes.stop - low), dtype=np.uint8)
        own = (owner >= low) & (owner < probes.stop)
        member[ranked[own], owner[own] - low] = 1
        for nodes, overlap in tree.overlaps(sequences, member, sizes[probes], percent):
            ends = [(at, doc) for at, node in enumerate(nodes) for doc in at_node.get(node, ())]
            if ends:
                at, docs = (np.array(x) for x in zip(*ends))
                both = overlap[at]
                close = 100 * both >= percent * (sizes[docs][:, None] + sizes[probes] - both)
                row, probe = np.nonzero(close)
                links.append((docs[row], probe + low))
    if links:
        a, b = (np.concatenate(x) for x in zip(*links))
        while True:
            least = label.copy()
            np.minimum.at(least, a, label[b])
            np.minimum.at(least, b, label[a])
            least = least[least]
            if (least == label).all():
                break
            label = least
    return label


def _link_group(percent: int):
    """Links that join the sets of one group; one link per set is enough to tell who belongs together."""

    def run(table: pa.Table) -> pa.Table:
        keys = table.column("key").to_numpy()
        sets = [shingles for chunk in table.column("shingles").chunks for shingles in _binary(chunk)]
        label = linked_sets(sets, table.column("size").to_numpy(), percent)
        moved = label != np.arange(len(label))
        return pa.table({"a": keys[moved], "b": keys[label[moved]]})

    return run


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5,
                    percent: int = 80, shared_bits: int | None = None, count_bits: int = COUNT_BITS) -> DataFrame:
    """Classes of documents whose shingle sets are alike.

    Returns one row per input row: the id, ``n_shingles`` (distinct shingles of
    ``width`` words; the whole sequence counts as one if it is shorter) and
    ``component_id``, the smallest id that can be reached by links, its own
    included.  Two documents link when intersection / union >= ``percent`` / 100.

    A null or wordless text has no shingles and links with nothing.  Repeated
    rows fall into one class.  A null id stays null and never names a class
    that has another id.  Other columns are ignored.
    ``shared_bits`` is chosen by the length of the texts unless it is given.
    """
    docs = documents.select(F.col(id_column).alias("row"), F.col(text_column).alias("text"))
    shared = _shared_shingles(docs, width, shared_bits or _table_bits(docs))
    described = stage(docs.mapInArrow(
        _describe(width, shared, percent),
        f"row {docs.schema['row'].dataType.simpleString()}, size long, key long, shingles binary"), "shingles")
    rows = described.select("row", "size", "key")
    sets = stage(described.where("shingles IS NOT NULL").select("key", "size", "shingles").dropDuplicates(["key"]), "sets")
    levels = _shingle_levels(sets, count_bits)

    # A shingle far more common than the mean gets a node of its own, where its sets meet without being grouped.
    hot_level = min(255, int(8 * np.log2(10_000 + 16 * (2.0 ** (levels / 8.0)).mean())))
    prefixes = sets.mapInArrow(_prefixes(levels, percent, hot_level), "token long, key long, hot boolean")
    first = F.min("key").over(Window.partitionBy("token"))
    meet = (prefixes.where("NOT hot").select("key", first.alias("b"))
            .unionByName(prefixes.where("hot").select("key", F.col("token").alias("b"))))
    families = connected_components(meet.select(F.col("key").alias("a"), "b"))

    # Families are dealt out as keys; the sets themselves join last.
    members = families.select(F.col("node").alias("key"), F.col("component").alias("family")).join(
        sets.select("key", (F.length("shingles") / 8).alias("length")), "key")
    parts = members.groupBy("family").agg(F.count("*").alias("sets"), F.greatest(F.lit(1), F.ceil(F.greatest(
        F.count("*") / BLOCK_SETS, F.sum("length") / BLOCK_SHINGLES))).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    places = (members.join(parts.where("sets > 1"), "family").withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("key", "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    dealt = sets.join(places, "key")
    classes = connected_components(dealt.groupBy("family", "low", "high").applyInArrow(_link_group(percent), "a long, b long"))

    reach = (rows.where("key IS NOT NULL").groupBy("key").agg(F.min("row").alias("row"))
             .join(classes.withColumnRenamed("node", "key"), "key", "left")
             .select("key", "row", F.coalesce("component", "key").alias("component")))
    smallest = reach.groupBy("component").agg(F.min("row").alias("least"))
    named = reach.join(smallest, "component").select("key", "least")
    return rows.join(named, "key", "left").select(
        F.col("row").alias(id_column), F.col("size").alias("n_shingles"),
        F.when(F.col("key").isNull(), F.col("row")).otherwise(F.coalesce("least", "row")).alias("component_id"))
