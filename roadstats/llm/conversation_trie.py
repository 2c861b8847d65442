"""A tree of everything that conversations have in common from their first turn on.

Every distinct sequence of opening turns is a node, and a conversation is a member
of each node it starts with.  The tree shows what a training run or an inference
cache saves when shared openings are processed once.

Sequences are compared by 128-bit digests, so that texts are read once.  Tasks
build the tree of some conversations at a time: the distinct digests get slots by a
minimal perfect hash, counts are scattered into flat arrays, and sums climb from
the deepest nodes to the root through an array of parent slots.  The same node can
be in many such partial trees, so an opening that a third of all conversations
share is spread over tasks; since a node's own share is counted only where its
smallest member is, partial sums simply add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.llm.words import mix
from roadstats.sources.staging import stage

# Turns (and starts) of one partial tree; a longer conversation forms its own.
TREE_TURNS = 1 << 19
# Ids that are written together when the conversations ending at a node are listed.
LISTED_IDS = 1 << 14

_ROOT = (np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344))
_STEP = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_LEVEL = np.uint64(0xD6E8FEB86659FD93)

PATHS = "conv_id long, high array<long>, low array<long>, chars array<long>"
PARTS = ("high long, low long, parent_high long, parent_low long, depth long, conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_chars long")


class SlotTable:
    """A minimal perfect hash: distinct 64-bit keys to the slots 0, 1, 2, ... in some order.

    Keys that hash to a place of their own get it; the others try again on the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        used = 0
        while len(keys):
            place = self._place(keys, len(self.levels), max(64, 2 * len(keys)))
            alone = np.bincount(place, minlength=max(64, 2 * len(keys))) == 1
            self.levels.append((alone, used + np.cumsum(alone) - 1))
            used += int(alone.sum())
            keys = keys[~alone[place]]

    @staticmethod
    def _place(keys: np.ndarray, level: int, places: int) -> np.ndarray:
        return (mix(keys + np.array([level + 1], np.uint64) * _LEVEL) % np.uint64(places)).astype(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        """Slots of keys that are all in the table."""
        slots, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level, (alone, rank) in enumerate(self.levels):
            place = self._place(keys[left], level, len(alone))
            found = alone[place]
            slots[left[found]] = rank[place[found]]
            left = left[~found]
        return slots


def assign_slots(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, int]:
    """A slot for every digest, equal ones sharing it, and the number of slots.

    Slots are found by 64 bits and verified by the whole digest; should two
    digests agree in those bits, all are hashed anew.
    """
    keys = high
    while True:
        distinct = np.asarray(pa.array(keys).unique())
        slots = SlotTable(distinct)[keys]
        owner = np.zeros(len(distinct), np.int64)
        owner[slots] = np.arange(len(keys))
        if (high[owner[slots]] == high).all() and (low[owner[slots]] == low).all():
            return slots, len(distinct)
        keys = mix(keys * _STEP[0] + low)


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def _chain_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the turns of each conversation to the digest of every opening, the empty one first."""
    for batch in batches:
        turns = batch.column(1)
        first = np.asarray(turns.offsets).astype(np.int64)
        fields = {name: np.asarray(turns.values.field(name)) for name in ("high", "low", "chars")}
        size = np.diff(first)
        starts = np.concatenate([[0], np.cumsum(size + 1)])
        at = starts[:-1]
        chars = np.zeros(int(starts[-1]), np.int64)
        digests = np.zeros((2, len(chars)), np.uint64)
        digests[:, at] = np.array(_ROOT)[:, None]
        order = np.argsort(-size, kind="stable")
        for depth in range(1, int(size.max(initial=0)) + 1):
            rows = order[:np.searchsorted(-size[order], -depth, side="right")]
            turn, node = first[rows] + depth - 1, at[rows] + depth
            chars[node] = fields["chars"][turn]
            for part, name in enumerate(("high", "low")):
                digests[part, node] = mix((digests[part, node - 1] + _STEP[part]) * _STEP[part] ^ fields[name][turn].view(np.uint64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), _lists(digests[0].view(np.int64), starts), _lists(digests[1].view(np.int64), starts), _lists(chars, starts)],
            ["conv_id", "high", "low", "chars"])


def partial_tree(conv_id: np.ndarray, first: np.ndarray, high: np.ndarray, low: np.ndarray, chars: np.ndarray,
                 owned_from: np.ndarray, leaf: np.ndarray) -> pa.RecordBatch:
    """The tree of some conversations, with sums over each node's subtree.

    Conversation ``i`` has the nodes ``first[i]:first[i + 1]``, from the root on.
    It is the smallest member of those from depth ``owned_from[i]`` on, and
    ``leaf[i]`` tells whether it counts its last node as one without children.
    """
    size = np.diff(first)
    conversation = np.repeat(np.arange(len(size)), size)
    depth = np.arange(len(high)) - np.repeat(first[:-1], size)
    slot, slots = assign_slots(high.view(np.uint64), low.view(np.uint64))
    place = np.zeros(slots, np.int64)
    place[slot] = np.arange(len(slot))
    level, below_root = depth[place], depth[place] > 0
    parent = np.where(below_root, slot[place - 1], -1)
    members = np.bincount(slot, minlength=slots)
    smallest = np.full(slots, np.iinfo(np.int64).max)
    np.minimum.at(smallest, slot, conv_id[conversation])
    owned = np.bincount(slot[depth >= owned_from[conversation]], minlength=slots)
    children = np.bincount(parent[below_root], weights=owned[below_root], minlength=slots).astype(np.int64)
    leaves = np.bincount(slot[first[1:][leaf] - 1], minlength=slots)
    saved = (members - owned) * chars[place]
    order = np.argsort(-level, kind="stable")
    for nodes in np.split(order, np.flatnonzero(np.diff(level[order])) + 1)[:-1]:
        np.add.at(saved, parent[nodes], saved[nodes])
        np.add.at(leaves, parent[nodes], leaves[nodes])
    above = np.where(below_root, place - 1, place)
    columns = [high[place], low[place], pa.array(high[above], mask=~below_root), pa.array(low[above], mask=~below_root),
               level, smallest, members, children, leaves, saved]
    return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns],
                                      [c.split()[0] for c in PARTS.split(", ")])


def _partial_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = np.asarray(batch.column("high").offsets).astype(np.int64)
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + TREE_TURNS, side="right")) - 1)
            part = batch.slice(low, high - low)
            nodes = [np.asarray(part.column(c).flatten()) for c in ("high", "low", "chars")]
            yield partial_tree(np.asarray(part.column("conv_id")), offsets[low:high + 1] - offsets[low], *nodes,
                               np.asarray(part.column("owned_from")), part.column("leaf").to_numpy(zero_copy_only=False))
            low = high


def _list_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted ids of each node to texts of at most ``LISTED_IDS`` ids."""
    for batch in batches:
        high, low, ids = (np.asarray(batch.column(c)) for c in range(3))
        cuts = np.flatnonzero((np.diff(high) != 0) | (np.diff(low) != 0)) + 1
        bounds = np.unique(np.concatenate([[0], cuts, np.arange(0, len(ids), LISTED_IDS), [len(ids)]]))
        rows = bounds[:-1]
        if len(ids):
            yield pa.RecordBatch.from_arrays(
                [pa.array(high[rows]), pa.array(low[rows]), pa.array(ids[rows]),
                 pa.array([",".join(map(str, ids[a:b].tolist())) for a, b in zip(rows, bounds[1:])])], ["high", "low", "first_id", "ids"])


def _digest_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the whole list of each node, whose parts come one after the other."""
    node, digest = None, None
    for batch in batches:
        done = []
        for high, low, ids in zip(*(batch.column(c).to_pylist() for c in ("high", "low", "ids"))):
            if (high, low) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (high, low), hashlib.sha256(ids.encode())
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                                       pa.array([r[2] for r in rows], pa.string())], ["high", "low", "ends_sha256"])


def ends_by_node(paths: DataFrame) -> DataFrame:
    """For every node where a conversation ends, the SHA-256 of the ascending ids of those that do, joined by commas.

    The ids of one node are sorted and written by many tasks; only the finished
    texts meet in one, which digests them piece by piece.
    """
    tasks = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = paths.select(F.element_at("high", -1).alias("high"), F.element_at("low", -1).alias("low"), "conv_id")
    listed = (ends.repartitionByRange(tasks, "high", "low", "conv_id").sortWithinPartitions("high", "low", "conv_id")
              .mapInArrow(_list_ids, "high long, low long, first_id long, ids string"))
    return (listed.repartition(tasks, "high", "low").sortWithinPartitions("high", "low", "first_id")
            .mapInArrow(_digest_lists, "high long, low long, ends_sha256 string"))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every conversation with the digests of all its openings and the length of their last turns."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.struct(
        "turn", F.xxhash64(role, text).alias("high"), F.xxhash64(F.lit(1), role, text).alias("low"),
        F.char_length(text).cast("long").alias("chars")).alias("said"))
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.lit(None).cast(said.schema["said"].dataType).alias("said"))
        said = said.unionByName(silent)
    ordered = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return ordered.mapInArrow(_chain_digests, PATHS)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of opening turns (``role`` and ``text``) of conversations.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``;
    ``conversations`` may list further ids, for those without turns.  The result has

    * ``conv_id``: the smallest member, ``depth``: the number of turns, and
      ``parent_conv_id``: the smallest member of the opening that is one turn shorter;
    * ``n_convs`` members, ``n_children`` and ``n_leaves`` (childless nodes of the subtree);
    * ``saved_tokens``: characters that needn't be read again if each node of the
      subtree is read once instead of once for each member;
    * ``ends_sha256``: digest of the ids of members that end here, ascending and joined by commas.

    Turns are ordered by number, null first; turns with the same number by a hash
    of their content, so the order of rows has no effect.  Null roles and texts count
    as empty ones, repeated rows as repeated turns, rows without ``conv_id`` not at
    all.  Other columns are ignored.  Empty tables give no rows.  One task holds the
    digests, not the texts, of a whole conversation.
    """
    paths = stage(conversation_paths(turns, conversations), "conversation-paths")
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last = F.size("high") - 1
    opened = paths.select("conv_id", last.alias("last"), F.posexplode(F.arrays_zip("high", "low")).alias("depth", "node"))
    nodes = opened.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.max("last").alias("deepest"))
    owners = nodes.groupBy("conv_id").agg(F.min("depth").cast("long").alias("owned_from"), F.max(F.col("depth") == F.col("deepest")).alias("leaf"))
    known = paths.join(owners, "conv_id", "left").select(
        "conv_id", "high", "low", "chars", F.coalesce("owned_from", F.size("high").cast("long")).alias("owned_from"), F.coalesce("leaf", F.lit(False)).alias("leaf"))
    # Conversations that start alike mostly meet in one partial tree.
    alike: list[Column] = [F.get("high", F.lit(depth)) for depth in (1, 2, 3)]
    parts = known.repartitionByRange(tasks, *alike, F.col("conv_id")).sortWithinPartitions(*alike, "conv_id").mapInArrow(_partial_trees, PARTS)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")]
    merged = stage(parts.groupBy("high", "low").agg(
        F.first("parent_high").alias("parent_high"), F.first("parent_low").alias("parent_low"), F.first("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"), *sums), "conversation-nodes")
    parents = merged.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id"))
    ends = stage(ends_by_node(paths), "conversation-ends")
    return merged.join(parents, ["parent_high", "parent_low"], "left").join(ends, ["high", "low"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
