"""Line dedup, the tree of conversation openings and the draw of target-like texts against brute force.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from roadstats.llm.conversation_trie import SlotTable, prefix_trie
from roadstats.llm.importance import BUCKETS, draw_like_target, text_features
from roadstats.llm.line_dedup import drop_shared_lines

DOCUMENTS = "doc_id long, text string, id string, row string, lines string, n_lines string"
TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents(spark, texts, ids=None):
    """Documents with extra columns named like those that the operators use inside."""
    return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in zip(ids or range(len(texts)), texts)], DOCUMENTS)


# ------------------------------------------------------------ shared lines

def line_key(line: str) -> str:
    return line.strip(" \t\n\x0b\x0c\r").translate(TO_LOWER)


def brute_remaining(rows, min_documents):
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(line_key(line), set()).add(i)
    left = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(line_key(x)) < 10 or len(holders[line_key(x)] - {None}) < min_documents
                or min(holders[line_key(x)] - {None}) == i]
        left.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(left, key=repr)


@pytest.mark.parametrize("min_documents", [2, 3])
def test_lines_dropped_equal_brute_force(spark, min_documents):
    chance = random.Random(5)
    pool = ["All rights reserved", " all RIGHTS reserved\t", "ÉCOLE FERMÉE ICI", "école fermée ici", "École ferméE ici", "short", "exactly10!",
            "exactly 9", "", "\r", "\x0b Subscribe to our letter \x0c", "subscribe to our letter", "no break space ", "no break space"]
    texts = ["\n".join(chance.choices([*pool, f"own line number {i}"], k=chance.randint(1, 12))) for i in range(60)]
    texts += [None, "", "\n", "All rights reserved", "\n".join(["All rights reserved"] * 3000 + ["the end of it all"])]
    ids = [*range(len(texts))]
    rows = list(zip(ids, texts)) + [(7, texts[7]), (7, "All rights reserved\nanother text, same id"), (None, "All rights reserved")]
    found = drop_shared_lines(documents(spark, [t for _, t in rows], [i for i, _ in rows]), min_documents=min_documents, keep=("id", "n_lines"))
    assert found.columns == ["doc_id", "text", "n_lines", "n_dropped", "id"]
    assert sorted((tuple(r)[:4] for r in found.collect()), key=repr) == brute_remaining(rows, min_documents)


def test_no_documents_leave_no_lines(spark):
    assert drop_shared_lines(documents(spark, [])).collect() == []


# ----------------------------------------------- openings of conversations

def brute_trie(conversations):
    members = {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    children, leaves, saved = Counter(), Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1])
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    ends = {n: ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(n)) for n, m in members.items()}
    return sorted(((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n],
                    hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in members.items()), key=repr)


def test_tree_of_openings_equals_brute_force(spark, monkeypatch):
    chance = random.Random(3)
    conversations = {c: [(chance.choice(["user", ""]), chance.choice(["hi", "", "été", "why?"])) for _ in range(chance.choice([0, 1, 2, 3, 6]))]
                     for c in range(0, 3000, 7)}
    conversations |= {c: [("user", "hello")] * 5 for c in range(5000, 9000)} | {9001: [("user", "hello")] * 700}
    rows = [(c, turn or None, role or None, text or None, "x", "y") for c, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    chance.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of nobody", "x", "y")], "conv_id int, turn int, role string, text string, node string, high string")
    everyone = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id int")
    assert sorted((tuple(r) for r in prefix_trie(turns, everyone).collect()), key=repr) == brute_trie(conversations)
    assert prefix_trie(turns.limit(0)).collect() == []


def test_slots_are_a_minimal_perfect_hash():
    for size in (0, 1, 2, 1000, 50_000):
        keys = np.unique(np.random.default_rng(size).integers(0, 1 << 63, size).astype(np.uint64))
        assert sorted(SlotTable(keys)[keys].tolist()) == list(range(len(keys)))


# -------------------------------------------------- texts like the target

def features(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(TO_LOWER).encode())
    return len(words), [b" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def brute_draw(rows, target, percent, min_words, seed):
    buckets = {i: [zlib.crc32(f) % BUCKETS for f in features(text)[1]] for i, text in rows}
    own, wanted = Counter(b for found in buckets.values() for b in found), Counter(zlib.crc32(f) % BUCKETS for text in target for f in features(text)[1])
    all_own, all_wanted = own.total() + BUCKETS, wanted.total() + BUCKETS
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * all_own / ((own[b] + 1) * all_wanted)))
    scores = {}
    for i, found in buckets.items():
        share = (int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        weight = sum(map(gain, found))
        scores[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log(share))))
    long_enough = sorted((-scores[i][2], i) for i, text in rows if features(text)[0] >= min_words)
    ranks = {i: place for place, (_, i) in enumerate(long_enough[:len(long_enough) * percent // 100], 1)}
    return sorted((i, *scores[i], ranks.get(i)) for i, _ in rows)


def test_draw_equals_brute_force(spark):
    chance = random.Random(11)
    pool = ["road", "Crash", "ÉTÉ", "été", "x1", "don't", "a", "—", "semi-final", " ", "long" * 90, "日本語"]
    texts = [chance.choice([" ", "  ", "\n", ", "]).join(chance.choices(pool[i % 5:], k=chance.randint(1, 60))) for i in range(300)]
    texts += [None, "", "  ,. ", "w" * 300_000, " ".join(["again"] * 50_000)]
    target = ["road crash été road crash", None, "", "x1 don't " * 5]
    found = draw_like_target(documents(spark, texts), spark.createDataFrame([(t,) for t in target], "text string"), percent=20, seed=9)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == brute_draw(list(enumerate(texts)), target, 20, 20, 9)


def test_draw_from_nothing_and_for_nothing(spark):
    nothing = documents(spark, [])
    assert draw_like_target(nothing, nothing).collect() == []
    one = draw_like_target(documents(spark, ["some words " * 20]), nothing, percent=100).collect()
    assert [(r.doc_id, r["rank"]) for r in one] == [(0, 1)]


def test_features_of_long_texts_cross_blocks(monkeypatch):
    import pyarrow as pa
    from roadstats.llm import importance
    monkeypatch.setattr(importance, "BLOCK_WORDS", 7)
    monkeypatch.setattr(importance, "BLOCK_BYTES", 40)
    texts = ["one two three four five six seven eight nine ten eleven", "", "a b", "c " * 30, "d"]
    found = {i: Counter() for i in range(len(texts))}
    for _, text, bucket in text_features(pa.array(texts)):
        for t, b in zip(text.tolist(), bucket.tolist()):
            found[t][b] += 1
    assert found == {i: Counter(zlib.crc32(f) % BUCKETS for f in features(t)[1]) for i, t in enumerate(texts)}
