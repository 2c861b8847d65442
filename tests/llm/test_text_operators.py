"""Text operators against brute force, round trips and held-out accuracy.

All texts and personal data here are made up for the tests.
"""

from __future__ import annotations

import io
import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from roadstats.llm import ngram_join
from roadstats.llm.chunks import repeated_passages
from roadstats.llm.components import connected_components
from roadstats.llm.context_mixing import fit_speller, score_texts
from roadstats.llm.jobs import benchmark_leaks
from roadstats.llm.languages import fit_dictionaries, identify_languages
from roadstats.llm.mixing import mix_sources, share_budget
from roadstats.llm.ngram_join import near_duplicates
from roadstats.llm.personal_data import find_personal_data, fit_field, mask_personal_data
from roadstats.llm.tool_calls import link_tool_calls
from roadstats.llm.vector_graph import nearest_neighbours
from roadstats.llm.warc import ArchiveError, make_record, read_archives, read_records, write_archives

DOCUMENTS = "doc_id long, text string, lang string, source string, row string, key string"


def words(seed: int, count: int) -> list[str]:
    chance = random.Random(seed)
    return ["".join(chance.choices("abcdefghij", k=chance.randint(3, 8))) for _ in range(count)]


def table(spark, texts, lang=None, source=None):
    """Documents numbered from 0, with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, lang, source, "x", "y") for i, t in enumerate(texts)], DOCUMENTS)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 40)] + [(3, 3), (None, 4)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(100, 141), 100), **dict.fromkeys(range(7, 40), 7)}


def test_near_duplicates_equal_brute_force(spark):
    texts = [None, "", "  \n", "one two", "ONE  two", "one"]
    for family in range(6):
        base = words(family, 60)
        for edit in range(12):
            chance, own = random.Random(100 * family + edit), list(base)
            for _ in range(edit // 3):
                own[chance.randrange(len(own))] = f"edit{chance.random()}"
            texts.append(" ".join(own))
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[i:i + 5]) for i in range(len(own) - 4)} or ({tuple(own)} if own else set()))
    lowest = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    lowest[a] = min(lowest[a], lowest[b])
    for small in (3, 26):
        found = near_duplicates(table(spark, texts), shared_bits=max(10, small), count_bits=14).collect()
        assert sorted(map(tuple, found)) == [(i, len(s), lowest[i]) for i, s in enumerate(sets)]
    assert near_duplicates(table(spark, ["a"]).limit(0)).count() == 0


def test_languages_of_held_out_texts(spark):
    kinds = {"aa": "ka lo mi ten ra", "bb": "sch ung ver heit zu"}
    chance = random.Random(1)
    rows = [(i, " ".join("".join(chance.choices(kinds[k].split(), k=3)) for _ in range(40)), k) for i in range(60) for k in [["aa", "bb"][i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(docs.where("doc_id >= 40"), fit_dictionaries(docs.where("doc_id < 40")))
    assert {r.doc_id: r.language for r in found.collect()} == {i: k for i, _, k in rows if i >= 40}
    odd = identify_languages(table(spark, [None, "", "12 !"]), fit_dictionaries(docs))
    assert [(r.language, r.margin, r.accepted) for r in odd.collect()] == [("und", 0.0, False)] * 3
    assert fit_dictionaries(docs.limit(0)) == {}


def test_mix_meets_every_target(spark):
    rows = [(i, " ".join(["w"] * (i % 7)), s) for i, s in enumerate(["a"] * 50 + ["b"] * 9 + [None] * 30)] + [(99, None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, rows_per_run=4).collect()
    for source in ("a", "b", None, "c"):
        own = [r for r in mixed if r.source == source]
        assert sum(r.taken for r in own) == math.floor(own[0].target)
        assert all(0 <= r.taken <= 2 * r.size for r in own)
    assert sorted(mixed, key=repr) == sorted(mix_sources(docs, rows_per_run=1000).collect(), key=repr)
    assert share_budget({"a": 10, "b": 100}, {"a": 5, "b": 1}, 90) == {"a": 20.0, "b": 70.0}


def test_scores_follow_the_word_counts(spark):
    texts = ["the cat sat", "The cat ran", None, "", "the dog\tsat down", "zzyx the"]
    docs = table(spark, texts)
    found = {r.doc_id: r for r in score_texts(docs, docs["doc_id"] < 4, table_bits=14, sample_words=100, common_words=3).collect()}
    tokens = [(t or "").lower().split() + [""] for t in texts]
    seen = Counter(w for own in tokens[:4] for w in own)
    for i, own in enumerate(tokens):
        base = sum(math.log10((seen[w] + 1) / (sum(seen.values()) + len(seen) + 1)) for w in own)
        assert found[i].base_score == pytest.approx(base)
        assert (found[i].n_tokens, found[i].n_known) == (len(own), sum(seen[w] > 0 for w in own))
        assert found[i].score < 0
    assert found[0].score > found[5].score


def test_spelling_is_learned_from_all_words(spark):
    spelled = spark.range(24_000).selectExpr("CAST(substr(sha2(CAST(id AS STRING), 256), 1, 8) AS BINARY) AS word")
    whole, part = fit_speller(spelled, table_bits=16), fit_speller(spelled, table_bits=16, sample_words=20_000)
    assert (whole.odds == part.odds).all()
    assert (whole.weights != part.weights).any() and (whole.refined != part.refined).any()


def test_word_order_counts_in_scores(spark):
    chance, follows = random.Random(3), {w: words(i, 2) for i, w in enumerate(words(0, 40))}
    pairs = [" ".join(x for _ in range(60) for x in (lambda w: (w, *follows[w]))(chance.choice(list(follows)))) for _ in range(200)]
    shuffled = [" ".join(chance.sample(p.split(), 180)) for p in pairs[150:]]
    docs = table(spark, pairs + shuffled)
    found = {r.doc_id: r for r in score_texts(docs, docs["doc_id"] < 150, table_bits=18, sample_words=100).collect()}
    for i in range(50):
        kept, mixed = found[150 + i], found[200 + i]
        assert kept.base_score == pytest.approx(mixed.base_score)
        assert kept.score > mixed.score + 20
    empty = docs.where("doc_id < 0")
    assert score_texts(empty, empty["doc_id"] < 4, table_bits=14).collect() == []


def test_personal_data_by_pattern_and_by_likeness(spark):
    texts = [f"call +1 (283) 555-{n} now" for n in range(6000, 6060)] + ["call (283) 555-6001 now", "card 4012888888881881 and 4012888888881882", None, "", "a@b.org 1.2.3.4 1.2.3.400"]
    docs = table(spark, texts)
    field = fit_field(docs)
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end], s.pattern) for s in r.spans] for r in find_personal_data(docs, field).collect()}
    assert found[0] == [("phone", "+1 (283) 555-6000", True)]
    assert found[60] == [("phone", "(283) 555-6001", False)]
    assert found[61] == [("card", "4012888888881881", True)]
    assert found[62] == found[63] == []
    assert found[64] == [("email", "a@b.org", True), ("ip", "1.2.3.4", True)]
    masked = {r.doc_id: r.text for r in mask_personal_data(docs, field).collect()}
    assert masked[60] == "call <phone> now" and masked[62] is None and masked[64] == "<email> <ip> 1.2.3.400"


def test_repeated_numbers_are_found_in_corpora_of_any_size(spark):
    # Made-up numbers: phones, some repeated without their country code, and orders that look like those.
    texts = [f"call +1-283-555-{n} now" + (f" or later {n % 5} times 283-555-{n}" if n % 4 == 0 else "") for n in range(6000, 6040)]
    texts += [f"order {n}-204-{9999 - n} came to room {n} beside room {n}" for n in range(300, 340)]
    docs = table(spark, texts)
    for copies in (1, 300):
        found = find_personal_data(docs, fit_field(docs.crossJoin(spark.range(copies)))).collect()
        added = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if not s.pattern] for r in found}
        assert added == {i: [f"283-555-{6000 + i}"] if i < 40 and i % 4 == 0 else [] for i in range(80)}


def test_nearest_vectors_equal_brute_force(spark):
    chance = random.Random(5)
    rows = [(i, [chance.gauss(0, 1) for _ in range(8)]) for i in range(300)] + [(300 + i, [1.0] * 8) for i in range(20)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] + [1.0] * 7), (None, [1.0] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found: dict = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), shard_rows=100).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    exact = {r.vec_id: r.embedding for r in vectors.limit(len(rows)).collect()}

    def cosine(a, b):
        return round(sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b), 12)

    hits = 0
    for query in range(0, 320, 50):
        best = sorted((i for i in exact if i != query), key=lambda i: (-cosine(exact[query], exact[i]), i))[:5]
        hits += len(set(best) & set(found[query].values()))
    assert set(found) == set(range(0, 320, 50)) and hits >= 0.9 * 35
    assert found[300] == {1: 301, 2: 302, 3: 303, 4: 304, 5: 305}


def test_a_repeated_query_gets_different_neighbours(spark):
    rows = [(i, [1.0, i / 10]) for i in range(12)]
    vectors = spark.createDataFrame(rows + rows[:1] * 2, "vec_id long, embedding array<float>")
    found = nearest_neighbours(vectors, vectors.where("vec_id = 0")).collect()
    assert sorted((r.rank, r.vec_id) for r in found) == [(i, i) for i in range(1, 6)]


def test_pages_survive_archiving(spark, scratch_dir):
    rows = [(5, "http://a b", "same"), (3, None, "same"), (4, "u", None), (7, "u", ""), (8, "u", "é\r\n\r\n" * 50000)]
    found = {r.record_id: r for r in read_archives(write_archives(
        spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch_dir}/archives")).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        "urn:page:3": ("response", None), "urn:page:5": ("revisit", "urn:page:3"), "urn:page:4": ("response", None),
        "urn:page:7": ("revisit", "urn:page:4"), "urn:page:8": ("response", None)}
    assert all(r.verified and r.payload_bytes == len((html or "").encode()) for i, _, html in rows for r in [found[f"urn:page:{i}"]])
    assert bytes(found["urn:page:8"].payload).decode() == rows[-1][2]


def test_a_broken_archive_is_an_error():
    record = make_record("urn:page:1", "u", b"content" * 100)
    assert len(list(read_records(io.BytesIO(record * 3)))) == 3
    for broken in (record[:-20], record + b"rubbish"):
        with pytest.raises(ArchiveError):
            list(read_records(io.BytesIO(broken)))


def test_repeated_passages_survive_shifts(spark):
    passage = " ".join(words(1, 70))
    texts = [f"{' '.join(words(2, 30))} {passage} {' '.join(words(3, 31))}", f"x {passage}", " ".join(words(4, 200)), None, "", "so so " * 400, "so so " * 300]
    found = {r.doc_id: r for r in repeated_passages(table(spark, texts)).collect()}
    assert set(found) == {0, 1, 5, 6}
    assert found[0].first and not found[1].first
    assert all(texts[i][found[i].start:found[i].end].strip() in passage for i in (0, 1))


def test_repeated_passages_end_where_the_copies_part(spark):
    texts, expected = [], {}
    for i, size in enumerate([29, 30, 31, 40, 51, 55] * 10):
        passage = " ".join(words(1000 + i, size))
        for copy in range(2):
            before = " ".join([*words(2000 + 2 * i + copy, 40), f"é{copy}"])
            if size >= 30:
                expected[len(texts)] = (len(before) + 1, len(before) + 1 + len(passage), size, copy == 0)
            texts.append(f"{before} {passage} {copy} {' '.join(words(3000 + 2 * i + copy, 40))}")
    found = repeated_passages(table(spark, texts)).collect()
    assert len(found) == len(expected)
    assert {r.doc_id: (r.start, r.end, r.words, r.first) for r in found} == expected


def test_repeated_passages_equal_brute_force(spark):
    chance, base, texts = random.Random(5), words(1, 90), []
    for i in range(60):
        own = list(base[chance.randrange(30):chance.randrange(50, 91)])
        for _ in range(chance.randrange(3)):
            own[chance.randrange(len(own))] = f"new{i}"
        texts.append(" ".join(own * (1 + i % 7 // 6)))
    texts += ["so " * 200, "so " * 90, None, "", " ".join(words(9, 80))]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (4, texts[20]), (None, texts[5])]
    holders = {}
    for i, text in rows:
        own = (text or "").split()
        for k in range(len(own) - 29):
            holders.setdefault(tuple(own[k:k + 30]), set()).add(i) if i is not None else None
    expected = set()
    for i, text in set(rows):
        own = (text or "").split()
        shared = [k for k in range(len(own) - 29) if i is not None and len(holders[tuple(own[k:k + 30])]) > 1]
        while shared:
            run = [shared.pop(0)]
            while shared and shared[0] <= run[-1] + 30:
                run.append(shared.pop(0))
            expected.add((i, len(" ".join(own[:run[0]] + [""])), run[-1] + 30 - run[0], any(min(holders[tuple(own[k:k + 30])]) == i for k in run)))
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.start, r.words, r.first) for r in found} == expected
    assert len(found) == len(expected)


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = spark.createDataFrame([
        (1, 5, "c", "find", '{"n": 2, "q": "x"}', "b"), (1, 3, "b", "find", '{"q": 1, "z": {"b": 1, "a": []}}', "a"), (1, 1, "a", "find", "{}", None),
        (2, 1, "p", "gone", "[1", "q"), (2, 2, "q", "find", '{"q": "y"}', "p"), (3, 1, None, "find", None, "unseen")],
        "conv_id long, turn long, call_id string, name string, arguments string, uses string")
    results = spark.createDataFrame([(1, 6, "c", "late"), (1, 4, "b", "ok"), (1, 9, "b", "again"), (2, 0, "q", None)], "conv_id long, turn long, call_id string, content string")
    schemas = spark.createDataFrame([("find", "q", "string", True), ("find", "n", "integer", False)], "name string, argument string, type string, required boolean")
    rows = link_tool_calls(calls, results, schemas).collect()
    assert [r.call_id for r in rows if r.conv_id == 1] == ["a", "b", "c"]
    found = {r.call_id: r for r in rows}
    assert found["a"].errors == ["no result", "missing: q"] and found["b"].errors == ["unknown: z", "mistyped: q"] and found["c"].errors == []
    assert found["b"].record == '{"arguments":{"q":1,"z":{"a":[],"b":1}},"call_id":"b","name":"find","result":"ok"}'
    assert found["p"].errors == ["unknown tool", "arguments are no JSON object", "no result", "waits for itself"]
    assert found["q"].errors == ["result before call", "waits for itself"]
    assert found[None].errors == ["arguments are no JSON object", "no result"]


def test_a_repeated_document_counts_once_for_its_language(spark):
    once = fit_dictionaries(table(spark, ["some words here", "more words there"], lang="a"))
    many = table(spark, ["some words here", "more words there"], lang="a")
    assert fit_dictionaries(many.unionAll(many).unionAll(many)) == once


def test_table_of_shared_shingles_grows_with_the_texts(spark):
    def bits(rows):
        return ngram_join._table_bits(spark.range(rows).select(F.expr("repeat('word ', 200000)").alias("text")))

    assert bits(0) == bits(10) == ngram_join.SHARED_BITS
    assert bits(2_200) == ngram_join.SHARED_BITS + 2


def test_copies_alone_leave_the_table_of_shared_shingles_empty(spark):
    docs = table(spark, [" ".join(f"w{i}x{j}" for j in range(50)) for i in range(20)])
    assert not ngram_join._shared_shingles(docs.unionAll(docs), 5, ngram_join.SHARED_BITS).any()
    near = docs.select("doc_id", F.concat("text", F.lit(" end")).alias("text"))
    assert ngram_join._shared_shingles(docs.select("doc_id", "text").unionAll(near), 5, ngram_join.SHARED_BITS).any()
