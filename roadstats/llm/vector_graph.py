"""Nearest neighbours by angle, with a pruned graph per shard of vectors.

Distinct vectors are dealt out to shards of bounded size.  In each shard they
form a directed graph: a greedy search from a fixed start proposes neighbours for
a vector, and pruning keeps those that no kept neighbour lies much closer to, so
that edges point in different directions.  A query walks the graph of every shard
with a beam of its best finds.  Many searches advance side by side as arrays.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstats.sources.staging import stage

SHARD_ROWS = 4096
# Queries that search a shard in one go.
QUERY_ROWS = 4096
# Edges a vector keeps, and finds a search holds on to.
DEGREE = 32
BEAM = 64
# An edge goes if a kept neighbour is this much closer to its target than the vector itself.
RELAXATION = 1.2

_TOGETHER = 512


def _rank_new(ids: np.ndarray, near: np.ndarray, done: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``width`` nearest finds of every search, each once; a visited copy wins over a new one."""
    order = np.lexsort((~done, ids), axis=1)
    ids, near, done = (np.take_along_axis(x, order, 1) for x in (ids, near, done))
    near = near.copy()
    near[:, 1:][ids[:, 1:] == ids[:, :-1]] = -np.inf
    best = np.argsort(-near, axis=1, kind="stable")[:, :width]
    return tuple(np.take_along_axis(x, best, 1) for x in (ids, near, done))


def beam_search(vectors: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For every query the ``width`` best finds in the graph (-1 where there are fewer), and their cosines.

    ``edges`` has a row of neighbours per vector, filled up with -1.
    """
    count = len(queries)
    ids = np.full((count, width), -1)
    near = np.full((count, width), -np.inf, dtype=np.float32)
    done = np.ones((count, width), dtype=bool)
    ids[:, 0], near[:, 0], done[:, 0] = start, queries @ vectors[start], False
    active = np.arange(count)
    while len(active):
        pick = np.where(done[active], -np.inf, near[active]).argmax(axis=1)
        done[active, pick] = True
        found = edges[ids[active, pick]]
        cosine = np.einsum("qed,qd->qe", vectors[found], queries[active])
        cosine[found < 0] = -np.inf
        ids[active], near[active], done[active] = _rank_new(
            np.concatenate([ids[active], found], 1), np.concatenate([near[active], cosine], 1),
            np.concatenate([done[active], np.zeros(found.shape, bool)], 1), width)
        active = active[(~done[active] & np.isfinite(near[active])).any(axis=1)]
    ids[~np.isfinite(near)] = -1
    return ids, near


def prune(vectors: np.ndarray, node: np.ndarray, proposed: np.ndarray, degree: int, relaxation: float) -> np.ndarray:
    """Pick up to ``degree`` diverse neighbours for every node from the proposed ones (-1: none)."""
    own = np.einsum("npd,nd->np", vectors[proposed], vectors[node])
    own[(proposed < 0) | (proposed == node[:, None])] = -np.inf
    proposed, own, _ = _rank_new(proposed, own, np.zeros(own.shape, bool), proposed.shape[1])
    apart = 1 - np.einsum("npd,nqd->npq", vectors[proposed], vectors[proposed])
    away, open_ = 1 - own, np.isfinite(own)
    kept = np.full((len(node), degree), -1)
    for place in range(degree):
        first = open_.argmax(axis=1)
        some = np.flatnonzero(open_.any(axis=1))
        if not len(some):
            break
        kept[some, place] = proposed[some, first[some]]
        open_[some] &= relaxation * apart[some, first[some]] > away[some]
        open_[some, first[some]] = False
    return kept


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relaxation: float = RELAXATION, seed: int = 0) -> tuple[np.ndarray, int]:
    """Edges of a pruned graph over unit vectors, and the node where searches start."""
    count, chance = len(vectors), np.random.default_rng(seed)
    start = int((vectors @ vectors.mean(axis=0)).argmax())
    edges = chance.integers(0, count, (count, degree))
    for slack in (1.0, relaxation):
        order = chance.permutation(count)
        for low in range(0, count, _TOGETHER):
            node = order[low:low + _TOGETHER]
            found, _ = beam_search(vectors, edges, start, vectors[node], beam)
            edges[node] = prune(vectors, node, np.concatenate([found, edges[node]], 1), degree, slack)
            # Each new neighbour gets an edge back, pruned with those it had.
            source, target = np.repeat(node, degree), edges[node].ravel()
            source, target = source[target >= 0], target[target >= 0]
            by_target = np.argsort(target, kind="stable")
            source, target = source[by_target], target[by_target]
            ends, first, uses = np.unique(target, return_index=True, return_counts=True)
            back = np.full((len(ends), int(uses.max(initial=0))), -1)
            back[np.repeat(np.arange(len(ends)), uses), np.arange(len(target)) - np.repeat(first, uses)] = source
            for part in range(0, len(ends), _TOGETHER):
                some = slice(part, part + _TOGETHER)
                edges[ends[some]] = prune(vectors, ends[some], np.concatenate([edges[ends[some]], back[some]], 1), degree, slack)
    return edges, start


def _unit(column: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The vectors in double precision, and scaled to length one in single precision."""
    exact = np.stack(column.to_numpy()).astype(np.float64)
    scale = exact / np.abs(exact).max(axis=1, keepdims=True)
    return exact, (scale / np.linalg.norm(scale, axis=1, keepdims=True)).astype(np.float32)


def _build(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("group").reset_index(drop=True)
    edges, start = build_graph(_unit(rows["vector"])[1], min(DEGREE, max(1, len(rows))))
    return pd.DataFrame({"shard": rows["shard"], "place": rows.index, "group": rows["group"], "vector": rows["vector"],
                         "edges": list(edges.astype(np.int32)), "start": start})


def _search(neighbours: int, beam: int):
    def run(keys: tuple, graph: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        names = ["query_id", "group", "score"]
        if graph.empty or queries.empty:
            return pd.DataFrame({n: [] for n in names}).astype({"query_id": "int64", "group": "int64", "score": "float64"})
        graph = graph.sort_values("place")
        exact, unit = _unit(graph["vector"])
        wanted, wanted_unit = _unit(queries["vector"])
        found, _ = beam_search(unit, np.stack(graph["edges"].to_numpy()), int(graph["start"].iloc[0]), wanted_unit, max(beam, neighbours + 1))
        # The query's own vector may be among them, so one more than asked for.
        found = found[:, :neighbours + 4]
        query, place = np.nonzero(found >= 0)
        node = found[query, place]
        cosine = np.einsum("nd,nd->n", wanted[query], exact[node]) / (np.linalg.norm(wanted, axis=1)[query] * np.linalg.norm(exact, axis=1)[node])
        return pd.DataFrame({"query_id": queries["query_id"].to_numpy()[query], "group": graph["group"].to_numpy()[node], "score": cosine})

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = 5, id_column: str = "vec_id", vector_column: str = "embedding",
                       shard_rows: int = SHARD_ROWS, beam: int = BEAM) -> DataFrame:
    """For each query its nearest vectors by cosine: ``query_id``, ``rank`` from 1, the id and ``score``.

    Both tables have an id and a vector column; a vector with the query's own id
    is no candidate.  Repeated rows count once.  Ties go to the smaller id, and equal vectors are searched
    once.  The search is approximate; scores are exact.  Vectors that are null,
    empty, zero or hold a null, NaN or infinity take no part, nor do null ids.
    All vectors must have the same length.
    """

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).where("id IS NOT NULL")
        return rows.where("forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(vector, x -> x <> 0)")

    # Of equal vectors only the smallest ids can be among the answers: as many as asked for, and one if the query is itself there.
    same = Window.partitionBy("vector").orderBy("id")
    rows = usable(vectors).distinct().withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= neighbours + 1)
    rows = stage(rows.withColumn("group", F.min("id").over(Window.partitionBy("vector"))), "vectors")
    kinds = rows.where("id = group").select("group", "vector")
    shards = max(1, -(-kinds.count() // shard_rows))
    graph = stage(kinds.withColumn("shard", F.pmod(F.xxhash64("group"), F.lit(shards)).cast("int")).groupBy("shard").applyInPandas(
        _build, "shard int, place int, group long, vector array<double>, edges array<int>, start int"), "graph")

    wanted = usable(queries).distinct().withColumnRenamed("id", "query_id")
    blocks = max(1, -(-wanted.count() // QUERY_ROWS))
    wanted = (wanted.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    spread = graph.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = spread.groupBy("shard", "block").cogroup(wanted.groupBy("shard", "block")).applyInPandas(
        _search(neighbours, beam), "query_id long, group long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.join(rows.select("group", "id"), "group").where("id <> query_id").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= neighbours).select("query_id", "rank", F.col("id").alias(id_column), "score"))
