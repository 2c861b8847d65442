"""Mixing sources of text to target shares.

Every document gets a random key from a hash of its id.  Within its source the
documents are put in the order of their keys, and the running total of their
words tells where the source's budget ends: documents before that point are
taken whole, the one at that point in part.  A budget above the source's size
first takes the whole source as often as it fits.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstats.sources.staging import stage

# A run of neighbouring keys of one source holds about this many documents.
ROWS_PER_RUN = 5_000
# A source is repeated at most this often.
MOST_EPOCHS = 2.0


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than spaces, tabs and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_budget(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], budget: float,
                 most_epochs: float = MOST_EPOCHS) -> dict[str | None, float]:
    """Split a budget over sources by weight, none above ``most_epochs`` times its size.

    What a source can't take is shared among the others by their weights, until
    the budget is spent or all sources are full.
    """
    targets = dict.fromkeys(sizes, 0.0)
    open_sources, left = {s for s in sizes if weights[s] > 0 and sizes[s] > 0}, float(budget)
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] >= most_epochs * sizes[s]}
        for s in full or open_sources:
            targets[s] = most_epochs * sizes[s] if full else unit * weights[s]
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def cyclic_weights(sources: list[str | None], cycle: tuple[float, ...]) -> dict[str | None, float]:
    """Weights that repeat along the sources in the order of their code points, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def mix_sources(documents: DataFrame, budget_share: float = 1.5, cycle: tuple[float, ...] = (5, 2, 1),
                weights: Mapping[str | None, float] | None = None, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", seed: int = 0, rows_per_run: int = ROWS_PER_RUN) -> DataFrame:
    """How many words of each document the mix takes.

    The mix holds ``budget_share`` times all words, shared among the sources by
    ``weights``, or by ``cycle`` repeated along their names.  Returns per row:
    the id, ``source``, ``size`` (words), ``source_size``, ``target`` (words its
    source gives) and ``taken`` (words it gives itself, repeats counted).

    Documents without an own source form one source.  A null or wordless text
    has size 0 and gives nothing.  A repeated row is a document of its own.  The
    same rows and ``seed`` give the same mix.  One row per source reaches the
    driver; all else is spread over runs of keys, so a large source is, too.
    """
    spark = documents.sparkSession
    sized = stage(documents.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"),
        (F.xxhash64(F.lit(seed), F.col(id_column)) / F.lit(2.0**64) + 0.5).alias("place")), "sizes")
    totals = {r.source: r for r in sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()}
    sizes = {s: r["size"] for s, r in totals.items()}
    targets = share_budget(sizes, weights or cyclic_weights(list(sizes), cycle), budget_share * sum(sizes.values()))
    plan = spark.createDataFrame(
        [(s, sizes[s], targets[s], -(-totals[s]["rows"] // rows_per_run)) for s in sizes],
        "source string, source_size long, target double, runs long")

    runs = sized.join(plan, sized["source"].eqNullSafe(plan["source"])).drop(plan["source"]).withColumn(
        "run", F.least(F.floor(F.col("place") * F.col("runs")), F.col("runs") - 1))
    ahead = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.groupBy("source", "run").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("_source"), F.col("run").alias("_run"), F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "run").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    counted = runs.withColumn("through", F.sum("size").over(within)).join(
        starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("run") == F.col("_run")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.floor("target") - epochs * F.col("source_size") - (F.col("start") + F.col("through") - F.col("size"))
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return counted.select(F.col("id").alias(id_column), "source", "size", "source_size", "target", taken.cast("long").alias("taken"))
