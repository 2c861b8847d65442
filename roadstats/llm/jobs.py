"""The operators applied to whole tables of a dataset folder.

Each function takes a session and the folder that holds ``documents.parquet``
and its sister tables, and returns one row per record with what the operator
found, in columns that are easy to compare and store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.llm.chunks import repeated_passages
from roadstats.llm.context_mixing import score_texts
from roadstats.llm.decontamination import add_answers, contaminated_documents, fit_space
from roadstats.llm.importance import draw_like_target
from roadstats.llm.languages import fit_dictionaries, identify_languages
from roadstats.llm.line_dedup import drop_shared_lines
from roadstats.llm.mixing import mix_sources
from roadstats.llm.ngram_join import near_duplicates
from roadstats.llm.personal_data import KINDS, find_personal_data, fit_field
from roadstats.llm.vector_graph import nearest_neighbours
from roadstats.llm.warc import read_archives, write_archives
from roadstats.tables import scratch_path, table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _fold(column: str, folds: int) -> Column:
    """A fixed, even split of rows into folds by their id."""
    return F.pmod(F.crc32(F.col(column).cast("string")), F.lit(folds))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth that took no part in learning, ``lang_pred`` is
    the likeliest language (``und`` without letters), ``score`` its margin from
    0 to 1, and ``accepted`` tells whether the margin suffices.
    """
    documents = _table(spark, folder, "documents")
    dictionaries = fit_dictionaries(documents.where(_fold("doc_id", 5) != 0))
    return identify_languages(documents, dictionaries).select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), F.col("language").alias("lang_pred"), F.col("margin").alias("score"), "accepted")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_duplicates(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    return mix_sources(_table(spark, folder, "documents"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is to a language model learned from six sevenths of them."""
    scores = score_texts(_table(spark, folder, "documents"), _fold("doc_id", 7) != 2, kind_column="lang")
    return scores.withColumn("held_out", _fold("doc_id", 7) == 2)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data.

    Counts and ``base_sha256`` (a digest of kind:start:end, joined by commas)
    cover what the patterns find; ``spans`` lists all findings.
    """
    documents = _table(spark, folder, "documents")
    found = find_personal_data(documents, fit_field(documents))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    base = F.filter("spans", lambda s: s["pattern"])
    counts = [F.expr(f"CAST(size(filter(spans, s -> s.pattern AND s.kind = '{kind}')) AS BIGINT) AS n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it comes back from web archives written for it."""
    archives = write_archives(_table(spark, folder, "pages"), scratch_path(spark, "archives"))

    def page(column: str) -> Column:
        return F.regexp_extract(column, "([^:]*)$", 1).try_cast("long")

    return read_archives(archives).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "verified")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Long passages that several documents have, with their place in each."""
    return repeated_passages(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item or a paraphrase of it, with the item."""
    documents = _table(spark, folder, "documents")
    space = fit_space(documents)
    return contaminated_documents(documents, add_answers(_table(spark, folder, "benchmark"), space), space, answer_column="answer")


def remaining_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that it shares with an earlier one, as counts and a digest."""
    left = drop_shared_lines(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twentieth of the documents drawn for reading most like the benchmark, and the scores of all."""
    return draw_like_target(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
