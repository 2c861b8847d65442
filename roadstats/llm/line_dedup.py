"""Dropping lines that many documents share, such as menus, notices and licence texts.

Lines are compared by key: without surrounding white space and with ``A``-``Z``
as ``a``-``z``.  A key that enough documents hold stays only in the document with
the smallest id.  Texts are taken apart into hashes of lines, which are counted
and joined; the words themselves only move once, to be put together again.

All of it is DataFrame functions.  A line that a large part of the corpus holds
is counted partially before each shuffle, and since the table of shared lines is
stored before it is joined, adaptive execution can split such a line's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.sources.staging import stage

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What a line is compared by: no white space around it, ``A``-``Z`` in lower case, other letters as they are."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    # lower() treats ASCII text alike and is much faster than translate().
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _line_hashes(documents: DataFrame, min_chars: int) -> DataFrame:
    """One row per line of at least ``min_chars`` characters: its place and a 128-bit hash of its key."""
    lines = documents.where("id IS NOT NULL").select("id", "version", "n_lines", F.posexplode("lines").alias("place", "line"))
    keyed = lines.withColumn("key", line_key(F.col("line"))).where(F.char_length("key") >= min_chars)
    return keyed.select("id", "version", "n_lines", "place", F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"))


def drop_shared_lines(documents: DataFrame, min_documents: int = 2, min_chars: int = 10, id_column: str = "doc_id",
                      text_column: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """Every document without the lines that at least ``min_documents`` documents hold.

    The document with the smallest id keeps such a line, as often as it has it.
    Keys of fewer than ``min_chars`` characters are never dropped.  The result has
    the id, the remaining text, ``n_lines`` (before dropping), ``n_dropped`` and
    the columns named in ``keep``; where names clash, the result's own columns win.

    A null or empty text is one empty line and comes back empty.  Rows with the
    same id count as one document, each keeping its own text.  Rows without an id
    keep all their lines and count for nothing.  An empty table gives no rows.
    """
    own = (id_column, text_column, "n_lines", "n_dropped")
    carried = [c for c in dict.fromkeys(keep) if c not in own]
    text = F.coalesce(F.col(text_column), F.lit(""))
    whole = documents.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("version"), F.split(text, "\n").alias("lines"),
                             F.size(F.split(text, "\n")).alias("n_lines"), F.struct(*carried or [id_column]).alias("row"))
    lines = _line_hashes(whole, min_chars)
    shared = (lines.groupBy("high", "low").agg(F.count_distinct("id").alias("holders"), F.min("id").alias("keeper"))
              .where(F.col("holders") >= min_documents).select("high", "low", "keeper"))
    dropped = lines.join(stage(shared, "shared-lines"), ["high", "low"]).where("id <> keeper")
    # A repeated row finds its places once per copy; array_except also removes repeats.
    places = dropped.groupBy("id", "version").agg(F.first("n_lines").alias("n"), F.collect_list("place").alias("gone"))
    kept = places.select("id", "version", F.array_except(F.sequence(F.lit(0), F.col("n") - 1), "gone").alias("kept"))
    found = whole.join(kept, ["id", "version"], "left")
    remaining = F.when(F.col("kept").isNull(), F.col("lines")).otherwise(F.transform("kept", lambda place: F.get("lines", place)))
    return found.select(
        F.col("id").alias(id_column), F.array_join(remaining, "\n").alias(text_column), F.col("n_lines").cast("long").alias("n_lines"),
        F.when(F.col("kept").isNull(), 0).otherwise(F.col("n_lines") - F.size("kept")).cast("long").alias("n_dropped"),
        *[F.col("row")[c].alias(c) for c in carried])
