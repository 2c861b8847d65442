"""Language identification by compression.

For every language a raw zstandard dictionary is filled with text known to be
in that language.  A text is then compressed once with each dictionary, and
the language whose dictionary gives the smallest result wins.  If the two
smallest results are nearly equal, the text is rejected as undecided.

Before compression a text is reduced to its distinct lower-case words, so that
capitals, punctuation, tables and repetition don't sway the sizes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDECIDED = "und"

# Size of a language's dictionary, and how many of its texts may fill it.
DICTIONARY_BYTES = 32 * 1024
SAMPLE_TEXTS = 64
# Least relative difference between the two smallest results.
LEAST_MARGIN = 0.002
# Long texts are compressed in pieces, so that the dictionary counts throughout.
_PIECE_BYTES = 16 * 1024
# Ends every text: zstandard stores a very short input as it is, whatever the dictionary.
_FILLER = b" " * 64

_WORD = re.compile(r"[^\W\d_]+")


def distinct_words(text: str | None) -> str:
    """The distinct words of a text in lower case, in order of first use; empty if it has no letter."""
    words = dict.fromkeys(_WORD.findall((text or "").lower()))
    return " ".join(words) if any(c.isalpha() for w in words for c in w) else ""


def fit_dictionaries(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
                     sample_texts: int = SAMPLE_TEXTS, dictionary_bytes: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """A dictionary per language, the commonest language first, from at most ``sample_texts`` of its texts.

    The texts are picked by a hash of their id, so a rerun picks the same.
    Rows without a language or text are left out.
    """
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("language"))
    rows = rows.where("language IS NOT NULL AND text IS NOT NULL")
    order = Window.partitionBy("language").orderBy(F.xxhash64("id"), "id")
    picked = rows.select("id", "language").distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample_texts)
    common = rows.groupBy("language").count().orderBy(F.desc("count"), "language").collect()
    texts: dict[str, list[str]] = {row.language: [] for row in common}
    # A repeated id gives one text.
    chosen = rows.join(F.broadcast(picked), ["id", "language"]).groupBy("language", "place").agg(F.min("text").alias("text"))
    for row in chosen.orderBy("language", "place").toLocalIterator():
        texts[row.language].append(distinct_words(row.text))
    return {language: "\n".join(t).encode()[-dictionary_bytes:] for language, t in texts.items() if any(t)}


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2, min_match=4, window_log=18, hash_log=15, chain_log=16, search_log=4,
        write_content_size=False, write_dict_id=False)
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


def compressed_sizes(text: str | None, compressors: dict[str, zstandard.ZstdCompressor]) -> dict[str, int]:
    """Bytes that the text takes with each language's dictionary; nothing for a text without letters."""
    words = distinct_words(text).encode()
    if not words:
        return {}
    words += _FILLER
    pieces = [words[i:i + _PIECE_BYTES] for i in range(0, len(words), _PIECE_BYTES)]
    return {language: sum(len(c.compress(p)) for p in pieces) for language, c in compressors.items()}


def _classify(dictionaries: dict[str, bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = {language: _compressor(content) for language, content in dictionaries.items()}
        for batch in batches:
            best, margins = [], []
            for text in batch.column(batch.num_columns - 1):
                sizes = compressed_sizes(text.as_py(), compressors)
                ranked = sorted(sizes, key=sizes.get)
                best.append(ranked[0] if ranked else UNDECIDED)
                margins.append(1 - sizes[ranked[0]] / sizes[ranked[1]] if len(ranked) > 1 else float(len(ranked)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(best, pa.string()), pa.array(margins, pa.float64())],
                [*batch.schema.names[:-1], "language", "margin"])

    return run


def identify_languages(documents: DataFrame, dictionaries: dict[str, bytes], keep: tuple[str, ...] = ("doc_id",),
                       text_column: str = "text", least_margin: float = LEAST_MARGIN) -> DataFrame:
    """The language of every text: the ``keep`` columns, ``language``, ``margin`` and ``accepted``, which replace columns of that name.

    ``margin`` is the relative gain of the best dictionary over the next best,
    from 0 to 1; below ``least_margin`` the text isn't accepted.  A text that is
    null or has no letter is ``und`` with margin 0.  With one language known,
    every other text is taken for it with margin 1; with none, all are ``und``.
    A tie goes to the language that comes first in ``dictionaries``.
    Every row gives one row; repeated rows give equal ones.
    """
    rows = documents.select(*[F.col(c) for c in keep if c not in ("language", "margin", "accepted")], F.col(text_column).alias("_text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    found = rows.mapInArrow(_classify(dictionaries), f"{kept}, language string, margin double")
    return found.withColumn("accepted", (F.col("language") != UNDECIDED) & (F.col("margin") >= least_margin))
