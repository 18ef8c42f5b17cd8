"""Quality rules whose limits follow the text of each language and source.

A fixed limit on, say, symbols per word fits one kind of text and rejects the
next. Here the spread of each measure is summed up in quantile sketches, one
for each language and source. Sketches merge, so a language's limits come from
its sources' sketches without another pass. A document is judged by limits that
lie far outside the middle half of its own group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.llm.words import SPACE, Words, mix, slices, words_of
from cohortlift.plans.storage import materialize

SYMBOLS = "#*$%&|<>"

#: Fixed rules: fewest words, and the largest share of words in repeated windows (percent).
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Measure and the least distance between its upper limit and the group's upper quartile.
MEASURES = {
    "symbols_per_word": "n_symbols / n_words",
    "chars_per_word": "word_chars / n_words",
    "dup_lines_per_line": "n_dup_lines / n_lines",
}
LEAST_MARGIN = {"symbols_per_word": 0.25, "chars_per_word": 4.0, "dup_lines_per_line": 0.5}

_U = np.uint64
_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _within(texts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that are equal only in one text."""
    return mix(hashes + texts.astype(np.uint64) * _U(0x9E3779B97F4A7C15))


def _line_counts(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those of them that equal an earlier one, of each text."""
    breaks = np.flatnonzero(words.data == 10)
    starts = np.unique(np.concatenate([words.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(words.data)]
    # A line ends at the next line's start, less the line feed between them if there is one.
    ends = np.append(starts[1:], len(words.data))
    ends = ends - (words.data[ends - 1] == 10) * (ends > starts) if len(ends) else ends
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    texts = np.searchsorted(words.offsets, starts, side="right") - 1
    _, first = np.unique(_within(texts, words.hash_bytes(starts, ends)), return_index=True)
    again = np.ones(len(starts), bool)
    again[first] = False
    return np.bincount(texts, minlength=n), np.bincount(texts[again], minlength=n)


def text_measures(texts: pa.Array, window: int = 5) -> dict[str, np.ndarray]:
    """Counts of each text: words, their code points, symbols, lines with a word, repeated lines, words in repeated windows."""
    words, n = words_of(texts), len(texts)
    if not len(words.data):
        return {name: np.zeros(n, np.int64) for name in _COLUMNS}

    def counted(which: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(which))
        return sums[words.offsets[1:]] - sums[words.offsets[:-1]]

    symbol = np.isin(np.arange(256), list(SYMBOLS.encode()))
    hashes, whole = words.windows(window)
    of = words.text_of
    at = np.flatnonzero(whole)
    at = at[_repeated(_within(of[at], hashes[at]))]
    cover = np.zeros(len(of) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + window, -1)
    lines, repeated_lines = _line_counts(words, n)
    return {
        "n_words": words.counts,
        "word_chars": counted(~SPACE[words.data] & ((words.data & 0xC0) != 0x80)),
        "n_symbols": counted(symbol[words.data]),
        "n_lines": lines,
        "n_dup_lines": repeated_lines,
        "n_repeat_words": np.bincount(of[np.cumsum(cover)[:-1] > 0], minlength=n),
    }


def measured(docs: DataFrame, id_column: str, text: str, lang: str, source: str) -> DataFrame:
    """(id, lang, source) and the counts of each document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                counts = text_measures(part["text"])
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["lang"], part["source"], *(pa.array(counts[c], pa.int64()) for c in _COLUMNS)],
                    ["id", "lang", "source", *_COLUMNS],
                )

    chosen = docs.select(F.col(id_column).alias("id"), F.col(lang).cast("string").alias("lang"), F.col(source).cast("string").alias("source"), F.col(text).alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    return chosen.mapInArrow(count, f"id {kind}, lang string, source string, " + ", ".join(f"{c} bigint" for c in _COLUMNS))


def adaptive_limits(counts: DataFrame, distance: float = 6.0, least_group: int = 200) -> DataFrame:
    """(lang, source) and the upper limit of each measure for that group.

    A limit is the upper quartile plus distance times the spread between the
    quartiles, and no nearer than the measure's least margin. The fewer of
    least_group documents a group has, the more its limits are drawn to those of
    its whole language, so that no single document more moves them far.
    """
    sketches = counts.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(F.expr(m)).alias(name) for name, m in MEASURES.items())
    )
    sketches = materialize(sketches, "sketches")
    merged = sketches.groupBy(F.col("lang").alias("of_lang")).agg(*(F.kll_merge_agg_double(name).alias(f"lang_{name}") for name in MEASURES))

    own = F.least(F.col("n") / least_group, F.lit(1.0))

    def outer(name: str, sketch: str) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return high + F.greatest((high - low) * distance, F.lit(LEAST_MARGIN[name]))

    def limit(name: str) -> Column:
        return (own * outer(name, name) + (1 - own) * outer(name, f"lang_{name}")).alias(f"most_{name}")

    return sketches.join(merged, F.col("lang").eqNullSafe(F.col("of_lang"))).select("lang", "source", *(limit(m) for m in MEASURES))


def judged(docs: DataFrame, id_column: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """(id_column, counts, base_failed, kept) of each document.

    base_failed: fewer than 10 words, or over a fifth of the words lie in
    5-word windows that the text repeats. kept: not that, and no measure lies
    above the limit of the document's language and source. Limits come from the
    documents that pass the fixed rules. Null and empty texts have no words and
    fail. A null language or source is a group like any other; repeated rows
    are judged alike; an empty table gives an empty result.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counts = materialize(measured(docs, id_column, text, lang, source).withColumn("base_failed", failed), "counts")
    limits = adaptive_limits(counts.where("not base_failed")).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    above = F.lit(False)
    for name, measure in MEASURES.items():
        above = above | F.coalesce(F.expr(measure) > F.col(f"most_{name}"), F.lit(False))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return counts.join(limits, same, "left").select(
        F.col("id").alias(id_column), *(c for c in _COLUMNS if c != "n_lines"), "base_failed",
        F.when(F.col("base_failed"), F.lit(False)).otherwise(~above).alias("kept"), "n_lines",
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict and counts of every document."""
    return judged(spark.read.parquet(f"{source_dir}/documents.parquet"))
