"""Removal of long passages that an earlier document already has, found through difference-cover anchors.

Hashing every window of the corpus and comparing them all is what costs. A
difference cover modulo a period holds, for any two positions, a common shift
after which both fall on the cover. So two equal passages of `window` words
always have an aligned pair of anchors: equal, shorter windows that start on
the cover in both documents. Only these are compared over the corpus, about a
fifth of all positions. Around shared anchors the match is extended to whole
windows, which alone decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.llm.packed import Hashes, bucket_count, hashes_seen_earlier, shared_hashes
from cohortlift.llm.words import Words, slices, words_of
from cohortlift.plans.storage import materialize

#: Every number below the period is a difference of two cover positions, modulo the period.
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)

_U = np.uint64


def _anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and 48-bit hashes of the anchors of all texts."""
    hashes, whole = words.windows(length)
    place = np.arange(len(hashes)) - np.repeat(words.first[:-1], words.counts)
    on_cover = np.isin(np.arange(PERIOD), COVER)[place % PERIOD]
    at = np.flatnonzero(whole & on_cover)
    return at, hashes[at] >> _U(16)


def _once(of: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of text and hash once."""
    order = np.lexsort((hashes, of))
    of, hashes = of[order], hashes[order]
    new = np.append(True, (of[1:] != of[:-1]) | (hashes[1:] != hashes[:-1]))[: len(of)]
    return of[new], hashes[new]


def _marked(part: pa.RecordBatch, column: str, texts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes stand in the list that their text's row has in column."""
    lists = part[column]
    values = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    owner = np.repeat(np.arange(len(part)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    marked = np.zeros(len(hashes), bool)
    some = np.flatnonzero(np.isin(texts, owner))
    # Lists are sorted and short; a search within each text's own range keeps texts apart.
    starts, hash_starts = np.searchsorted(owner, np.arange(len(part) + 1)), np.searchsorted(texts[some], np.arange(len(part) + 1))
    for i in np.unique(owner):
        own = values[starts[i] : starts[i + 1]]
        asked = some[hash_starts[i] : hash_starts[i + 1]]
        marked[asked] = np.isin(hashes[asked], own)
    return marked


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """(id_column, n_words, n_removed, kept_text) of each document.

    A word goes if a run of `window` words around it also starts in a document
    with a smaller id. All windows are judged on the input. Words are split at
    ASCII white space and compared unchanged; kept_text joins the kept ones
    with one space. The id is an integer column. Null and empty texts have no
    words. A row without id is kept whole and removes nothing; rows that repeat
    an id do not remove from each other. An empty table gives an empty result;
    other columns play no part.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    length = window - PERIOD + 1
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text).alias("text"))
    known = docs.where("id is not null and text is not null")
    total = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = bucket_count(docs.sparkSession, total // 6 * len(COVER) // PERIOD)

    def anchors(batch: pa.RecordBatch) -> Iterator[Hashes]:
        for part in slices(batch):
            words = words_of(part["text"])
            at, hashes = _anchors(words, length)
            of, hashes = _once(words.text_of[at], hashes)
            yield Hashes(part["id"].to_numpy(), np.zeros(len(part)), of, hashes)

    def windows(batch: pa.RecordBatch) -> Iterator[Hashes]:
        for part in slices(batch):
            words = words_of(part["text"])
            texts = words.text_of
            at, hashes = _anchors(words, length)
            at = at[_marked(part, "shared", texts[at], hashes)]
            # Windows that hold a shared anchor begin up to a period before it.
            near = np.zeros(len(texts) + 1, np.int64)
            np.add.at(near, np.maximum(at - PERIOD + 1, 0), 1)
            np.add.at(near, at + 1, -1)
            whole_hashes, whole = words.windows(window)
            chosen = np.flatnonzero(whole & (np.cumsum(near)[:-1] > 0))
            of, hashes = _once(texts[chosen], whole_hashes[chosen])
            yield Hashes(part["id"].to_numpy(), np.zeros(len(part)), of, hashes)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = words_of(part["text"])
                texts = words.text_of
                hashes, whole = words.windows(window)
                at = np.flatnonzero(whole & (part["repeated"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False) > 0)[texts])
                at = at[_marked(part, "repeated", texts[at], hashes[at])]
                cover = np.zeros(len(texts) + 1, np.int64)
                np.add.at(cover, at, 1)
                np.add.at(cover, at + window, -1)
                gone = np.cumsum(cover)[:-1] > 0
                removed = np.bincount(texts[gone], minlength=len(part))
                joined = []
                for i in range(len(part)):
                    own = words.data[words.offsets[i] : words.offsets[i + 1]].tobytes().split()
                    if removed[i]:
                        stay = ~gone[words.first[i] : words.first[i + 1]]
                        own = [w for w, stays in zip(own, stay.tolist(), strict=True) if stays]
                    joined.append(b" ".join(own))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(joined, pa.binary()).cast(pa.string())],
                    ["id", "n_words", "n_removed", "kept_text"],
                )

    shared = materialize(shared_hashes(known, anchors, buckets).select("key", "shared"), "anchors")
    candidates = known.join(shared, known["id"] == shared["key"]).select("id", "text", "shared")
    repeated = materialize(hashes_seen_earlier(candidates, windows, buckets).select("key", F.col("shared").alias("repeated")), "windows")
    return (
        docs.join(repeated, docs["id"] == repeated["key"], "left").select("id", "text", "repeated")
        .mapInArrow(kept, "id bigint, n_words bigint, n_removed bigint, kept_text string")
        .withColumnRenamed("id", id_column)
    )


def document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the 50-word passages that earlier documents have; the kept text as its SHA-256."""
    kept = remove_repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
