"""Finding benchmark items in documents, edited copies included.

Comparing every item with every place in the corpus by edit distance is out of
reach. The CGK embedding walks along a sequence and, at each step, random bits
of the current word decide whether to move on. Two sequences a few edits apart
soon walk in step again, so their outputs differ in few places: edit distance
has become Hamming distance, for which sampling a few outputs is a
locality-sensitive hash. Windows of each document are hashed that way and
looked up among the items' windows. Each hit is verified by exact edit distance
over the whole item. Short items are looked up whole, by one hash.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.llm.words import NO_PUNCTUATION, Words, mix, slices, words_of

#: Bytes of item text that one pass over the documents looks for.
BLOCK_BYTES = 1 << 19

#: By length of the items, from this many words on: document windows start at every stride-th word, the walk takes so
#: many steps, and so many of their outputs are hashed. Items are hashed from every word, so some of the windows line up.
CLASSES = ((24, 4, 12, 6), (12, 2, 8, 5), (1, 1, 5, 4))
WALKS = 4

#: Hits that put an item's start within so many words of each other are one candidate.
SLACK = 4

#: Letters of scripts written without spaces: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")

_U = np.uint64


def repetitions(recall: float, similarity: float, sampled: int, windows: int) -> int:
    """Samples of each window that hit an item with this probability, if its words agree in the given share.

    windows: how many line up with the shortest item. They overlap, so they count half.
    """
    return ceil(log(1 - recall) / log(1 - similarity**sampled) / max(1.0, windows / 2))


def _samples(count: int, steps: int, sampled: int) -> list[tuple[int, tuple[int, ...]]]:
    """(walk, steps whose outputs are hashed) of each repetition."""
    rng = np.random.default_rng(steps)
    return [(i % WALKS, tuple(sorted(rng.choice(steps, sampled, replace=False).tolist()))) for i in range(count)]


def embed(hashes: np.ndarray, starts: np.ndarray, steps: int, samples: list[tuple[int, tuple[int, ...]]]) -> Iterator[np.ndarray]:
    """For each repetition, the hash of the sampled outputs of the walks that begin at starts."""
    for walk in range(WALKS):
        at, outputs = starts.copy(), []
        for step in range(steps):
            word = hashes[np.minimum(at, len(hashes) - 1)]
            outputs.append(word)
            at += ((word >> _U((walk * steps + step) % 64)) & _U(1)).astype(np.int64)
        for i, (own, chosen) in enumerate(samples):
            if own == walk:
                key = np.full(len(starts), i + 1, dtype=np.uint64)
                for step in chosen:
                    key = key * _U(0x9E3779B97F4A7C15) + outputs[step]
                yield mix(key)


def _letters(words: Words) -> tuple[Words, np.ndarray]:
    """Each text as one word without what stands between its words, and where each of its bytes was."""
    place = np.flatnonzero(~NO_PUNCTUATION[words.data])
    offsets = np.searchsorted(place, words.offsets).astype(np.int64)
    joined = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(words.data[place])])
    return words_of(joined, lower=True, parts=np.zeros(256, bool)), place


def _table(keys: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    return keys[order], items[order]


def _equal(table: tuple[np.ndarray, np.ndarray], asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index in asked, item) of every key of the table that is asked for."""
    keys, items = table
    low, high = (np.searchsorted(keys, asked, side=side) for side in ("left", "right"))
    count = high - low
    return np.repeat(np.arange(len(asked)), count), items[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]


class _Index:
    """The hashed windows of a block of items, by number of steps, and its short items as a whole."""

    def __init__(self, texts: list[str], recall: float, similarity: float, least_words: int, short_items: bool = False):
        words = words_of(pa.array(texts, pa.string()), lower=True, parts=NO_PUNCTUATION)
        self.items = [words.hashes[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        self.vocabulary = [set(item) for item in self.items]
        self.masks: dict[int, dict[int, int]] = {}
        self.tables = []
        for (low, stride, steps, sampled), above in zip(CLASSES, (np.inf, *(c[0] for c in CLASSES)), strict=False):
            chosen = [i for i, item in enumerate(self.items) if max(low, least_words) <= len(item) < above]
            if not chosen:
                continue
            samples = _samples(repetitions(recall, similarity, sampled, (max(low, least_words) - steps) // stride + 1), steps, sampled)
            places = [(i, k) for i in chosen for k in range(max(1, len(self.items[i]) - steps + 1))]
            of, offset = np.array(places, dtype=np.int64).T
            keys = np.concatenate(list(embed(words.hashes, words.first[of] + offset, steps, samples)))
            order = np.argsort(keys, kind="stable")
            seen = np.zeros(1 << 22, bool)
            seen[keys >> _U(42)] = True
            self.tables.append((stride, steps, samples, keys[order], np.tile(of, len(samples))[order], np.tile(offset, len(samples))[order], seen))
        short = (words.counts > 0) & (words.counts < least_words) & short_items
        unspaced = short & np.array([bool(UNSPACED.search(text)) for text in texts], bool)
        self.runs = {}
        for n in np.unique(words.counts[short & ~unspaced]).tolist():
            chosen = np.flatnonzero(short & ~unspaced & (words.counts == n))
            self.runs[n] = _table(words.windows(n)[0][words.first[chosen]], chosen)
        # Items without spaces are found by their first 1, 2, 4, 8 ... bytes, as many as they have, and then compared whole.
        self.heads = {}
        if unspaced.any():
            letters, _ = _letters(words)
            self.lengths = np.diff(letters.offsets)
            self.whole = letters.hash_bytes(letters.offsets[:-1], letters.offsets[1:])
            heads = np.array([1 << int(n).bit_length() >> 1 for n in self.lengths])
            for n in np.unique(heads[unspaced]).tolist():
                chosen = np.flatnonzero(unspaced & (heads == n))
                self.heads[n] = _table(letters.hash_bytes(letters.offsets[chosen], letters.offsets[chosen] + n), chosen)

    def copies(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """(text, item, word of the text where it ends) of every exact copy of a short item."""
        for n, table in self.runs.items():
            hashes, whole = words.windows(n)
            starts = np.flatnonzero(whole)
            at, items = _equal(table, hashes[starts])
            texts = words.text_of[starts[at]]
            yield from zip(texts.tolist(), items.tolist(), (starts[at] + n - words.first[texts]).tolist(), strict=True)
        if not self.heads or not len(words.hashes):
            return
        letters, place = _letters(words)
        stops = np.repeat(letters.offsets[1:], np.diff(letters.offsets))
        begins = np.flatnonzero((letters.data & 0xC0) != 0x80)
        for n, table in self.heads.items():
            starts = begins[begins + n <= stops[begins]]
            at, items = _equal(table, letters.hash_bytes(starts, starts + n))
            starts = starts[at]
            fits = starts + self.lengths[items] <= stops[starts]
            starts, items = starts[fits], items[fits]
            ends = starts + self.lengths[items]
            same = letters.hash_bytes(starts, ends) == self.whole[items]
            texts = np.searchsorted(letters.offsets, starts[same], side="right") - 1
            last = np.searchsorted(words.starts, place[ends[same] - 1], side="right")
            yield from zip(texts.tolist(), items[same].tolist(), (last - words.first[texts]).tolist(), strict=True)

    def candidates(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """(text, item, word where the item would start) of every hit, each once."""
        place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], words.counts)
        found = []
        for stride, steps, samples, keys, items, offsets, seen in self.tables:
            starts = np.flatnonzero(place % stride == 0)
            texts = words.text_of[starts]
            for asked in embed(words.hashes, starts, steps, samples):
                hit = np.flatnonzero(seen[asked >> _U(42)])
                low, high = (np.searchsorted(keys, asked[hit], side=side) for side in ("left", "right"))
                count = high - low
                hit, entry = np.repeat(hit, count), np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                found.append(np.stack([texts[hit], items[entry], (starts[hit] - offsets[entry]) // SLACK * SLACK]))
        if found:
            yield from map(tuple, np.unique(np.concatenate(found, axis=1), axis=1).T.tolist())

    def distance(self, item: int, words: list[int]) -> tuple[int, int]:
        """Fewest word edits that turn the item into some part of words, and where the part ends (bit-parallel)."""
        if item not in self.masks:
            masks: dict[int, int] = defaultdict(int)
            for k, word in enumerate(self.items[item]):
                masks[word] |= 1 << k
            self.masks[item] = dict(masks)
        masks, size = self.masks[item], len(self.items[item])
        full, top = (1 << size) - 1, 1 << (size - 1)
        up, down, score, best = full, 0, size, (size, 0)
        for k, word in enumerate(words):
            same = masks.get(word, 0)
            vertical = same | down
            across = (((same & up) + up) ^ up) | same
            plus, minus = (down | ~(across | up)) & full, up & across
            score += bool(plus & top) - bool(minus & top)
            plus, minus = (plus << 1) & full, (minus << 1) & full
            up, down = (minus | ~(vertical | plus)) & full, plus & vertical
            if score < best[0]:
                best = score, k + 1
        return best


def benchmark_matches(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text: str = "text", item_id: str = "item_id",
    item_text: str = "text", similarity: float = 0.75, recall: float = 0.99, least_words: int = 8, short_items: bool = False,
) -> DataFrame:
    """(id_column, item_id, item_words, edits, end_word) for every document that holds a benchmark item.

    An item of n words is held if at most (1 - similarity) * n word edits turn
    it into a part of the document; end_word is where the closest such part
    ends. Case and punctuation do not count. Items of fewer than least_words
    words can occur by chance; with short_items their exact copies count too,
    and those in a script without spaces are compared letter by letter, wherever
    words begin. recall is the chance of
    hitting a copy with as many edits as allowed; unedited copies are always
    found. Items are taken in blocks of bounded size, each against all rows.
    Null and empty texts match nothing; repeated rows and items give a row
    each; other columns play no part. Empty tables give an empty result.
    """
    chosen = items.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).where("text is not null")
    size = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    narrow = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    schema = f"id {docs.schema[id_column].dataType.simpleString()}, item {items.schema[item_id].dataType.simpleString()}, item_words int, edits int, end_word bigint"
    out = None
    for block in range(blocks):
        rows = chosen.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        found = narrow.mapInArrow(_finder([r[0] for r in rows], [r[1] for r in rows], recall, similarity, least_words, short_items), schema)
        out = found if out is None else out.unionByName(found)
    return out.withColumnsRenamed({"id": id_column, "item": "item_id"})


def _finder(ids: list, texts: list[str], recall: float, similarity: float, least_words: int, short_items: bool):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Index(texts, recall, similarity, least_words, short_items)
        for batch in batches:
            for part in slices(batch):
                words = words_of(part["text"], lower=True, parts=NO_PUNCTUATION)
                best: dict[tuple[int, int], tuple[int, int]] = {}
                for row, item, end in index.copies(words):
                    best[row, item] = min(best.get((row, item), (0, end)), (0, end))
                for row, item, start in index.candidates(words):
                    size = len(index.items[item])
                    allowed = int((1 - similarity) * size + 1e-9)
                    if best.get((row, item), (1,))[0] == 0:
                        continue
                    first, last = int(words.first[row]), int(words.first[row + 1])
                    low = max(first, start - allowed - SLACK)
                    near = words.hashes[low : min(last, start + size + allowed + 2 * SLACK)].tolist()
                    if len(index.vocabulary[item].difference(near)) > allowed:  # each missing word takes an edit
                        continue
                    edits, end = index.distance(item, near)
                    if edits <= allowed:
                        best[row, item] = min(best.get((row, item), (size, 0)), (edits, low + end - first))
                if best:
                    keys = sorted(best)
                    yield pa.RecordBatch.from_arrays(
                        [
                            part["id"].take(pa.array([row for row, _ in keys])),
                            pa.array([ids[item] for _, item in keys]),
                            pa.array([len(index.items[item]) for _, item in keys], pa.int32()),
                            pa.array([best[k][0] for k in keys], pa.int32()),
                            pa.array([best[k][1] for k in keys], pa.int64()),
                        ],
                        ["id", "item", "item_words", "edits", "end_word"],
                    )

    return find


def document_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document and benchmark item that it holds."""
    docs, items = (spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return benchmark_matches(docs, items, short_items=True)
