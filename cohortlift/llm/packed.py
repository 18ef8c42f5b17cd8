"""Finding hashes that several keys hold, over far more hashes than rows could carry.

A row for every hash would cost more than the work itself. Here the hashes of
many keys travel in one row for each bucket of hash values, a few bytes each,
and NumPy compares them there. Hashes that a map task already finds under
several keys are settled at once: one copy goes to the bucket for the other
tasks to see, so a hash that a third of all keys hold costs its bucket one
entry for each task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Hashes that one reducing task holds at once.
BUCKET_HASHES = 2_000_000

_U = np.uint64
_ROWS = "bucket int, keys binary, sizes binary, counts binary, hashes binary"
_MARKER = np.iinfo(np.int64).min


@dataclass
class Hashes:
    """hashes[i] belongs to keys[of[i]], once for each pair; sizes says how many hashes a key has in all."""

    keys: np.ndarray
    sizes: np.ndarray
    of: np.ndarray
    hashes: np.ndarray


def bucket_count(spark: SparkSession, hashes: int) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-hashes // BUCKET_HASHES))


def _pack(buckets: np.ndarray, found: Hashes, width: int) -> pa.RecordBatch:
    """A row for each bucket, holding its hashes key by key; buckets: of each hash."""
    order = np.lexsort((found.of, buckets))
    buckets, of, hashes = buckets[order], found.of[order], found.hashes[order]
    new = np.append(True, (buckets[1:] != buckets[:-1]) | (of[1:] != of[:-1]))[: len(of)]
    runs = np.flatnonzero(new)
    counts = np.diff(np.append(runs, len(of))).astype(np.int32)
    keys, sizes = found.keys[of[runs]], found.sizes[of[runs]].astype(np.int32)
    names, first = np.unique(buckets[runs], return_index=True)
    ends = np.append(runs, len(of))
    data = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    rows = [
        (keys[a:b].tobytes(), sizes[a:b].tobytes(), counts[a:b].tobytes(), data[ends[a] : ends[b]].tobytes())
        for a, b in zip(first, np.append(first, len(runs))[1:], strict=True)
    ]
    columns = list(zip(*rows, strict=True)) or [()] * 4
    return pa.RecordBatch.from_arrays(
        [pa.array(names, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)],
        ["bucket", "keys", "sizes", "counts", "hashes"],
    )


def _unpack(table: pa.Table, width: int) -> Hashes:
    read = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    narrow = read("hashes", np.uint8).reshape(-1, width)
    hashes = np.zeros((len(narrow), 8), np.uint8)
    hashes[:, :width] = narrow
    counts = read("counts", np.int32)
    return Hashes(read("keys", np.int64), read("sizes", np.int32), np.repeat(np.arange(len(counts)), counts), hashes.view("<u8")[:, 0])


def _runs(values: np.ndarray) -> np.ndarray:
    """Whether each of the sorted values is the first of its kind."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _exchange(
    frame: DataFrame, hashed: Callable[[pa.RecordBatch], Iterator[Hashes]], buckets: int, enough: tuple[int, int],
    width: int, later: bool,
) -> DataFrame:
    part, whole = enough

    def settled(found: Hashes, order: np.ndarray) -> np.ndarray:
        """Which of the ordered hashes are already known to belong to the result."""
        first, keys = _runs(found.hashes[order]), found.keys[found.of[order]]
        starts = np.flatnonzero(first)
        run = np.cumsum(first) - 1
        if later:
            return keys > keys[starts][run]
        return (keys[starts] != keys[np.append(starts, len(keys))[1:] - 1])[run]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in hashed(batch):
                if not len(found.hashes):
                    continue
                order = np.lexsort((found.keys[found.of], found.hashes))
                known = settled(found, order)
                of, hashes = found.of[order], found.hashes[order]
                marker = known & _runs(hashes) & (not later)
                own = buckets + (found.keys[of[known]].view(np.uint64) % _U(buckets)).astype(np.int64)
                home = (hashes % _U(buckets)).astype(np.int64)
                yield _pack(
                    np.concatenate([home[~known], home[marker], own]),
                    Hashes(
                        np.append(found.keys, _MARKER), np.append(found.sizes, 0),
                        np.concatenate([of[~known], np.full(marker.sum(), len(found.keys)), of[known]]),
                        np.concatenate([hashes[~known], hashes[marker], hashes[known]]),
                    ),
                    width,
                )

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        found = _unpack(table, width)
        if key[0].as_py() < buckets:
            order = np.lexsort((found.keys[found.of], found.hashes))
            order = order[settled(found, order)]
            order = order[found.keys[found.of[order]] != _MARKER]
            found = Hashes(found.keys, found.sizes, found.of[order], found.hashes[order])
        home = (found.keys[found.of].view(np.uint64) % _U(buckets)).astype(np.int64)
        return pa.Table.from_batches([_pack(home, found, width)])

    def by_key(table: pa.Table) -> pa.Table:
        found = _unpack(table, width)
        order = np.lexsort((found.hashes, found.keys[found.of]))
        keys, hashes, sizes = found.keys[found.of][order], found.hashes[order], found.sizes[found.of][order]
        new = _runs(keys) | _runs(hashes)
        keys, hashes, sizes = keys[new], hashes[new], sizes[new]
        names, first, counts = np.unique(keys, return_index=True, return_counts=True)
        total = sizes[first].astype(np.int64)
        kept = whole * counts >= part * total
        offsets = np.append(0, np.cumsum(counts[kept])).astype(np.int32)
        return pa.table({
            "key": pa.array(names[kept]), "n": pa.array(total[kept]),
            "shared": pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes[np.repeat(kept, counts)].view(np.int64))),
        })

    return (
        frame.mapInArrow(spread, _ROWS)
        .groupBy("bucket").applyInArrow(compare, _ROWS)
        .groupBy("bucket").applyInArrow(by_key, "key bigint, n bigint, shared array<bigint>")
    )


def shared_hashes(
    frame: DataFrame, hashed: Callable[[pa.RecordBatch], Iterator[Hashes]], buckets: int, enough: tuple[int, int] = (0, 1)
) -> DataFrame:
    """(key, n, shared): each key's hashes that another key holds too, where they are at least enough of all it has.

    Hashes have 48 bits. n is the size that came with the key.
    """
    return _exchange(frame, hashed, buckets, enough, 6, later=False)


def hashes_seen_earlier(frame: DataFrame, hashed: Callable[[pa.RecordBatch], Iterator[Hashes]], buckets: int) -> DataFrame:
    """(key, n, shared): each key's 64-bit hashes that a smaller key holds too."""
    return _exchange(frame, hashed, buckets, (0, 1), 8, later=True)
