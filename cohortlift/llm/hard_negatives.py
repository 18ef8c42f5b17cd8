"""Hard negatives for contrastive training: near vectors that carry another label.

A row's vector is close to an anchor if their inner product is high. The search
is exact. Each task holds a region of rows by dimension and passes anchors over
it. An anchor reads the dimensions in descending order of its own components, so
most of a score is known early. What the dimensions still to come can add lies
between bounds from their smallest and largest values in the region; rows that
cannot make the result any more are dropped from the candidates.

Work grows with anchors times rows, as every pair may matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that a task holds at once, and the least that are worth a region of their own.
REGION_ROWS = 1 << 17
LEAST_ROWS = 1 << 11

#: Scaled components beyond this could overflow a score.
LARGEST = 1 << 28

#: Dimensions read between two looks at the candidates.
STEP = 8

_ROW = "region int, dims int, anchor boolean, id bigint, label bigint, vector array<int>, positives array<bigint>, scores array<bigint>"


def integer_vectors(vectors: DataFrame, id_column: str, label: str, vector: str, scale: int) -> DataFrame:
    """(id, label, vector) of the usable rows, each component times scale and rounded down."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    return vectors.where(F.col(id_column).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0) & usable).select(
        F.col(id_column).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), scaled.cast("array<int>").alias("vector")
    )


class Region:
    """Rows of one region by dimension, those of a label side by side."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        # Rows arrive ordered by id, so repeated ids lie together; the first counts.
        new = np.append(True, ids[1:] != ids[:-1])[: len(ids)]
        order = np.flatnonzero(new)
        order = order[np.argsort(labels[order], kind="stable")]
        self.ids, self.labels = ids[order], labels[order]
        # Sums of products stay exact in floating point below 2 ** 53.
        top = max(1, int(np.abs(vectors).max(initial=0)))
        self.most = (1 << 53) // (top * vectors.shape[1])
        self.columns = np.ascontiguousarray(vectors[order].T, dtype=np.float64)
        self.exact: np.ndarray | None = None
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, keep) -> tuple[np.ndarray, np.ndarray]:
        """The rows that keep leaves, and their scores.

        keep(partial, low, high) says which candidates can still matter, given
        that the rest of their score lies between low and high.
        """
        columns, low, high = self.columns, self.low, self.high
        if np.abs(anchor).max() > self.most:
            if self.exact is None:
                self.exact = columns.astype(np.int64)
            columns, low, high = self.exact, low.astype(np.int64), high.astype(np.int64)
        anchor = anchor.astype(columns.dtype)
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(np.stack([anchor * low, anchor * high]), axis=0)[:, order]
        rest = np.concatenate([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1), ends.dtype)], axis=1)
        partial = np.zeros(len(rows), columns.dtype)
        for start in range(0, len(order), STEP):
            if not len(rows):
                break
            read = order[start : start + STEP]
            partial = partial + anchor[read] @ columns[read[:, None], rows]
            alive = keep(partial, *rest[:, min(start + STEP, len(order))])
            if not alive.all():
                rows, partial = rows[alive], partial[alive]
        return rows, partial.astype(np.int64)

    def best(self, rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        """The k highest scores, of equal ones those with the smaller ids."""
        return np.lexsort((self.ids[rows], -scores))[:k]

    def nearest(self, own: int, label: int, anchor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k closest other rows with the anchor's label."""
        rows = np.arange(*np.searchsorted(self.labels, [label, label + 1]))
        rows = rows[self.ids[rows] != own]

        def keep(partial: np.ndarray, low: float, high: float) -> np.ndarray:
            if len(partial) <= k:
                return np.ones(len(partial), bool)
            return partial + high >= np.partition(partial, -k)[-k] + low

        rows, scores = self.scan(anchor, rows, keep)
        first = self.best(rows, scores, k)
        return self.ids[rows[first]], scores[first]

    def inside(self, label: int, anchor: np.ndarray, windows: list[tuple[int, int]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, ids and scores of the k closest rows of other labels in it."""
        a, b = np.searchsorted(self.labels, [label, label + 1])
        rows = np.concatenate([np.arange(a), np.arange(b, len(self.labels))])

        def keep(partial: np.ndarray, low: float, high: float) -> np.ndarray:
            alive = np.zeros(len(partial), bool)
            for least, most in windows:
                possible = (partial + high >= least) & (partial + low <= most)
                certain = partial[(partial + low >= least) & (partial + high <= most)]
                if len(certain) > k:
                    possible &= partial + high >= np.partition(certain, -k)[-k] + low
                alive |= possible
            return alive

        rows, scores = self.scan(anchor, rows, keep)
        for least, most in windows:
            fits = np.flatnonzero((scores >= least) & (scores <= most))
            first = fits[self.best(rows[fits], scores[fits], k)]
            yield self.ids[rows[first]], scores[first]


def _search(rows: DataFrame, anchors: DataFrame, regions: int, find, columns: str) -> DataFrame:
    """What find(region, anchor row) yields for every anchor and every region of rows.

    Anchors travel to all regions, rows to one. A region's rows come first in its task, so
    anchors pass by one after the other and are never held.
    """
    stored = rows.select(
        F.pmod(F.xxhash64("id"), F.lit(regions)).cast("int").alias("region"), F.size("vector").alias("dims"), F.lit(False).alias("anchor"),
        "id", "label", "vector", F.lit(None).cast("array<bigint>").alias("positives"), F.lit(None).cast("array<bigint>").alias("scores"),
    )
    passing = anchors.select(
        F.explode(F.sequence(F.lit(0), F.lit(regions - 1))).alias("region"), F.size("vector").alias("dims"), F.lit(True).alias("anchor"),
        "id", "label", "vector", "positives", "scores",
    )
    together = stored.unionByName(passing).repartitionById(regions, "region")
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, parts, region = None, [], None
        for batch in batches:
            key = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("region", "dims", "anchor")])
            cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
            for start, stop in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                if stop == start:
                    continue
                place, piece = tuple(key[:2, start]), batch.slice(start, stop - start)
                ids, labels = piece["id"].to_numpy(), piece["label"].to_numpy()
                vectors = piece["vector"].flatten().to_numpy().reshape(len(ids), -1)
                if place != held:
                    held, parts, region = place, [], None
                if not key[2, start]:
                    parts.append((ids, labels, vectors))
                    continue
                if region is None and parts:
                    region, parts = Region(*map(np.concatenate, zip(*parts, strict=True))), []
                if region is None:
                    continue
                details = zip(piece["positives"].to_pylist(), piece["scores"].to_pylist(), strict=True)
                found = [x for row in zip(ids, labels, vectors.astype(np.int64), details, strict=True) for x in find(region, *row)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*found, strict=True)], names)

    return together.sortWithinPartitions("region", "dims", "anchor", "id", "label", "vector").mapInArrow(run, columns)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id", label: str = "label", vector: str = "embedding",
    positives: int = 5, negatives: int = 10, share: tuple[int, int] = (30, 90), scale: int = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every row that is_anchor selects.

    An anchor's positives are the closest other rows of its label. For each of
    them come the closest rows of other labels whose score is between share[0]
    and share[1] percent of the positive's: near enough to be hard, yet not so
    near that the label may be wrong. Scores are inner products of whole
    numbers, each component times scale and rounded down; equal scores are
    ordered by id.

    Rows with a null id, label, vector or component take no part, nor do empty
    vectors and those with a component that is not finite or, scaled, reaches
    2 ** 28. Vectors of different lengths are not compared. Of rows that repeat
    an id, the one with the smallest label and vector counts. An anchor without
    positives or negatives gives no row, and so does an empty table. Other
    columns play no part.
    """
    rows = integer_vectors(vectors, id_column, label, vector, scale)
    first = F.min(F.struct("label", "vector")).alias("first")
    anchors = integer_vectors(vectors.where(is_anchor), id_column, label, vector, scale).groupBy("id").agg(first).select("id", "first.*")
    count, cores = rows.count(), vectors.sparkSession.sparkContext.defaultParallelism
    regions = max(1, -(-count // REGION_ROWS), min(cores, -(-count // LEAST_ROWS)))
    none = F.lit(None).cast("array<bigint>")

    def same_label(region: Region, own: int, kind: int, anchor: np.ndarray, _) -> Iterator[tuple[np.ndarray, ...]]:
        ids, scores = region.nearest(own, kind, anchor, positives)
        yield np.full(len(ids), own), ids, scores

    near = _search(rows, anchors.select("*", none.alias("positives"), none.alias("scores")), regions, same_label, "anchor bigint, positive bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "positive"))
    chosen = near.withColumn("place", place).where(F.col("place") <= positives).groupBy(F.col("anchor").alias("id")).agg(
        F.collect_list("positive").alias("positives"), F.collect_list("score").alias("scores")
    )

    def other_label(region: Region, own: int, kind: int, anchor: np.ndarray, chosen: tuple[list, list]) -> Iterator[tuple[np.ndarray, ...]]:
        windows = [(-(-share[0] * score // 100), share[1] * score // 100) for score in chosen[1]]
        for positive, score, (ids, scores) in zip(*chosen, region.inside(kind, anchor, windows, negatives), strict=True):
            yield np.full(len(ids), own), np.full(len(ids), positive), np.full(len(ids), score), ids, scores

    found = _search(
        rows, anchors.join(chosen, "id"), regions, other_label,
        "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint",
    )
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
