"""Mixing sources to target weights along a low-discrepancy schedule.

The mix is a sequence of slots of equally many words. Multiples of the golden
ratio, modulo one, fall evenly on the line from 0 to 1; mapped through the
sources' cumulative targets they give every stretch of slots the target
mixture, not just the whole. The slots of a source are ranked, and take the
blocks of its shuffled words in turn, starting over when all are used.

A source with a small target would get few such blocks, or none. Small sources
are therefore mixed by schedules of their own, with smaller blocks, which run
alongside the first from its start to its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.llm.ranks import group_key, running_total, shuffled_position
from cohortlift.llm.words import slices, words_of
from cohortlift.plans.storage import materialize

#: Turns of one schedule, about.
SLOTS = 400_000

#: Turns that every source of a schedule has, about and at least, unless its blocks are single words. A target is met to half a block.
LEAST_TURNS = 1_000

_GOLDEN = 0x9E3779B97F4A7C15


def capped_targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Words to take from each source: share times all words by weight, none above most times its size.

    What a source cannot take goes to the others by weight, until none is above.
    """
    targets, left = [0.0] * len(sizes), share * sum(sizes)
    free = [i for i, size in enumerate(sizes) if size and weights[i] > 0]
    while free:
        total = sum(weights[i] for i in free)
        full = [i for i in free if left * weights[i] / total >= most * sizes[i]]
        for i in full or free:
            targets[i] = most * sizes[i] if full else left * weights[i] / total
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free = [i for i in free if i not in full]
    return targets


@dataclass
class Schedule:
    """sources: their numbers; block: words of each turn; turns: how many each source has."""

    sources: list[int]
    block: int
    turns: list[int]

    def bounds(self) -> np.ndarray:
        """Where on the line from 0 to 1 each source but the first begins, so that it gets exactly its turns."""
        points = np.append(np.sort(golden_points(np.arange(sum(self.turns)))), np.inf)
        return points[np.cumsum(self.turns)[:-1]]


def golden_points(turns: np.ndarray) -> np.ndarray:
    """The place of each turn on the line from 0 to 1."""
    return ((turns.astype(np.uint64) + np.uint64(1)) * np.uint64(_GOLDEN) >> np.uint64(11)) / float(1 << 53)


def schedules(sizes: list[int], targets: list[float], slots: int = SLOTS) -> list[Schedule]:
    """The sources that have a target, largest first, on as few schedules as give each of them enough turns."""
    groups, total = [], 0.0
    for i in sorted((i for i, target in enumerate(targets) if target > 0), key=lambda i: -targets[i]):
        total += targets[i]
        if not groups or (total >= 2 * slots and targets[i] * slots < LEAST_TURNS * total):
            groups.append([])
            total = targets[i]
        groups[-1].append(i)
    out = []
    for group in groups:
        block, turns = max(1, int(sum(targets[i] for i in group) / slots)), []
        for i in group:
            # The last block of a source is shorter, so whole rounds are counted apart.
            rounds, rest = divmod(targets[i], sizes[i])
            turns.append(int(rounds) * -(-sizes[i] // block) + round(rest / block))
        out.append(Schedule(group, block, turns))
    return out


@dataclass
class Mix:
    """docs: (key, size, source_size, target, start) of each row. pieces: the mix, as (slot, key, first_word, end_word)."""

    docs: DataFrame
    pieces: DataFrame


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with size, their number of words, in place of the text."""
    others = [c for c in docs.columns if c not in (text, "size")]
    schema = docs.select(*others, F.lit(0).cast("bigint").alias("size")).schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                sizes = pa.array(words_of(part[text]).counts, pa.int64())
                yield pa.RecordBatch.from_arrays([*(part[c] for c in others), sizes], [*others, "size"])

    return docs.select(*others, text).mapInArrow(count, schema)


def cyclic_weights(sources: list[str | None], cycle: tuple[float, ...] = (3, 1, 2)) -> list[float]:
    """Weights for sources in code point order, null last, repeating the cycle."""
    return [cycle[i % len(cycle)] for i in range(len(sources))]


def mixed(
    docs: DataFrame, weights=cyclic_weights, share: float = 1.5, most: float = 2.0, id_column: str = "doc_id",
    text: str = "text", source: str = "source", seed: int = 0, slots: int = SLOTS, carried: tuple[str, ...] = (),
) -> Mix:
    """The mix of docs: which words of which documents stand in each slot.

    weights takes the sorted list of sources and gives one weight each; the
    list is as long as that configuration, and is the only thing collected.
    The mix has share times all words; no source, and so no document, is taken
    more than most times (a whole number). Null and empty texts have no words
    and are never taken; a null source is a source of its own; repeated rows
    are taken like others, and so are rows without id. An empty table gives an
    empty mix. docs carries the id and source columns, and those named in carried.
    """
    narrow = docs.select(F.col(id_column).alias("id"), F.col(source).cast("string").alias("source"), F.col(text).alias("text"), *carried)
    # Rows without id are placed by their text, or they would all meet in one place.
    placed = narrow.withColumn("__place", shuffled_position(seed, "id", F.when(F.col("id").isNull(), F.col("text"))))
    counted = materialize(word_counts(placed).withColumn("__source", group_key("source")), "sizes")
    found = counted.groupBy("source").agg(F.sum("size"), F.count("*")).collect()
    found.sort(key=lambda r: (r[0] is None, r[0] or ""))
    rows, sizes = sum(r[2] for r in found), [r[1] for r in found]
    targets = capped_targets(sizes, weights([r[0] for r in found]), share, most)
    plan = schedules(sizes, targets, slots)
    turns = {i: (s.block, n) for s in plan for i, n in zip(s.sources, s.turns, strict=True)}
    spark = docs.sparkSession
    names = []
    for i, (r, size, target) in enumerate(zip(found, sizes, targets, strict=True)):
        width, own = turns.get(i, (1, 0))
        blocks = -(-size // width)
        names.append(("" if r[0] is None else f"={r[0]}", i, size, float(target), width, blocks, min(own, blocks)))
    names = spark.createDataFrame(names, "__source string, of int, source_size bigint, target double, width bigint, blocks bigint, used bigint")
    placed = running_total(counted, ["__source"], "__place", ["__place", "id", "size"], F.col("size"), "start", rows)
    placed = materialize(placed.join(F.broadcast(names), "__source").withColumn("key", F.struct("of", "start", (F.col("size") == 0).alias("none"))), "placed")
    # The schedules, one after the other: turn -> source -> the source's next block.
    counts = np.array([sum(s.turns) for s in plan], dtype=np.int64)
    ends, bounds, members = np.cumsum(counts), [s.bounds() for s in plan], [np.array(s.sources, np.int32) for s in plan]

    def to_source(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turn = batch["id"].to_numpy()
            which = np.searchsorted(ends, turn, side="right")
            own = turn - (ends - counts)[which]
            of, points = np.zeros(len(turn), np.int32), golden_points(own)
            for k in np.unique(which):
                here = which == k
                of[here] = members[k][np.searchsorted(bounds[k], points[here], side="right")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(turn), pa.array(own * counts[0] // counts[which]), pa.array(of), pa.array(own / counts[which])], ["turn", "slot", "of", "__at"]
            )

    count = int(counts.sum())
    schedule = spark.range(count).mapInArrow(to_source, "turn bigint, slot bigint, of int, __at double")
    ranked = running_total(schedule, ["of"], "__at", ["turn"], F.lit(1), "rank", count)
    blocks = ranked.join(F.broadcast(names.select("of", "blocks")), "of").select("slot", "of", (F.col("rank") % F.col("blocks")).alias("block"))
    pieces = placed.where("size > 0 and start div width < used").select(
        "key", "of", "start", "size", "width", F.explode(F.expr("sequence(start div width, least((start + size - 1) div width, used - 1))")).alias("block")
    )
    pieces = pieces.join(blocks, ["of", "block"]).select(
        "slot", "key",
        (F.greatest("start", F.col("block") * F.col("width")) - F.col("start")).alias("first_word"),
        (F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * F.col("width")) - F.col("start")).alias("end_word"),
    )
    return Mix(placed.select("key", F.col("id").alias(id_column), F.col("source").alias(source), "size", "source_size", "target", "start", *carried), pieces)


def words_taken(mix: Mix) -> DataFrame:
    """mix.docs with taken: how many of each row's words the mix has, repeats counted."""
    taken = mix.pieces.groupBy("key").agg(F.sum(F.col("end_word") - F.col("first_word")).alias("taken"))
    return mix.docs.join(taken, "key", "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("bigint"))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    taken = words_taken(mixed(spark.read.parquet(f"{source_dir}/documents.parquet")))
    return taken.select("doc_id", "size", "source_size", "target", "taken")
