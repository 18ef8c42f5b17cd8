"""Exact Jaccard self-join of documents on word n-grams, with set-relation skipping.

Only shingles found in two different sets can add to an intersection, so each
set is first reduced to its shared shingles. A set that keeps fewer than
``similarity`` of its shingles has no partner and leaves. The rest are indexed
by their rarest shingles, as many as any partner must share one of.

Two kinds of work are skipped without losing a link:

* Blocks of an index list. A list is cut by set size, and an entry tells from
  its position how many shingles can still match. Blocks and entries that
  cannot reach the similarity are not paired.
* Answers that follow from known ones. In each list the set with the fewest
  shingles of its own is compared with the others first. Sets linked to it are
  in one component and need no comparison with each other. For the rest, the
  overlaps with that common set bound the overlap of a pair, which often
  decides it; only undecided pairs are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.llm.components import connected
from cohortlift.llm.packed import Hashes, bucket_count, shared_hashes
from cohortlift.llm.words import mix, shingle_sets, slices, words_of
from cohortlift.plans.storage import materialize

_U = np.uint64


def _sets_of(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Size and key of each text's shingle set; then the shingles' text and hash."""
    text, hashes = shingle_sets(words_of(texts, lower=True), n)
    sizes = np.bincount(text, minlength=len(texts))
    filled = sizes > 0
    keys = np.zeros(len(texts), dtype=np.uint64)
    if len(hashes):
        begins = (np.cumsum(sizes) - sizes)[filled]
        keys[filled] = mix(np.add.reduceat(mix(hashes + _U(1)), begins) + sizes[filled].astype(np.uint64))
    return sizes, keys.view(np.int64), text, hashes


def set_keys(docs: DataFrame, id_column: str, text: str, n: int) -> DataFrame:
    """(id, n_shingles, set_key) of each document; equal sets have equal keys, an empty set has null."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                sizes, keys, _, _ = _sets_of(part[text], n)
                yield pa.RecordBatch.from_arrays(
                    [part[id_column], pa.array(sizes, pa.int64()), pa.array(keys, mask=sizes == 0)],
                    ["id", "n_shingles", "set_key"],
                )

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text).mapInArrow(keyed, f"id {kind}, n_shingles bigint, set_key bigint")


def shared_shingles(docs: DataFrame, text: str, n: int, buckets: int, similarity: tuple[int, int]) -> DataFrame:
    """(set_key, n, shared): the sets of which enough shingles occur in another set, and those shingles."""

    def hashed(batch: pa.RecordBatch) -> Iterator[Hashes]:
        for piece in slices(batch, text, 1 << 22):
            sizes, keys, of, hashes = _sets_of(piece[text], n)
            _, first = np.unique(keys, return_index=True)  # copies count once
            once = np.zeros(len(keys), bool)
            once[first] = True
            yield Hashes(keys, sizes, of[once[of]], hashes[once[of]])

    return shared_hashes(docs.select(text), hashed, buckets, similarity).withColumnRenamed("key", "set_key")


def _needed(a: Column, b: Column, part: int, whole: int) -> Column:
    """Smallest overlap of two sets of these sizes that reaches the similarity."""
    return F.ceil((a + b) * part / F.lit(whole + part))


def linked_sets(sets: DataFrame, part: int, whole: int) -> DataFrame:
    """(node, root) of all sets that have a partner; sets has set_key, n and shared."""
    tokens = sets.select("set_key", "n", F.explode("shared").alias("token"))
    found = tokens.groupBy("token").agg(F.count("*").alias("found")).where("found > 1")
    least = F.ceil(F.col("n") * part / F.lit(whole))
    ranked = materialize(
        tokens.join(found, "token").groupBy("set_key", "n")
        .agg(F.sort_array(F.collect_list(F.struct("found", "token")))["token"].alias("tokens"))
        .withColumn("m", F.size("tokens")).where(F.col("m") >= least),
        "sets",
    )
    prefix = F.slice("tokens", F.lit(1), (F.col("m") - least + 1).cast("int"))
    # Sizes of partners differ by the factor whole / part at most: they fall into one block or into neighbours.
    block = F.floor(F.log(F.col("n").cast("double")) / float(np.log(whole / part) + 1e-9))
    lists = materialize(
        ranked.select("set_key", "n", "m", block.alias("block"), F.posexplode(prefix).alias("pos", "token")), "lists"
    )
    entry = F.struct((1 - F.col("m") / F.col("n")).alias("own"), "set_key", "n", "m", "pos")
    heads = lists.groupBy("token").agg(F.min(entry).alias("head"), F.count("*").alias("k")).where("k > 1").drop("k")

    def can_match(a: str, b: str) -> Column:
        room = F.least(F.expr(f"{a}m - {a}pos"), F.expr(f"{b}m - {b}pos"))
        return room >= _needed(F.expr(f"{a}n"), F.expr(f"{b}n"), part, whole)

    def overlaps(pairs: DataFrame) -> DataFrame:
        side = lambda x: ranked.select(F.col("set_key").alias(x), F.col("n").alias(f"n_{x}"), F.col("tokens").alias(f"tokens_{x}"))
        return pairs.join(side("a"), "a").join(side("b"), "b").select(
            "a", "b", "n_a", "n_b", F.size(F.array_intersect("tokens_a", "tokens_b")).alias("overlap")
        )

    linked = F.col("overlap") >= _needed(F.col("n_a"), F.col("n_b"), part, whole)
    first = materialize(
        overlaps(
            lists.join(heads, "token").where("set_key != head.set_key").where(can_match("", "head."))
            .select(F.col("set_key").alias("a"), F.col("head.set_key").alias("b")).distinct()
        ),
        "compared",
    )
    links = first.where(linked).select("a", "b")
    roots = connected(links)

    known = first.select(F.col("a").alias("set_key"), F.col("b").alias("head"), "overlap", F.col("n_b").alias("n_head"))
    labelled = (
        lists.join(heads.select("token", F.col("head.set_key").alias("head")), "token")
        .join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
        .withColumn("root", F.coalesce("root", "set_key"))
    )
    several = labelled.groupBy("token").agg((F.min("root") != F.max("root")).alias("several")).where("several").select("token")
    rest = materialize(labelled.join(several, "token").join(known, ["set_key", "head"], "left"), "rest")
    side = lambda x: F.struct("set_key", "n", "m", "pos", "root", "head", "overlap", "n_head", "block").alias(x)
    x = rest.select("token", side("x"), F.explode(F.expr("array(block - 1, block, block + 1)")).alias("block"))
    y = rest.select("token", "block", side("y"))
    need = _needed(F.col("x.n"), F.col("y.n"), part, whole)
    most = F.least("x.overlap", "y.overlap") + F.least(F.expr("x.m - x.overlap"), F.expr("y.m - y.overlap"))
    sure = F.expr("x.overlap + y.overlap - x.n_head") >= need
    pairs = (
        x.join(y, ["token", "block"]).where("x.set_key < y.set_key and x.root != y.root").where(can_match("x.", "y."))
        .where(F.coalesce(most >= need, F.lit(True)))
        .groupBy(F.col("x.set_key").alias("a"), F.col("y.set_key").alias("b")).agg(F.max(F.coalesce(sure, F.lit(False))).alias("sure"))
    )
    pairs = materialize(pairs, "pairs")
    more = overlaps(pairs.where("not sure").select("a", "b")).where(linked).select("a", "b")
    return connected(links.unionByName(more).unionByName(pairs.where("sure").select("a", "b")))


def ngram_components(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", n: int = 5, similarity: tuple[int, int] = (3, 4)
) -> DataFrame:
    """(id_column, n_shingles, component_id) of each document.

    Two documents link when the Jaccard similarity of their sets of n-word
    shingles is at least part / whole. component_id is the smallest id that
    links reach, the document's own included. Words are split at ASCII white
    space and A-Z compare as a-z; a text of fewer than n words is one shingle.
    A null or empty text has no shingle and links with nothing. Repeated rows
    stay; a row without id is grouped like others but names no group. An empty
    table gives an empty result. Other columns play no part.
    """
    part, whole = similarity
    keyed = materialize(set_keys(docs, id_column, text, n), "keys")
    total = keyed.agg(F.sum("n_shingles")).first()[0] or 0
    sets = materialize(shared_shingles(docs, text, n, bucket_count(docs.sparkSession, total), similarity), "shared")
    roots = linked_sets(sets, part, whole).select(F.col("node").alias("set_key"), "root")
    smallest = keyed.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("least"), F.count("*").alias("k"))
    named = materialize(smallest.join(roots, "set_key", "left").where("root is not null or k > 1"), "named")
    groups = named.groupBy(F.coalesce("root", "set_key").alias("root")).agg(F.min("least").alias("component_id"))
    named = named.select("set_key", F.coalesce("root", "set_key").alias("root")).join(groups, "root").drop("root")
    return keyed.join(named, "set_key", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate component of every document: five-word shingles, Jaccard similarity of 0.75 or more."""
    return ngram_components(spark.read.parquet(f"{source_dir}/documents.parquet"))
