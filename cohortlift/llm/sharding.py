"""Shards that each hold the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.llm.ranks import group_key, running_total, shuffled_position


def interleaved_shards(
    docs: DataFrame, shards: int = 8, id_column: str = "doc_id", source: str = "source", seed: int = 0
) -> DataFrame:
    """docs with shard (from 0) and slot, the row's place in its shard (from 0, without gaps).

    Rows are shuffled within their source, which gives each a fractional rank:
    its place over the source's size. Sorted by that, every stretch of rows has
    the same mixture of sources, so equal cuts give shards that match it. Shard
    sizes differ by one row at most, and a source's share of a shard by about
    one row for each cut. The order depends on the seed and the ids only; rows
    without id are placed by their contents.

    A null source is a source of its own. Repeated rows each get a slot of
    their own. An empty table gives an empty result. Columns named shard or slot are
    replaced; all others are kept.
    """
    rows = docs.count()
    keyed = docs.withColumn("__source", group_key(source)).withColumn(
        "__place", shuffled_position(seed, id_column, F.when(F.col(id_column).isNull(), F.xxhash64(*docs.columns)))
    )
    order = ["__place", id_column]
    ranked = running_total(keyed, ["__source"], "__place", order, F.lit(1), "__rank", rows)
    sizes = keyed.groupBy("__source").agg(F.count("*").alias("__size"))
    spread = ranked.join(sizes, "__source").withColumn("__share", (F.col("__rank") + 0.5) / F.col("__size"))
    placed = running_total(spread, [], "__share", ["__share", "__source", *order], F.lit(1), "__at", rows)
    return (
        placed.withColumn("shard", F.expr(f"cast(__at * {shards} div {max(rows, 1)} as int)"))
        .withColumn("slot", F.col("__at") - F.expr(f"(cast(shard as bigint) * {rows} + {shards - 1}) div {shards}"))
        .drop("__source", "__place", "__rank", "__size", "__share", "__at")
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text; shards have equal row counts."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select(
        "doc_id", "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return interleaved_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
