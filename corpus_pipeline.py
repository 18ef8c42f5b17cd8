"""From crawled documents to shards for training, one written table after the other.

Each stage takes the table that the one before has kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.llm.decontamination import benchmark_matches
from cohortlift.llm.mixing import mixed, words_taken
from cohortlift.llm.ngram_join import ngram_components
from cohortlift.llm.quality_rules import judged
from cohortlift.llm.sharding import interleaved_shards
from cohortlift.plans.storage import materialize


def named(docs: DataFrame) -> DataFrame:
    """docs with a name for each row in __row: ids can be missing or repeat, so its contents are part of it."""
    return docs.withColumn("__row", F.struct("doc_id", F.xxhash64("text", "lang", "source").alias("content")))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    bad = judged(named(docs), "__row").where("not kept").select("__row")
    return named(docs).join(bad, "__row", "left_anti").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates, and one of rows that are all alike."""
    found = materialize(ngram_components(named(docs), "__row"), "groups")
    first = named(docs).join(found.where("component_id != __row").select("__row"), "__row", "left_anti")
    # Rows that are alike have the same name, so those of them that stay are told apart by nothing.
    alike = found.where("n_shingles > 0").groupBy("__row").count().where("count > 1").select("__row")
    single, repeated = (first.join(alike, "__row", how) for how in ("left_anti", "left_semi"))
    return single.unionByName(repeated.dropDuplicates(["__row"])).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = benchmark_matches(named(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "__row", short_items=True)
    return named(docs).join(found.select("__row").distinct(), "__row", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, to the nearest whole document."""
    # Ids can be missing or repeat, so each row gets a key, written once as it would differ when computed again.
    rows = materialize(docs.withColumn("__row", F.monotonically_increasing_id()), "rows")
    taken = words_taken(mixed(rows, carried=("__row",))).where("size > 0")
    times = taken.select("__row", F.round(F.col("taken") / F.col("size")).cast("int").alias("__times"))
    repeated = rows.join(times.where("__times > 0"), "__row").withColumn("__copy", F.explode(F.sequence(F.lit(1), "__times")))
    return repeated.select(docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every row with its shard and its place there."""
    return interleaved_shards(docs)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
