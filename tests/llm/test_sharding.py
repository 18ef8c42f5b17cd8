from collections import Counter

from cohortlift.llm import ranks
from cohortlift.llm.sharding import interleaved_shards


def docs(spark, n=5000):
    source = "case when id % 3 = 0 then 'big' when id % 50 = 1 then null else concat('s', id % 7) end"
    return spark.range(n).selectExpr("id as doc_id", f"{source} as source", "id as slot", "'x' as rank")


def test_every_shard_has_the_mixture(spark, monkeypatch):
    monkeypatch.setattr(ranks, "BIN_ROWS", 100)
    rows = interleaved_shards(docs(spark), 8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(5000))
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == k) == list(range(sizes[k])) for k in sizes)
    for source in {r.source for r in rows}:
        share = [sum(r.source == source and r.shard == k for r in rows) for k in range(8)]
        assert max(share) - min(share) <= 2
    again = interleaved_shards(docs(spark).repartition(3), 8).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in rows} == {(r.doc_id, r.shard, r.slot) for r in again}


def test_odd_rows(spark):
    assert interleaved_shards(docs(spark, 0)).count() == 0
    few = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, source string")
    assert sorted((r.shard, r.slot) for r in interleaved_shards(few, 8).collect()) == [(0, 0), (2, 0), (5, 0)]
