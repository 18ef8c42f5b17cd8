import random
from collections import Counter

import pytest

from corpus_pipeline import good_documents, mixed_sources, one_of_each_group, sharded, without_benchmarks

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def prose():
    """Texts made up for the test, of 40 words each."""
    rng = random.Random(2)
    words = [f"{a}{b}{c}" for a in "bdfk" for b in "aeiou" for c in "lmnr"]
    return [" ".join(rng.choices(words, k=40)) for _ in range(60)]


def stage(spark, step, rows, folder=""):
    table = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], SCHEMA)
    got = step(spark, table, folder)
    assert got.columns[:5] == table.columns
    return Counter((r.doc_id, r.text) for r in got.collect())


def test_quality_judges_each_row_by_its_own_text(spark, prose):
    good = [(None, prose[0]), (7, prose[1]), *enumerate(prose[2:], 100)]
    assert stage(spark, good_documents, [*good, (None, "junk"), (7, "bad")]) == Counter(good)


def test_one_row_of_each_group_stays(spark, prose):
    near = lambda k: prose[k] + " end"
    rows = [(None, prose[0]), (None, prose[0]), (5, prose[1]), (6, near(1)), (7, prose[2]), (7, prose[3]), (8, prose[2]), (9, prose[4]), (9, prose[4]), (None, prose[5]), (1, ""), (1, "")]
    got = stage(spark, one_of_each_group, rows)
    assert got == Counter([(None, prose[0]), (5, prose[1]), (7, prose[2]), (7, prose[3]), (9, prose[4]), (None, prose[5]), (1, ""), (1, "")])


def test_leaks_go_by_row(spark, prose, tmp_path):
    spark.createDataFrame([(1, prose[9])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = [(None, prose[0]), (3, prose[1])]
    assert stage(spark, without_benchmarks, [*clean, (None, f"a {prose[9]} b"), (3, prose[9])], str(tmp_path)) == Counter(clean)


def test_shards_hold_every_row(spark, prose):
    rows = [(None, t) for t in prose[:30]] + [(4, t) for t in prose[30:]] + [(None, None)] * 3
    table = spark.createDataFrame([(i, t, "en", "web", 0) for i, t in rows], SCHEMA)
    got = sharded(spark, table, "").collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(rows)
    assert sorted(Counter(r.shard for r in got).values()) == [7, 8, 8, 8, 8, 8, 8, 8]


def test_mixing_keeps_rows_without_id_and_counts_repeated_ids_once_each(spark):
    rows = [(None, "a", f"n{i} x y z") for i in range(20)] + [(7, "a", f"r{i} x y z") for i in range(20)] + [(i, "b", f"b{i} x y z") for i in range(100, 300)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixed_sources(spark, docs, "")
    assert got.columns == docs.columns
    # The small source is taken twice, as often as is allowed.
    times = Counter(tuple(r) for r in got.collect())
    assert all(times[row] == 2 for row in rows[:40])
    assert max(times.values()) == 2
