import random

import pytest

from cohortlift.llm.mixing import capped_targets, cyclic_weights, mixed, schedules, words_taken


def test_targets_stop_at_the_cap_and_are_shared_again():
    assert capped_targets([100, 100, 100], [3, 1, 2], 1.5, 2) == pytest.approx([200, 250 / 3, 500 / 3])
    assert capped_targets([10, 1000, 0], [3, 1, 2], 1.5, 2) == pytest.approx([20, 1495, 0])
    assert capped_targets([], [], 1.5, 2) == []
    assert cyclic_weights(["a", "b", "c", None]) == [3, 1, 2, 3]


def test_sources_come_near_their_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "b", "b", "b", "c", "d", None]), " ".join(["w"] * rng.choice((0, 1, 5, 50, 400))), 1) for i in range(600)]
    rows += [(900, "a", None, 1), (901, "empty", "", 1), (902, "b", "x " * 20_000, 1), (903, "d", "y y", 1), (903, "d", "y y", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    mix = mixed(docs, slots=5000)
    got = words_taken(mix).collect()
    assert sorted((r.doc_id, r.size) for r in got) == sorted((i, len((t or "").split())) for i, _, t, _ in rows)
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    total = sum(r.size for r in got)
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(1.5 * total)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.001 * total
    # Any stretch of the schedule has the mixture, not only the whole.
    early = mix.pieces.where("slot < 500").selectExpr("key.of", "end_word - first_word as n").groupBy("of").sum("n").collect()
    shares = {r[0]: r[1] / sum(x[1] for x in early) for r in early}
    names = sorted({r.source for r in got}, key=lambda s: (s is None, s or ""))
    for i, name in enumerate(names):
        target = next(r.target for r in got if r.source == name)
        assert shares.get(i, 0) == pytest.approx(target / (1.5 * total), abs=0.01)
    again = words_taken(mixed(docs.repartition(3), slots=5000)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in got)


def test_small_sources_meet_their_own_targets(spark):
    sizes = {"big": 400 * 5000, "few": 3000, "fewer": 500, "least": 100, "one": 1}
    rows = [("big", "w " * 5000)] * 400 + [("few", "w " * 300)] * 10 + [("fewer", "w " * 50)] * 10 + [("least", "w " * 20)] * 5 + [("one", "w")]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, source string, text string")
    weights = lambda names: [{"big": 1e6, "few": 900, "fewer": 333, "least": 90, "one": 1}[n] for n in names]
    mix = mixed(docs, weights, slots=2000)
    got = words_taken(mix).groupBy("source").agg({"taken": "sum", "target": "max", "source_size": "max"}).collect()
    assert {r.source: r["max(source_size)"] for r in got} == sizes
    for r in got:
        assert r["sum(taken)"] == pytest.approx(r["max(target)"], rel=0.001, abs=0.51), r.source
    half = mix.pieces.where("slot < 1000").selectExpr("key.of", "end_word - first_word as n").groupBy("of").sum("n").collect()
    for of, words in half:
        target = next(r["max(target)"] for r in got if r.source == sorted(sizes)[of])
        assert words == pytest.approx(target / 2, rel=0.02, abs=3)


def test_every_source_has_turns_at_any_size():
    sizes = [3_000_000_000, 2_000_000_000, 20_000, 5_000, 100] + [70_000] * 3000
    targets = capped_targets(sizes, [3.0] * len(sizes), 1.5, 2)
    plan = schedules(sizes, targets)
    assert sorted(i for s in plan for i in s.sources) == list(range(len(sizes)))
    for s in plan:
        assert sum(s.turns) < 1_000_000
        assert all(n >= 900 or s.block == 1 for n in s.turns)


def test_empty_table(spark):
    assert words_taken(mixed(spark.createDataFrame([], "doc_id long, source string, text string"))).count() == 0
