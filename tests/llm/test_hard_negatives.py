import math
import random

from pyspark.sql import functions as F

from cohortlift.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, positives string, region int"


def by_hand(rows, positives=5, negatives=10):
    """Every anchor compared with every row."""
    usable = {}
    for own, label, vector, *_ in sorted((r for r in rows if None not in r[:3]), key=lambda r: (r[0], r[1])):
        if vector and all(x is not None and math.isfinite(x) for x in vector):
            usable.setdefault(own, (label, [math.floor(256 * x) for x in vector]))
    out = []
    for anchor in (i for i in usable if i % 10 == 0):
        label, vector = usable[anchor]
        scores = sorted(
            (-sum(a * b for a, b in zip(vector, other, strict=True)), i, kind == label)
            for i, (kind, other) in usable.items() if i != anchor and len(other) == len(vector)
        )
        for score, i, _ in [s for s in scores if s[2]][:positives]:
            hard = [(n, j) for n, j, same in scores if not same and 30 * -score <= 100 * -n <= 90 * -score][:negatives]
            out += [(anchor, i, rank, j, -score, -n) for rank, (n, j) in enumerate(hard, 1)]
    return sorted(out)


def test_equals_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(6)]
    rows = [(i, rng.randrange(4), [c + rng.gauss(0, 0.4) for c in rng.choice(centres)], "x", 1) for i in range(400)]
    # Components in sixteenths are exact as floats, and give many ties.
    rows = [(i, label, [round(x * 16) / 16 for x in v], *rest) for i, label, v, *rest in rows]
    rows += [(1000 + i, *rows[i][1:]) for i in range(100)]
    rows += [
        (None, 1, [1.0] * 12, "x", 1), (2000, None, [1.0] * 12, "x", 1), (2010, 1, None, "x", 1), (2020, 1, [], "x", 1),
        (2030, 1, [1.0] * 11 + [None], "x", 1), (2040, 1, [1.0] * 11 + [math.nan], "x", 1), (2050, 1, [1.0] * 11 + [math.inf], "x", 1),
        (2060, 1, [1.0, 2.0], "x", 1), (2061, 1, [2.0, 2.0], "x", 1), (2062, 2, [1.0, 1.0], "x", 1), (2070, 3, [30000.0] * 12, "x", 1),
    ]
    rows += [(10, 9, [5.0] * 12, "x", 1)]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == by_hand(rows)


def test_no_rows(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
