import random

from cohortlift.llm.ngram_join import ngram_components


def brute_force(rows, n=5):
    """Components by comparing every pair of shingle sets."""
    sets = {}
    for i, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[i] = {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_same_components_as_comparing_every_pair(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=60)
    rows = []
    for _ in range(25):
        text = rng.choices(vocabulary, k=rng.randint(20, 150))
        if rng.random() < 0.4:
            text[5:5] = passage
        for _ in range(rng.randint(1, 12)):
            copy = [rng.choice(vocabulary) if rng.random() < rng.choice((0, 0.01, 0.03, 0.05)) else w for w in text]
            cut = rng.choice((0, 0, 5, 12))
            rows.append(" ".join(copy[cut:]).replace("w1", "W1" if rng.random() < 0.5 else "w1"))
    rows += [None, "", " \n\t", "one two", "ONE  two", "two one", "one two three four five", "x" * 100_000, "x" * 100_000]
    rows = [(i * 3 % 1009, t) for i, t in enumerate(rows)]
    docs = spark.createDataFrame([(i, t, "extra", i) for i, t in rows], "doc_id long, text string, set_key string, n long")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(docs.repartition(7)).collect()}
    expected = brute_force(rows)
    assert got == expected
    assert len({c for _, c in expected.values()}) < len(rows) - 50


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert ngram_components(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, None)]
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in ngram_components(spark.createDataFrame(rows, schema)).collect())
    assert got == [(0, 2, 1), (1, 2, 1), (1, 2, 1), (2, 0, 2)]


def test_nothing_in_common(spark):
    docs = spark.range(40).selectExpr("id as doc_id", "concat_ws(' ', transform(sequence(0, 30), x -> concat(id, '-', x))) as text")
    assert all(r.component_id == r.doc_id and r.n_shingles == 27 for r in ngram_components(docs).collect())
