import random

from cohortlift.llm import decontamination
from cohortlift.llm.decontamination import _Index, benchmark_matches


def plain_distance(item, words):
    row = [0] * (len(words) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(words, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_distance_matches_plain_table():
    rng = random.Random(1)
    for _ in range(200):
        item = rng.choices("abcdef", k=rng.randint(8, 90))
        index = _Index([" ".join(item)], 0.9, 0.75, 8)
        names = dict(zip(item, index.items[0], strict=True))
        words = rng.choices("abcdefgh", k=rng.randint(0, 40)) + [c for c in item if rng.random() < 0.8] + rng.choices("abc", k=9)
        assert index.distance(0, [names.get(w, 7) for w in words])[0] == plain_distance(item, words)


def edited(rng, item, edits):
    item = list(item)
    for _ in range(edits):
        at, how = rng.randrange(len(item)), rng.random()
        item[at : at + 1] = [] if how < 0.3 else [f"new{rng.randrange(10**9)}"] if how < 0.7 else [item[at], "more"]
    return item


def test_edited_copies_are_found_and_clean_documents_left(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 4000)
    rng = random.Random(9)
    vocabulary = [f"w{k}" for k in range(2000) for _ in range(1 + 300 // (k + 10))]
    items = [rng.choices(vocabulary, k=rng.choice((8, 11, 14, 25, 40, 70))) for _ in range(60)]
    rows, planted = [], {}
    for i in range(900):
        text = rng.choices(vocabulary, k=rng.randint(0, 300))
        if i % 3:
            item = rng.randrange(60)
            edits = 0 if i % 3 == 1 else int(rng.uniform(0.05, 0.2) * len(items[item]))
            at = rng.randint(0, len(text))
            text[at:at] = edited(rng, items[item], edits)
            planted[i] = item, edits
        rows.append((i, " ".join(w.upper() + "," if rng.random() < 0.1 else w for w in text), "x"))
    rows += [(1000, None, "x"), (1001, "", "x"), (1002, "?!", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(99, None), (98, ""), (97, "w1 w2")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in benchmark_matches(docs.repartition(4), bench).collect()}
    exact = [(i, item) for i, (item, edits) in planted.items() if not edits]
    near = [(i, item) for i, (item, edits) in planted.items() if edits]
    assert all(got.get(k) == 0 for k in exact)
    assert sum(k in got for k in near) >= 0.97 * len(near)
    texts = {i: (t or "").lower().replace(",", "").split() for i, t, _ in rows}
    for (i, item), edits in got.items():
        assert plain_distance(items[item], texts[i]) <= edits <= len(items[item]) // 4
    assert len({i for i, _ in got if i % 3 == 0}) <= 3


def test_short_items_are_found_as_exact_copies(spark):
    # Invented questions.
    items = ["What is the capital of Peru?", "Name seven rivers", "水の沸点は何度ですか", "水", "?!", "name seven rivers"]
    texts = {
        "so: what is the CAPITAL, of peru": {(0, 6, 7)},
        "what is the capital city of peru": set(),
        "rename seven rivers or name seven riversides": set(),
        "a name seven rivers name seven rivers": {(1, 3, 4), (5, 3, 4)},
        "問題 次の水の沸点は、水の沸 点は何度ですかと聞く end": {(2, 1, 3), (3, 1, 2)},
        "水の沸点は何度": {(3, 1, 1)},
        "": set(), "name seven": set(), "rivers": set(),
    }
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {i: set() for i in range(len(texts))}
    for r in benchmark_matches(docs, bench, short_items=True).collect():
        assert r.edits == 0
        got[r.doc_id].add((r.item_id, r.item_words, r.end_word))
    assert list(got.values()) == list(texts.values())


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a " * 20)], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert benchmark_matches(docs, items).count() == 0
    assert benchmark_matches(docs.limit(0), items.unionAll(docs)).count() == 0
    assert benchmark_matches(docs, docs.withColumnRenamed("doc_id", "item_id")).count() == 1
