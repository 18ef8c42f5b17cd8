import random
import re

from cohortlift.llm.substring_dedup import COVER, PERIOD, remove_repeated_passages
from cohortlift.llm.words import WORD_PATTERN


def brute_force(rows, window):
    texts = {i: re.findall(WORD_PATTERN, t or "") for i, t in rows}
    first = {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - window + 1):
            first.setdefault(tuple(texts[i][k : k + window]), i)
    out = {}
    for i, words in texts.items():
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < i:
                gone.update(range(k, k + window))
        out[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_same_as_comparing_every_window(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["Été", "a\u00a0b"]
    passages = [rng.choices(vocabulary, k=rng.choice((49, 50, 51, 90))) for _ in range(6)]
    rows = []
    for i in range(120):
        text = rng.choices(vocabulary, k=rng.randint(0, 80))
        for _ in range(rng.choice((0, 1, 1, 2))):
            at = rng.randint(0, len(text))
            text[at:at] = rng.choice(passages)
        rows.append((i * 7 % 1009 - 300, rng.choice((" ", "\n", "\t ")).join(text)))
    loop = " ".join(["again"] * 200)
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, loop), (2004, loop), (2005, rows[5][1]), (0 - 900, rows[5][1] + " tail")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, repeated string, key int")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs.repartition(5)).collect()}
    assert got == brute_force(rows, 50)
    assert sum(removed > 0 for _, removed, _ in got.values()) > 20


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert remove_repeated_passages(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(map(str, range(60)))
    got = [tuple(r)[:3] for r in remove_repeated_passages(spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], schema)).collect()]
    assert sorted(got, key=str) == [(1, 60, 0), (1, 60, 0), (2, 60, 60), (None, 60, 0)]
