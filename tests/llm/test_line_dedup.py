import random
import time
from pathlib import Path

import numpy as np

from cohortlift.llm.line_dedup import fingerprints, remove_repeated_lines, word_edits
from cohortlift.llm.words import mix


def edited(line, vocabulary, rng):
    """The line with as many edits as leave it similar."""
    line = list(line)
    for _ in range(rng.randint(1, len(line) // 10)):
        k = rng.randrange(len(line))
        line[k : k + rng.choice([1, 1, 0])] = rng.choice([[rng.choice(vocabulary)], [rng.choice(vocabulary)], []])
    return line


def test_edited_lines_of_every_length_are_found(spark):
    rng = random.Random(4)
    # Words made up for the test, some far more frequent than others.
    vocabulary = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)]
    line = lambda n: rng.choices(vocabulary, weights=[1 / (i + 1) for i in range(600)], k=n)
    classes = [(10, 19), (20, 39), (40, 79), (80, 159), (160, 320)]
    rows, pairs = [], []
    for c, (least, most) in enumerate(classes):
        for _ in range(120):
            one = line(rng.randint(least, most))
            pairs.append((c, len(rows), len(rows) + 1))
            rows += [(len(rows), " ".join(one)), (len(rows) + 1, " ".join(edited(one, vocabulary, rng)))]
    got = {r.doc_id: r.n_removed for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any(got[a] for _, a, _ in pairs)
    for c in range(len(classes)):
        found = [got[b] for k, _, b in pairs if k == c]
        assert sum(found) >= 0.9 * len(found), (classes[c], sum(found))


def test_fingerprint_is_the_majority_of_the_distinct_words():
    rng = np.random.default_rng(2)
    sizes = np.array([1, 700, 12, 3000])
    hashes = rng.integers(0, 1 << 63, 900, dtype=np.uint64)[rng.integers(0, 900, sizes.sum())]
    lines = np.split(hashes, np.cumsum(sizes)[:-1])
    shuffled = np.concatenate([np.append(rng.permutation(x), x[:1]) for x in lines])
    prints = fingerprints(hashes, sizes)
    assert (prints == fingerprints(shuffled, sizes + 1)).all() and len(set(prints)) == 4
    for line, found in zip(lines, prints):
        votes = np.array([[int(mix(np.array([h >> np.uint64(28)]))[0]) >> b & 1 for b in range(64)] for h in set(line)])
        assert bin(int(found)).count("1") == (2 * votes.sum(axis=0) > len(votes)).sum()
    assert len(fingerprints(hashes[:0], sizes[:0])) == 0


def test_first_occurrence_of_each_group_stays(spark):
    rng = random.Random(6)
    vocabulary = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)]
    own = lambda: " ".join(rng.choices(vocabulary, k=rng.randint(3, 40)))
    notice = rng.choices(vocabulary, k=200)
    rows = []
    for i in range(200):
        lines = [own() for _ in range(3)]
        if i % 2:
            changed = list(notice)
            if i % 4 == 3:
                changed[rng.randrange(200)] = "changed"
            lines.insert(1, " ".join(changed))
        lines.insert(rng.randint(0, 3), "Copyright 20%02d, all rights reserved!" % (i % 100))
        lines.insert(rng.randint(0, 3), rng.choice(["", "  ", "Share this"]))
        rows.append((i + 10, "\n".join(lines), "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    got = {r.doc_id: r for r in remove_repeated_lines(docs.repartition(6)).collect()}
    joined = "\n".join(got[i].text for i, _, _ in rows)
    assert joined.lower().count("all rights reserved") == 1 and "Copyright" in got[10].text
    assert joined.count("Share this") == 1
    kept = sum(notice[5] in x and notice[150] in x and len(x.split()) == 200 for x in joined.split("\n"))
    assert kept == 1
    assert sum(r.n_removed for r in got.values()) == 199 + 99 + sum(t.count("Share this") for _, t, _ in rows) - 1
    for i, text, _ in rows:
        assert set(got[i].text.split("\n")) <= set(text.split("\n"))


def test_odd_rows(spark):
    rows = [(2, "a b c\n\na b c\nA, b; c."), (1, None), (3, ""), (None, "a b c"), (4, "a b c"), (4, "a b c"), (0, "  \n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted([tuple(r) for r in remove_repeated_lines(docs).collect()], key=str)
    assert got == sorted([(2, "a b c\n", 3, 2), (1, None, 0, 0), (3, "", 0, 0), (None, "a b c", 1, 0), (4, "", 1, 1), (4, "", 1, 1), (0, "  \n", 0, 0)], key=str)
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_steps_leave_no_shuffle_files(spark):
    rng = random.Random(8)
    # Words made up for the test.
    rows = [(i, " ".join(rng.choices([f"w{chr(97 + k)}" for k in range(26)], k=12))) for i in range(50)]
    docs = spark.createDataFrame(rows + [(i + 50, text) for i, text in rows], "doc_id long, text string")
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    files = lambda: {x for folder in folders for x in Path(folder).rglob("shuffle_*.data")}
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, value = files(), spark.conf.get(setting)
    remove_repeated_lines(docs)
    # Spark removes the files of a query shortly after it ends.
    end = time.monotonic() + 5
    while files() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not files() - before
    assert spark.conf.get(setting) == value


def test_word_edits_equal_the_plain_recurrence():
    rng = random.Random(9)
    for _ in range(300):
        a, b = ("".join(rng.choices("abcd", k=rng.randint(1, 12))) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for k, y in enumerate(b, 1):
                last, row[k] = row[k], min(row[k] + 1, row[k - 1] + 1, last + (x != y))
        assert word_edits(a, b) == row[-1], (a, b)
