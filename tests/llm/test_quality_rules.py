import random
import re

import pyarrow as pa

from cohortlift.llm.quality_rules import SYMBOLS, adaptive_limits, judged, text_measures
from cohortlift.llm.words import WORD_PATTERN

# Invented texts, some of them broken on purpose.
ODD = [None, "", " \n", "a", "a\n\na\na \n a\nb\r\nb", "\n\na b c d e\n\n", "é#é <b> & $$\n" * 3, "a b c d e f a b c d e x", "n b " * 12, "one two three four five six seven"]


def plain(text):
    words = re.findall(WORD_PATTERN, text or "")
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    covered = {k + i for k, w in enumerate(windows) if windows.count(w) > 1 for i in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(WORD_PATTERN, x)]
    return (len(words), sum(map(len, words)), sum(c in SYMBOLS for c in text or ""), len(lines), len(lines) - len(set(lines)), len(covered))


def test_counts_match_plain_python():
    rng = random.Random(5)
    texts = ODD + [rng.choice((" ", "\n")).join(rng.choices(["a", "b", "ü", "#x", "\n", "c\nd"], k=rng.randint(0, 60))) for _ in range(300)]
    for part in (texts, texts[::-1]):
        got = text_measures(pa.array(part))
        assert list(zip(*(c.tolist() for c in got.values()), strict=True)) == [plain(t) for t in part]
    assert all(len(c) == 0 for c in text_measures(pa.array([], pa.string())).values())


def test_limits_follow_the_group(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(5000)]
    rows = []
    for i in range(900):
        source = ("prose", "code", None)[i % 3]
        text = [w + ("#$" if source == "code" else "") for w in rng.choices(words, k=60)]
        rows.append((i, " ".join(text), "en", source, 1))
    noisy = " ".join(w + "###" for w in rng.choices(words, k=60))
    rows += [(1000, noisy, "en", "prose", 1), (1001, noisy, "en", "rare", 1), (1002, "too short", "en", "prose", 1), (1003, None, None, None, 1)]
    got = {r.doc_id: r for r in judged(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n int")).collect()}
    assert all(got[i].kept for i in range(900))
    assert not got[1000].kept and not got[1000].base_failed
    assert got[1002].base_failed and got[1003].base_failed and not got[1003].kept
    assert len(got) == len(rows)


def test_limits_move_little_with_one_more_document(spark):
    def limit(size):
        rows = [("en", "code", 100, 500, i % 300, 10, 0) for i in range(1000)] + [("en", "prose", 100, 500, 0, 10, 0)] * size
        counts = spark.createDataFrame(rows, "lang string, source string, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long")
        return adaptive_limits(counts).where("source = 'prose'").first().most_symbols_per_word

    few, below, at, above = map(limit, (5, 199, 200, 400))
    assert abs(below - at) < 0.1
    assert at == above == 0.25
    assert few > 5


def test_empty_table(spark):
    assert judged(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
