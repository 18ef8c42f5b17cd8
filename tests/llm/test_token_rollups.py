import os

import tiktoken

from cohortlift.llm.token_rollups import LONGEST_SPACE, PATTERN, TokenRollups, count_tokens, read_ranks, signed_changes, text_parts

SCHEMA = "source string, lang string, old_text string, new_text string, tokens int"


def test_totals_follow_the_changes(spark, tmp_path):
    import base64

    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    size = lambda text: len(tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={}).encode_ordinary(text))
    rollups = TokenRollups(spark, str(tmp_path / "totals"))
    assert rollups.totals().count() == 0
    first = [("a", "en", None, "one two three", 1), ("a", "en", None, "to be deleted", 1), (None, None, None, "grüße <|endoftext|>", 1), ("b", "en", None, "", 1)]
    second = [("a", "en", "to be deleted", None, 1), ("a", "en", "one two three", "one two", 1), ("b", "en", None, None, 1)]
    assert rollups.commit("1", spark.createDataFrame(first, SCHEMA), {"v1": ranks, "v2": ranks})
    assert rollups.commit("2", spark.createDataFrame(second, SCHEMA), {"v1": ranks})
    assert not rollups.commit("2", spark.createDataFrame(second, SCHEMA), {"v1": ranks})
    # A commit that broke off before its marker leaves rows that do not count.
    spark.sql("select '3' batch, 'x' attempt, 'a' source, 'en' lang, 'v1' tokenizer, 5L documents, 5L tokens, 0 epoch").write.mode("append").partitionBy("epoch").parquet(str(tmp_path / "totals/deltas"))
    got = lambda: {(r.source, r.lang): (r.documents, r.tokens) for r in rollups.totals().where("tokenizer = 'v1'").collect()}
    want = {("a", "en"): (1, size("one two")), (None, None): (1, size("grüße <|endoftext|>")), ("b", "en"): (1, 0)}
    assert got() == want
    # Folding changes no total, and batches are still counted once.
    rollups.fold()
    assert got() == want
    assert not rollups.commit("1", spark.createDataFrame(first, SCHEMA), {"v1": ranks})
    assert rollups.commit("3", spark.createDataFrame(first[:1], SCHEMA), {"v1": ranks})
    rollups.fold()
    assert got() == want | {("a", "en"): (2, size("one two") + size("one two three"))}
    assert signed_changes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_very_long_white_space_is_counted(spark):
    import base64

    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    size = lambda text: len(tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={}).encode_ordinary(text))
    texts = ["one" + " " * 1_000_000 + "two", " " * LONGEST_SPACE + "x", "a" + "\n" * (LONGEST_SPACE + 2) + "b", " " * 30_000, "", "x  y"]
    assert all("".join(text_parts(t)) == t for t in texts)
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = {r.id: r.tokens for r in count_tokens(table, ranks).collect()}
    assert got[0] > 2
    assert [got[i] for i in (1, 4, 5)] == [size(texts[i]) for i in (1, 4, 5)]
    assert abs(got[2] - size(texts[2])) <= 1
