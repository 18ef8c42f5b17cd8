"""Removal of lines that repeat, up to small edits, anywhere in the corpus.

Lines are normalised: case, digits and punctuation do not count. Lines in which
at most a tenth of the words is edited share a block of five words at the same
place: with k edits, one of k + 1 blocks is left as it was. Lines that share a
block are compared by their SimHash first, then by edit similarity. Of every
connected group of lines the first occurrence stays.

The blocks are of words and not of SimHash bits, as one edited word in ten turns
about nine of 64 bits, and blocks that survive so many are too short to tell
lines apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.llm.components import connected
from cohortlift.llm.packed import Hashes, bucket_count, shared_hashes
from cohortlift.llm.words import FOLDED_VALUES, NO_PUNCTUATION, mix, slices, text_bytes, words_of
from cohortlift.plans.storage import materialize, materialize_only, shuffles_removed_early

#: Bits in which the fingerprints of similar lines differ at most; those of unrelated lines differ in about 32.
MOST_BITS = 16

#: Words of a block, and from one block to the next.
BLOCK, STRIDE = 5, 10

_U = np.uint64


def fingerprints(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """SimHash of each line, given the hashes of all words and how many each line has.

    A word counts once for its line. Otherwise the few most common words would
    decide the bits of long lines, and unrelated ones would look alike.
    """
    if not len(hashes):
        return np.zeros(len(sizes), np.uint64)
    words = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes) << _U(36) | hashes >> _U(28)
    words.sort()
    words = words[np.append(True, words[1:] != words[:-1])]
    line = words >> _U(36)
    first = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
    bits = np.unpackbits(mix(words & _U((1 << 36) - 1)).view(np.uint8).reshape(-1, 8), axis=1)
    # Eight counts of one byte are added as one number, for 255 words at most.
    cuts = np.union1d(first, np.arange(0, len(words), 255))
    counts = np.add.reduceat(bits.view(np.uint64), cuts, axis=0).view(np.uint8)
    ones = np.add.reduceat(counts, np.searchsorted(cuts, first), axis=0, dtype=np.int32)
    return np.packbits(2 * ones > np.diff(np.append(first, len(words)))[:, None], axis=1).view(np.uint64).reshape(-1)


def lines_of(texts: pa.Array, similarity: float) -> dict[str, np.ndarray | list]:
    """Every line with a word: its text, place, normalised key and size; for long ones fingerprint and words.

    A line is long if an edit of one word can leave it similar; words holds one
    character for each word, of the 1,920 that take two bytes.
    """
    words = words_of(texts, parts=NO_PUNCTUATION, values=FOLDED_VALUES)
    starts = np.unique(np.concatenate([words.offsets[:-1], np.flatnonzero(words.data == 10) + 1]))
    line_of = np.searchsorted(starts, words.starts, side="right") - 1
    first = np.flatnonzero(np.append(True, line_of[1:] != line_of[:-1])[: len(line_of)])
    last = np.append(first, len(line_of))[1:]
    text = words.text_of[first]
    # Line numbers count all lines of the text, those without a word too.
    number = line_of[first] - np.searchsorted(starts, words.offsets[text])
    size = last - first
    long = size * (1 - similarity) >= 1 - 1e-9
    # Letters from U+0080 to U+07FF, which take two bytes each.
    letter = (words.hashes % _U(0x780) + _U(0x80)).astype(np.uint16)
    letters = np.stack([letter >> 6 | 0xC0, letter & 0x3F | 0x80], axis=1).astype(np.uint8)
    texts = pa.StringArray.from_buffers(len(first), pa.py_buffer((2 * np.append(first, len(letter))).astype(np.int32)), pa.py_buffer(letters.tobytes()))
    key = words.runs(first, last).view(np.int64)
    # Copies need their words and fingerprint only once.
    once = np.zeros(len(key), bool)
    once[np.unique(key, return_index=True)[1]] = True
    long &= once
    prints = np.zeros(len(key), np.uint64)
    prints[long] = fingerprints(words.hashes[np.repeat(long, size)], size[long])
    return {
        "text": text, "line": number, "key": key, "size": size, "print": prints.view(np.int64),
        "words": pc.if_else(pa.array(long), texts, pa.scalar(None, pa.string())),
    }


def block_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The blocks of each line of ten words or more, as (index of the line, 48-bit key).

    Blocks lie at the start, at the end and every ten words. Those in between
    are also taken one word earlier and later, in case a word was inserted or
    deleted before them.
    """
    data, offsets = text_bytes(words)
    letters, first = np.frombuffer(data, np.uint16).astype(np.uint64), offsets[:-1] // 2
    sizes = np.diff(offsets) // 2
    inner = (sizes - 2 * BLOCK + 1) // STRIDE
    line = np.repeat(np.arange(len(sizes)), inner)
    place = np.arange(len(line)) - np.repeat(np.cumsum(inner) - inner, inner) + 1
    every = np.arange(len(sizes))
    of = np.concatenate([every, every, line, line, line])
    at = np.concatenate([first, first + sizes - BLOCK, *(first[line] + STRIDE * place + shift for shift in (-1, 0, 1))])
    name = np.concatenate([np.zeros(len(sizes), np.int64), np.full(len(sizes), -1), place, place, place])
    keys = mix(name.astype(np.uint64))
    for k in range(BLOCK):
        keys = mix(keys ^ letters[at + k])
    return of, keys >> _U(16)


def hub_pairs(rows: pa.Table, similarity: float) -> pa.Table:
    """(a, b): each line of a block with the block's hub, if their fingerprints and sizes are close.

    The hub is the line closest to the majority of the block's fingerprints.
    Copies that were each edited in another way resemble their original more than one
    another, and so does the majority.
    """
    token, key, size = (rows[c].to_numpy() for c in ("token", "key", "size"))
    order = np.lexsort((key, token))
    token, key, size = token[order], key[order], size[order]
    prints = rows["print"].to_numpy()[order].view(np.uint64)
    first = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
    count = np.diff(np.append(first, len(token)))
    ones = np.add.reduceat(np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1), first, axis=0, dtype=np.int32)
    majority = np.packbits(2 * ones > count[:, None], axis=1).view(np.uint64).reshape(-1)
    away = np.bitwise_count(prints ^ np.repeat(majority, count))
    hub = np.repeat(np.lexsort((away, token))[first], count)
    near = (np.bitwise_count(prints ^ prints[hub]) <= MOST_BITS) & (key != key[hub])
    near &= np.abs(size - size[hub]) <= (1 - similarity) * np.maximum(size, size[hub]) + 1e-9
    return _distinct(key[near], key[hub][near])


def _distinct(a: np.ndarray, b: np.ndarray) -> pa.Table:
    a, b = np.unique(np.sort(np.stack([a, b]), axis=0), axis=1)
    return pa.table({"a": a, "b": b})


def word_edits(one: str, other: str) -> int:
    """Fewest edits of letters that turn one text into the other (bit-parallel)."""
    masks: dict[str, int] = {}
    for k, letter in enumerate(one):
        masks[letter] = masks.get(letter, 0) | 1 << k
    full, top = (1 << len(one)) - 1, 1 << (len(one) - 1)
    up, down, score = full, 0, len(one)
    for letter in other:
        same = masks.get(letter, 0)
        vertical = same | down
        across = (((same & up) + up) ^ up) | same
        plus, minus = down | ~(across | up), up & across
        score += bool(plus & top) - bool(minus & top)
        plus, minus = plus << 1 | 1, minus << 1
        up, down = (minus | ~(vertical | plus)) & full, plus & vertical & full
    return score


#: Lengths of the runs of words that lines are compared by before their edits are counted.
_RUNS = (2, 1)


def _bits(line: str, run: int) -> int:
    """A number with a bit set for every run of so many letters; some may share a bit."""
    bits = bytearray(1 << 11)
    for n in range(len(line) - run + 1):
        bit = hash(line[n : n + run])
        bits[bit >> 3 & 0x7FF] |= 1 << (bit & 7)
    return int.from_bytes(bits, "little")


def close_pairs(rows: pa.Table, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of lines of one block that no link joins yet, with close fingerprints and sizes.

    rows are ordered by block and size. Each line meets the next longer one of
    its block, then the one after, until lengths differ too much.
    """
    token, root, size = (rows[c].to_numpy() for c in ("token", "root", "size"))
    prints = rows["print"].to_numpy().view(np.uint64)
    ends = np.searchsorted(token, token, side="right")
    at, step = np.arange(len(token)), 1
    while len(at):
        at = at[at + step < ends[at]]
        at = at[size[at + step] - size[at] <= (1 - similarity) * size[at + step] + 1e-9]
        near = at[(root[at] != root[at + step]) & (np.bitwise_count(prints[at] ^ prints[at + step]) <= MOST_BITS)]
        yield near, near + step
        step += 1


def lines_to_compare(rows: pa.Table, similarity: float) -> pa.Table:
    """The rows of lines that have a close pair in their block."""
    rows = rows.sort_by([("token", "ascending"), ("size", "ascending")])
    chosen = np.zeros(len(rows), bool)
    for one, other in close_pairs(rows, similarity):
        chosen[one] = chosen[other] = True
    return rows.filter(pa.array(chosen))


def links_within(rows: pa.Table, similarity: float) -> pa.Table:
    """(a, b): similar lines of one block, as many pairs as it takes to join the groups that they link."""
    rows = rows.sort_by([("token", "ascending"), ("size", "ascending")])
    key, root, size = (rows[c].to_numpy() for c in ("key", "root", "size"))
    words = rows["words"].to_pylist()
    parts: dict[int, list[int]] = {}
    tried: set[tuple[int, int]] = set()
    group: dict[int, int] = {}

    def top(x: int) -> int:
        while x in group:
            group[x] = x = group.get(group[x], group[x])
        return x

    found = []
    for near, others in close_pairs(rows, similarity):
        for i, k in zip(near.tolist(), others.tolist(), strict=True):
            one, other = top(int(root[i])), top(int(root[k]))
            pair = int(key[i]), int(key[k])
            if one == other or pair in tried:
                continue
            tried.add(pair)
            most = int((1 - similarity) * size[k] + 1e-9)
            for name, line in zip(pair, (words[i], words[k]), strict=True):
                if name not in parts:
                    parts[name] = [_bits(line, run) for run in _RUNS]
            # An edit changes as many runs as a run has words, at most.
            if all(
                max((a & ~b).bit_count(), (b & ~a).bit_count()) <= run * most for run, a, b in zip(_RUNS, parts[pair[0]], parts[pair[1]], strict=True)
            ) and word_edits(words[i], words[k]) <= most:
                group[one] = other
                found.append(pair)
    return _distinct(*np.array(found, np.int64).reshape(-1, 2).T)


def _similar_groups(lines: DataFrame, similarity: float, count: int) -> DataFrame:
    """(key, root) of the long lines that are similar to another."""
    long = lines.where("words is not null")
    spark = lines.sparkSession

    def hashed(batch: pa.RecordBatch) -> Iterator[Hashes]:
        keys, first = np.unique(batch["key"].to_numpy(), return_index=True)
        of, blocks = block_keys(batch["words"].take(pa.array(first)))
        # A line that repeats itself has some blocks twice.
        pairs = np.unique(np.stack([of.astype(np.uint64), blocks]), axis=1)
        yield Hashes(keys, np.zeros(len(keys)), pairs[0].astype(np.int64), pairs[1])

    found = materialize(shared_hashes(long.select("key", "words"), hashed, bucket_count(spark, 8 * count)).select("key", "shared"), "shared")
    # The words of all lines are large, so they are shuffled only here.
    sharing = found.join(long.select("key", "print", "size", "words"), "key").dropDuplicates(["key"])
    sharing = materialize(sharing, "blocks", compression="zstd")
    token = F.explode("shared").alias("token")
    most = f"cast(floor({1 - similarity} * greatest(size_a, size_b) + 1e-9) as int)"

    def words_of_lines(keys: DataFrame) -> DataFrame:
        return sharing.select("key", "size", "words").join(keys, "key")

    def links(pairs: DataFrame) -> DataFrame:
        # Words are large, so only lines with a close fingerprint fetch theirs.
        pairs = materialize(pairs, "close")
        compared = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
        details = materialize(words_of_lines(compared), "words")
        side = lambda x: details.select(F.col("key").alias(x), F.col("size").alias(f"size_{x}"), F.col("words").alias(f"words_{x}"))
        return pairs.join(side("a"), "a").join(side("b"), "b").where(f"levenshtein(words_a, words_b, {most}) >= 0").select("a", "b")

    # Every line is compared with the hub of each of its blocks first.
    shared = sharing.agg(F.sum(F.size("shared"))).first()[0] or 0
    bucket = F.pmod("token", F.lit(bucket_count(spark, shared)))
    hubs = sharing.select(token, "key", "print", "size").groupBy(bucket).applyInArrow(lambda rows: hub_pairs(rows, similarity), "a bigint, b bigint")
    first = materialize(links(hubs.distinct()), "links")
    roots = connected(first).withColumnRenamed("node", "key")
    # Lines that those comparisons have joined need none with each other.
    labelled = sharing.join(roots, "key", "left").select(token, "key", "print", "size", F.coalesce("root", "key").alias("root"))
    split = labelled.groupBy("token").agg((F.min("root") != F.max("root")).alias("split")).where("split").select("token")
    alike = labelled.join(split, "token").groupBy(bucket).applyInArrow(
        lambda rows: lines_to_compare(rows.select(["token", "key", "print", "size", "root"]), similarity), "token bigint, key bigint, print bigint, size int, root bigint"
    )
    alike = materialize(alike, "alike")
    # Similar lines share most of their blocks, and blocks of the same lines need one comparison between them.
    members = [F.count("*").alias("n"), F.bit_xor(F.xxhash64("key")).alias("one"), F.bit_xor(F.xxhash64("key", F.lit(1))).alias("other")]
    different = alike.groupBy("token").agg(*members).groupBy("n", "one", "other").agg(F.min("token").alias("token")).select("token")
    rest = materialize(alike.join(different, "token"), "rest")
    details = words_of_lines(rest.select("key").distinct()).drop("size")
    more = rest.join(details, "key").groupBy(bucket).applyInArrow(lambda rows: links_within(rows, similarity), "a bigint, b bigint")
    return connected(first.unionByName(more)).select(F.col("node").alias("key"), "root")


def remove_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", similarity: float = 0.9
) -> DataFrame:
    """(id_column, text, n_lines, n_removed): each document without the lines that occurred before.

    Before means in a document with a smaller id, or higher up in the same one.
    Lines are the same if equal after normalising, or if at most 1 - similarity
    of the longer one's words need an edit; similarity is 0.9 or more. A few edited
    lines of 30 words and more can be missed, namely where two words or more were
    inserted or deleted before the only block that both share. Words are compared by one of 1,920 letters, so one edit
    in 1,920 passes as none. n_lines counts lines with a word. Null stays null, and an empty text empty. Rows without id stay whole
    and take no part; rows that repeat an id keep the same lines. An empty
    table gives an empty result; other columns play no part.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = lines_of(part["text"], similarity)
                ids = part["id"].take(pa.array(found.pop("text")))
                found = {name: pa.array(found[name], kind) for name, kind in (("line", pa.int32()), ("key", pa.int64()), ("size", pa.int32()), ("print", pa.int64()), ("words", pa.string()))}
                yield pa.RecordBatch.from_arrays([ids, *found.values()], ["id", *found])

    def repeated() -> DataFrame:
        lines = docs.where("id is not null").mapInArrow(split, f"id {kind}, line int, key bigint, size int, print bigint, words string")
        lines = materialize(lines, "lines", compression="zstd")
        groups = _similar_groups(lines, similarity, lines.count())
        grouped = lines.select("id", "line", "key").join(groups, "key", "left").select("id", "line", F.coalesce("root", "key").alias("group"))
        first = grouped.groupBy("group").agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("k")).where("k > 1").drop("k")
        return (
            grouped.join(first, "group").where(F.struct("id", "line") != F.col("first"))
            .groupBy(F.col("id").alias("of")).agg(F.collect_set("line").alias("gone"))
        )

    with shuffles_removed_early(docs.sparkSession):
        gone = materialize_only(repeated, "repeated-lines")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for value, lines_gone in zip(batch["text"], batch["gone"], strict=True):
                own, out = value.as_py(), set(lines_gone.as_py() or ())
                all_lines = (own or "").split("\n")
                counts.append(sum(1 for x in all_lines if x and not x.isspace()))
                removed.append(len(out))
                texts.append("\n".join(x for k, x in enumerate(all_lines) if k not in out) if out else own)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], ["id", "text", "n_lines", "n_removed"]
            )

    joined = docs.join(gone, docs["id"] == gone["of"], "left").select("id", "text", "gone")
    return joined.mapInArrow(rewrite, f"id {kind}, text string, n_lines bigint, n_removed bigint").withColumnsRenamed({"id": id_column, "text": text})


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without lines that occurred before."""
    return remove_repeated_lines(spark.read.parquet(f"{source_dir}/documents.parquet"))
