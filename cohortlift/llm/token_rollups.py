"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Counting a corpus again after every change would read all of it. Here a batch
of changes adds what came and subtracts what went; totals are sums, so they
take each batch's few rows. A batch counts once, however often it is committed.
Old batches can be folded into one set of totals, so reading stays cheap.
"""

from __future__ import annotations

import base64
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the byte-pair vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space of more characters in a row is counted in parts of this length; the pattern can't match it at once.
LONGEST_SPACE = 10_000

_COUNTS = "source string, lang string, tokenizer string, documents bigint, tokens bigint, epoch int"


def read_ranks(path: str) -> bytes:
    """A vocabulary file of token ranks; a few MB at most, so it can travel with the tasks."""
    with open(path, "rb") as file:
        return file.read()


_long_space = re.compile(rf"\s{{{LONGEST_SPACE + 1},}}")


def text_parts(text: str) -> Iterator[str]:
    """The text, cut where white space is very long.

    The last white space before a word belongs to it, as the pattern has it.
    """
    start = 0
    for found in _long_space.finditer(text):
        yield text[start : found.start()]
        start = found.end() - (found.end() < len(text))
        for k in range(found.start(), start, LONGEST_SPACE):
            yield text[k : min(k + LONGEST_SPACE, start)]
    yield text[start:]


def count_tokens(df: DataFrame, ranks: bytes, text: str = "text", out: str = "tokens") -> DataFrame:
    """df with the number of tokens in place of the text; null counts 0.

    Repeated rows count each; an empty table gives an empty result. A column
    named like out is replaced.
    """
    others = [c for c in df.columns if c not in (text, out)]
    schema = df.select(*others, F.lit(0).cast("bigint").alias(out)).schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        for batch in batches:
            counts = pa.array([sum(len(encoding.encode_ordinary(part)) for part in text_parts(t.as_py() or "")) for t in batch[text]], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), counts], [*others, out])

    return df.select(*others, text).mapInArrow(count, schema)


def signed_changes(changes: DataFrame, old: str = "old_text", new: str = "new_text") -> DataFrame:
    """(source, lang, sign, text): a change takes its old text away and adds its new one.

    An insert has no old text, a delete no new one. A change with neither does
    nothing.
    """
    side = lambda sign, text: F.struct(F.lit(sign).alias("sign"), F.col(text).alias("text"))
    return changes.select("source", "lang", F.explode(F.array(side(-1, old), side(1, new))).alias("x")).select("source", "lang", "x.*").where("text is not null")


class TokenRollups:
    """Totals in a folder that all executors share.

    Each commit appends its rows under an attempt of its own, then a marker
    that names the attempt. Rows count only with the first marker of their
    batch, so a commit that is repeated, or was cut off half way, changes nothing.

    Rows belong to an epoch. fold opens the next one, which starts from the
    totals so far; rows of earlier epochs are not read any more. One process
    at a time may commit or fold.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _read(self, table: str, schema: str) -> DataFrame:
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{table}")
        exists = path.getFileSystem(conf).exists(path)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table}") if exists else self.spark.createDataFrame([], schema)

    def _epoch(self) -> tuple[int, str]:
        """The present epoch, and the attempt that wrote the totals it starts from."""
        return self._read("epochs", "epoch int, attempt string").orderBy(F.desc("epoch"), "attempt").first() or (0, "")

    def fold(self) -> None:
        """Write the totals so far as the start of a new epoch."""
        epoch, attempt = self._epoch()[0] + 1, uuid.uuid4().hex
        start = self.totals().select(F.lit(attempt).alias("attempt"), "*", F.lit(epoch).alias("epoch"))
        start.coalesce(1).write.mode("append").partitionBy("epoch").parquet(f"{self.path}/totals")
        self.spark.createDataFrame([(epoch, attempt)], "epoch int, attempt string").coalesce(1).write.mode("append").parquet(f"{self.path}/epochs")

    def commit(self, batch: str, changes: DataFrame, tokenizers: dict[str, bytes]) -> bool:
        """Add a batch of changes, counted by each tokenizer version; False if it was committed before."""
        if self._read("commits", "batch string, attempt string").where(F.col("batch") == batch).count():
            return False
        attempt, rows, epoch = uuid.uuid4().hex, signed_changes(changes), self._epoch()[0]
        for version, ranks in tokenizers.items():
            sums = count_tokens(rows, ranks).groupBy("source", "lang").agg(
                F.sum("sign").cast("bigint").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens")
            )
            named = sums.select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), "source", "lang", F.lit(version).alias("tokenizer"), "documents", "tokens", F.lit(epoch).alias("epoch"))
            named.write.mode("append").partitionBy("epoch").parquet(f"{self.path}/deltas")
        self.spark.createDataFrame([(batch, attempt)], "batch string, attempt string").coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        return True

    def totals(self) -> DataFrame:
        """(source, lang, tokenizer, documents, tokens) over all committed batches; a null source or language is a group."""
        epoch, attempt = self._epoch()
        start = self._read("totals", f"attempt string, {_COUNTS}").where((F.col("epoch") == epoch) & (F.col("attempt") == attempt))
        counted = self._read("commits", "batch string, attempt string").groupBy("batch").agg(F.min("attempt").alias("attempt"))
        since = self._read("deltas", f"batch string, attempt string, {_COUNTS}").where(F.col("epoch") >= epoch)
        return (
            since.join(counted, ["batch", "attempt"], "left_semi").drop("batch").unionByName(start)
            .groupBy("source", "lang", "tokenizer").agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        )
