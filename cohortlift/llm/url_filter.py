"""Allowing and blocking URLs: listed rules first, else a logistic regression on the URL's characters.

The regression sees hashed character n-grams of host and path, so it also
judges hosts that it never saw by the names they are made of.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlift.llm.words import mix, text_bytes

FEATURES = 1 << 16
SIZES = (3, 4, 5)

_U = np.uint64
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty where it is null or has no "://"."""
    column = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    host, path = (F.regexp_extract(column, r"(?s)^.*?://([^/?#]*)([^?#]*)", k) for k in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def ngram_features(hosts: pa.Array, paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of every character n-gram; digits count as one character."""
    rows, features = [], []
    for seed, column, (left, right) in ((1, hosts, (b"^", b"$")), (2, paths, (b"", b"$"))):
        data, offsets = text_bytes(pa.array([left + (x or "").encode() + right for x in column.to_pylist()], pa.binary()))
        letters = np.where((data >= 48) & (data <= 57), 48, data).astype(np.uint64)
        row = np.repeat(np.arange(len(column)), np.diff(offsets))
        for n in SIZES:
            total = max(0, len(letters) - n + 1)
            key = np.full(total, seed * 8 + n, dtype=np.uint64)
            for k in range(n):
                key = key * _U(257) + letters[k : k + total]
            inside = row[:total] == row[n - 1 :][:total]
            rows.append(row[:total][inside])
            features.append((mix(key[inside]) % _U(FEATURES)).astype(np.int64))
    return np.concatenate(rows), np.concatenate(features)


@dataclass
class UrlModel:
    """Logistic regression; a URL's features count by their share of all it has."""

    weights: np.ndarray
    bias: float

    def odds(self, hosts: pa.Array, paths: pa.Array) -> np.ndarray:
        """Log-odds for blocking each URL."""
        rows, features = ngram_features(hosts, paths)
        count = np.maximum(np.bincount(rows, minlength=len(hosts)), 1)
        return np.bincount(rows, self.weights[features], minlength=len(hosts)) / np.sqrt(count) + self.bias


def train_url_model(labelled: DataFrame, url: str = "url", blocked: str = "blocked", most_rows: int = 20_000, steps: int = 300) -> UrlModel:
    """Fit the model on a small table of URLs with blocked true or false.

    At most most_rows of them are used, chosen by a hash of the URL. Rows
    without URL or label are left out. Both classes weigh the same. A table
    without one of the classes gives a model that always says the other, and an
    empty one blocks nothing.
    """
    host, path = url_parts(url)
    rows = (
        labelled.where(F.col(url).isNotNull() & F.col(blocked).isNotNull())
        .select(host.alias("host"), path.alias("path"), F.col(blocked).cast("int").alias("y"))
        .orderBy(F.xxhash64("host", "path"), "host", "path", "y").limit(most_rows).collect()
    )
    y = np.array([r.y for r in rows], dtype=float)
    if not len(y) or y.min() == y.max():
        return UrlModel(np.zeros(FEATURES), 1.0 if len(y) and y[0] else -1.0)
    of, features = ngram_features(pa.array([r.host for r in rows]), pa.array([r.path for r in rows]))
    value = 1 / np.sqrt(np.maximum(np.bincount(of, minlength=len(y)), 1))[of]
    importance = np.where(y > 0, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    weights, bias, rate = np.zeros(FEATURES), 0.0, 8.0
    for _ in range(steps):
        odds = np.bincount(of, weights[features] * value, minlength=len(y)) + bias
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - y) * importance
        weights -= rate * (np.bincount(features, error[of] * value, minlength=FEATURES) + 1e-4 * weights)
        bias -= rate * error.sum()
    return UrlModel(weights, bias)


@dataclass(frozen=True)
class Rule:
    """verdict for a host with its subdomains, where the URL's path starts with path."""

    host: str
    path: str
    verdict: str


def fitting_rule(host: str, path: str, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct with its text and verdict; null if none does."""
    none = F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    fits = [
        F.when(
            F.concat(F.lit("."), F.col(host)).endswith("." + r.host) & F.col(path).startswith(r.path),
            F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    return F.greatest(*fits, none, none)


def judged_urls(pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = (), url: str = "url") -> DataFrame:
    """pages with host, path, rule and verdict ("allow" or "block") of each URL.

    The longest fitting rule decides; rule is null where none fits, and the
    model decides. A URL without a host is allowed, as nothing speaks against
    it. Repeated rows are judged alike; columns named like the results are
    replaced; an empty table stays empty.
    """
    host, path = url_parts(url)
    named = pages.withColumns({"host": host, "path": path}).drop("odds", "rule", "verdict")
    schema = named.withColumn("odds", F.lit(0.0)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = model.odds(batch["host"], batch["path"])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(odds, pa.float64())], schema.names)

    chosen = fitting_rule("host", "path", rules)
    by_model = F.when((F.col("host") != "") & (F.col("odds") > 0), "block").otherwise("allow")
    return (
        named.mapInArrow(score, schema).withColumn("__rule", chosen)
        .withColumns({"rule": F.col("__rule.rule"), "verdict": F.coalesce("__rule.verdict", by_model)}).drop("__rule", "odds")
    )
