"""Read the inputs by name, validate them against their declared schemas and
cast every column to its declared type.

Validation has two parts.  The column check runs when the table is opened:
a missing column, or one whose type cannot be cast to the declared type,
raises at once and names the table and the column.  The value check is lazy:
``source_summary`` counts, in the same pass that counts rows, the non-NULL
values that do not survive the cast, and fails the job naming the table and
column if there are any.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlift.sources.schemas import SCHEMAS, TABLE_NAMES

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class SchemaError(ValueError):
    """A declared column is missing or cannot be cast to its declared type."""


def _castable(source: T.DataType, target: T.DataType) -> bool:
    if isinstance(target, T.StringType):
        return isinstance(source, (T.StringType, T.VarcharType, T.CharType) + _NUMERIC + (T.DateType,))
    if isinstance(target, T.DateType):
        return isinstance(source, (T.DateType, T.TimestampType, T.TimestampNTZType, T.StringType))
    if isinstance(target, T.TimestampType):
        return isinstance(source, (T.TimestampType, T.TimestampNTZType, T.DateType, T.StringType))
    if isinstance(target, T.DecimalType):
        return isinstance(source, _NUMERIC + (T.StringType,))
    if isinstance(target, _INTEGRAL):
        return isinstance(source, _INTEGRAL + (T.DecimalType, T.StringType))
    return source == target


def utc_date(col: Column) -> Column:
    """UTC calendar day of a TIMESTAMP, independent of the session time zone."""
    micros = F.unix_micros(col)
    day = F.lit(86_400_000_000)
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))


def utc_midnight(col: Column) -> Column:
    """Midnight UTC of a DATE, as a TIMESTAMP."""
    return F.timestamp_seconds(F.unix_date(col).cast("bigint") * 86_400)


def _cast(col: Column, source: T.DataType, target: T.DataType) -> Column:
    if source == target:
        return col
    if isinstance(target, T.DateType) and isinstance(source, T.TimestampType):
        return utc_date(col)
    if isinstance(target, T.TimestampType) and isinstance(source, T.TimestampNTZType):
        # a timestamp without zone is a UTC wall-clock time
        return F.from_utc_timestamp(col.cast("timestamp"), F.current_timezone())
    if isinstance(target, T.TimestampType) and isinstance(source, T.DateType):
        return utc_midnight(col)
    return col.cast(target)


def _try_cast(col: Column, source: T.DataType, target: T.DataType) -> Column:
    if isinstance(source, T.StringType) and not isinstance(target, T.StringType):
        return col.try_cast(target)
    return _cast(col, source, target)


def _check_columns(name: str, df: DataFrame) -> dict[str, T.DataType]:
    declared = SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in declared.fields:
        if field.name not in actual:
            raise SchemaError(f"table {name}: column {field.name} is missing")
        if not _castable(actual[field.name], field.dataType):
            raise SchemaError(
                f"table {name}: column {field.name} has type {actual[field.name].simpleString()}, "
                f"which cannot be cast to {field.dataType.simpleString()}"
            )
    return actual


def conform(name: str, df: DataFrame) -> DataFrame:
    """Project ``df`` onto the declared schema of table ``name``, casting each column."""
    actual = _check_columns(name, df)
    return df.select(
        *[
            _cast(F.col(f.name), actual[f.name], f.dataType).alias(f.name)
            for f in SCHEMAS[name].fields
        ]
    )


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Open ``<source_dir>/<name>.parquet`` and conform it to its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}; known tables: {', '.join(TABLE_NAMES)}")
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    return conform(name, spark.read.parquet(path))


@dataclass
class Sources:
    """The inputs of one run, each conformed to its declared schema."""

    activity: DataFrame | None = None
    countries: DataFrame | None = None
    installs: DataFrame | None = None
    purchases: DataFrame | None = None
    guild_joins: DataFrame | None = None
    ad_spend: DataFrame | None = None

    def require(self, *names: str) -> None:
        for n in names:
            if getattr(self, n) is None:
                raise ValueError(f"input table {n} is required")


def load_sources(spark: SparkSession, source_dir: str, names: Iterable[str] = TABLE_NAMES) -> Sources:
    """Open the named inputs of ``source_dir``; the others stay unset."""
    return Sources(**{n: read_table(spark, source_dir, n) for n in names})


def source_summary(spark: SparkSession, source_dir: str, names: Iterable[str] = TABLE_NAMES) -> DataFrame:
    """One row per input: its name, rows read and declared column count.

    Each table is read in one pass that also counts values that do not
    survive the cast to the declared type; any such value fails the job with
    an error that names the table and column.
    """
    parts = []
    for name in names:
        raw = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
        actual = _check_columns(name, raw)
        declared = SCHEMAS[name].fields
        # Columns stored under their declared type need no check, so they aren't read.
        cast = [f for f in declared if actual[f.name] != f.dataType]
        lost = [
            F.sum(
                F.when(F.col(f.name).isNotNull() & _try_cast(F.col(f.name), actual[f.name], f.dataType).isNull(), 1)
                .otherwise(0)
            ).alias(f"lost_{i}")
            for i, f in enumerate(cast)
        ]
        counted = raw.agg(F.count(F.lit(1)).alias("n_rows"), *lost)
        checked = F.col("n_rows")
        for i, f in reversed(list(enumerate(cast))):
            checked = F.when(
                F.coalesce(F.col(f"lost_{i}"), F.lit(0)) > 0,
                F.raise_error(F.lit(f"table {name}: column {f.name} has values that cannot be cast to "
                                    f"{f.dataType.simpleString()}")).cast("bigint"),
            ).otherwise(checked)
        parts.append(
            counted.select(
                F.lit(name).alias("table_name"),
                checked.cast("bigint").alias("n_rows"),
                F.lit(len(declared)).cast("int").alias("n_columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
