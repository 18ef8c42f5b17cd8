"""Reading inputs: every row arrives under the declared schema, without an exchange."""

import pytest

from cohortlift.sources.readers import read_table, source_summary
from cohortlift.sources.schemas import SCHEMAS


def test_table_keeps_every_row_and_its_splits(spark, tmp_path):
    rows = [(f"C{i:02d}", f"Country {i}") for i in range(40)] + [("XX", None), (None, "No code")]
    spark.createDataFrame(rows, "country_code string, country_name string").coalesce(1).write.parquet(f"{tmp_path}/countries.parquet")
    df = read_table(spark, str(tmp_path), "countries")
    assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
    assert sorted(df.collect(), key=repr) == sorted([tuple(r) for r in rows], key=repr)


def test_summary_reads_only_columns_that_need_a_cast(spark, tmp_path):
    rows = [("AA", 1), ("BB", 2), (None, None)]
    spark.createDataFrame(rows, "country_code string, country_name int").write.parquet(f"{tmp_path}/countries.parquet")
    df = source_summary(spark, str(tmp_path), ["countries"])
    assert "ReadSchema: struct<country_name:int>" in df._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in df.collect()] == [("countries", 3, 2)]


def test_summary_fails_on_a_value_that_cannot_be_cast(spark, tmp_path):
    # Made-up spend with one amount that is no number.
    rows = [("2024-01-01", "10.50"), ("2024-01-02", "ten")]
    known = {"spend_date": "cast(d as date)", "spend": "s"}
    raw = spark.createDataFrame(rows, "d string, s string")
    columns = [f"{known.get(f.name, 'cast(null as ' + f.dataType.simpleString() + ')')} as {f.name}" for f in SCHEMAS["ad_spend"]]
    raw.selectExpr(*columns).write.parquet(f"{tmp_path}/ad_spend.parquet")
    with pytest.raises(Exception, match="column spend has values that cannot be cast"):
        source_summary(spark, str(tmp_path), ["ad_spend"]).collect()
