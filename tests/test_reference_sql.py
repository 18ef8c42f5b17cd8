"""Every job that has reference SQL returns the same rows as DuckDB on the same tables."""

import pytest

from cohortlift.plans import jobs
from cohortlift.plans.sql import available, reference_sql
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, name, dataset):
    source = data_dir(dataset)
    df = getattr(jobs, name)(spark, source)
    con = duck(source)
    expected = rows_of_duck(con, reference_sql(name))
    assert_same_rows(rows_of_spark(df), expected, df.columns)
