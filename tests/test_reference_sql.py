"""Each job with reference SQL returns the same rows as that SQL run in DuckDB."""

import os

import pytest

from memberflow import jobs
from memberflow.job_sql import JOB_SQL
from tests.compare import diff, duckdb_connection, rows_of_duckdb, rows_of_spark

JOB_FUNCTIONS = {
    "parse_intent_messages": jobs.parse_intent_messages_job,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOB_SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    job = JOB_FUNCTIONS.get(name) or getattr(jobs, name)
    df = job(spark, tables)
    con = duckdb_connection(tables)
    only_spark, only_duck = diff(rows_of_spark(df), rows_of_duckdb(con, JOB_SQL[name], df.columns))
    assert not only_spark and not only_duck, (only_spark, only_duck)
