"""Each job with a check SQL file returns the same rows as that SQL run in DuckDB.

The comparison runs on the sf0.01 tables and, when present next to them, on the
small copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest
from compare import assert_same_rows, duckdb_rows

from adoptima import jobs
from adoptima.plans.sql import load_all

CHECK_SQL = load_all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHECK_SQL))
def test_job_matches_check_sql(spark, data_root, folder, name):
    source_dir = f"{data_root}/{folder}"
    if not os.path.isdir(source_dir):
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, source_dir)
    spark_rows = [tuple(r) for r in df.collect()]
    sql_columns, sql_rows = duckdb_rows(source_dir, CHECK_SQL[name])
    assert_same_rows(df.columns, spark_rows, sql_columns, sql_rows)
