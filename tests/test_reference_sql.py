"""Each job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from clinlake import jobs
from clinlake.plans import oracles

from compare import duckdb_rows, normalise, spark_rows
from conftest import data_dir

NAMES = sorted(oracles.all_sql())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, scale, name):
    folder = data_dir(scale)
    expected_cols, expected = duckdb_rows(oracles.sql_for(name), folder)
    got_cols, got = spark_rows(getattr(jobs, name)(spark, folder))
    assert got_cols == expected_cols
    assert len(got) == len(expected)
    assert normalise(got) == normalise(expected)
