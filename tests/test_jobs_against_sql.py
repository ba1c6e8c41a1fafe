"""Check that every job with a reference SQL query returns the same result as that query."""

import importlib
import importlib.util

import pytest

from boxframe.plans.catalog import discover_jobs
from tests.support.tables import assert_same_rows, run_sql


def get_reference_sql(job):
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), f"{job.__name__.upper()}_SQL", None
    )


@pytest.mark.parametrize(
    "job", [job for job in discover_jobs().values() if get_reference_sql(job)]
)
def test_job_matches_reference_sql(spark, data_dir, job):
    columns, expected = run_sql(data_dir, get_reference_sql(job))
    result_df = job(spark, data_dir)
    assert expected
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)
