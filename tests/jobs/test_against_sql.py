"""Check each job that has a reference SQL query against DuckDB's result for that query."""

import importlib
import pkgutil

import pytest

from tablewright import plans
from tests.support import assert_rows_equal, run_sql


def discover_sql_jobs():
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module.name.endswith("_sql") and not module.name.endswith("inputs_sql"):
            jobs_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, sql in vars(importlib.import_module(module.name)).items():
                job = getattr(jobs_module, name.lower(), None)
                if (
                    name.isupper()
                    and getattr(job, "__module__", None) == jobs_module.__name__
                ):
                    yield pytest.param(job, sql, id=job.__name__)


@pytest.mark.parametrize(("job", "sql"), list(discover_sql_jobs()))
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    expected_cols, expected_rows = run_sql(data_dir, sql)
    result = job(spark, data_dir)
    assert result.columns == expected_cols
    assert_rows_equal(result, expected_rows)
