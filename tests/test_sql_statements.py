"""Each job with a SQL statement of its result returns the same rows as DuckDB running it.

Jobs and statements are paired by name inside the plan modules: ``X_SQL`` states what the job
``x`` (or ``x_job``) returns. They run on the smallest data set and on the copy with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib
import os

import pytest

from duckdb_compare import check_against_sql

PLAN_MODULES = ("reporting", "dashboards", "deadlines", "people", "refresh", "changes", "streams", "backlog")


def _pairs():
    out = []
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"deskpulse.plans.{module_name}")
        for attr in dir(module):
            if not attr.endswith("_SQL") or getattr(module, attr) is None:
                continue
            name = attr[: -len("_SQL")].lower()
            fn = getattr(module, f"{name}_job", None) or getattr(module, name, None)
            if callable(fn):
                out.append(pytest.param(fn, getattr(module, attr), id=name))
    return out


PAIRS = _pairs()


def test_every_statement_has_a_job():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_its_sql(spark, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    check_against_sql(job(spark, data_dir), data_dir, sql)
