"""Each table-shaped job returns the same rows as its DuckDB statement.

The statements are written from what each job must return, independently of
the Spark plans, and run over the same raw tables.  The ``odd`` folder holds
NULLs, repeated rows and repeated keys; ``sf0.001`` is ordinary data.
"""

from __future__ import annotations

import os

import pytest

from furlong.plans import jobs, learning, outcomes
from furlong.plans.reference_sql import reference_sql
from tests.sqlcheck import compare, duck

STATEMENTS = reference_sql()


def _job(name):
    return next(getattr(m, name) for m in (jobs, learning, outcomes) if hasattr(m, name))


@pytest.fixture(scope="module")
def connections(data_root):
    return {d: duck(os.path.join(data_root, d)) for d in ("odd", "sf0.001")}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, data_root, connections, name, folder):
    df = _job(name)(spark, os.path.join(data_root, folder))
    problems = compare(df, connections[folder], STATEMENTS[name])
    assert not problems, "\n".join(problems)
