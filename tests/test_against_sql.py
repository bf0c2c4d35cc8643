"""Every query with a SQL statement gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from reelstat.plans import jobs
from reelstat.plans import sql as statements
from tests import compare


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", statements.names())
def test_query_matches_sql(spark, data_root, scale, name):
    root = compare.data_dir(scale)
    result = getattr(jobs, name)(spark, root)
    problem = compare.diff(result, root, statements.text(name))
    assert problem is None, problem


def test_every_statement_has_a_job():
    assert all(hasattr(jobs, name) for name in statements.names())
