"""Every SQL-backed query again, planned as on a large cluster.

Small test tables make Spark broadcast nearly every join. Here automatic
broadcasts are switched off and adaptive skew splitting is forced at tiny sizes,
so the queries run with shuffled sort-merge joins and split partitions, the shapes
they take when tables are large and keys are hot. Only the explicit broadcasts of
one-row-per-day feed tables remain.
"""

from __future__ import annotations

import pytest

from reelstat.plans import jobs
from reelstat.plans import sql as statements
from tests import compare

LARGE_SHAPES = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def large_shapes(spark):
    before = {key: spark.conf.get(key, None) for key in LARGE_SHAPES}
    for key, value in LARGE_SHAPES.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in before.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.mark.parametrize("name", statements.names())
def test_query_matches_sql_without_broadcasts(large_shapes, name):
    root = compare.data_dir("odd")
    problem = compare.diff(getattr(jobs, name)(large_shapes, root), root, statements.text(name))
    assert problem is None, problem


def test_plans_use_shuffled_joins(large_shapes, capsys):
    root = compare.data_dir("odd")
    jobs.join_chain(large_shapes, root).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan
