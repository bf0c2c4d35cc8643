"""Physical plans keep the properties the jobs rely on at scale.

Filters reach the Parquet scan, scans read only the columns used, totals over
possibly hot keys are aggregates rather than windows, and the only single-partition
step of a global rank works on distinct values.
"""

from __future__ import annotations

import pytest

from reelstat.plans import jobs
from tests import compare


def _plan(df, capsys, mode: str = "formatted") -> str:
    capsys.readouterr()
    df.explain(mode=mode)
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def root():
    return compare.data_dir("sf0.01")


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("filter_prefix", "StringStartsWith(city,a)"),
        ("filter_like", "StringContains(city,-)"),
        ("filter_is_null", "IsNull(return_date)"),
        ("filter_equals", "EqualTo(name,Children)"),
        ("top_category_by_rental_hours", "Or(StringStartsWith(city,a),StringContains(city,-))"),
    ],
)
def test_filters_reach_the_scan(spark, root, capsys, name, pushed):
    plan = _plan(getattr(jobs, name)(spark, root), capsys)
    assert any("PushedFilters" in line and pushed in line for line in plan.splitlines())


def test_scans_read_only_used_columns(spark, root, capsys):
    plan = _plan(jobs.top_k(spark, root), capsys)
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("rental_date" not in s and "last_update" not in s for s in schemas)


@pytest.mark.parametrize("name", ["window_count", "window_sum", "window_conditional_sum", "customer_activity_by_city"])
def test_group_totals_are_not_windows(spark, root, capsys, name):
    plan = _plan(getattr(jobs, name)(spark, root), capsys)
    assert "Window" not in plan


def test_global_rank_moves_only_distinct_values_to_one_task(spark, root, capsys):
    plan = _plan(jobs.window_dense_rank(spark, root), capsys, mode="simple")
    single = [line for line in plan.splitlines() if "Exchange SinglePartition" in line]
    assert len(single) == 1
    # The one-task step sits on the de-duplicated values, directly above their aggregate.
    below = plan.splitlines()[plan.splitlines().index(single[0]) + 1]
    assert "HashAggregate" in below and "_ranked_value" in below


def test_rentals_are_aggregated_before_the_bridges(spark, root, capsys):
    plan = _plan(jobs.actor_rental_counts(spark, root), capsys)
    # Partial aggregation of rentals per copy happens in the scan's stage.
    assert "partial_count" in plan


def test_snapshot_choice_uses_hash_aggregates(spark, root, capsys):
    from reelstat.plans import snapshots
    from reelstat.sources import feed

    responses = feed.typed_responses(feed.read_capture(spark, root))
    plan = _plan(snapshots.choose_snapshots(snapshots.classify(responses)), capsys, mode="simple")
    assert "HashAggregate" in plan and "SortAggregate" not in plan
