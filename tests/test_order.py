"""Reports whose order is part of the answer return rows in that order."""

from __future__ import annotations

import pytest

from reelstat.plans import jobs
from tests import compare


def _desc_nulls_first(values):
    key = [(v is not None, -(v or 0)) for v in values]
    return key == sorted(key)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sorted_reports(spark, scale):
    root = compare.data_dir(scale)
    nums = [r.num for r in jobs.films_per_category(spark, root).collect()]
    assert nums == sorted(nums, reverse=True)
    nums = [r.num for r in jobs.films_per_category_name(spark, root).collect()]
    assert nums == sorted(nums, reverse=True)
    cna = [r.cna for r in jobs.customer_activity_by_city(spark, root).collect()]
    assert _desc_nulls_first(cna)
    durations = [r.rental_duration for r in jobs.sort_by_column(spark, root).collect()]
    assert _desc_nulls_first(durations)
    counts = [r.rentals for r in jobs.sort_by_expression(spark, root).collect()]
    assert counts == sorted(counts)
    top = jobs.top_k(spark, root).collect()
    assert [(-r.rentals, r.film_id) for r in top] == sorted((-r.rentals, r.film_id) for r in top)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_actors_in_category_runs_from_rank_three_down(spark, scale):
    root = compare.data_dir(scale)
    ranks = {r.actor_id: r.pos for r in jobs.category_actor_film_counts(spark, root).collect()}
    order = [ranks[r.actor_id] for r in jobs.top_actors_in_category(spark, root).collect()]
    assert order == sorted(order, reverse=True)
    assert set(order) <= {1, 2, 3}
