"""The reports on small hand-made tables whose answers were worked out by hand.

The rows are made up for the test: six films, four categories (one empty), six
actors, five copies, five rentals around 2021-01-10 and six renters in six cities.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from reelstat.plans import basics, batch, reports
from reelstat.sources.tables import RentalTables
from tests.tables import write_tables

T0 = dt.datetime(2021, 1, 10)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("handmade"))
    write_tables(
        spark,
        root,
        {
            "film": (["film_id", "title", "rental_duration"], [(1, "F1", 3), (2, "F2", 5), (3, "F3", 7), (4, "F4", 4), (5, "F5", 6), (6, "F6", 2)]),
            "category": (["category_id", "name"], [(1, "Action"), (2, "Children"), (3, "Drama"), (4, "Empty")]),
            "film_category": (["film_id", "category_id"], [(1, 1), (2, 1), (2, 2), (3, 2), (4, 2), (5, 2), (6, 3)]),
            "actor": (["actor_id", "first_name", "last_name"], [(n, f"First{n}", f"Last{n}") for n in range(1, 7)]),
            "film_actor": (
                ["actor_id", "film_id"],
                [(1, 2), (1, 3), (1, 4), (1, 5), (2, 2), (2, 3), (2, 4), (3, 3), (3, 4), (3, 5), (4, 1), (4, 2), (4, 3), (5, 5)],
            ),
            "inventory": (["inventory_id", "film_id", "store_id"], [(10, 1, 1), (11, 1, 1), (20, 2, 1), (30, 3, 2), (40, 4, 2)]),
            "rental": (
                ["rental_id", "inventory_id", "customer_id", "rental_date", "return_date"],
                [
                    (100, 10, 1, T0, T0 + dt.timedelta(hours=10)),
                    (101, 30, 2, T0, T0 + dt.timedelta(hours=100)),
                    (102, 20, 4, T0, T0 + dt.timedelta(seconds=3618)),
                    (103, 30, 3, T0, T0 - dt.timedelta(hours=5)),
                    (104, 30, 1, T0, None),
                ],
            ),
            "payment": (
                ["rental_id", "amount"],
                [(100, Decimal("4.00")), (100, Decimal("1.00")), (101, Decimal("2.50")), (102, Decimal("3.00")), (103, Decimal("0.99"))],
            ),
            "renter": (["customer_id", "address_id", "active"], [(1, 1, 1), (2, 2, 0), (3, 3, 1), (4, 4, 2), (5, 2, 0), (6, 1, None)]),
            "address": (["address_id", "city_id"], [(1, 1), (2, 2), (3, 3), (4, 4), (6, 6)]),
            "city": (["city_id", "city"], [(1, "alpha"), (2, "Aston"), (3, "b-town"), (4, "a-ville"), (5, "Ghost"), (6, "Vacant")]),
        },
    )
    return RentalTables(spark, root)


def test_films_per_category(tables):
    rows = [(r.category_name, r.num) for r in reports.films_per_category(tables).collect()]
    assert rows == [("Children", 4), ("Action", 2), ("Drama", 1)]
    assert [tuple(r) for r in reports.films_per_category_name(tables).collect()] == rows


def test_top_actors_by_rentals_breaks_ties_by_id(tables):
    assert [r.actor_id for r in reports.top_actors_by_rentals(tables).collect()] == [4, 1, 2, 3]
    counts = {r.actor_id: r.rents for r in reports.actor_rental_counts(tables).collect()}
    assert counts == {4: 5, 1: 4, 2: 4, 3: 3}


def test_top_actors_by_rental_duration_keeps_uncast_films(tables):
    rows = [(r.actor_id, r.sum_rent) for r in reports.top_actors_by_rental_duration(tables).collect()]
    assert rows == [(1, 22), (3, 17), (2, 16), (4, 15), (5, 6), (None, 2)]


def test_top_category_by_revenue_ranks_missing_totals_first(tables):
    assert [r.name for r in reports.top_category_by_revenue(tables).collect()] == ["Drama"]
    assert [r.name for r in reports.top_category_by_revenue(tables, nulls_first=False).collect()] == ["Action"]
    totals = {r.name: r.revenue for r in reports.category_revenue_totals(tables).collect()}
    assert totals == {"Drama": None, "Action": Decimal("8.00"), "Children": Decimal("6.49")}


def test_films_not_in_inventory(tables):
    assert sorted(tuple(r) for r in reports.films_not_in_inventory(tables).collect()) == [(5, "F5"), (6, "F6")]


def test_top_actors_in_category_keeps_ties(tables):
    rows = [r.actor_id for r in reports.top_actors_in_category(tables).collect()]
    assert rows[0] == 4 and sorted(rows[1:3]) == [2, 3] and rows[3] == 1 and len(rows) == 4
    ranks = {r.actor_id: (r.cnt, r.pos) for r in reports.category_actor_film_counts(tables).collect()}
    assert ranks == {1: (4, 1), 2: (3, 2), 3: (3, 2), 4: (2, 3), 5: (1, 4)}


def test_customer_activity_by_city_separates_null_and_zero(tables):
    rows = [tuple(r) for r in reports.customer_activity_by_city(tables).collect()]
    assert sorted(rows[:2]) == [(5, "Ghost", None, None), (6, "Vacant", None, None)]
    assert rows[2] == (2, "Aston", 0, 2)
    assert sorted(rows[3:]) == [(1, "alpha", 1, 0), (3, "b-town", 1, 0), (4, "a-ville", 0, 0)]


def test_rental_hours_by_segment(tables):
    totals = {(r.title, r.name): r.sum_rental for r in reports.segment_category_rental_hours(tables).collect()}
    assert totals == {
        ("For cities started with a", "Action"): Decimal("11.01"),
        ("For cities started with a", "Children"): Decimal("1.01"),
        ("For cities contain -", "Children"): Decimal("6.01"),
        ("For cities contain -", "Action"): Decimal("1.01"),
    }
    winners = {r.title: r.name for r in reports.top_category_by_rental_hours(tables).collect()}
    assert winners == {"For cities started with a": "Action", "For cities contain -": "Children"}


def test_shared_facts_give_the_same_reports(tables):
    shared = batch.rental_reports(tables)
    assert [r.actor_id for r in shared["top_actors_by_rentals"].collect()] == [4, 1, 2, 3]
    assert [r.name for r in shared["top_category_by_revenue"].collect()] == ["Drama"]
    winners = {r.title: r.name for r in shared["top_category_by_rental_hours"].collect()}
    assert winners == {"For cities started with a": "Action", "For cities contain -": "Children"}


def test_operators_on_handmade_rows(tables):
    assert sorted(r.film_id for r in basics.semi_join_films(tables).collect()) == [2, 3, 4, 5]
    assert sorted(r.customer_id for r in basics.anti_join_renters(tables).collect()) == [5, 6]
    assert sorted((r.title, r.city_id) for r in basics.union_all(tables).collect()) == [
        ("For cities contain -", 3),
        ("For cities contain -", 4),
        ("For cities started with a", 1),
        ("For cities started with a", 4),
    ]
    hours = {r.rental_id: r.hours for r in basics.filter_at_most(tables).collect()}
    assert hours == {100: Decimal("10.00"), 102: Decimal("1.01"), 103: Decimal("5.00")}


def test_overdue_rentals_count_open_ones_past_their_time(tables):
    month = dt.date(2021, 1, 1)
    # Nothing is late by the last return; ten days on, the open rental of a seven-day film is.
    assert reports.overdue_rentals_by_store(tables).collect() == []
    later = reports.overdue_rentals_by_store(tables, as_of=T0 + dt.timedelta(days=10))
    assert later.columns == ["store_id", "month", "overdue", "still_out"]
    assert [tuple(r) for r in later.collect()] == [(2, month, 1, 1)]


def test_join_chain_and_totals_on_handmade_rows(tables):
    chain = reports.join_chain(tables).collect()
    # Film 2 has two categories, so its rental appears twice; copies 11 and 40 were never rented.
    assert sorted((r.rental_id, r.name) for r in chain if r.film_id == 2) == [(102, "Action"), (102, "Children")]
    assert {r.inventory_id for r in chain if r.rental_id is None} == {11, 40, None}
    assert [(r.customer_id, r.city) for r in chain if r.rental_id == 103] == [(3, "b-town")]
    assert sorted((r.city_id, r.name, r.sum_rental) for r in reports.rental_hours_by_city(tables).collect()) == [
        (1, "Action", Decimal("10.00")),
        (1, "Children", None),
        (2, "Children", Decimal("100.00")),
        (3, "Children", Decimal("5.00")),
        (4, "Action", Decimal("1.01")),
        (4, "Children", Decimal("1.01")),
    ]
    active = {(r.city_id, r.customer_id): r.ca for r in basics.window_conditional_sum(tables).collect()}
    assert active == {(1, 1): 1, (1, 6): 1, (2, 2): 0, (2, 5): 0, (3, 3): 1, (4, 4): 0, (5, None): None, (6, None): None}


def test_every_report_is_written(tables, scratch):
    written = {r.report: r.rows for r in batch.write_rental_reports(tables, scratch).collect()}
    assert written == {
        "films_per_category": 3,
        "films_per_category_name": 3,
        "top_actors_by_rentals": 4,
        "top_actors_by_rental_duration": 6,
        "top_category_by_revenue": 1,
        "films_not_in_inventory": 2,
        "top_actors_in_category": 4,
        "customer_activity_by_city": 6,
        "top_category_by_rental_hours": 2,
    }
