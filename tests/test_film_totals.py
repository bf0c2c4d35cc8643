"""Film totals kept up to date batch by batch, on small tables made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from reelstat.plans import film_totals


def test_payments_wait_for_their_rental_and_repeats_change_nothing(spark, scratch):
    inventory = spark.createDataFrame([(1, 10), (2, 20)], "inventory_id long, film_id long")
    film = spark.createDataFrame([(10,), (20,), (30,)], "film_id long")

    def add(batch, rentals, payments):
        paid = [(rental, None if amount is None else Decimal(amount)) for rental, amount in payments]
        rows = spark.createDataFrame(rentals, "rental_id long, inventory_id long"), spark.createDataFrame(paid, "rental_id long, amount decimal(5,2)")
        film_totals.add_batch(scratch, batch, *rows, inventory)
        return {r.film_id: (r.rentals, r.paid) for r in film_totals.totals(film, scratch, batch).collect()}

    batches = [
        ([(100, 1), (101, 9)], [(100, "1.50"), (200, "4.00"), (101, "9.00"), (None, "9.00"), (300, "2.00")]),
        ([(200, 2), (201, 1)], [(100, "0.25"), (200, None), (201, None)]),
        ([], [(200, "-1.00")]),
        ([(300, 1)], []),
    ]
    wanted = [
        {10: (1, Decimal("1.50")), 20: (0, None), 30: (0, None)},
        {10: (2, Decimal("1.75")), 20: (1, Decimal("4.00")), 30: (0, None)},
        {10: (2, Decimal("1.75")), 20: (1, Decimal("3.00")), 30: (0, None)},
        {10: (3, Decimal("3.75")), 20: (1, Decimal("3.00")), 30: (0, None)},
    ]
    for number, batch in enumerate(batches):
        assert add(number, *batch) == wanted[number]
        assert add(number, *batch) == wanted[number]
