"""Reports on the use of copies and renters, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelstat.operators.quantiles import group_quantiles
from reelstat.plans import references, rental_facts, reports, usage
from reelstat.sources.tables import RentalTables
from tests.tables import write_tables

START = dt.datetime(2021, 5, 27)
AS_OF = dt.datetime(2021, 6, 10)


def test_sold_out_minutes_equal_a_count_of_every_minute(spark, scratch):
    rng = random.Random(6)
    copies = [(i, i % 7) for i in range(15)]
    rentals = []
    for i in range(120):
        rented = START + dt.timedelta(minutes=rng.randrange(15 * 1440))
        back = None if rng.random() < 0.03 else rented + dt.timedelta(minutes=rng.randrange(-600, 3 * 1440))
        rentals.append((i, rented, rng.randrange(17), back))
    tables = {
        "inventory": (["inventory_id", "film_id"], copies),
        "rental": (["rental_id", "rental_date", "inventory_id", "return_date"], rentals),
        "film": (["film_id", "title"], [(f, f"film {f}") for f in range(6)]),
    }
    out: dict[int, set[int]] = {copy: set() for copy, _ in copies}
    for _, rented, copy, back in rentals:
        first, last = sorted(min(t, AS_OF) for t in (rented, back or AS_OF))
        if copy in out:
            out[copy] |= set(range((first - START) // dt.timedelta(minutes=1), (last - START) // dt.timedelta(minutes=1)))
    found = usage.sold_out_hours_per_film(RentalTables(spark, write_tables(spark, scratch, tables)), AS_OF).collect()
    assert len(found) == 7 and any(r.sold_out_hours for r in found if r.copies > 1)
    for row in found:
        own = [out[copy] for copy, film in copies if film == row.film_id]
        minutes = len(set.intersection(*own))
        assert row.copies == len(own) and row.title == (f"film {row.film_id}" if row.film_id < 6 else None)
        assert row.sold_out_hours == (Decimal(minutes) / 60 + Decimal("0.005")).quantize(Decimal("0.01"), "ROUND_FLOOR")


def test_retention_counts_each_renter_once_a_month(spark, scratch):
    days = {1: ["2020-11-30", "2021-01-01", "2021-01-31"], 2: ["2020-11-01"], 3: ["2021-01-15", "2022-01-01"], None: ["2020-01-01"]}
    rentals = [(i, customer, dt.datetime.fromisoformat(day)) for i, (customer, day) in enumerate((c, d) for c, own in days.items() for d in reversed(own))]
    root = write_tables(spark, scratch, {"rental": (["rental_id", "customer_id", "rental_date"], rentals)})
    found = {(str(r.cohort), r.months_later): r.renters for r in usage.renter_retention(RentalTables(spark, root)).collect()}
    assert found == {("2020-11-01", 0): 2, ("2020-11-01", 2): 1, ("2021-01-01", 0): 1, ("2021-01-01", 12): 1}


def test_quantiles_occur_in_their_group(spark):
    rng = random.Random(2)
    values = [(rng.choice(["a", "b", None]), int(rng.expovariate(0.0005)) - 900) for _ in range(3000)] + [("one", 5)] + [("hot", 7)] * 500
    counts = spark.createDataFrame(values, "name string, v long").withColumn("n", F.lit(1))
    for row in group_quantiles(counts, "name", "v", {"low": 1, "median": 50, "p90": 90, "most": 100}).collect():
        own = sorted(v for name, v in values if name == row.name) if row.name else sorted(v for name, v in values if name is None)
        assert [row.n, row.low, row.median, row.p90, row.most] == [len(own), *(own[-(-len(own) * p // 100) - 1] for p in (1, 50, 90, 100))]


def test_references_to_missing_rows(spark, scratch):
    tables = {name: (["last_update"], []) for name in ("film", "category", "film_category", "actor", "film_actor", "inventory", "address", "city")}
    tables |= {
        "renter": (["customer_id", "address_id"], [(1, None), (2, 9), (3, 9)]),
        "rental": (["rental_id", "customer_id", "inventory_id"], [(i, 8 if i % 2 else 1, None) for i in range(100)]),
        "payment": (["payment_id", "customer_id", "rental_id"], [(1, 8, 99), (2, 2, 100), (3, None, None)]),
    }
    found = Counter(tuple(r) for r in references.broken_references(RentalTables(spark, write_tables(spark, scratch, tables))).collect())
    assert found == Counter([("rental", "customer_id", 8, 50), ("payment", "customer_id", 8, 1), ("payment", "rental_id", 100, 1), ("renter", "address_id", 9, 2)])


@pytest.fixture(scope="module")
def stored_facts(spark, data_root, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("facts"))
    tables = RentalTables(spark, f"{data_root}/odd")
    rental_facts.store(rental_facts.build(tables), path)
    return path, tables


def test_facts_hold_every_payment_of_a_rental(spark, stored_facts):
    path, t = stored_facts
    paid = t.payment.join(t.rental.select("rental_id").distinct(), "rental_id").agg(F.sum("amount")).first()[0]
    facts = rental_facts.read(spark, path)
    assert facts.agg(F.sum("paid")).first()[0] == paid and facts.count() == t.rental.count()


def test_facts_of_a_month_are_read_from_its_folder(spark, stored_facts):
    path, t = stored_facts
    month = rental_facts.read(spark, path, "2021-03-09", "2021-03-31")
    assert month.count() == t.rental.where(F.trunc("rental_date", "month") == "2021-03-01").count() > 0
    assert {f.split("month=")[1][:10] for f in (r[0] for r in month.select(F.input_file_name()).distinct().collect())} == {"2021-03-01"}
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "month" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]


def test_storing_a_month_again_leaves_the_others(spark, stored_facts):
    path, _ = stored_facts
    before = rental_facts.read(spark, path).count()
    april = spark.createDataFrame(rental_facts.read(spark, path, "2021-04-01", "2021-04-30").limit(3).collect(), rental_facts.read(spark, path).schema)
    removed = rental_facts.read(spark, path, "2021-04-01", "2021-04-30").count() - 3
    rental_facts.store(april, path)
    assert rental_facts.read(spark, path).count() == before - removed


def test_revenue_counts_a_payment_once_above_the_categories(spark, scratch):
    may, june = dt.datetime(2021, 5, 31, 23), dt.datetime(2021, 6, 1)
    tables = {
        "payment": (["payment_id", "rental_id", "amount", "payment_date"], [
            (1, 1, Decimal("2.00"), may), (2, 1, None, june), (3, None, Decimal("1.00"), may), (4, 9, Decimal("0.50"), june),
        ]),
        "rental": (["rental_id", "inventory_id"], [(1, 1)]),
        "inventory": (["inventory_id", "film_id", "store_id"], [(1, 1, 3)]),
        "film_category": (["film_id", "category_id"], [(1, 1), (1, 2), (1, 2)]),
        "category": (["category_id", "name"], [(1, "Drama"), (2, "Crime")]),
    }
    rows = reports.monthly_revenue_summary(RentalTables(spark, write_tables(spark, scratch, tables))).collect()
    found = {(r.level, r.month and r.month.month, r.store_id, r.category): (r.payments, r.revenue and float(r.revenue)) for r in rows}
    assert len(rows) == len(found) and found == {
        ("category", 5, 3, "Drama"): (1, 2.0), ("category", 5, 3, "Crime"): (2, 4.0), ("category", 5, None, None): (1, 1.0),
        ("category", 6, 3, "Drama"): (1, None), ("category", 6, 3, "Crime"): (2, None), ("category", 6, None, None): (1, 0.5),
        ("store", 5, 3, None): (1, 2.0), ("store", 5, None, None): (1, 1.0), ("store", 6, 3, None): (1, None), ("store", 6, None, None): (1, 0.5),
        ("month", 5, None, None): (2, 3.0), ("month", 6, None, None): (2, 0.5), ("total", None, None, None): (4, 3.5),
    }
