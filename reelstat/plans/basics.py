"""Single-operator queries over the rental tables.

Each function shows one building block of the reports on real tables: a filter, a
join type, an aggregate, a window, a sort or a scalar expression. Filters are
written so that Catalyst pushes them into the Parquet scan (``startswith``,
``LIKE``, ``IS NULL``), and windows over partitions that can be hot are expressed
as an aggregate joined back (see ``operators.partitions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions import cities, durations
from reelstat.functions.dates import format_day
from reelstat.operators.partitions import anti_join, left_join_in_two, semi_join, with_group_total
from reelstat.operators.ranking import dense_rank_desc, top_k as take_top_k, top_ranks as take_top_ranks
from reelstat.plans.reports import (
    DEFAULT_CATEGORY,
    activity_per_address,
    rentals_per_film,
    revenue_per_film,
    status_flag,
)
from reelstat.sources.tables import RentalTables

# ---------------------------------------------------------------------------
# Projections and filters
# ---------------------------------------------------------------------------


def project_alias(t: RentalTables) -> DataFrame:
    """Category columns renamed for joining: ``id`` and ``cat_name``."""
    return t.category.select(F.col("category_id").alias("id"), F.col("name").alias("cat_name"))


def literal_column(t: RentalTables, label: str = cities.PREFIX_A_LABEL, prefix: str = "a") -> DataFrame:
    """Cities of the lower-case ``a`` segment tagged with the segment's label."""
    return t.city.where(cities.starts_with("city", prefix)).select(
        F.lit(label).alias("title"), "city_id", "city"
    )


def filter_equals(t: RentalTables, value: str = DEFAULT_CATEGORY) -> DataFrame:
    """Categories whose name is exactly ``value`` (case, blanks and accents matter)."""
    return t.category.where(F.col("name") == F.lit(value)).select("category_id", "name")


def filter_prefix(t: RentalTables, prefix: str = "a") -> DataFrame:
    """Cities whose name starts with ``prefix``, case-sensitive."""
    return t.city.where(cities.starts_with("city", prefix)).select("city_id", "city")


def filter_like(t: RentalTables, text: str = "-") -> DataFrame:
    """Cities whose name contains ``text`` (the ASCII hyphen-minus by default)."""
    return t.city.where(cities.contains_text("city", text)).select("city_id", "city")


def string_left(t: RentalTables) -> DataFrame:
    """First character of every city name as stored."""
    return t.city.select("city_id", cities.first_char("city").alias("first_char"))


def filter_is_null(t: RentalTables) -> DataFrame:
    """Open rentals: no return date."""
    return t.rental.where(F.col("return_date").isNull()).select(
        "rental_id", "rental_date", "inventory_id", "customer_id"
    )


def filter_not_null(t: RentalTables) -> DataFrame:
    """Returned rentals, including returns dated before the rental."""
    return t.rental.where(F.col("return_date").isNotNull()).select("rental_id", "return_date")


def filter_at_most(t: RentalTables, bound: str = "24.00") -> DataFrame:
    """Rentals whose rounded absolute length in hours is at most ``bound``."""
    hours = durations.rental_hours("rental_date", "return_date")
    return (
        t.rental.select("rental_id", hours.alias("hours"))
        .where(F.col("hours") <= F.lit(bound).cast("decimal(18,2)"))
    )


def case_when(t: RentalTables) -> DataFrame:
    """Per renter, active and inactive flags that stay NULL when the status is unknown."""
    active = F.col("active")
    return t.renter.select(
        "customer_id", status_flag(active, 1).alias("is_active"), status_flag(active, 0).alias("is_inactive")
    )


# ---------------------------------------------------------------------------
# Rental lengths
# ---------------------------------------------------------------------------


def timestamp_subtract(t: RentalTables) -> DataFrame:
    """Rental length as an ``interval day to second``."""
    return t.rental.select("rental_id", durations.elapsed("rental_date", "return_date").alias("elapsed"))


def epoch_seconds(t: RentalTables) -> DataFrame:
    """Rental length in seconds, exact to the microsecond, sign kept."""
    return t.rental.select("rental_id", durations.elapsed_seconds("rental_date", "return_date").alias("seconds"))


def divide(t: RentalTables) -> DataFrame:
    """Rental length in hours as a ``double``, not truncated, sign kept."""
    return t.rental.select("rental_id", durations.elapsed_hours("rental_date", "return_date").alias("hours"))


def absolute(t: RentalTables) -> DataFrame:
    """Rental length in seconds made positive."""
    return t.rental.select(
        "rental_id", durations.absolute_seconds("rental_date", "return_date").alias("abs_seconds")
    )


def cast_numeric(t: RentalTables) -> DataFrame:
    """Absolute rental length in hours as ``decimal(38,12)``, before rounding to hundredths."""
    return t.rental.select(
        "rental_id", durations.absolute_hours_numeric("rental_date", "return_date").alias("hours_numeric")
    )


def round_half_up(t: RentalTables) -> DataFrame:
    """Signed rental length in hours rounded to 0.01, halves away from zero."""
    return t.rental.select("rental_id", durations.rounded_hours("rental_date", "return_date").alias("hours"))


def rental_hours(t: RentalTables) -> DataFrame:
    """Absolute rental length in hours rounded to 0.01, halves up; NULL for open rentals."""
    return t.rental.select("rental_id", durations.rental_hours("rental_date", "return_date").alias("hours"))


def format_date(t: RentalTables) -> DataFrame:
    """Each rental's calendar day as ``YYYY-MM-DD``."""
    return t.rental.select("rental_id", format_day("rental_date").alias("rental_day"))


# ---------------------------------------------------------------------------
# Joins
# ---------------------------------------------------------------------------


def left_join(t: RentalTables) -> DataFrame:
    """Every city with each of its addresses; cities without one keep a NULL address."""
    joined = left_join_in_two(t.city.select("city_id", "city"), t.address.select("address_id", "city_id"), "city_id")
    return joined.select("city_id", "city", "address_id")


def inner_join(t: RentalTables) -> DataFrame:
    """Each rental with the film of its copy; rentals of unknown copies are dropped."""
    return t.rental.select("rental_id", "inventory_id").join(
        t.inventory.select("inventory_id", "film_id"), "inventory_id"
    ).select("rental_id", "film_id")


def anti_join_renters(t: RentalTables) -> DataFrame:
    """Renters who never rented anything."""
    return anti_join(t.renter.select("customer_id"), t.rental, "customer_id")


def semi_join_films(t: RentalTables, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Films filed under ``category`` (matched exactly), each listed once."""
    ids = t.category.where(F.col("name") == F.lit(category)).select("category_id")
    bridge = t.film_category.select("film_id", "category_id").join(ids, "category_id", "left_semi")
    return semi_join(t.film.select("film_id", "title"), bridge, "film_id")


def aggregate_then_join(t: RentalTables) -> DataFrame:
    """Rentals per renter id (NULL ids as one group), named after counting."""
    counts = t.rental.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rentals"))
    names = t.renter.select("customer_id", "first_name", "last_name")
    return counts.join(names, "customer_id", "left").select("customer_id", "rentals", "first_name", "last_name")


# ---------------------------------------------------------------------------
# Aggregates
# ---------------------------------------------------------------------------


def group_count(t: RentalTables) -> DataFrame:
    """Returned rentals per staff member (non-NULL return dates only)."""
    return t.rental.groupBy("staff_id").agg(F.count("return_date").alias("returned"))


def group_sum(t: RentalTables) -> DataFrame:
    """Total paid per customer id; NULL ids form one group, refunds count negative."""
    return t.payment.groupBy("customer_id").agg(F.sum("amount").cast("decimal(15,2)").alias("total"))


def distinct_rows(t: RentalTables) -> DataFrame:
    """Distinct ``(film_id, category_id)`` pairs of the bridge."""
    return t.film_category.select("film_id", "category_id").distinct()


def derived_table(t: RentalTables) -> DataFrame:
    """Every film with its payment total, computed per film in a nested step."""
    return t.film.select("film_id").join(revenue_per_film(t), "film_id", "left").select(
        "film_id", F.col("revenue").cast("decimal(15,2)").alias("revenue")
    )


# ---------------------------------------------------------------------------
# Windows (as aggregates joined back) and ranks
# ---------------------------------------------------------------------------


def window_count(t: RentalTables) -> DataFrame:
    """Each bridge row with the number of bridge rows of its category."""
    rows = t.film_category.select("film_id", "category_id")
    return with_group_total(rows, ["category_id"], F.count(F.lit(1)), "cat_rows")


def window_sum(t: RentalTables) -> DataFrame:
    """Each payment with the total paid by its customer id (NULL ids as one group)."""
    rows = t.payment.select("payment_id", "customer_id", "amount")
    totals = with_group_total(rows, ["customer_id"], F.sum("amount"), "customer_total")
    return totals.select("payment_id", "customer_id", F.col("customer_total").cast("decimal(15,2)").alias("customer_total"))


def window_conditional_sum(t: RentalTables) -> DataFrame:
    """Each city-address-renter pairing with its city's active count (NULL if no status known).

    The per-city counts come from renters summed per address, then per city, and
    are kept only for rows of the ``city`` table, so that side stays small enough for
    adaptive execution to broadcast it onto the pairings.
    """
    addresses = left_join_in_two(t.city.select("city_id"), t.address.select("address_id", "city_id"), "city_id")
    pairs = left_join_in_two(addresses, t.renter.select("customer_id", "address_id"), "address_id")
    per_city = (
        t.address.select("address_id", "city_id")
        .join(activity_per_address(t).select("address_id", "ca"), "address_id")
        .groupBy("city_id")
        .agg(F.sum("ca").alias("ca"))
        .join(t.city.select("city_id"), "city_id", "left_semi")
    )
    return pairs.join(per_city, "city_id", "left").select("city_id", "address_id", "customer_id", "ca")


def window_dense_rank(t: RentalTables) -> DataFrame:
    """Films ranked by number of rentals, dense ranks without gaps (most rented is 1)."""
    return dense_rank_desc(rentals_per_film(t), "rentals", "pos").select("film_id", "rentals", "pos")


def sort_by_column(t: RentalTables) -> DataFrame:
    """All films by rental duration, longest first, unknown durations at the top."""
    return t.film.select("film_id", "rental_duration").orderBy(
        F.col("rental_duration").desc_nulls_first(), F.col("film_id").asc()
    )


def sort_by_expression(t: RentalTables) -> DataFrame:
    """Copies by how often they were rented, least rented first."""
    counts = t.rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("rentals"))
    return counts.orderBy(F.col("rentals").asc(), F.col("inventory_id").asc_nulls_last())


def top_k(t: RentalTables, k: int = 10) -> DataFrame:
    """The ``k`` most rented films; ties go to the smaller film id."""
    return take_top_k(rentals_per_film(t), [F.col("rentals").desc(), F.col("film_id").asc_nulls_last()], k)


def top_ranks(t: RentalTables, n: int = 3) -> DataFrame:
    """Films whose rental count is among the ``n`` largest distinct counts, ties kept."""
    return take_top_ranks(rentals_per_film(t), "rentals", n).select("film_id", "rentals")


# ---------------------------------------------------------------------------
# Set operations
# ---------------------------------------------------------------------------


def union_all(t: RentalTables) -> DataFrame:
    """Both city segments stacked; a city in both appears twice."""
    branches = [
        t.city.where(test).select(F.lit(label).alias("title"), "city_id")
        for label, test in cities.default_segments()
    ]
    out = branches[0]
    for branch in branches[1:]:
        out = out.unionByName(branch)
    return out


def renters_sharing_address(t: RentalTables) -> DataFrame:
    """Renters whose address is shared, with how many other renters are registered there.

    The table meets itself on ``address_id`` through a per-address count joined
    back, so an address holding many renters costs one row per renter rather than
    one per pair.
    """
    housed = t.renter.where(F.col("address_id").isNotNull()).select("customer_id", "address_id")
    counted = with_group_total(housed, ["address_id"], F.count(F.lit(1)), "residents")
    return counted.where(F.col("residents") > 1).select(
        "customer_id", "address_id", (F.col("residents") - 1).alias("others")
    )
