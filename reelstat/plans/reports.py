"""The rental reports and the measures behind them.

Each report reads like its question but is planned for a large, skewed fact table:

* Facts are reduced to one row per film (rentals, revenue, segment hours) with
  two-phase aggregates *before* they meet the bridge tables, so a film in two
  categories or with fifteen cast members multiplies a per-film total, not every
  rental. The totals are exactly what joining every rental through the bridges and
  summing would give, including repeated bridge rows, which credit again.
* Joins carry no broadcast hints: adaptive execution broadcasts a side once it has
  measured it and splits a hot key's partition (one renter may hold a tenth of all
  rentals).
* Global ranks avoid single-partition windows (see ``operators.ranking``).

NULL ordering follows the PostgreSQL convention: in a descending sort NULL comes
first, so a category with no revenue or hours wins unless ``nulls_first=False``.
Ties at a cut go to the smaller key, NULL last. Entity ids (``film_id``,
``actor_id``, ...) are unique in their own tables; the reports rely on that only to
name groups, never to drop rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions import cities
from reelstat.functions.durations import rental_hours
from reelstat.operators.partitions import anti_join
from reelstat.operators.ranking import dense_rank_desc, top_k, top_ranks
from reelstat.sources.tables import RentalTables

DEFAULT_CATEGORY = "Children"


def _desc(c: str, nulls_first: bool) -> Column:
    return F.col(c).desc_nulls_first() if nulls_first else F.col(c).desc_nulls_last()


# ---------------------------------------------------------------------------
# Per-film facts
# ---------------------------------------------------------------------------


def rentals_per_film(t: RentalTables) -> DataFrame:
    """``(film_id, rentals)``: rentals of any copy of the film; films never rented are absent.

    Rentals are counted per copy first (combined before the shuffle), then copies
    are attached to films. Rentals of unknown copies count for no film.
    """
    per_copy = t.rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_copy.join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("n").alias("rentals"))
    )


def revenue_per_film(t: RentalTables) -> DataFrame:
    """``(film_id, revenue)``: payments of the rentals of the film's copies.

    ``revenue`` ignores NULL amounts and is NULL when every amount is NULL. Payments
    with a NULL or unknown ``rental_id`` and rentals of unknown copies reach no film.
    """
    paid = t.payment.where(F.col("rental_id").isNotNull()).select("rental_id", "amount")
    per_copy = (
        paid.join(t.rental.select("rental_id", "inventory_id"), "rental_id")
        .groupBy("inventory_id")
        .agg(F.sum("amount").alias("amount"))
    )
    return (
        per_copy.join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("amount").alias("revenue"))
    )


def category_names_per_film(t: RentalTables) -> DataFrame:
    """``(film_id, category_id, name)``: one row per film row and bridge row.

    A film with no bridge row keeps one row with NULL category; unknown category ids
    and NULL names give a NULL ``name``. Repeated bridge rows stay repeated.
    """
    named = t.film_category.select("film_id", "category_id").join(
        t.category.select("category_id", "name"), "category_id", "left"
    )
    return t.film.select("film_id").join(named, "film_id", "left")


def segment_hours_per_film(t: RentalTables, segments: list[tuple[str, Column]] | None = None) -> DataFrame:
    """``(title, film_id, hours)``: rounded hours of the rentals of segment renters, per film.

    A film appears under a segment when any of its rentals has a renter living in
    the segment; ``hours`` is NULL when all those rentals are open.
    """
    hours = t.rental.select("inventory_id", "customer_id", rental_hours("rental_date", "return_date").alias("hours"))
    per_copy = (
        hours.join(segment_renters(t, segments), "customer_id")
        .groupBy("title", "inventory_id")
        .agg(F.sum("hours").alias("hours"))
    )
    return (
        per_copy.join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("title", "film_id")
        .agg(F.sum("hours").alias("hours"))
    )


class FilmFacts:
    """Per-film totals the reports are built on, each computed from its own scan.

    Reports accept any provider with these three methods; ``plans.batch`` supplies
    one that computes all of them in a single pass for running every report at once.
    """

    def __init__(self, t: RentalTables):
        self.t = t

    def rentals(self) -> DataFrame:
        return rentals_per_film(self.t)

    def revenue(self) -> DataFrame:
        return revenue_per_film(self.t)

    def segment_hours(self, segments: list[tuple[str, Column]] | None = None) -> DataFrame:
        return segment_hours_per_film(self.t, segments)


# ---------------------------------------------------------------------------
# Films per category
# ---------------------------------------------------------------------------


def films_per_category(t: RentalTables) -> DataFrame:
    """``(category_id, category_name, num)``: bridge rows per category id, largest first.

    Every id in the bridge appears, named or not; categories with no films do not.
    """
    counts = t.film_category.groupBy("category_id").agg(F.count(F.lit(1)).alias("num"))
    named = counts.join(
        t.category.select("category_id", F.col("name").alias("category_name")),
        "category_id",
        "left",
    )
    return named.select("category_id", "category_name", "num").orderBy(
        F.col("num").desc(), F.col("category_id").asc_nulls_last()
    )


def films_per_category_name(t: RentalTables) -> DataFrame:
    """``(cat_name, num)``: the same groups, named only; equal names stay separate rows."""
    return films_per_category(t).select(F.col("category_name").alias("cat_name"), "num")


# ---------------------------------------------------------------------------
# Actors
# ---------------------------------------------------------------------------


def _group_by_actor(per_id: DataFrame, t: RentalTables, measure: str) -> DataFrame:
    """Re-key totals by bridge ``actor_id`` onto actor rows; unknown ids share one NULL group."""
    actors = t.actor.select("actor_id", "first_name", "last_name")
    joined = per_id.join(actors, per_id["bridge_actor_id"] == actors["actor_id"], "left")
    return joined.groupBy("actor_id", "first_name", "last_name").agg(F.sum(measure).alias(measure))


def actor_rental_counts(t: RentalTables, facts: FilmFacts | None = None) -> DataFrame:
    """``(actor_id, first_name, last_name, rents)``: rental credits per actor group.

    Every cast credit of a film is credited with every rental of its copies; only
    films with a ``film`` row count. Groups without credits are absent.
    """
    facts = facts or FilmFacts(t)
    film_rentals = facts.rentals().join(t.film.select("film_id"), "film_id")
    per_id = (
        t.film_actor.select(F.col("actor_id").alias("bridge_actor_id"), "film_id")
        .join(film_rentals, "film_id")
        .groupBy("bridge_actor_id")
        .agg(F.sum("rentals").alias("rents"))
    )
    return _group_by_actor(per_id, t, "rents")


def top_actors_by_rentals(t: RentalTables, k: int = 10, facts: FilmFacts | None = None) -> DataFrame:
    """``(actor_id, first_name, last_name)`` of the ``k`` actor groups with most credits."""
    counts = actor_rental_counts(t, facts)
    best = top_k(counts, [F.col("rents").desc(), F.col("actor_id").asc_nulls_last()], k)
    return best.select("actor_id", "first_name", "last_name")


def actor_rental_durations(t: RentalTables) -> DataFrame:
    """``(actor_id, first_name, last_name, sum_rent)``: films' rental durations per actor group.

    Every film pairs with each of its cast rows; an uncast film pairs once with no
    actor, joining the NULL group with ids that have no actor row.
    """
    per_id = (
        t.film.select("film_id", "rental_duration")
        .join(t.film_actor.select("film_id", F.col("actor_id").alias("bridge_actor_id")), "film_id", "left")
        .groupBy("bridge_actor_id")
        .agg(F.sum("rental_duration").alias("sum_rent"))
    )
    return _group_by_actor(per_id, t, "sum_rent")


def top_actors_by_rental_duration(t: RentalTables, k: int = 10) -> DataFrame:
    """The ``k`` actor groups with the largest ``sum_rent``; a NULL total ranks first."""
    totals = actor_rental_durations(t)
    best = top_k(totals, [F.col("sum_rent").desc_nulls_first(), F.col("actor_id").asc_nulls_last()], k)
    return best.select("actor_id", "first_name", "last_name", "sum_rent")


def category_actor_film_counts(t: RentalTables, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """``(actor_id, cnt, pos)``: film credits per actor id in a category, with dense rank.

    ``category`` is matched exactly against ``category.name``. Every cast row of a
    film pairs with every bridge row filing it under a matching category id.
    """
    ids = t.category.where(F.col("name") == F.lit(category)).select("category_id")
    bridge = t.film_category.select("film_id", "category_id").join(ids, "category_id", "left_semi")
    per_film = bridge.groupBy("film_id").agg(F.count(F.lit(1)).alias("m"))
    counts = (
        t.film_actor.select("actor_id", "film_id")
        .join(per_film, "film_id")
        .groupBy("actor_id")
        .agg(F.sum("m").alias("cnt"))
    )
    return dense_rank_desc(counts, "cnt", "pos").select("actor_id", "cnt", "pos")


def top_actors_in_category(t: RentalTables, category: str = DEFAULT_CATEGORY, ranks: int = 3) -> DataFrame:
    """Actors in the ``ranks`` highest dense ranks of films in ``category``, ties kept.

    Rows run from the highest rank number down to rank 1.
    """
    ids = t.category.where(F.col("name") == F.lit(category)).select("category_id")
    bridge = t.film_category.select("film_id", "category_id").join(ids, "category_id", "left_semi")
    per_film = bridge.groupBy("film_id").agg(F.count(F.lit(1)).alias("m"))
    counts = (
        t.film_actor.select("actor_id", "film_id")
        .join(per_film, "film_id")
        .groupBy("actor_id")
        .agg(F.sum("m").alias("cnt"))
    )
    ranked = top_ranks(counts, "cnt", ranks, rank_col="pos")
    named = ranked.join(t.actor.select("actor_id", "first_name", "last_name"), "actor_id", "left")
    return named.orderBy(F.col("pos").desc(), F.col("actor_id").asc_nulls_last()).select(
        "actor_id", "first_name", "last_name"
    )


# ---------------------------------------------------------------------------
# Revenue by category
# ---------------------------------------------------------------------------


def category_revenue_totals(t: RentalTables, facts: FilmFacts | None = None) -> DataFrame:
    """``(name, revenue)``: payments per category name, for every group any film reaches.

    Names are merged as stored (ids sharing a name merge); uncategorised films,
    unknown ids and NULL names form one NULL group. A film in two categories
    credits its full revenue to both.
    """
    # One row per film row and bridge row, each carrying its film's whole revenue.
    facts = facts or FilmFacts(t)
    per_film_name = category_names_per_film(t).join(facts.revenue(), "film_id", "left")
    return per_film_name.groupBy("name").agg(F.sum("revenue").cast("decimal(15,2)").alias("revenue"))


def top_category_by_revenue(
    t: RentalTables, k: int = 1, nulls_first: bool = True, facts: FilmFacts | None = None
) -> DataFrame:
    """``(name)`` of the category group(s) with the largest revenue.

    With ``nulls_first`` a group with no revenue ranks above every number.
    """
    totals = category_revenue_totals(t, facts)
    return top_k(totals, [_desc("revenue", nulls_first), F.col("name").asc_nulls_last()], k).select("name")


def films_not_in_inventory(t: RentalTables) -> DataFrame:
    """``(film_id, title)`` of films with no inventory row."""
    return anti_join(t.film.select("film_id", "title"), t.inventory, "film_id")


# ---------------------------------------------------------------------------
# Renter activity by city
# ---------------------------------------------------------------------------


def status_flag(active: Column, value: int) -> Column:
    """NULL when the status is unknown, 1 when it equals ``value``, else 0."""
    return F.when(active.isNull(), F.lit(None).cast("int")).when(active == F.lit(value), 1).otherwise(0)


def activity_per_address(t: RentalTables) -> DataFrame:
    """``(address_id, ca, cna)``: active and inactive renters per address, NULL if no status known."""
    active = F.col("active")
    return t.renter.groupBy("address_id").agg(
        F.sum(status_flag(active, 1)).alias("ca"), F.sum(status_flag(active, 0)).alias("cna")
    )


def customer_activity_by_city(t: RentalTables) -> DataFrame:
    """``(c_id, city, ca, cna)`` for every city, by ``cna`` descending with NULL first.

    Renters are summed per address, addresses per city, so no city's renters are
    gathered in one task. A city without an address, a renter or a known status
    gets NULL counts, not 0; a status other than 0 or 1 adds to neither.
    """
    per_city = (
        t.address.select("address_id", "city_id")
        .join(activity_per_address(t), "address_id", "left")
        .groupBy("city_id")
        .agg(F.sum("ca").alias("ca"), F.sum("cna").alias("cna"))
        .join(t.city.select("city_id"), "city_id", "left_semi")
    )
    result = t.city.select("city_id", "city").join(per_city, "city_id", "left")
    return result.select(F.col("city_id").alias("c_id"), "city", "ca", "cna").orderBy(
        F.col("cna").desc_nulls_first(), F.col("c_id").asc_nulls_last()
    )


# ---------------------------------------------------------------------------
# Rental hours by city segment
# ---------------------------------------------------------------------------


def segment_renters(t: RentalTables, segments: list[tuple[str, Column]] | None = None) -> DataFrame:
    """``(customer_id, title)``: renters living in each segment's cities (one row per segment)."""
    segments = segments or cities.default_segments()
    seg_cities = t.city.where(cities.any_segment(segments)).select(
        "city_id", F.explode(cities.segment_labels(segments)).alias("title")
    )
    seg_addresses = t.address.select("address_id", "city_id").join(seg_cities, "city_id")
    return t.renter.select("customer_id", "address_id").join(
        seg_addresses.select("address_id", "title"), "address_id"
    ).select("customer_id", "title")


def segment_category_rental_hours(
    t: RentalTables, segments: list[tuple[str, Column]] | None = None, facts: FilmFacts | None = None
) -> DataFrame:
    """``(title, name, sum_rental)``: rounded rental hours per segment and category name.

    Hours are rounded per rental (|return - rental| in hours, halves up to 0.01) and
    summed; open rentals add nothing, and a group with only open rentals is NULL.
    Rentals are filtered to segment renters and summed per film before meeting the
    category bridge, which then multiplies per-film totals.
    """
    facts = facts or FilmFacts(t)
    names = category_names_per_film(t).select("film_id", "name")
    return (
        facts.segment_hours(segments)
        .join(names, "film_id")
        .groupBy("title", "name")
        .agg(F.sum("hours").cast("decimal(28,2)").alias("sum_rental"))
    )


def top_category_by_rental_hours(
    t: RentalTables,
    segments: list[tuple[str, Column]] | None = None,
    nulls_first: bool = True,
    facts: FilmFacts | None = None,
) -> DataFrame:
    """``(title, name)``: per segment, the category name with the most rental hours.

    With ``nulls_first`` a NULL total counts as largest. Ties go to the smaller name,
    NULL last. A segment with no rentals gives no row.
    """
    totals = segment_category_rental_hours(t, segments, facts)
    order = Window.partitionBy("title").orderBy(_desc("sum_rental", nulls_first), F.col("name").asc_nulls_last())
    return totals.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") == 1).select("title", "name")


def rental_hours_by_city(t: RentalTables) -> DataFrame:
    """``(city_id, city, name, sum_rental)``: rounded rental hours per city and category name.

    The unsegmented form of ``segment_category_rental_hours``: every rental whose
    renter's address names a city counts for that city, with the same per-rental
    rounding and the same category fan-out. Rentals are summed per city and copy,
    then per film, before the bridge, so a city or film holding many rentals is
    combined early.
    """
    homes = t.renter.select("customer_id", "address_id").join(
        t.address.select("address_id", "city_id"), "address_id"
    ).join(t.city.select("city_id"), "city_id")
    hours = t.rental.select(
        "inventory_id", "customer_id", rental_hours("rental_date", "return_date").alias("hours")
    )
    per_copy = (
        hours.join(homes.select("customer_id", "city_id"), "customer_id")
        .groupBy("city_id", "inventory_id")
        .agg(F.sum("hours").alias("hours"))
    )
    per_film = (
        per_copy.join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("city_id", "film_id")
        .agg(F.sum("hours").alias("hours"))
    )
    names = category_names_per_film(t).select("film_id", "name")
    totals = (
        per_film.join(names, "film_id")
        .groupBy("city_id", "name")
        .agg(F.sum("hours").cast("decimal(28,2)").alias("sum_rental"))
    )
    return totals.join(t.city.select("city_id", "city"), "city_id").select(
        "city_id", "city", "name", "sum_rental"
    )


def overdue_rentals_by_store(t: RentalTables, as_of: dt.datetime | None = None) -> DataFrame:
    """``(store_id, month, overdue, still_out)``: rentals kept too long, and how many of them are open.

    A rental is overdue when its copy came back, or is still out at ``as_of``, later than
    the film's rental duration allows. ``as_of`` defaults to the last time in the rental
    table. Films of unknown duration are never overdue; rentals of unknown copies or films
    belong to no store. Months without an overdue rental are left out.
    """
    if as_of is None:
        as_of = t.rental.agg(F.greatest(F.max("rental_date"), F.max("return_date"))).first()[0]
    back = F.coalesce("return_date", F.lit(as_of).cast("timestamp_ntz"))
    due = F.col("rental_date") + F.make_dt_interval(F.col("rental_duration"))
    return (
        t.rental.select("inventory_id", "rental_date", "return_date")
        .join(t.inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
        .join(t.film.select("film_id", "rental_duration"), "film_id")
        .where(back > due)
        .groupBy("store_id", F.trunc("rental_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("overdue"), F.count_if(F.col("return_date").isNull()).alias("still_out"))
    )


def monthly_revenue_summary(t: RentalTables) -> DataFrame:
    """``(level, month, store_id, category, payments, revenue)``: revenue by category, store and month, and in all.

    Payments without a known rental or copy have a NULL store and count all the same. At level
    ``category`` a payment counts once for each category row of its film; the other levels
    count it once, so stores add up to months and months to the total.
    """
    month = F.trunc("payment_date", "month").alias("month")
    per_rental = t.payment.groupBy("rental_id", month).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    totals = [F.sum("n").alias("payments"), F.sum("amount").cast("decimal(15,2)").alias("revenue")]
    per_film = (
        per_rental.join(t.rental.select("rental_id", "inventory_id"), "rental_id", "left")
        .join(t.inventory.select("inventory_id", "film_id", "store_id"), "inventory_id", "left")
        .groupBy("month", "store_id", "film_id")
        .agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    )
    names = t.film_category.select("film_id", "category_id").join(t.category.select("category_id", "name"), "category_id", "left")
    by_category = per_film.join(names, "film_id", "left").groupBy("month", "store_id", F.col("name").alias("category")).agg(*totals)
    # 0, 1 and 3 tell which of month and store_id are summed over.
    level = F.element_at(F.array(F.lit("store"), F.lit("month"), F.lit(None), F.lit("total")), F.grouping_id().cast("int") + 1)
    others = per_film.rollup("month", "store_id").agg(level.alias("level"), *totals)
    columns = ["level", "month", "store_id", "category", "payments", "revenue"]
    return by_category.withColumn("level", F.lit("category")).select(*columns).union(others.withColumn("category", F.lit(None).cast("string")).select(*columns))


# ---------------------------------------------------------------------------
# The full chain
# ---------------------------------------------------------------------------


def join_chain(t: RentalTables) -> DataFrame:
    """Every film joined outward through copies, rentals, renters, addresses and cities,
    and through its categories, with outer joins at each step.

    ``customer_id`` and ``address_id`` come from the renter row. The result is a bag:
    a film's rentals repeat once per bridge row of the film.

    The dimension sides are joined first: renters with their address and city (one
    row per renter) and copies with their film's categories (a few rows per copy).
    Rentals then meet each once. The outer join onto copies is written as an inner
    join plus the copies nobody rented (an anti join against the distinct rented
    copy ids), so the copies side can be the broadcast side when adaptive execution
    measures it small: rental rows are then never shuffled, and at most twice when
    every side is large.
    """
    towns = t.city.select(F.col("city_id").alias("town_id"), "city")
    homes = (
        t.renter.select(F.col("customer_id").alias("renter_id"), "customer_id", "address_id")
        .join(t.address.select("address_id", F.col("city_id").alias("address_city_id")), "address_id", "left")
        .join(towns, F.col("address_city_id") == F.col("town_id"), "left")
        .select("renter_id", "customer_id", "address_id", F.col("town_id").alias("city_id"), "city")
    )
    named = t.film_category.select("film_id", "category_id").join(
        t.category.select("category_id", "name"), "category_id", "left"
    )
    copies = (
        t.film.select("film_id")
        .join(t.inventory.select("inventory_id", "film_id"), "film_id", "left")
        .join(named, "film_id", "left")
    )
    rentals = t.rental.select("rental_id", "inventory_id", F.col("customer_id").alias("renter_id")).join(
        homes, "renter_id", "left"
    )
    columns = [
        "film_id", "inventory_id", "rental_id", "customer_id", "address_id", "city_id", "city", "category_id", "name",
    ]
    rented = rentals.join(copies, "inventory_id").select(*columns)
    never_rented = anti_join(copies, t.rental, "inventory_id").select(
        "film_id",
        "inventory_id",
        *[F.lit(None).cast(c.dataType).alias(c.name) for c in rentals.schema.fields if c.name in columns[2:7]],
        "category_id",
        "name",
    )
    return rented.unionByName(never_rented)
