"""How copies, renters and categories spend their time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.durations import elapsed_micros, hundredths_of_hours, hundredths_to_hours
from reelstat.operators.quantiles import group_quantiles
from reelstat.sources.tables import RentalTables

#: Times are counted in microseconds from here.
ORIGIN = dt.datetime(1970, 1, 1)
#: Rentals are swept week by week, so that a film's rentals don't meet in one task.
SLICE_MICROS = 7 * 24 * 3_600_000_000


def sold_out_hours_per_film(t: RentalTables, as_of: dt.datetime) -> DataFrame:
    """``(film_id, title, copies, sold_out_hours)``: how long all copies of a film were out at once.

    A copy is out from one end of its rentals to the other, whichever was recorded first, and
    never after ``as_of``, where open rentals end. Overlapping rentals of a copy count once.

    Rentals are cut at the end of each week. Per copy and week, overlapping ones are merged;
    per film and week, a running count of copies out finds the times when none was left.
    """
    end = F.lit(as_of).cast("timestamp_ntz")
    times = [elapsed_micros(F.lit(ORIGIN).cast("timestamp_ntz"), F.least(c, end)) for c in ("rental_date", F.coalesce("return_date", end))]
    out = t.rental.select("inventory_id", F.least(*times).alias("start"), F.greatest(*times).alias("end")).where("start < end")
    week = F.explode(F.sequence(F.floor(F.col("start") / SLICE_MICROS), F.floor((F.col("end") - 1) / SLICE_MICROS)))
    out = out.withColumn("week", week).select(
        "inventory_id",
        "week",
        F.greatest("start", F.col("week") * SLICE_MICROS).alias("start"),
        F.least("end", (F.col("week") + 1) * SLICE_MICROS).alias("end"),
    )
    earlier = Window.partitionBy("inventory_id", "week").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    # What a rental adds to those that began before it.
    added = out.withColumn("start", F.greatest("start", F.max("end").over(earlier))).where("start < end")

    copies = t.inventory.select("inventory_id", "film_id").distinct()
    per_film = copies.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    changes = added.join(copies, "inventory_id").select(
        "film_id", "week", F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("by")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("by")))).alias("change")
    )
    changes = changes.groupBy("film_id", "week", "change.at").agg(F.sum("change.by").alias("by"))
    in_order = Window.partitionBy("film_id", "week").orderBy("at")
    levels = changes.select("film_id", F.sum("by").over(in_order).alias("out"), (F.lead("at").over(in_order) - F.col("at")).alias("micros"))
    held = levels.groupBy("film_id", "out").agg(F.sum("micros").alias("micros")).where("out > 0")
    sold_out = held.join(per_film, "film_id").where(F.col("out") == F.col("copies")).select("film_id", "micros")
    return (
        per_film.join(sold_out, "film_id", "left")
        .join(t.film.select("film_id", "title"), "film_id", "left")
        .select("film_id", "title", "copies", hundredths_to_hours(hundredths_of_hours(F.coalesce("micros", F.lit(0)))).alias("sold_out_hours"))
    )


def renter_retention(t: RentalTables) -> DataFrame:
    """``(cohort, months_later, renters)``: how many of a month's new renters rented again in later months.

    A renter's months are gathered as a set, which is never longer than the table's span.
    """
    months = t.rental.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.collect_set(F.trunc("rental_date", "month")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    later = F.months_between("month", "cohort").cast("int")
    return active.groupBy("cohort", later.alias("months_later")).agg(F.count(F.lit(1)).alias("renters"))


def rental_hours_percentiles(t: RentalTables) -> DataFrame:
    """``(name, rentals, median_hours, p90_hours)``: how long rentals of each category last.

    A returned rental counts once for each category row of its film, under the category's
    name; films without a named category form one group. Both figures occur among the
    rentals; nothing is interpolated.
    """
    length = hundredths_of_hours(F.abs(elapsed_micros("rental_date", "return_date")))
    per_copy = t.rental.where(F.col("return_date").isNotNull()).groupBy("inventory_id", length.alias("hundredths")).agg(F.count(F.lit(1)).alias("n"))
    per_film = per_copy.join(t.inventory.select("inventory_id", "film_id"), "inventory_id").groupBy("film_id", "hundredths").agg(F.sum("n").alias("n"))
    names = t.film_category.select("film_id", "category_id").join(t.category.select("category_id", "name"), "category_id", "left")
    named = per_film.join(names, "film_id", "left").select("name", "hundredths", "n")
    found = group_quantiles(named, "name", "hundredths", {"median": 50, "p90": 90})
    return found.select("name", F.col("n").alias("rentals"), *[hundredths_to_hours(F.col(c)).alias(f"{c}_hours") for c in ("median", "p90")])
