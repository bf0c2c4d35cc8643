"""Running all nine rental reports as one job over shared scans.

``SharedFilmFacts`` reads ``rental`` and ``payment`` once for rental counts and revenue:
each rental carries its payment total, and one aggregate per copy, then per film, yields
both. That table is small (one row per film) and is checkpointed to the session's shared
checkpoint folder, so the report writes reuse it and a lost executor never forces a rescan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.plans import reports
from reelstat.plans.reports import FilmFacts
from reelstat.session import cut_lineage
from reelstat.sources.tables import RentalTables


class SharedFilmFacts(FilmFacts):
    """Rentals and revenue per film from a single pass over ``rental`` and ``payment``.

    Segment hours keep their own plan: only one report uses them, and its join of rentals
    with the segments' renters can split a renter who holds many rentals.
    """

    def __init__(self, t: RentalTables):
        super().__init__(t)
        self.table = cut_lineage(self._build())

    def _build(self) -> DataFrame:
        t = self.t
        paid = (
            t.payment.where(F.col("rental_id").isNotNull())
            .groupBy("rental_id")
            .agg(F.sum("amount").alias("paid"))
        )
        per_copy = (
            t.rental.select("rental_id", "inventory_id")
            .join(paid, "rental_id", "left")
            .groupBy("inventory_id")
            .agg(F.count(F.lit(1)).alias("rentals"), F.sum("paid").alias("revenue"))
        )
        return (
            per_copy.join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
            .groupBy("film_id")
            .agg(F.sum("rentals").alias("rentals"), F.sum("revenue").alias("revenue"))
        )

    def rentals(self) -> DataFrame:
        return self.table.select("film_id", "rentals")

    def revenue(self) -> DataFrame:
        return self.table.where(F.col("revenue").isNotNull()).select("film_id", "revenue")


def rental_reports(t: RentalTables, facts: FilmFacts | None = None) -> dict[str, DataFrame]:
    """The nine reports by name, built on one set of per-film facts."""
    facts = facts or SharedFilmFacts(t)
    return {
        "films_per_category": reports.films_per_category(t),
        "films_per_category_name": reports.films_per_category_name(t),
        "top_actors_by_rentals": reports.top_actors_by_rentals(t, facts=facts),
        "top_actors_by_rental_duration": reports.top_actors_by_rental_duration(t),
        "top_category_by_revenue": reports.top_category_by_revenue(t, facts=facts),
        "films_not_in_inventory": reports.films_not_in_inventory(t),
        "top_actors_in_category": reports.top_actors_in_category(t),
        "customer_activity_by_city": reports.customer_activity_by_city(t),
        "top_category_by_rental_hours": reports.top_category_by_rental_hours(t, facts=facts),
    }


def write_rental_reports(t: RentalTables, out_root: str, concurrency: int = 4) -> DataFrame:
    """Write each report to ``<out_root>/<report>`` as Parquet; return ``(report, path, rows)``.

    The per-film facts are computed once; the nine writes are then submitted from
    ``concurrency`` driver threads so their (mostly small) jobs share the cluster
    instead of queueing one after another. Sorted reports keep their order across
    the written part files.
    """
    root = out_root.rstrip("/")
    reports_by_name = rental_reports(t)

    def write(item: tuple[str, DataFrame]) -> str:
        name, df = item
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        return name

    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        written = list(pool.map(write, reports_by_name.items()))

    summary = None
    for name in written:
        path = f"{root}/{name}"
        rows = t.spark.read.parquet(path).groupBy().count().select(
            F.lit(name).alias("report"), F.lit(path).alias("path"), F.col("count").alias("rows")
        )
        summary = rows if summary is None else summary.unionByName(rows)
    return summary
