"""reelstat: film-rental reports and a daily out-of-stock feed loader on PySpark.

Two halves that share no data:

* ``reelstat.plans.reports`` answers the rental-database questions (catalogue counts,
  actor rankings, category revenue, unstocked films, renter activity by city and
  rental hours by city segment) as DataFrame plans over the eleven rental tables.
* ``reelstat.plans.snapshots`` and ``reelstat.streaming`` land a daily JSON feed in
  per-day folders, as a batch backfill or as an incremental Structured Streaming job,
  with safe reruns and a quarantine table of failed responses.

``reelstat.plans.jobs`` holds one ``(spark, root)`` entry point per query.
"""

__version__ = "0.1.0"
