"""City segments used by the rental-hours reports.

A segment is a labelled, case-sensitive test on the city name as stored. Segments
may overlap: ``a-ville`` is in both default segments, ``Aston`` in neither. A NULL
name is in no segment.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two default segment labels, as they appear in report output.
PREFIX_A_LABEL = "For cities started with a"
HYPHEN_LABEL = "For cities contain -"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def starts_with(city: Column | str, prefix: str = "a") -> Column:
    """Case-sensitive prefix test; ``startswith`` is pushed down to the Parquet scan."""
    return _col(city).startswith(prefix)


def contains_text(city: Column | str, text: str = "-") -> Column:
    """Case-sensitive containment test, written as a ``LIKE`` that the scan can push down."""
    escaped = text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    return _col(city).like(f"%{escaped}%")


def first_char(city: Column | str) -> Column:
    """First Unicode character of the name as stored; '' for an empty name."""
    return F.substring(_col(city), 1, 1)


def default_segments() -> list[tuple[str, Column]]:
    """The two default segments: lower-case ``a`` prefix and ASCII hyphen-minus."""
    return [
        (PREFIX_A_LABEL, starts_with("city", "a")),
        (HYPHEN_LABEL, contains_text("city", "-")),
    ]


def segment_labels(segments: list[tuple[str, Column]]) -> Column:
    """Array of the labels of every segment a row belongs to (empty when none)."""
    labels = [F.when(test, F.lit(label)) for label, test in segments]
    return F.filter(F.array(*labels), lambda x: x.isNotNull())


def any_segment(segments: list[tuple[str, Column]]) -> Column:
    """True when the row is in at least one segment; a filter the Parquet scan can use.

    NULL (an unknown name) is treated as outside by ``where``.
    """
    cond = None
    for _, test in segments:
        cond = test if cond is None else (cond | test)
    return cond
