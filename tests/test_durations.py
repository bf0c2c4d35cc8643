"""Exact rental lengths and half-up rounding at the boundaries."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from reelstat.functions import durations

T0 = dt.datetime(2021, 3, 28, 0, 0, 0)


def _lengths(spark, deltas):
    rows = [(i, T0, None if d is None else T0 + d) for i, d in enumerate(deltas)]
    df = spark.createDataFrame(rows, "id int, a timestamp_ntz, b timestamp_ntz")
    return df.select(
        "id",
        durations.elapsed_seconds("a", "b").alias("sec"),
        durations.rental_hours("a", "b").alias("abs_h"),
        durations.rounded_hours("a", "b").alias("h"),
        durations.absolute_hours_numeric("a", "b").alias("num"),
        durations.elapsed_hours("a", "b").alias("dbl"),
    ).orderBy("id").collect()


def test_half_hundredths_round_away_from_zero(spark):
    rows = _lengths(
        spark,
        [
            dt.timedelta(seconds=18),
            dt.timedelta(seconds=54),
            dt.timedelta(seconds=-18),
            dt.timedelta(seconds=17, microseconds=999999),
            dt.timedelta(hours=1, seconds=18),
            None,
        ],
    )
    assert [r.abs_h for r in rows] == [Decimal("0.01"), Decimal("0.02"), Decimal("0.01"), Decimal("0.00"), Decimal("1.01"), None]
    assert [r.h for r in rows] == [Decimal("0.01"), Decimal("0.02"), Decimal("-0.01"), Decimal("0.00"), Decimal("1.01"), None]
    assert rows[3].sec == Decimal("17.999999")


def test_no_daylight_saving_shift_and_exact_fraction(spark):
    # 2021-03-28 is a daylight-saving change in much of Europe; zone-free timestamps ignore it.
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        rows = _lengths(spark, [dt.timedelta(hours=2, minutes=30), dt.timedelta(seconds=5641, microseconds=200000)])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[0].abs_h == Decimal("2.50")
    assert rows[0].dbl == 2.5
    assert rows[1].num == Decimal("1.567000000000")


def test_twelve_place_value_rounds_half_up(spark):
    rows = _lengths(spark, [dt.timedelta(microseconds=1), dt.timedelta(microseconds=2)])
    # 1 us = 2.777...e-10 h, 2 us = 5.555...e-10 h.
    assert rows[0].num == Decimal("0.000000000278")
    assert rows[1].num == Decimal("0.000000000556")


def test_random_lengths_match_decimal_arithmetic(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal as D

    rnd = random.Random(11)
    micros = [rnd.choice([-1, 1]) * rnd.randint(0, 400 * 3600 * 10**6) for _ in range(400)]
    # Exact halves and near-halves of a hundredth of an hour.
    micros += [18_000_000 + k * 36_000_000 + d for k in range(3) for d in (-1, 0, 1)]
    micros += [-m for m in micros[-9:]]
    rows = _lengths(spark, [dt.timedelta(microseconds=m) for m in micros])
    for m, r in zip(micros, rows):
        hours = D(m) / D(3_600_000_000)
        assert r.sec == (D(m) / D(10**6)).quantize(D("0.000001"))
        assert r.abs_h == abs(hours).quantize(D("0.01"), rounding=ROUND_HALF_UP)
        assert r.h == hours.quantize(D("0.01"), rounding=ROUND_HALF_UP)
        assert r.num == abs(hours).quantize(D("0.000000000001"), rounding=ROUND_HALF_UP)
        assert abs(r.dbl - float(hours)) <= 1e-12 * max(1.0, abs(float(hours)))
