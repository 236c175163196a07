"""Column helpers: exact rounded means over very large groups, durations, keyed draws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopflow.functions.keyed_random import keyed_hex, keyed_int, keyed_uniform
from shopflow.functions.timecols import big_sum, mean_half_away, micros_between, ts_literal

TWO_AND_A_HALF_DAYS = 216_000_000_000


def test_mean_of_43_million_long_durations_does_not_overflow(spark):
    # 43 million durations of 2.5 days: their sum in microseconds is past the 64-bit range.
    n = 43_000_000
    rows = spark.range(n).select(F.lit(TWO_AND_A_HALF_DAYS).cast("long").alias("us"))
    got = rows.agg(big_sum(F.col("us")).alias("s"), F.count(F.lit(1)).alias("n")).select(
        mean_half_away("s", "n").alias("mean"), "s"
    ).first()
    assert int(got["s"]) == n * TWO_AND_A_HALF_DAYS > 2**63
    assert got["mean"] == TWO_AND_A_HALF_DAYS


def test_mean_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (5, 3), (-5, 2), (9, 4), (0, 0)], "s long, n long")
    got = [r["m"] for r in df.select(mean_half_away("s", "n").alias("m")).collect()]
    assert got == [4, -4, 2, -3, 2, None]


def test_durations_are_zone_free_microseconds(spark):
    a, b = dt.datetime(2026, 3, 29, 1, 30), dt.datetime(2026, 3, 29, 3, 30, 0, 5)
    df = spark.createDataFrame([(a, b)], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(micros_between("a", "b")).first()[0] == 2 * 3_600_000_000 + 5
    assert df.select(micros_between(ts_literal("2026-03-29 03:30:00"), "a")).first()[0] == -2 * 3_600_000_000


def test_keyed_draws_do_not_depend_on_partitioning(spark):
    base = spark.range(1000)
    draws = [
        keyed_uniform(7, "x", "id").alias("u"),
        keyed_int(7, "y", 1, 6, "id").alias("d"),
        keyed_hex(7, "z", 8, "id").alias("h"),
    ]
    one = {r["id"]: tuple(r)[1:] for r in base.coalesce(1).select("id", *draws).collect()}
    many = {r["id"]: tuple(r)[1:] for r in base.repartition(13).select("id", *draws).collect()}
    assert one == many
    assert all(0 <= u < 1 and 1 <= d <= 6 and len(h) == 8 for u, d, h in one.values())
    assert len({v[0] for v in one.values()}) == 1000
