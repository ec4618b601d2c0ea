"""Properties of the column helpers."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockflow.functions.columns import hour_boundaries, ratio_2dp


def _half_away(num: int, den: int) -> float:
    q = Fraction(abs(num), abs(den)) * 100
    k = int(q + Fraction(1, 2))
    sign = -1 if (num < 0) != (den < 0) and num != 0 else 1
    return sign * k / 100


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**7, 10**7).filter(bool)), min_size=1, max_size=40))
def test_ratio_rounds_half_away_exactly(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.v for r in df.select(ratio_2dp("n", "d").alias("v")).collect()]
    assert got == [_half_away(n, d) for n, d in pairs]


def test_ratio_of_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(1, 0), (1, None)], "n long, d long")
    assert [r.v for r in df.select(ratio_2dp("n", "d").alias("v")).collect()] == [None, None]


def test_hour_boundaries_ignore_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.sql(
            "SELECT timestamp_ntz'2024-03-10 01:59:00' a, timestamp_ntz'2024-03-10 03:01:00' b"
        )
        assert df.select(hour_boundaries("a", "b").alias("h")).first().h == 2
        assert df.select(F.col("a")).first().a.hour == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_durations_ignore_daylight_saving_gaps(spark):
    from dockflow.functions.columns import hours_between

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.sql(
            "SELECT timestamp_ntz'2024-03-10 02:00:00' a, timestamp_ntz'2024-03-10 03:30:00' b"
        )
        row = df.select(
            hours_between("a", "b").alias("h"), hour_boundaries("a", "b").alias("k")
        ).first()
        assert (row.h, row.k) == (1.5, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_ratio_of_sums_near_64_bits(spark):
    from dockflow.functions.columns import percent_2dp

    row = spark.range(1).select(percent_2dp(F.lit(9 * 10**18 - 1), F.lit(9 * 10**18)).alias("p")).first()
    assert row.p == 100.0
