from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellscope.functions.rounding import exact_ratio


def half_away(n: int, d: int, scale: int) -> float:
    q = Fraction(n, d) * 10**scale
    whole = int(abs(q) + Fraction(1, 2))
    return (whole if q >= 0 else -whole) / 10**scale


CASES = [(201, 200, 2), (1005, 1000, 2), (1, 3, 2), (2, 3, 2), (5, 2, 0), (-5, 2, 0), (123456789012345, 1 << 30, 3), (0, 7, 2)]


def test_known_ties_and_fractions(spark):
    df = spark.createDataFrame([(n, d, s) for n, d, s in CASES], "n long, d long, s int")
    for scale in {s for _, _, s in CASES}:
        rows = df.where(F.col("s") == scale).select("n", "d", exact_ratio(F.col("n"), F.col("d"), scale).alias("v")).collect()
        for row in rows:
            assert row.v == half_away(row.n, row.d, scale), (row.n, row.d, scale)


def test_zero_denominator_is_null(spark):
    assert spark.range(1).select(exact_ratio(F.lit(5), F.lit(0)).alias("v")).first().v is None


@settings(max_examples=40, deadline=None)
@given(st.integers(min_value=0, max_value=10**15), st.integers(min_value=1, max_value=10**9), st.integers(0, 3))
def test_matches_exact_fractions(spark, n, d, s):
    value = spark.range(1).select(exact_ratio(F.lit(n), F.lit(d), s).alias("v")).first().v
    assert value == half_away(n, d, s)
