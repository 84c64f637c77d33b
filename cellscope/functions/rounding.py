"""Exact rounding of ratios of integers.

Reports round once, after summing, half away from zero, like exact numerics in
SQL databases. Rounding a double is not exact (201/200 is 1.005 but is stored
as 1.00499...), and rounding a decimal quotient that Spark already rounded to
its own result scale can round twice. Both are avoided by computing the
rounded value on integers:

    round(n / d, s) = floor((2 * |n| * 10^s + |d|) / (2 * |d|)) / 10^s   (sign of n/d)

The integer part is evaluated in ``decimal(38, 0)``, which holds any sum of
``bigint`` values times ``10^s`` for the scales used here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(38,0)"


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def exact_ratio(numerator, denominator, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` decimals.

    Both arguments are integer-valued columns (or Python ints). The result is a
    double, or null when either side is null or the denominator is 0.
    """
    n = _as_col(numerator).cast(_DEC)
    d = _as_col(denominator).cast(_DEC)
    a = F.abs(n) * F.lit(2 * 10**scale).cast(_DEC) + F.abs(d)
    b = F.abs(d) * F.lit(2).cast(_DEC)
    quotient = ((a - F.pmod(a, b)) / b).cast(_DEC)
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10**scale)))


def exact_ratio_sql(numerator: str, denominator: str, scale: int = 2) -> str:
    """The same rounding as DuckDB SQL text, for reference queries.

    Only for non-negative operands, which is all the reports need.
    """
    return (
        f"(CASE WHEN ({denominator}) <> 0 THEN "
        f"((2 * CAST({numerator} AS HUGEINT) * {10**scale} + ({denominator})) "
        f"// (2 * CAST({denominator} AS HUGEINT)))::DOUBLE / {10**scale} END)"
    )
