"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and never starts a Python worker.
Times and durations are whole seconds held as ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
EARLIEST, LATEST = -(1 << 63), (1 << 63) - 1  # times are 64-bit


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_or_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def int_div(a: ColumnOrName, b: ColumnOrName | int) -> Column:
    """Integer division truncating toward zero (SQL ``a div b``)."""
    return F.call_function("div", col(a), lit_or_col(b))


def floor_div(a: ColumnOrName, b: ColumnOrName | int) -> Column:
    """Integer division rounding toward minus infinity, for a positive divisor."""
    a, b = col(a), lit_or_col(b)
    return int_div(a, b) - F.when((a < 0) & (F.pmod(a, b) != 0), 1).otherwise(0)


def ceil_div(a: ColumnOrName, b: ColumnOrName | int) -> Column:
    """``ceil(a / b)`` for ``a >= 0`` and ``b > 0``, in exact integer arithmetic."""
    a, b = col(a), lit_or_col(b)
    return int_div(a + b - 1, b)


def rounded_rate(n: ColumnOrName, d: ColumnOrName) -> Column:
    """``n / d`` rounded half up to two decimals, as a double.

    Integer arithmetic, ``(200n + d) div 2d``, avoids float ties: 7/40 gives
    0.18. Null when ``d`` is null or zero, so ANSI mode never divides by zero.
    """
    n, d = col(n).cast("bigint"), col(d).cast("bigint")
    hundredths = int_div(n * 200 + d, F.when(d != 0, d * 2))
    return (hundredths.cast("double") / 100).alias("rate")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """``end - start``, or the nearest 64-bit number where the difference needs more bits."""
    start, end = col(start), col(end)
    return F.coalesce(F.try_subtract(end, start), F.when(end > start, LATEST).when(end < start, EARLIEST))


def floor_to(t: ColumnOrName, width: int) -> Column:
    """The latest multiple of ``width`` up to ``t``; the smallest time there is where that comes before it."""
    t = col(t)
    return F.when(t.isNotNull(), F.coalesce(F.try_subtract(t, F.pmod(t, F.lit(width))), F.lit(EARLIEST)))


def half_open_bucket(t: ColumnOrName, t0: ColumnOrName, width: int) -> Column:
    """Start of the half-open bucket ``[t0 + kW, t0 + (k+1)W)`` holding ``t >= t0``.

    It is found by stepping back from ``t`` by the difference of two remainders,
    which fits in 64 bits however far apart ``t`` and ``t0`` are.
    """
    t, t0, w = col(t), col(t0), F.lit(width)
    return t - F.pmod(F.pmod(t, w) - F.pmod(t0, w), w)


def closed_buckets(t: ColumnOrName, t0: ColumnOrName, width: int) -> Column:
    """Starts of the closed buckets ``[t0 + kW, t0 + (k+1)W]`` that hold ``t >= t0``.

    A time strictly inside a bucket gives one; a time exactly on a boundary
    after ``t0`` belongs to the bucket before as well, so it gives two.
    """
    t, start = col(t), half_open_bucket(t, t0, width)
    return F.when((start == t) & (t > col(t0)), F.array(t - width, t)).otherwise(F.array(start))


def first_closed_bucket(t: ColumnOrName, t0: ColumnOrName, width: int) -> Column:
    """Start of the earliest closed bucket holding ``t >= t0``.

    A customer first seen exactly on a boundary is new in the earlier bucket.
    """
    t, start = col(t), half_open_bucket(t, t0, width)
    return F.when((start == t) & (t > col(t0)), t - width).otherwise(start)


def buckets_apart(start: ColumnOrName, end: ColumnOrName, width: int) -> Column:
    """``(end - start) div width`` for ``start <= end``, also where their difference needs more than 64 bits."""
    start, end, w = col(start), col(end), F.lit(width)
    return floor_div(end, width) - floor_div(start, width) - F.when(F.pmod(end, w) < F.pmod(start, w), 1).otherwise(0)


def is_bounce(stay: ColumnOrName = "stay_time", bounce_s: int = 180) -> Column:
    return col(stay) <= bounce_s


def is_deep(stay: ColumnOrName = "stay_time", deep_s: int = 1200) -> Column:
    return col(stay) >= deep_s


def is_customer(stay: ColumnOrName = "stay_time") -> Column:
    return col(stay) > 0
