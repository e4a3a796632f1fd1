"""Time buckets anchored at the data's own bounds.

Reports bucket visits on a grid that starts at the earliest time ``t0`` of the
data, not at a clock boundary: bucket ``k`` covers ``[t0 + kW, t0 + (k+1)W]``
and is labelled ``time = t0 + kW``; it exists while its start is at most
``t1``. Buckets are closed at both ends by default, so a row exactly on a
boundary counts in two buckets; ``closed="left"`` gives half-open buckets
where every row counts once.

The bounds are one global aggregate, a single row whatever the input size,
used as scalar subqueries: Spark runs the aggregate once and every row reads
the values as constants. The bucket of a row is then integer arithmetic and an
``explode`` of one or two starts: no range join, no cross join and no
per-bucket query. Any 64-bit times may stand in one table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import closed_buckets, first_closed_bucket, floor_to, half_open_bucket

Bounds = DataFrame | tuple[int, int] | None


def time_bounds(df: DataFrame, on: str = "in_time") -> DataFrame:
    """One row ``(t0, t1)``: the least and greatest non-null ``on`` value."""
    return df.agg(F.min(on).alias("t0"), F.max(on).alias("t1"))


def departure_bounds(visits: DataFrame) -> DataFrame:
    """One row ``(t0, t1)`` bounding the departure buckets.

    ``t0`` is the ``out_time`` of the visit with the least ``in_time`` (ties:
    least ``out_time``), ``t1`` the ``out_time`` of the visit with the greatest
    ``in_time`` (ties: greatest ``out_time``). Rows missing either time are
    ignored. ``t1`` may fall below ``t0``; then there are no buckets.
    """
    pair = F.struct("in_time", "out_time")
    usable = visits.where(F.col("in_time").isNotNull() & F.col("out_time").isNotNull())
    return usable.agg(F.min(pair).alias("lo"), F.max(pair).alias("hi")).select(
        F.col("lo.out_time").alias("t0"), F.col("hi.out_time").alias("t1")
    )


def calendar_bounds(df: DataFrame, width_s: int, on: str = "in_time") -> DataFrame:
    """Bounds whose start is rounded down to a multiple of ``width_s``.

    With ``width_s=86400`` buckets start at UTC midnight; with 60, on whole
    clock minutes, so a per-minute series measured elsewhere lines up.
    """
    return time_bounds(df, on).select(floor_to("t0", width_s).alias("t0"), "t1")


def bounds_frame(df: DataFrame, bounds: Bounds, on: str) -> DataFrame:
    """The one-row ``t0, t1`` frame for ``bounds``: computed from ``df`` when
    ``None``, taken from a DataFrame, or made from a ``(t0, t1)`` pair."""
    if bounds is None:
        return time_bounds(df, on)
    if isinstance(bounds, DataFrame):
        return bounds.select(F.col("t0").cast("bigint"), F.col("t1").cast("bigint"))
    t0, t1 = bounds
    return df.sparkSession.range(1).select(
        F.lit(t0).cast("bigint").alias("t0"), F.lit(t1).cast("bigint").alias("t1")
    )


def bound_values(df: DataFrame, bounds: Bounds = None, on: str = "in_time") -> tuple[Column, Column]:
    """``t0`` and ``t1`` as column expressions: literals for a ``(t0, t1)``
    pair, otherwise scalar subqueries over the one-row bounds."""
    if isinstance(bounds, tuple):
        t0, t1 = bounds
        return F.lit(t0).cast("bigint"), F.lit(t1).cast("bigint")
    b = bounds_frame(df, bounds, on)
    return b.select("t0").scalar(), b.select("t1").scalar()


def assign_buckets(
    df: DataFrame,
    width_s: int,
    on: str = "in_time",
    bounds: Bounds = None,
    closed: str = "both",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """One row per (input row, bucket holding its ``on`` time), plus ``time``.

    ``bounds`` is ``None`` (the least and greatest ``on``), a one-row
    DataFrame with ``t0, t1``, or a ``(t0, t1)`` pair. Rows with a null
    ``on`` or with ``on < t0`` belong to no bucket. ``keep`` lists the input
    columns to carry (all by default).
    """
    if closed not in ("both", "left"):
        raise ValueError("closed must be 'both' or 'left'")
    cols = list(df.columns if keep is None else keep)
    t0, t1 = bound_values(df, bounds, on)
    rows = df.where(F.col(on).isNotNull() & (F.col(on) >= t0))
    if closed == "both":
        start = F.explode(closed_buckets(on, t0, width_s))
    else:
        start = half_open_bucket(on, t0, width_s)
    return rows.select(*cols, start.alias("time")).where(F.col("time") <= t1)


def first_bucket(
    df: DataFrame, width_s: int, on: str, t0: Column, closed: str = "both"
) -> DataFrame:
    """Add ``first_time``: the label of the earliest bucket holding ``on``."""
    start = first_closed_bucket if closed == "both" else half_open_bucket
    return df.withColumn("first_time", start(on, t0, width_s))
