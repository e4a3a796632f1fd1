"""Customer metrics per bucket and the daily summary.

A customer is a device with at least one visit of positive stay. It is *new*
in the earliest bucket holding its first such visit, *active* in every bucket
holding one of its such visits, and *returning* where it is active but not
new. The daily summary puts these next to visit counts, bounce and deep-visit
rates and the mean stay.

Distinct counts are computed as Spark plans them: one shuffle on
``(time, mac)`` with partial aggregation, so a bucket with millions of
devices is spread over all tasks. First visits are one aggregation by
``mac``. Running totals over buckets use a window over the per-bucket rows,
whose number is bounded by the time span divided by the bucket width, not by
the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import (
    LATEST,
    first_closed_bucket,
    half_open_bucket,
    is_bounce,
    is_customer,
    is_deep,
    rounded_rate,
    seconds_between,
)
from shopflow.operators.buckets import (
    Bounds,
    bounds_frame,
    assign_buckets,
    calendar_bounds,
    first_bucket,
)

DAY = 86_400
HOUR = 3_600
BOUNCE_S = 180
DEEP_S = 1_200
SKETCH_LG_K = 14


def _prepared(visits: DataFrame, bounds: Bounds) -> tuple[DataFrame, DataFrame]:
    v = visits.where(F.col("in_time").isNotNull())
    return v, bounds_frame(v, bounds, "in_time")


def _new_per_bucket(v: DataFrame, b: DataFrame, width_s: int, closed: str) -> DataFrame:
    """``time, new_num``: customers by the bucket of their first counted visit."""
    firsts = customer_first_visit_of(v, b, width_s, closed)
    return firsts.groupBy(F.col("new_day").alias("time")).agg(F.count(F.lit(1)).alias("new_num"))


def customer_first_visit_of(
    v: DataFrame, b: DataFrame, width_s: int = DAY, closed: str = "both"
) -> DataFrame:
    """First counted visit per customer of ``v`` and its bucket on the grid of ``b``."""
    firsts = (
        v.where(is_customer("stay_time") & F.col("mac").isNotNull())
        .groupBy("mac")
        .agg(F.min("in_time").alias("first_in_time"))
    )
    labelled = first_bucket(firsts, width_s, "first_in_time", b.select("t0").scalar(), closed)
    return labelled.select("mac", "first_in_time", F.col("first_time").alias("new_day"))


def customer_first_visit(visits: DataFrame, width_s: int = DAY, bounds: Bounds = None) -> DataFrame:
    """Per customer, its first counted visit and the bucket where it is new:
    ``mac, first_in_time, new_day``."""
    v, b = _prepared(visits, bounds)
    return customer_first_visit_of(v, b, width_s)


def customer_visit_counts(visits: DataFrame) -> DataFrame:
    """Per device: ``visits``, ``customer_visits`` (stay > 0), and the first
    and last ``in_time``. Rows without ``in_time`` are ignored."""
    v = visits.where(F.col("in_time").isNotNull())
    return v.groupBy("mac").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(is_customer("stay_time")).alias("customer_visits"),
        F.min("in_time").alias("first_in_time"),
        F.max("in_time").alias("last_in_time"),
    )


def _bucket_stats(
    v: DataFrame, b: DataFrame, width_s: int, closed: str, bounce_s: int, deep_s: int
) -> DataFrame:
    rows = assign_buckets(v, width_s, "in_time", b, closed, keep=["mac", "stay_time"])
    return rows.groupBy("time").agg(
        F.count(F.lit(1)).alias("customer_num"),
        F.count_if(is_bounce("stay_time", bounce_s)).alias("jump_num"),
        F.count_if(is_deep("stay_time", deep_s)).alias("deep_num"),
        F.avg("stay_time").alias("avg_stay_time"),
        F.count_distinct(F.when(is_customer("stay_time"), F.col("mac"))).alias("active"),
    )


def summary(
    visits: DataFrame,
    width_s: int = DAY,
    bounce_s: int = BOUNCE_S,
    deep_s: int = DEEP_S,
    bounds: Bounds = None,
    closed: str = "both",
) -> DataFrame:
    """Per bucket: ``time, jump_out_rate, deep_in_rate, avg_stay_time,
    new_num, old_num, customer_num``.

    ``customer_num`` counts visits (all of them, whatever the stay);
    ``jump_out_rate`` and ``deep_in_rate`` are the shares of bounces and deep
    visits, rounded half up to two decimals; ``avg_stay_time`` is the mean
    of the non-null stays, unrounded. ``new_num`` counts customers new in the
    bucket and ``old_num`` the other customers active in it.
    """
    v, b = _prepared(visits, bounds)
    stats = _bucket_stats(v, b, width_s, closed, bounce_s, deep_s)
    joined = stats.join(_new_per_bucket(v, b, width_s, closed), "time", "left")
    new_num = F.coalesce(F.col("new_num"), F.lit(0).cast("bigint"))
    return joined.select(
        "time",
        rounded_rate("jump_num", "customer_num").alias("jump_out_rate"),
        rounded_rate("deep_num", "customer_num").alias("deep_in_rate"),
        "avg_stay_time",
        new_num.alias("new_num"),
        (F.col("active") - new_num).alias("old_num"),
        "customer_num",
    )


def daily_summary(
    visits: DataFrame,
    width_s: int = DAY,
    bounce_s: int = BOUNCE_S,
    deep_s: int = DEEP_S,
    bounds: Bounds = None,
    closed: str = "both",
) -> DataFrame:
    """The summary on closed day buckets starting at the first arrival."""
    return summary(visits, width_s, bounce_s, deep_s, bounds, closed)


def hourly_summary(
    visits: DataFrame, bounce_s: int = BOUNCE_S, deep_s: int = DEEP_S, closed: str = "both"
) -> DataFrame:
    """The summary on closed one-hour buckets."""
    return summary(visits, HOUR, bounce_s, deep_s, None, closed)


def calendar_daily_summary(
    visits: DataFrame, bounce_s: int = BOUNCE_S, deep_s: int = DEEP_S, closed: str = "both"
) -> DataFrame:
    """The summary on calendar days: buckets start at UTC midnight."""
    v = visits.where(F.col("in_time").isNotNull())
    return summary(v, DAY, bounce_s, deep_s, calendar_bounds(v, DAY), closed)


def active_customers(
    visits: DataFrame, width_s: int = DAY, bounds: Bounds = None, closed: str = "both"
) -> DataFrame:
    """Exact distinct customers per bucket: ``time, customers``."""
    v, b = _prepared(visits, bounds)
    rows = assign_buckets(v, width_s, "in_time", b, closed, keep=["mac", "stay_time"])
    return rows.groupBy("time").agg(
        F.count_distinct(F.when(is_customer("stay_time"), F.col("mac"))).alias("customers")
    )


def average_stay(
    visits: DataFrame, width_s: int = DAY, bounds: Bounds = None, closed: str = "both"
) -> DataFrame:
    """Mean of the non-null stays per bucket, unrounded: ``time, avg_stay_time``."""
    rows = assign_buckets(visits, width_s, "in_time", bounds, closed, keep=["stay_time"])
    return rows.groupBy("time").agg(F.avg("stay_time").alias("avg_stay_time"))


def _customer_table(visits, width_s, bounds, closed) -> DataFrame:
    v, b = _prepared(visits, bounds)
    rows = assign_buckets(v, width_s, "in_time", b, closed, keep=["mac", "stay_time"])
    stats = rows.groupBy("time").agg(
        F.count_distinct(F.when(is_customer("stay_time"), F.col("mac"))).alias("active")
    )
    joined = stats.join(_new_per_bucket(v, b, width_s, closed), "time", "left")
    return joined.select(
        "time", "active", F.coalesce(F.col("new_num"), F.lit(0).cast("bigint")).alias("new_num")
    )


def new_customers(
    visits: DataFrame, width_s: int = DAY, bounds: Bounds = None, closed: str = "both"
) -> DataFrame:
    """Customers new in each bucket holding a visit: ``time, new_num`` (0 if none).
    Summed over all rows this is the number of customers."""
    v, b = _prepared(visits, bounds)
    times = assign_buckets(v, width_s, "in_time", b, closed, keep=[]).distinct()
    joined = times.join(_new_per_bucket(v, b, width_s, closed), "time", "left")
    return joined.select("time", F.coalesce("new_num", F.lit(0).cast("bigint")).alias("new_num"))


def returning_customers(
    visits: DataFrame, width_s: int = DAY, bounds: Bounds = None, closed: str = "both"
) -> DataFrame:
    """Customers active in a bucket who were new in an earlier one: ``time, old_num``."""
    t = _customer_table(visits, width_s, bounds, closed)
    return t.select("time", (F.col("active") - F.col("new_num")).alias("old_num"))


def cumulative_customers(
    visits: DataFrame, width_s: int = DAY, bounds: Bounds = None, closed: str = "both"
) -> DataFrame:
    """Distinct customers seen from the start up to the end of each bucket:
    ``time, cumulative``, a running total of :func:`new_customers`.

    The window runs over one row per non-empty bucket.
    """
    per_bucket = new_customers(visits, width_s, bounds, closed)
    running = Window.orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_bucket.select("time", F.sum("new_num").over(running).cast("bigint").alias("cumulative"))


def _sketched_mac():
    """The mac behind a constant character: sketches ignore empty strings, but an empty mac is a device."""
    return F.concat(F.lit("m"), F.col("mac"))


def approx_active_customers(
    visits: DataFrame, width_s: int = DAY, bounds: Bounds = None, lg_k: int = SKETCH_LG_K
) -> DataFrame:
    """Estimated distinct customers per bucket: ``time, customers_est``.

    Each task builds a HyperLogLog sketch per bucket and only sketches are
    shuffled, so the cost does not grow with the number of devices in a
    bucket. With ``lg_k=14`` the relative standard error is about 0.8%;
    small counts are exact, and a bucket with no customer gives 0.
    """
    v, b = _prepared(visits, bounds)
    rows = assign_buckets(v, width_s, "in_time", b, "both", keep=["mac", "stay_time"])
    sketches = rows.groupBy("time").agg(
        F.hll_sketch_agg(F.when(is_customer("stay_time"), _sketched_mac()), lg_k).alias("sk")
    )
    return sketches.select(
        "time", F.hll_sketch_estimate("sk").cast("double").alias("customers_est")
    )


def approx_cumulative_customers(
    visits: DataFrame, width_s: int = DAY, bounds: Bounds = None, lg_k: int = SKETCH_LG_K
) -> DataFrame:
    """Estimated distinct customers from the start to the end of each bucket:
    ``time, cumulative_est``.

    Customer visits are sketched by the earliest bucket that holds them, and
    sketches are merged in time order with a running ``hll_union_agg``; no
    shuffle by device is needed.
    """
    v, b = _prepared(visits, bounds)
    times = assign_buckets(v, width_s, "in_time", b, "both", keep=[]).distinct()
    cust = first_bucket(
        v.where(is_customer("stay_time")).select("mac", "in_time"),
        width_s,
        "in_time",
        b.select("t0").scalar(),
    )
    sketches = cust.groupBy(F.col("first_time").alias("time")).agg(
        F.hll_sketch_agg(_sketched_mac(), lg_k).alias("sk")
    )
    joined = times.join(sketches, "time", "left")
    running = Window.orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = F.hll_union_agg("sk", True).over(running)
    return joined.select(
        "time",
        F.coalesce(F.hll_sketch_estimate(merged).cast("double"), F.lit(0.0)).alias("cumulative_est"),
    )


def returning_interval(visits: DataFrame) -> DataFrame:
    """Days between the first and the latest counted visit of each returning customer.

    Returning customers are those of :func:`returning_customers`: seen again in a day
    bucket after the one in which they are new. Output: ``mac, first_in_time,
    last_in_time, days``.
    """
    arrivals = visits.where(F.col("in_time").isNotNull())
    t0 = arrivals.agg(F.min("in_time").alias("t0")).scalar()
    spans = arrivals.where(is_customer("stay_time") & F.col("mac").isNotNull()).groupBy("mac").agg(
        F.min("in_time").alias("first_in_time"), F.max("in_time").alias("last_in_time")
    )
    again = half_open_bucket("last_in_time", t0, DAY) > first_closed_bucket("first_in_time", t0, DAY)
    return spans.where(again).withColumn("days", seconds_between("first_in_time", "last_in_time") / F.lit(float(DAY)))


def rolling_customers(visits: DataFrame, buckets: int = 7, width_s: int = DAY) -> DataFrame:
    """Distinct customers of each bucket and the ones before it, ``buckets`` in all: ``time, customers``.

    A counted visit makes its customer active from the first closed bucket that holds
    it to the last one that looks back on it. Each customer's ranges are merged where they
    meet, so that it counts once; then only changes of the number are added up over time.
    A visit is therefore never copied into all the buckets that count it. Buckets without
    any visit give no row.
    """
    v = visits.where(F.col("in_time").isNotNull())
    t0 = v.agg(F.min("in_time")).scalar()
    held = half_open_bucket("in_time", t0, width_s)
    end = F.coalesce(F.try_add(held, F.lit(buckets * width_s)), F.lit(LATEST))  # the first bucket that no longer counts it
    ranges = v.where(is_customer("stay_time") & F.col("mac").isNotNull())
    ranges = ranges.select("mac", first_closed_bucket("in_time", t0, width_s).alias("start"), end.alias("end")).distinct()
    before = Window.partitionBy("mac").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max("end").over(before)
    # A range adds what lies beyond the ranges before it.
    added = ranges.select(F.greatest("start", reached).alias("start"), "end").where("start < end")
    ends = (F.struct(F.col(c).alias("time"), F.lit(n).alias("n")) for c, n in (("start", 1), ("end", -1)))
    changes = added.select(F.explode(F.array(*ends)).alias("c"))
    times = assign_buckets(v, width_s, keep=[]).distinct().select("time", F.lit(0).alias("n"), F.lit(True).alias("held"))
    rows = changes.select("c.time", "c.n", F.lit(None).cast("boolean").alias("held")).union(times)
    rows = rows.groupBy("time").agg(F.sum("n").alias("n"), F.max("held").alias("held"))
    running = Window.orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select("time", F.sum("n").over(running).alias("customers"), "held").where("held").select("time", "customers")
