"""Reports for planning staff and campaigns: conversion, occupancy, retention, and forecasts of arrivals and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import (
    buckets_apart,
    floor_div,
    floor_to,
    half_open_bucket,
    int_div,
    is_bounce,
    is_customer,
    is_deep,
    rounded_rate,
)

HOUR, DAY, WEEK = 3600, 86_400, 604_800
PRIOR = 20  # customers with the average chance that are added to each group of known ones


def conversion_funnel(visits: DataFrame, footfall: DataFrame) -> DataFrame:
    """Per UTC day, passers-by, visits, visits over three minutes and deep visits.

    Only minutes with a measured passer-by count take part, so sensor outages
    don't distort ``in_rate``. The largest of repeated counts of a minute is used.
    Visits are counted per minute before the join, so it joins minutes with minutes.
    """
    measured = footfall.where("time % 60 = 0 and num is not null").groupBy("time").agg(F.max("num").alias("passers"))
    minutes = visits.groupBy(floor_to("in_time", 60).alias("time")).agg(
        F.count("*").alias("visits"), F.count_if(~is_bounce()).alias("stayed"), F.count_if(is_deep()).alias("deep")
    )
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("passers", "visits", "stayed", "deep")]
    days = measured.join(minutes, "time", "left").groupBy(floor_to("time", DAY).alias("time")).agg(*sums)
    return days.withColumn("in_rate", F.try_divide(F.col("visits").cast("double"), F.col("passers")))


def _running_totals(changes: DataFrame, *keys: str) -> DataFrame:
    """Add to each ``time, change`` row its ``total`` so far and the time of the ``next`` row, per ``keys``.

    Totals run within a day and, over one row per day, from day to day, so that no
    task holds all the times of a busy device.
    """
    changes = changes.withColumn("day", floor_div("time", DAY))
    days = changes.groupBy(*keys, "day").agg(F.sum("change").alias("sum"), F.min("time").alias("first"))
    over_days = Window.partitionBy(*keys).orderBy("day")
    days = days.select(
        *keys, "day", (F.sum("sum").over(over_days) - F.col("sum")).alias("before"), F.lead("first").over(over_days).alias("after")
    )
    in_day = Window.partitionBy(*keys, "day").orderBy("time")
    total, following = F.sum("change").over(in_day) + F.col("before"), F.coalesce(F.lead("time").over(in_day), "after")
    return changes.join(days, [*keys, "day"]).select(*keys, "time", "change", total.alias("total"), following.alias("next"))


def occupancy(visits: DataFrame) -> DataFrame:
    """How many devices are present, as the longest ranges of time with the same number above 0.

    A visit covers the time from ``in_time`` up to ``out_time``, not included;
    rows without both, or without a length, are ignored. A device counts once
    however many of its visits overlap.
    """
    usable = visits.where("in_time < out_time")
    ends = usable.select("mac", F.explode(F.expr("map(in_time, 1, out_time, -1)")).alias("time", "change"))
    own = _running_totals(ends.groupBy("mac", "time").agg(F.sum("change").alias("change")).where("change <> 0"), "mac")
    # A device comes when its open visits rise from none and leaves when they fall to none.
    moves = own.select("time", F.expr("int(total > 0) - int(total > change)").alias("change"))
    shop = _running_totals(moves.groupBy("time").agg(F.sum("change").alias("change")).where("change <> 0"))
    return shop.where("total > 0").select("time", F.col("next").alias("end_time"), F.col("total").alias("num"))


def customer_retention(visits: DataFrame) -> DataFrame:
    """Of the customers first counted in a week, how many were counted again in each later week.

    Weeks start at the earliest arrival of all rows. ``rate`` is the share of the cohort.
    """
    start = visits.select(F.min("in_time")).scalar()
    week = half_open_bucket("in_time", start, WEEK)
    seen = visits.where(F.col("in_time").isNotNull() & is_customer()).select("mac", week.alias("week")).distinct()
    seen = seen.select("week", F.min("week").over(Window.partitionBy("mac")).alias("cohort"))
    counts = seen.groupBy("cohort", buckets_apart("cohort", "week", WEEK).alias("weeks_later")).agg(F.count("*").alias("customers"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.select("cohort", "weeks_later", "customers", rounded_rate("customers", size).alias("rate"))


def arrivals_per_hour(visits: DataFrame) -> DataFrame:
    """Visits by the UTC clock hour in which they start; hours without any are left out."""
    hour = floor_to("in_time", HOUR).alias("time")
    return visits.where("in_time is not null").groupBy(hour).agg(F.count("*").alias("num"))


def _typical_week(known: DataFrame, start: int) -> DataFrame:
    """For each of the 168 hours from ``start``, the median of the counts at the same hour of all earlier weeks."""
    known = known.where(F.col("time") < start)
    same = known.groupBy((F.pmod(F.col("time") - start, F.lit(WEEK)) + start).alias("time"))
    same = same.agg(F.array_sort(F.collect_list("num")).alias("nums"))
    week = known.sparkSession.range(start, start + WEEK, HOUR).withColumnRenamed("id", "time")
    earliest = known.select(F.min("time")).scalar()
    week = week.withColumn("weeks", int_div(F.col("time") - earliest, WEEK)).where("weeks is not null")
    # Weeks without arrivals in the hour are not among its counts: they stand before them, as zeros.
    middle = "coalesce(get(nums, int({} - (weeks - size(nums)))), 0)"
    both = F.expr(f"({middle.format('(weeks - 1) div 2')} + {middle.format('weeks div 2')}) / 2")
    return week.join(same, "time", "left").select("time", F.coalesce(F.when(F.col("weeks") > 0, both), F.lit(0.0)).alias("typical"))


def _with_week_before(week: DataFrame, hours: DataFrame) -> DataFrame:
    """Add ``before``, the count one week earlier."""
    before = hours.select((F.col("time") + WEEK).alias("time"), F.col("num").cast("double").alias("before"))
    return week.join(before, "time", "left").withColumn("before", F.coalesce("before", F.lit(0.0)))


def arrivals_forecast(hours: DataFrame, start: int) -> DataFrame:
    """Arrivals expected in each of the 168 hours from ``start``, learned from the hours before it.

    ``hours`` is the result of :func:`arrivals_per_hour`. The forecast is the count one
    week earlier, or the median of all earlier weeks at that hour if this would have
    been clearly better (by a sixth) in the last week before ``start``. Returns no rows
    when nothing comes before ``start``.
    """
    known = hours.where(F.col("time") < start)
    test = _with_week_before(_typical_week(known, start - WEEK), known).join(known, "time", "left")
    errors = [F.sum(F.abs(F.col(c) - F.coalesce("num", F.lit(0)))) for c in ("typical", "before")]
    better = test.select((errors[0] * 6 < errors[1] * 5).alias("better")).scalar()
    week = _with_week_before(_typical_week(known, start), known)
    return week.select("time", F.when(better, F.col("typical")).otherwise(F.col("before")).alias("forecast"))


def return_chances(visits: DataFrame, now: int) -> DataFrame:
    """Each known customer's chance of coming again in the week after ``now``: ``mac, visits, returned, chance``.

    Known customers have a visit with a stay by ``now``; repeated rows count once.
    ``chance`` is the share that returned in the week before ``now``, among customers
    who then had about as many visits (1, 2 to 3, 4 to 7, ...), drawn towards the
    share among all where these are few. Later visits decide only ``returned``,
    whether the customer did come. Without an earlier week, all chances are 0.5.
    """
    counted = visits.where(F.col("in_time").isNotNull() & is_customer()).select("mac", "in_time").distinct()
    # Bounds stand in the SQL text, where they may need more than 64 bits.
    counts = {
        "visits": f"count_if(in_time <= {now})",
        "returned": f"count_if(in_time > {now} and in_time <= {now + WEEK}) > 0",
        "earlier": f"count_if(in_time <= {now - WEEK})",
        "came": f"count_if(in_time > {now - WEEK} and in_time <= {now}) > 0",
    }
    known = counted.groupBy("mac").agg(*(F.expr(e).alias(name) for name, e in counts.items())).where("visits > 0")
    before = known.where("earlier > 0").withColumn("came", F.col("came").cast("int"))
    usual = F.coalesce(before.select(F.avg("came")).scalar(), F.lit(0.5))
    share = (F.sum("came") + PRIOR * usual) / (F.count("*") + PRIOR)
    groups = before.groupBy(F.length(F.bin("earlier")).alias("group")).agg(share.alias("share"))  # at most 64 rows
    found = known.withColumn("group", F.length(F.bin("visits"))).join(F.broadcast(groups), "group", "left")
    return found.select("mac", "visits", "returned", F.coalesce("share", usual).alias("chance"))
