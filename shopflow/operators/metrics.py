"""Per-bucket visit metrics: arrivals, bounce rate, departures, entry rate.

Each metric is one bucket assignment (see :mod:`shopflow.operators.buckets`)
followed by one ``groupBy("time")``. Partial aggregation runs before the
shuffle, so a busy bucket sends one partial row per task, never its visits.
Only buckets holding a row appear in the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import (
    floor_div,
    floor_to,
    half_open_bucket,
    int_div,
    is_bounce,
    is_customer,
    is_deep,
    rounded_rate,
    seconds_between,
)
from shopflow.operators.buckets import (
    Bounds,
    assign_buckets,
    calendar_bounds,
    departure_bounds,
    time_bounds,
)

MINUTE = 60
FIVE_MINUTES = 300
HOUR = 3600
WEEK_HOURS = 168
MONDAY = 72  # hours from a Monday to 1970-01-01
THURSDAY = 3  # weekday of 1970-01-01, from 0 for Monday
DAY = 86_400
BOUNCE_S = 180


def visits_between(visits: DataFrame, lo: int, hi: int, on: str = "in_time") -> DataFrame:
    """Visits whose ``on`` time lies in ``[lo, hi]``, both ends included."""
    return visits.where(F.col(on).between(lo, hi))


def classify_visits(visits: DataFrame, bounce_s: int = BOUNCE_S, deep_s: int = 1200) -> DataFrame:
    """Add ``is_bounce`` (stay <= 180), ``is_deep`` (stay >= 1200) and
    ``is_customer`` (stay > 0); all three are null when the stay is null."""
    stay = F.col("stay_time")
    return visits.select(
        "*",
        (stay <= bounce_s).alias("is_bounce"),
        (stay >= deep_s).alias("is_deep"),
        (stay > 0).alias("is_customer"),
    )


def arrivals(
    visits: DataFrame, width_s: int = MINUTE, bounds: Bounds = None, closed: str = "both"
) -> DataFrame:
    """Visits starting in each bucket: ``time, num``."""
    rows = assign_buckets(visits, width_s, "in_time", bounds, closed, keep=[])
    return rows.groupBy("time").agg(F.count(F.lit(1)).alias("num"))


def arrivals_on_minutes(visits: DataFrame) -> DataFrame:
    """Arrivals on whole clock minutes (``t0`` rounded down to a multiple of 60)."""
    return arrivals(visits, MINUTE, calendar_bounds(visits, MINUTE))


def bounce_rate(
    visits: DataFrame,
    width_s: int = FIVE_MINUTES,
    bounce_s: int = BOUNCE_S,
    bounds: Bounds = None,
    closed: str = "both",
) -> DataFrame:
    """Visits, bounces and their rounded ratio per arrival bucket:
    ``time, jump_rate, jump_num, visit_num``. A null stay is not a bounce."""
    rows = assign_buckets(visits, width_s, "in_time", bounds, closed, keep=["stay_time"])
    counts = rows.groupBy("time").agg(
        F.count_if(is_bounce("stay_time", bounce_s)).alias("jump_num"),
        F.count(F.lit(1)).alias("visit_num"),
    )
    return counts.select(
        "time", rounded_rate("jump_num", "visit_num").alias("jump_rate"), "jump_num", "visit_num"
    )


def departures(
    visits: DataFrame,
    width_s: int = FIVE_MINUTES,
    bounds: Bounds | str = "arrivals",
    closed: str = "both",
) -> DataFrame:
    """Visits ending in each bucket: ``time, num``.

    ``bounds="arrivals"`` (the default) bounds the grid by the departure
    times of the first and the last visit by arrival; departures outside
    that range are in no bucket, and if the last visit left before the first
    one there are no rows. ``bounds="full"`` uses the least and greatest
    ``out_time`` instead, so no departure is lost. A DataFrame or a pair
    gives explicit bounds.
    """
    if isinstance(bounds, str):
        if bounds == "arrivals":
            usable = visits.where(F.col("in_time").isNotNull() & F.col("out_time").isNotNull())
            return _count_on(usable, width_s, departure_bounds(usable), closed)
        if bounds == "full":
            return _count_on(visits, width_s, time_bounds(visits, "out_time"), closed)
        raise ValueError("bounds must be 'arrivals', 'full', a DataFrame or a pair")
    return _count_on(visits, width_s, bounds, closed)


def _count_on(visits: DataFrame, width_s: int, bounds: Bounds, closed: str) -> DataFrame:
    rows = assign_buckets(visits, width_s, "out_time", bounds, closed, keep=[])
    return rows.groupBy("time").agg(F.count(F.lit(1)).alias("num"))


def footfall_dedup(footfall: DataFrame) -> DataFrame:
    """One usable passer-by count per time: the largest non-null ``num``.

    Recounts and repeated rows collapse; times are kept as they are.
    """
    return (
        footfall.where(F.col("num").isNotNull() & F.col("time").isNotNull())
        .groupBy("time")
        .agg(F.max("num").alias("num"))
    )


def repeatable_factor(time: Column | str = "time") -> Column:
    """The stand-in passer-by factor ``4 + (time div 60) mod 7``, from 4 to 10."""
    return F.pmod(floor_div(time, MINUTE), F.lit(7)) + 4


def estimate_footfall(arrivals_df: DataFrame, factor: Column | int | None = None) -> DataFrame:
    """Passers-by estimated as arrivals times a factor: ``time, num``.

    ``factor`` may be a number, a column expression over the arrivals (such
    as a fitted ratio), or ``None`` for :func:`repeatable_factor`.
    """
    if factor is None:
        factor = repeatable_factor("time")
    factor = factor if isinstance(factor, Column) else F.lit(factor)
    return arrivals_df.select("time", (F.col("num") * factor).cast("bigint").alias("num"))


def entry_rate_from(arrivals_df: DataFrame, footfall: DataFrame) -> DataFrame:
    """Arrivals over passers-by at exactly the same ``time``: ``time, num, in_rate``.

    The footfall is first reduced to one count per time (the largest); the
    rate is null where there is no count or it is 0, and it is not capped.
    """
    counts = footfall_dedup(footfall).withColumnRenamed("num", "passers")
    joined = arrivals_df.join(counts, "time", "left")
    return joined.select("time", "num", rounded_rate("num", "passers").alias("in_rate"))


def entry_rate(
    visits: DataFrame,
    footfall: DataFrame,
    width_s: int = MINUTE,
    bounds: Bounds = None,
    closed: str = "both",
) -> DataFrame:
    """Per-bucket arrivals and their share of the measured passers-by."""
    return entry_rate_from(arrivals(visits, width_s, bounds, closed), footfall)


def last_known(times: DataFrame, series: DataFrame, split_s: int = DAY) -> DataFrame:
    """Add to each row of ``times`` the latest row of ``series`` up to its ``time``, as the struct ``known``.

    Both have a ``time``; that of ``series`` is unique. The two are merged in one sorted
    pass per day, and a day without a value yet takes the last one of the days before, so
    that no task holds more than a day. ``known`` is null before the first value.
    """
    value = F.struct("time", *(c for c in series.columns if c != "time"))
    wanted = F.struct(*times.columns)
    rows = times.select("time", wanted.alias("row")).unionByName(series.select("time", value.alias("known")), allowMissingColumns=True)
    rows = rows.withColumn("day", floor_div("time", split_s))
    so_far = Window.partitionBy("day").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    merged = rows.select("day", "row", F.max("known").over(so_far).alias("known")).where("row is not null")
    days_before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("day").agg(F.max("known").alias("last")).select("day", F.max("last").over(days_before).alias("before"))
    return merged.join(days, "day").select("row.*", F.coalesce("known", "before").alias("known"))


def entry_rate_last_known(visits: DataFrame, footfall: DataFrame, width_s: int = MINUTE) -> DataFrame:
    """Arrivals per bucket over the passers-by last counted at or before its start: ``time, num, count_time, in_rate``.

    Every bucket gets a rate, however the counter's times lie. The rate is null
    before the first count and where the count is 0.
    """
    found = last_known(arrivals(visits, width_s), footfall_dedup(footfall).withColumnRenamed("num", "passers"))
    return found.select("time", "num", F.col("known.time").alias("count_time"), rounded_rate("num", "known.passers").alias("in_rate"))


def entry_rate_estimated(visits: DataFrame, width_s: int = MINUTE) -> DataFrame:
    """Entry rate against footfall estimated from the arrivals themselves."""
    passers = F.col("num") * repeatable_factor("time")
    return arrivals(visits, width_s).select("time", "num", rounded_rate("num", passers).alias("in_rate"))


def _factor_fit(arr: DataFrame, measured: DataFrame) -> DataFrame:
    """The two sums whose ratio is the fitted factor, and the minutes behind them."""
    pairs = arr.join(measured, "time")
    return pairs.agg(
        F.sum(F.col("num") * F.col("m")).alias("both"),
        F.sum(F.col("num") * F.col("num")).alias("square"),
        F.count(F.lit(1)).alias("minutes"),
    )


def footfall_factor_fit(visits: DataFrame, footfall: DataFrame) -> DataFrame:
    """Least-squares ratio of passers-by to arrivals: one row ``factor, minutes``.

    Over the one-minute buckets having both arrivals ``a`` and a measured
    count ``m``, ``factor = sum(a*m) / sum(a*a)`` and ``minutes`` is how many
    such buckets there are; the factor is null when there are none.
    """
    sums = _factor_fit(arrivals(visits), footfall_dedup(footfall).withColumnRenamed("num", "m"))
    return sums.select((F.col("both").cast("double") / F.col("square")).alias("factor"), "minutes")


def footfall_gap_fill(visits: DataFrame, footfall: DataFrame) -> DataFrame:
    """Predicted passers-by for minutes with arrivals but no usable count.

    ``num = round(factor * arrivals)`` half up, with the fitted factor; no
    rows when the factor cannot be fitted.
    """
    arr = arrivals(visits)
    measured = footfall_dedup(footfall).withColumnRenamed("num", "m")
    missing = arr.join(measured, "time", "left_anti")
    sums = _factor_fit(arr, measured).select(F.struct("both", "square").alias("sums")).scalar()
    both, square = (sums[c].cast("decimal(19,0)") for c in ("both", "square"))
    # (2 * both * arrivals + square) div (2 * square) rounds half up without a float
    rounded = int_div(2 * both * F.col("num").cast("decimal(15,0)") + square, 2 * square)
    return missing.where(square.isNotNull()).select("time", rounded.alias("num"))


def stay_distribution(
    visits: DataFrame, width_s: int = DAY, bounds: Bounds = None, closed: str = "both"
) -> DataFrame:
    """Visits per stay length in each bucket: ``time, stay_time, visits``.

    Stays come in steps of the poll (60, 180, 300, ... seconds), so this shows
    where the bounce and deep-visit thresholds cut the distribution. A null
    stay is its own group.
    """
    rows = assign_buckets(visits, width_s, "in_time", bounds, closed, keep=["stay_time"])
    return rows.groupBy("time", "stay_time").agg(F.count(F.lit(1)).alias("visits"))


def stay_percentiles(visits: DataFrame, width_s: int = DAY, k: int = 800) -> DataFrame:
    """Median and 90th-percentile stay per closed bucket: ``time, stays, median_stay, p90_stay``.

    Each task sketches its stays per bucket (KLL) and only sketches are shuffled and
    merged. With ``k=800`` the share of stays below the result misses the wanted one by
    about 0.004. ``stays`` counts those that aren't null; without any, both are null.
    """
    rows = assign_buckets(visits, width_s, keep=["stay_time"]).groupBy("time")
    found = rows.agg(F.count("stay_time").alias("stays"), F.kll_sketch_agg_bigint("stay_time", k).alias("sketch"))
    sketch = F.when(F.col("stays") > 0, F.col("sketch"))
    ranks = {"median_stay": 0.5, "p90_stay": 0.9}
    return found.select("time", "stays", *(F.kll_sketch_get_quantile_bigint(sketch, F.lit(q)).alias(n) for n, q in ranks.items()))


def visit_totals(visits: DataFrame) -> DataFrame:
    """Key figures in total and by UTC day, weekday (1 for Monday) and hour of the day, from one scan.

    Returns ``level`` (total, day, weekday or hour), ``value``, ``visits``, ``jump_num``,
    ``deep_num``, ``customers`` (distinct devices with a stay above 0) and
    ``avg_stay_time``. Visits are first counted per hour and device, so that the four
    levels are computed from fewer rows.
    """
    hour = floor_to("in_time", HOUR).alias("at")
    stay = F.col("stay_time")
    small = visits.where("in_time is not null").groupBy(hour, F.when(is_customer(), F.col("mac")).alias("customer")).agg(
        F.count("*").alias("visits"),
        F.count_if(is_bounce()).alias("jump_num"),
        F.count_if(is_deep()).alias("deep_num"),
        F.sum(stay.cast("decimal(20,0)")).alias("stay"),
        F.count(stay).alias("stays"),
    )
    day, weekday = floor_to("at", DAY), F.pmod(floor_div("at", DAY) + THURSDAY, F.lit(7)) + 1
    rows = small.select("*", day.alias("day"), weekday.alias("weekday"), F.pmod(floor_div("at", HOUR), F.lit(24)).alias("hour"))
    levels = ["day", "weekday", "hour"]
    counts = [F.sum(c).cast("long").alias(c) for c in ("visits", "jump_num", "deep_num")]
    mean = F.try_divide(F.sum("stay").cast("double"), F.sum("stays"))
    found = rows.groupingSets([[], *([F.col(c)] for c in levels)], *levels).agg(
        *(F.grouping(c).alias(f"no_{c}") for c in levels), *counts, F.count_distinct("customer").alias("customers"), mean.alias("avg_stay_time")
    )
    level = F.coalesce(*(F.when(F.col(f"no_{c}") == 0, c) for c in levels), F.lit("total"))
    value = F.coalesce(*(F.when(F.col(f"no_{c}") == 0, F.col(c)) for c in levels), F.lit(0))
    found = found.select(level.alias("level"), value.cast("long").alias("value"), "visits", "jump_num", "deep_num", "customers", "avg_stay_time")
    return found.where("visits > 0")


def busiest_buckets(
    visits: DataFrame, k: int = 3, width_s: int = FIVE_MINUTES, day_s: int = DAY
) -> DataFrame:
    """The ``k`` arrival buckets with the most visits in each day: ``day, time, num, rank``.

    Buckets are the closed ``width_s`` arrival buckets of :func:`arrivals`;
    each belongs to the day (counted from the same ``t0``) in which it
    starts. Ties go to the earlier bucket. A day has at most
    ``day_s / width_s`` buckets, so the ranking window is small.
    """
    v = visits.where(F.col("in_time").isNotNull())
    b = time_bounds(v)
    counts = arrivals(v, width_s, b)
    t0 = b.select("t0").scalar()
    day = half_open_bucket("time", t0, day_s)
    per_day = Window.partitionBy("day").orderBy(F.desc("num"), "time")
    ranked = counts.select(day.alias("day"), "time", "num").select(
        "*", F.row_number().over(per_day).cast("bigint").alias("rank")
    )
    return ranked.where(F.col("rank") <= k)


def footfall_outages(footfall: DataFrame, min_gap_s: int = 120, split_s: int = DAY) -> DataFrame:
    """Gaps in the measured passer-by series: ``start, end, missing_minutes``.

    Over the distinct times with a count, two consecutive times more than
    ``min_gap_s`` apart bound an outage: ``start`` is the last time before
    it, ``end`` the first after, and ``missing_minutes`` the whole minutes
    between them. Gaps are found per day, with each day's first time linked
    to the previous day's last through the few edge rows, so no window holds
    more than a day of the series.
    """
    times = footfall.where(F.col("num").isNotNull() & F.col("time").isNotNull()).select("time").distinct()
    times = times.select("time", floor_div("time", split_s).alias("day"))
    by_day = Window.partitionBy("day").orderBy("time")
    marked = times.select(
        "time",
        "day",
        F.lag("time").over(by_day).alias("day_prev"),
        F.lead("time").over(by_day).isNull().alias("day_last"),
    )
    edges = marked.where(
        F.col("day_prev").isNull() | F.col("day_last") | (seconds_between("day_prev", "time") > min_gap_s)
    )
    over_days = Window.orderBy("time")
    linked = edges.select(
        "time", F.coalesce(F.col("day_prev"), F.lag("time").over(over_days)).alias("prev")
    )
    gaps = linked.where(seconds_between("prev", "time") > min_gap_s)
    return gaps.select(
        F.col("prev").alias("start"),
        F.col("time").alias("end"),
        (floor_div(seconds_between("prev", "time"), MINUTE) - 1).alias("missing_minutes"),
    )


def weekday_profile(visits: DataFrame) -> DataFrame:
    """Mean arrivals per hour of the week: ``weekday`` (1 for Monday), ``hour``, ``hours``, ``mean_num``.

    The span runs over whole UTC hours from the first arrival's to the last one's;
    ``hours`` is how often an hour of the week occurs in it, also without arrivals.
    """
    hours = visits.where(F.col("in_time").isNotNull()).select(floor_div("in_time", HOUR).alias("h"))
    span = hours.agg(F.struct(F.min("h").alias("first"), F.max("h").alias("last")).alias("span")).scalar()
    place = F.pmod(F.col("h") + MONDAY, F.lit(WEEK_HOURS)).alias("place")
    counts = hours.groupBy(place).agg(F.count("*").alias("n"))

    def upto(hour):
        return floor_div(hour + MONDAY - F.col("place"), WEEK_HOURS)

    week = visits.sparkSession.range(WEEK_HOURS).withColumnRenamed("id", "place")
    week = week.withColumn("hours", upto(span["last"]) - upto(span["first"] - 1)).where("hours > 0")
    return week.join(counts, "place", "left").select(
        (floor_div("place", 24) + 1).alias("weekday"),
        F.pmod("place", F.lit(24)).alias("hour"),
        "hours",
        (F.coalesce("n", F.lit(0)) / F.col("hours")).cast("double").alias("mean_num"),
    )
