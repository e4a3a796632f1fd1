"""Per-device views of the sightings.

A device is an exact mac string: case, separators and white space all count.
Rows with a null mac or time are dropped first. Each operator is one
aggregation by ``mac`` with partial aggregation before the shuffle, so a
device that sent a third of all rows still sends only one partial row per
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import floor_div
from shopflow.operators.visits import extract_visits

DAY = 86_400


def _keyed(probes: DataFrame) -> DataFrame:
    return probes.select("mac", "time").where(F.col("mac").isNotNull() & F.col("time").isNotNull())


def distinct_devices(probes: DataFrame) -> DataFrame:
    """Every device seen: ``mac``."""
    return _keyed(probes).select("mac").distinct()


def device_span(probes: DataFrame) -> DataFrame:
    """First and last sighting and the number of sightings of each device:
    ``mac, first_seen, last_seen, sightings`` (repeats counted)."""
    return _keyed(probes).groupBy("mac").agg(
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
        F.count(F.lit(1)).alias("sightings"),
    )


def repeat_devices(probes: DataFrame) -> DataFrame:
    """Devices seen at two or more distinct instants, the only ones that can
    yield a visit: ``mac``."""
    span = _keyed(probes).groupBy("mac").agg(F.min("time").alias("lo"), F.max("time").alias("hi"))
    return span.where(F.col("lo") < F.col("hi")).select("mac")


def sightings_after(probes: DataFrame, after: int) -> DataFrame:
    """Per device, its sightings strictly after ``after``: ``mac, num`` (0 if none)."""
    return _keyed(probes).groupBy("mac").agg(F.count_if(F.col("time") > after).alias("num"))


def next_sighting(probes: DataFrame, after: int) -> DataFrame:
    """Per device, its first sighting strictly after ``after`` (a forward as-of
    lookup): ``mac, next_time``. Devices with none give no row."""
    later = _keyed(probes).where(F.col("time") > after)
    return later.groupBy("mac").agg(F.min("time").alias("next_time"))


def device_timeline(probes: DataFrame, mac: str, split_s: int = DAY) -> DataFrame:
    """One device's sightings in time order, repeats kept: ``pos, time``.

    ``pos`` is the 1-based place in ascending time order. Rows at the same
    instant are identical, so the device's rows are first counted per
    instant (partial aggregation keeps a busy device cheap), positions are
    assigned to the distinct instants with running sums (per day, then over
    days, so no window holds more than one day of instants), and each instant
    expands back to its repeated rows.
    """
    rows = probes.where((F.col("mac") == F.lit(mac)) & F.col("time").isNotNull())
    per_time = rows.groupBy("time").agg(F.count(F.lit(1)).alias("n"))
    per_time = per_time.withColumn("day", floor_div("time", split_s))

    within_day = Window.partitionBy("day").orderBy("time").rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_time = per_time.withColumn(
        "before_in_day", F.coalesce(F.sum("n").over(within_day), F.lit(0)).cast("bigint")
    )

    days = per_time.groupBy("day").agg(F.sum("n").alias("day_n"))
    over_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("day", F.coalesce(F.sum("day_n").over(over_days), F.lit(0)).cast("bigint").alias("before_day"))

    starts = per_time.join(days, "day").select(
        "time", "n", (F.col("before_day") + F.col("before_in_day")).alias("start")
    )
    positions = F.sequence(F.col("start") + 1, F.col("start") + F.col("n"))
    return starts.select(F.explode(positions).alias("pos"), "time")


def staff_devices(probes: DataFrame, day_s: int = 14_400, days: int = 10) -> DataFrame:
    """Devices that stay for at least ``day_s`` seconds on at least ``days`` UTC days: ``mac, long_days, avg_stay_time``.

    Staff phones and fixed equipment distort customer metrics. A visit counts on the
    day on which it starts; the mean is over the device's long days.
    """
    per_day = extract_visits(probes).groupBy("mac", floor_div("in_time", 86_400).alias("day")).agg(F.sum("stay_time").alias("stay"))
    found = per_day.where(F.col("stay") >= day_s).groupBy("mac").agg(F.count("*").alias("long_days"), F.avg("stay").alias("avg_stay_time"))
    return found.where(F.col("long_days") >= days)


def device_spellings(probes: DataFrame) -> DataFrame:
    """Addresses reported under several spellings: ``mac, device, sightings``.

    ``device`` is the address without outer spaces and tabs, colons and hyphens, in
    lower case; only complete addresses of 12 hex digits take part.
    """
    macs = probes.where("mac is not null and time is not null").groupBy("mac").agg(F.count("*").alias("sightings"))
    plain = F.translate(F.btrim("mac", F.lit(" \t")), "ABCDEF:-", "abcdef")
    named = macs.withColumn("device", plain).where(F.col("device").rlike(r"^[0-9a-f]{12}\z"))
    several = named.groupBy("device").agg(F.count("*").alias("spellings")).where("spellings > 1").select("device")
    return named.join(several, "device").select("mac", "device", "sightings")
