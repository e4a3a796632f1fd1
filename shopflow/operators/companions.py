"""Devices that come and go together, found without comparing all pairs of devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import floor_div

CELL = 300  # seconds
CELLS_PER_DAY = 288
MIN_DAYS = 3
LONG = 64  # cells from which on devices are compared day by day
DEVICES = 5000  # whose shared times one task looks for


def _device_days(probes: DataFrame) -> DataFrame:
    """Each device's cells of each UTC day, with its number of cells on all days: ``mac, day, cells, size``.

    Devices seen on too few days to have companions are left out.
    """
    keyed = probes.where(F.col("mac").isNotNull() & F.col("time").isNotNull()).select("mac", floor_div("time", CELL).alias("cell"))
    days = keyed.groupBy("mac", floor_div("cell", CELLS_PER_DAY).alias("day")).agg(F.collect_set("cell").alias("cells"))
    own = Window.partitionBy("mac")
    sized = days.withColumns({"size": F.sum(F.size("cells")).over(own), "days": F.count("*").over(own)})
    return sized.where(F.col("days") >= MIN_DAYS).drop("days")


def _short_candidates(days: DataFrame, tasks: int) -> DataFrame:
    """Pairs of devices with few cells that may share half of them: ``mac_a, mac_b, size_a, size_b``.

    Companions meet in the first cell that they share on each of the first three
    days on which they share any. All cells before these, but for the rest of
    the same days, are not shared (``alone``), which can be half of a device's
    cells at most. Hardly any other devices have three such cells in common.
    """
    devices = days.where(F.col("size") < LONG).groupBy("mac", "size").agg(F.array_sort(F.flatten(F.collect_list("cells"))).alias("cells"))
    # Each cell with its place and that of the first cell of a later day.
    day_end = f"size(filter(cells, d -> d <= c - pmod(c, {CELLS_PER_DAY}) + {CELLS_PER_DAY - 1}))"
    placed = devices.select("mac", "size", F.expr(f"transform(cells, (c, i) -> struct(c as cell, i as at, {day_end} as next))").alias("cells"))
    first = placed.select("mac", "size", "cells", F.explode(F.expr("filter(cells, x -> 2 * x.at <= size and x.next < size)")).alias("x"))
    first = first.select("mac", "size", F.col("x.cell").alias("one"), F.col("x.at").alias("alone"), F.col("x.next").alias("next"), F.expr("filter(cells, y -> y.at >= x.next)").alias("cells"))
    # Only these rows are moved; the many combinations are made where they are compared.
    met = first.repartition(tasks, "one")
    for name in ("two", "three"):
        later = F.explode(F.expr("filter(cells, y -> y.at >= next and 2 * (alone + y.at - next) <= size)"))
        met = met.select("*", later.alias("y")).select(
            *(c for c in met.columns if c not in ("alone", "next")),
            F.col("y.cell").alias(name), F.expr("alone + y.at - next").alias("alone"), F.col("y.next").alias("next"),
        )
    groups = met.groupBy("one", "two", "three").agg(F.collect_list(F.struct("mac", "size", "alone")).alias("devices")).where(F.size("devices") > 1)
    pairs = groups.select("devices", F.explode("devices").alias("a")).select("a", F.explode("devices").alias("b"))
    pairs = pairs.where("a.mac < b.mac and 3 * (a.alone + b.alone) <= a.size + b.size")
    return pairs.select(*(F.col(f"{side}.{c}").alias(f"{c}_{side}") for c in ("mac", "size") for side in "ab")).distinct()


def _long_candidates(days: DataFrame) -> DataFrame:
    """The other pairs that may share half of their cells, at least one of the two having many.

    Companions share at least half of their cells on some day, or they would not on all days.
    """
    level = F.length(F.bin("size"))
    near = days.where(F.col("size") >= LONG // 2)
    larger, smaller = (near.select("day", *(F.col(c).alias(f"{c}_{side}") for c in ("mac", "size", "cells")), levels.alias("level")) for side, levels in (
        ("l", level), ("s", F.explode(F.array(level, level + 1)))
    ))
    pairs = larger.where(F.col("size_l") >= LONG).join(smaller, ["day", "level"])
    pairs = pairs.where("(size_s < size_l or size_s = size_l and mac_s < mac_l) and 2 * size_s >= size_l")
    pairs = pairs.where("2 * least(size(cells_l), size(cells_s)) >= greatest(size(cells_l), size(cells_s))")
    pairs = pairs.where("3 * size(array_intersect(cells_l, cells_s)) >= size(cells_l) + size(cells_s)")
    l_first = F.col("mac_l") < F.col("mac_s")
    sides = {"a": l_first, "b": ~l_first}
    return pairs.select(*(F.when(l, F.col(f"{c}_l")).otherwise(F.col(f"{c}_s")).alias(f"{c}_{side}") for c in ("mac", "size") for side, l in sides.items())).distinct()


def companion_devices(probes: DataFrame) -> DataFrame:
    """Pairs of devices seen together most of the time: ``mac_a, mac_b, shared, likeness``.

    Time is cut into cells of five minutes. Companions share cells on at least
    three UTC days, and at least half of the cells that either was seen in;
    ``likeness`` is that share. ``mac_a`` is the address that sorts first. Rows
    with a null mac or time are dropped, and repeated rows count once.

    The result is exact. Candidates are compared day by day, so no row holds more
    than the 288 cells of a day.
    """
    days = _device_days(probes)
    tasks = probes.agg(F.approx_count_distinct("mac")).first()[0] // DEVICES + 1
    candidates = _short_candidates(days, tasks).union(_long_candidates(days))
    a, b = (days.select(F.col("mac").alias(f"mac_{side}"), "day", F.col("cells").alias(f"cells_{side}")) for side in "ab")
    common = candidates.join(a, "mac_a").join(b, ["mac_b", "day"])
    common = common.withColumn("common", F.size(F.array_intersect("cells_a", "cells_b"))).where("common > 0")
    pairs = common.groupBy("mac_a", "mac_b", "size_a", "size_b").agg(F.sum("common").alias("shared"), F.count("*").alias("days"))
    pairs = pairs.where((F.col("days") >= MIN_DAYS) & F.expr("3 * shared >= size_a + size_b"))
    return pairs.select("mac_a", "mac_b", "shared", F.expr("double(shared) / (size_a + size_b - shared)").alias("likeness"))
