"""What happened in the shop during given periods, which may overlap and nest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import floor_div

HOUR = 3600
GROWTH = 16  # each level's cells are so many times as long as those of the level below
LEVELS = 13  # enough for any two 64-bit times
VISITS = 20_000  # that one task compares with the campaigns


def _cells(start: str, end: str, extent: Column) -> Column:
    """Cells of time that a range touches, on its own level and all above, two per level at most.

    A range's own level is the lowest whose cells are at least as long as the range. No
    range is longer than ``extent``, so higher levels than that needs are left out.
    """
    length = F.col(end) - F.col(start)

    def on(level: int) -> Column:
        width = HOUR * GROWTH**level
        first, last = floor_div(start, width), floor_div(F.col(end) - 1, width)
        own = (length <= width) & (length > width // GROWTH if level else F.lit(True))
        cells = F.transform(F.array_distinct(F.array(first, last)), lambda c: F.struct(F.lit(level).alias("level"), c.alias("cell"), (c == first).alias("first"), own.alias("own")))
        used = (length <= width) & (extent > width // GROWTH if level else F.lit(True))
        return F.when(used, cells).otherwise(F.array())

    return F.flatten(F.array(*(on(level) for level in range(LEVELS))))


def overlapping(left: DataFrame, right: DataFrame) -> DataFrame:
    """All pairs of rows whose time ranges overlap; ``left`` has ``start, end``, ``right`` has ``from, to``.

    Ranges include their start but not their end. Pairs meet on the level of the
    longer range, in the first cell they share there, so each pair comes once, and
    a long range is not spread over many short cells. No other columns may have common names.
    """
    both = right.where("from < to")
    span = both.agg(F.struct(F.min("from").alias("from"), F.max("to").alias("to")).alias("s")).scalar()
    near = left.where((F.col("start") < F.col("end")) & (F.col("start") < span["to"]) & (F.col("end") > span["from"]))
    near = near.withColumns({"_start": F.greatest("start", span["from"]), "_end": F.least("end", span["to"])})
    extent = span["to"] - span["from"]
    a = near.select("*", F.explode(_cells("_start", "_end", extent)).alias("_a")).select("*", F.col("_a.level").alias("level"), F.col("_a.cell").alias("cell"))
    b = both.select("*", F.explode(_cells("from", "to", extent)).alias("_b")).select("*", F.col("_b.level").alias("level"), F.col("_b.cell").alias("cell"))
    pairs = a.join(b, ["level", "cell"]).where((F.col("_a.own") | F.col("_b.own")) & (F.col("_a.first") | F.col("_b.first")))
    return pairs.where((F.col("start") < F.col("to")) & (F.col("from") < F.col("end"))).select(*left.columns, *right.columns)


def campaign_report(visits: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Visits, customers and seconds in the shop during each campaign.

    ``campaigns`` has ``campaign`` (unique), ``start_time`` and ``end_time``, which is not
    part of it. A visit lasts from ``in_time`` up to ``out_time``; rows without both, or
    without a length, are ignored. Campaigns without visits have zeros.

    A visit can fall into many campaigns. So visits are dealt out by customer first, and
    each task counts its own customers, instead of moving a row for each campaign of a visit.
    """
    stays = visits.select("mac", F.col("in_time").alias("start"), F.col("out_time").alias("end"))
    stays = stays.repartition(visits.count() // VISITS + 1, "mac")
    periods = campaigns.select("campaign", F.col("start_time").alias("from"), F.col("end_time").alias("to"))
    shared = F.least("end", "to") - F.greatest("start", "from")
    counts = overlapping(stays, periods).groupBy("campaign").agg(
        F.count("*").alias("visits"), F.count_distinct("mac").alias("customers"), F.sum(shared).alias("shop_time")
    )
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("visits", "customers", "shop_time")]
    return campaigns.join(counts, "campaign", "left").select("campaign", "start_time", "end_time", *numbers)
