"""A visits table kept current as sightings arrive late or in batches.

The store has two Parquet tables under one root on shared storage:

``sightings/batch=<name>/day=<day>/``
    the sightings of each batch as they came;
``visits/<merge>/day=<day>/``
    visits by the day of their start, sorted by device. A merge writes whole days, but only
    those that it changes, and the newest finished merge that wrote a day has its current
    visits. Every device's open last visit is included and flagged with ``is_last`` (a
    device seen at only one instant keeps that one open row). A row without a mac marks a
    day that was written, so that a day can lose all its visits.

Merging a batch of new sightings:

1. the batch is written;
2. its devices are *touched*. For each, a *cut* is taken from its stored visits: the start
   of the latest visit that begins, after a certain hard break, no later than the batch's
   earliest sighting of the device. No new sighting can reach back across such a break, so
   the visits before the cut stay as they are;
3. the touched devices' sightings from their cut on, or from an earlier new one, are
   extracted again;
4. the days on which a visit changed are written anew. Other days are not.

Files are only ever added, so readers and an interrupted merge can't meet: until a merge has
finished, nothing reads its folder, and repeating it gives the same visits. A sighting
that is stored twice counts once. One merge runs on a store at a time.
"""

from __future__ import annotations

import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import floor_div
from shopflow.operators.visits import (
    BACKOFF_S,
    POLL_S,
    VISIT_COLUMNS,
    distinct_by_day,
    visits_with_last,
    with_day,
)
from shopflow.session import path_exists
from shopflow.sources.days import current_days, write_days

DAY = 86_400
SIGHTINGS = "mac string, time bigint, batch string, day bigint"
VISITS = "mac string, in_time bigint, out_time bigint, stay_time bigint, is_last boolean"


class VisitStore:
    """Sightings and visits kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.sightings_path = f"{root.rstrip('/')}/sightings"
        self.visits_path = f"{root.rstrip('/')}/visits"

    def _received(self) -> DataFrame:
        """The sightings of all batches: ``mac, time, day``. Those that came in several are repeated."""
        if not path_exists(self.spark, self.sightings_path):
            return self.spark.createDataFrame([], SIGHTINGS).drop("batch")
        return self.spark.read.schema(SIGHTINGS).parquet(self.sightings_path).select("mac", "time", "day")

    def sightings(self) -> DataFrame:
        """The distinct sightings received so far: ``mac, time, day``."""
        return distinct_by_day(self._received())

    def current_days(self) -> dict[str, str]:
        """The folder with the current visits of each day; all others below ``visits`` can be deleted."""
        return current_days(self.spark, self.visits_path)

    def all_visits(self) -> DataFrame:
        """All visits with ``is_last``."""
        paths = list(self.current_days().values())
        rows = self.spark.read.schema(VISITS).parquet(*paths) if paths else self.spark.createDataFrame([], VISITS)
        return rows.where(F.col("mac").isNotNull())

    def visits(self) -> DataFrame:
        """The closed visits: ``mac, in_time, out_time, stay_time``."""
        return self.all_visits().where(~F.col("is_last")).select(*VISIT_COLUMNS)

    def _cuts(self, touched: DataFrame) -> DataFrame:
        """Per touched device, the time from which it is rebuilt: ``mac, n_lo, cut``.

        A stored visit starting at ``s <= n_lo`` (the batch's earliest sighting
        of the device) after a certain hard break (``s`` at least two polls
        after the previous visit's last possible sighting, ``out - backoff``)
        begins a chunk that no new sighting reaches back into, so the visits
        before it stay as they are; the cut is the latest such start. Without
        one, the device is rebuilt from its first stored sighting, which is
        the start of its first stored row. New devices have a null cut.
        """
        visits = self.all_visits().join(touched, "mac")
        by_device = Window.partitionBy("mac").orderBy("in_time")
        prev_out = F.lag("out_time").over(by_device)
        apart = F.coalesce(F.try_subtract("in_time", prev_out), F.lit(2 * POLL_S))  # null: too far for 64 bits
        hard = apart >= 2 * POLL_S - BACKOFF_S
        marked = visits.select("mac", "in_time", "n_lo", hard.alias("hard"))
        per_device = marked.groupBy("mac").agg(
            F.max(F.when(F.col("hard") & (F.col("in_time") <= F.col("n_lo")), F.col("in_time"))).alias("safe"),
            F.min("in_time").alias("first"),
        )
        cuts = per_device.select("mac", F.coalesce("safe", "first").alias("cut"))
        return touched.join(cuts, "mac", "left")

    def merge(self, probes: DataFrame) -> None:
        """Fold a batch of sightings ``(mac, time)`` into the store."""
        name = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        batch = distinct_by_day(with_day(probes, DAY))
        path = f"{self.sightings_path}/batch={name}"
        write_days(batch, path, "mac", "time")
        batch = self.spark.read.schema("mac string, time bigint, day bigint").parquet(path)
        cuts = self._cuts(batch.groupBy("mac").agg(F.min("time").alias("n_lo"))).persist(StorageLevel.MEMORY_AND_DISK)
        earliest = cuts.agg(F.min(F.least("cut", "n_lo"))).first()[0]
        if earliest is None:
            return
        stored = self._received().where(F.col("day") >= earliest // DAY).join(cuts, "mac")
        stored = stored.where(F.col("cut").isNull() | (F.col("time") >= F.least("cut", "n_lo"))).select("mac", "time")
        # Every stored device keeps at least one row, its open last visit, even
        # when seen at one instant, so its first sighting is known to later cuts.
        day = floor_div("in_time", DAY).alias("day")
        fresh = visits_with_last(stored, keep_single=True).select(*VISIT_COLUMNS, "is_last", day)
        fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
        old = self.all_visits().withColumn("day", day).join(cuts.select("mac", "cut"), "mac", "left")
        gone = F.coalesce(F.col("in_time") >= F.col("cut"), F.lit(False))
        changed = fresh.select("day").union(old.where(gone).select("day")).distinct()
        kept = old.where(~gone).select(*fresh.columns).join(changed, "day", "left_semi")
        marks = changed.select(*(F.lit(None).cast(t).alias(c) for c, t in fresh.dtypes if c != "day"), "day")
        write_days(kept.unionByName(fresh).unionByName(marks), f"{self.visits_path}/{name}", "mac", "in_time")
        fresh.unpersist()
        cuts.unpersist()


def visits_late_merge(store: VisitStore, first: DataFrame, second: DataFrame) -> DataFrame:
    """Build the store from ``first``, merge ``second`` into it, return the visits."""
    store.merge(first)
    store.merge(second)
    return store.visits()
