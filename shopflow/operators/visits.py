"""Visit extraction: split each device's sightings into shop visits.

The rule, per device, over its distinct sighting times in order: a visit
starts at a sighting ``s``. With ``l`` the visit's latest sighting so far and
``cell(t) = ceil((t - s) / poll_s)``, the next sighting ``t`` joins the visit
when ``cell(t) <= cell(l) + 1``, and otherwise starts a new visit (which
restarts the poll grid at ``t``). A visit gives ``in_time = s`` and
``stay_time = poll_s * (cell(l) + 1) - backoff_s``, that is ``120 * cell(l) + 60``
with the defaults. A device's last visit is still open when the data end, so
it is not emitted unless ``keep_last=True``.

How it runs on Spark
--------------------
The rule is sequential, but only at a few rows. A gap of at most ``poll_s``
never splits a visit and a gap of ``2 * poll_s`` or more always does; only the
gaps in between depend on where the visit started. So:

1. The gap to the previous sighting is taken with ``lag`` over a window
   partitioned by ``(mac, day)``, not by ``mac`` alone, so a device seen all
   day every day (the placeholder address, staff phones) is spread over one
   task per day.
2. The same window finds repeats, which follow a row with their own time.
   Most sightings are distinct, so a hash table of them in the tasks that read
   the files would collapse little and grow with the files.
3. Only boundary rows go on: each day's first and last rows, rows after a
   gap of ``2 * poll_s`` or more (hard breaks, which start a chunk), and rows
   after a gap strictly between ``poll_s`` and ``2 * poll_s`` (candidates).
   A window per device over these few rows links each day's first row to the
   previous day's last one. Everything else is dropped before that shuffle.
4. Per ``(mac, chunk)`` the candidates, sorted, are folded with
   ``F.aggregate`` carrying the visit start, and the visits come out with
   ``posexplode``. Chunks are independent because a hard break always
   restarts the grid. Long chunks are folded block by block, so the cost
   stays near linear in the candidates.

No Python worker runs; the sightings are scanned once, the plan has one
shuffle of sighting size (the day window), and the rest moves only boundary
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import ceil_div, floor_div

POLL_S = 120
BACKOFF_S = 60
SPLIT_S = 86_400
BLOCK = 256  # candidates per block of the visit fold

VISIT_COLUMNS = ("mac", "in_time", "out_time", "stay_time")


def with_day(probes: DataFrame, split_s: int = SPLIT_S) -> DataFrame:
    """Sightings with both keys present and the day they fall on: ``mac, time, day``."""
    present = probes.select("mac", "time").where(F.col("mac").isNotNull() & F.col("time").isNotNull())
    return present.withColumn("day", floor_div("time", split_s))


def distinct_by_day(sightings: DataFrame) -> DataFrame:
    """Each ``(mac, time)`` of ``mac, time, day`` once.

    Sorting a device's day puts repeats next to each other. Unlike a hash table
    of all sightings in a task, this needs no memory before the shuffle.
    """
    before = F.lag("time").over(Window.partitionBy("mac", "day").orderBy("time"))
    marked = sightings.select("mac", "time", "day", before.alias("before"))
    return marked.where(F.col("before").isNull() | (F.col("time") > F.col("before"))).drop("before")


def clean_probes(probes: DataFrame) -> DataFrame:
    """Distinct ``(mac, time)`` sightings with both keys present.

    Values are kept as they are: a device is an exact mac string, so case,
    separators and white space all count.
    """
    return distinct_by_day(with_day(probes)).select("mac", "time")


def _boundary_rows(rows: DataFrame, poll_s: int) -> DataFrame:
    """Rows of ``mac, time, day`` that start a chunk or may start a visit, with their predecessor.

    Output: ``mac, time, prev, hard, device_first, device_last``. ``prev`` is
    the device's previous distinct sighting (null for its first), and
    ``hard`` marks rows whose visit start does not depend on history.

    Gaps are first taken within ``(mac, day)`` partitions. Each day's first
    and last rows are kept alongside the rows after a long gap, so that a
    second, much smaller window per device links each day's first row to the
    previous day's last one. Of repeated sightings only the first counts.
    """
    by_day = Window.partitionBy("mac", "day").orderBy("time")
    whole_day = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = rows.select(
        "mac",
        "time",
        F.lag("time").over(by_day).alias("day_prev"),
        F.max("time").over(whole_day).alias("day_last"),
    )
    gap = F.col("time") - F.col("day_prev")
    kept = marked.where(
        F.col("day_prev").isNull() | (gap > poll_s) | ((gap > 0) & (F.col("time") == F.col("day_last")))
    )

    by_device = Window.partitionBy("mac").orderBy("time")
    whole_device = Window.partitionBy("mac")
    prev = F.coalesce(F.col("day_prev"), F.lag("time").over(by_device))
    linked = kept.select(
        "mac",
        "time",
        prev.alias("prev"),
        F.min("time").over(whole_device).alias("device_first"),
        F.max("time").over(whole_device).alias("device_last"),
    )
    # A gap that doesn't fit in 64 bits is a hard break like any other long one.
    gap = F.coalesce(F.try_subtract("time", "prev"), F.lit(2 * poll_s))
    return linked.where(F.col("prev").isNull() | (gap > poll_s)).select(
        "mac",
        "time",
        "prev",
        (F.col("prev").isNull() | (gap >= 2 * poll_s)).alias("hard"),
        "device_first",
        "device_last",
    )


def _chunk_visits(boundaries: DataFrame, poll_s: int, block: int) -> DataFrame:
    """Fold each chunk's candidates into visits ``(mac, s, l, is_last, single)``.

    ``aggregate`` copies its accumulator at every step, so a fold that kept
    all closed visits in the accumulator would cost the square of the visits
    in a chunk. The candidates are therefore folded in blocks of ``block``
    (or of ``sqrt(n)`` when that is larger):
    an inner ``aggregate`` folds one block, carrying only the visit start and
    that block's visits, and an outer one over the blocks carries the start
    from block to block and collects each block's visits once. The cost is
    about ``n * width + n * n / width`` element copies for ``n`` candidates,
    at most about ``2 * n ** 1.5``, so even a fixed beacon pinging every
    three minutes for weeks, which starts a visit at every ping, stays cheap;
    ordinary chunks fit in one block.
    """
    by_device = Window.partitionBy("mac").orderBy("time")
    ordered = boundaries.select(
        "*",
        F.sum(F.col("hard").cast("int")).over(by_device).alias("chunk"),
        F.lead("prev").over(by_device).alias("next_prev"),
        F.lead("hard").over(by_device).alias("next_hard"),
    )
    chunks = ordered.groupBy("mac", "chunk").agg(
        F.min("time").alias("start"),
        F.array_sort(
            F.collect_list(F.when(~F.col("hard"), F.struct("time", "prev")))
        ).alias("candidates"),
        F.max(F.when(F.col("next_hard"), F.col("next_prev"))).alias("end_before_next"),
        F.max("device_first").alias("device_first"),
        F.max("device_last").alias("device_last"),
    )

    span_type = "array<struct<s:bigint,l:bigint>>"
    candidate_type = "array<struct<time:bigint,prev:bigint>>"
    no_spans = F.array().cast(span_type)
    cands = F.col("candidates")
    n = F.size(cands)
    # at least ``block`` and at least sqrt(n): worst case about n ** 1.5 copies
    width = F.greatest(F.lit(block), F.ceil(F.sqrt(n)).cast("int"))
    n_blocks = ceil_div(n, width)
    blocks = F.when(
        n_blocks > 0,
        F.transform(
            F.sequence(F.lit(0), n_blocks - 1),
            lambda i: F.slice(cands, i * width + 1, width),
        ),
    ).otherwise(F.array().cast(f"array<{candidate_type}>"))

    def step(a, c):
        cell_t = ceil_div(c["time"] - a["s"], poll_s)
        cell_l = ceil_div(c["prev"] - a["s"], poll_s)
        split = cell_t > cell_l + 1
        closed = F.concat(a["cur"], F.array(F.struct(a["s"].alias("s"), c["prev"].alias("l"))))
        return F.struct(
            F.when(split, c["time"]).otherwise(a["s"]).alias("s"),
            F.when(split, closed).otherwise(a["cur"]).alias("cur"),
        )

    def fold_block(acc, blk):
        inner = F.aggregate(blk, F.struct(acc["s"].alias("s"), no_spans.alias("cur")), step)
        return F.struct(
            inner["s"].alias("s"), F.concat(acc["done"], F.array(inner["cur"])).alias("done")
        )

    end = F.coalesce(F.col("end_before_next"), F.col("device_last"))

    def finish(acc):
        last = F.array(F.struct(acc["s"].alias("s"), end.alias("l")))
        return F.concat(F.flatten(acc["done"]), last)

    def finish_one(a):
        return F.concat(a["cur"], F.array(F.struct(a["s"].alias("s"), end.alias("l"))))

    init = F.struct(F.col("start").alias("s"), F.array().cast(f"array<{span_type}>").alias("done"))
    one_block = F.aggregate(
        cands, F.struct(F.col("start").alias("s"), no_spans.alias("cur")), step, finish_one
    )
    # Most chunks have no candidate at all, and most others fit in one block.
    visits = (
        F.when(n == 0, F.array(F.struct(F.col("start").alias("s"), end.alias("l"))))
        .when(n <= block, one_block)
        .otherwise(F.aggregate(blocks, init, fold_block, finish))
    )
    folded = chunks.select(
        "mac",
        F.col("end_before_next").isNull().alias("final_chunk"),
        (F.col("device_first") == F.col("device_last")).alias("single"),
        visits.alias("visits"),
    )
    exploded = folded.select(
        "mac",
        "final_chunk",
        "single",
        F.size("visits").alias("n"),
        F.posexplode("visits").alias("pos", "v"),
    )
    return exploded.select(
        "mac",
        F.col("v.s").alias("s"),
        F.col("v.l").alias("l"),
        (F.col("final_chunk") & (F.col("pos") == F.col("n") - 1)).alias("is_last"),
        "single",
    )


def visits_with_last(
    probes: DataFrame,
    poll_s: int = POLL_S,
    backoff_s: int = BACKOFF_S,
    split_s: int = SPLIT_S,
    block: int = BLOCK,
    keep_single: bool = False,
) -> DataFrame:
    """Every visit, with ``is_last`` marking each device's open last visit.

    Devices seen at only one instant give nothing, unless ``keep_single``
    (used when ``probes`` holds only the later part of a device's sightings),
    which keeps them and adds a ``single`` flag.
    This is the form a store keeps, so that a later sighting can extend the
    open visit.
    """
    visits = _chunk_visits(_boundary_rows(with_day(probes, split_s), poll_s), poll_s, block)
    cells = ceil_div(F.col("l") - F.col("s"), poll_s)
    stay = (cells + 1) * poll_s - backoff_s
    cols = [
        "mac",
        F.col("s").alias("in_time"),
        F.try_add(F.col("s"), stay).alias("out_time"),
        stay.alias("stay_time"),
        "is_last",
    ]
    if keep_single:
        return visits.select(*cols, "single")
    return visits.where(~F.col("single")).select(*cols)


def extract_visits(
    probes: DataFrame,
    poll_s: int = POLL_S,
    backoff_s: int = BACKOFF_S,
    keep_last: bool = False,
    split_s: int = SPLIT_S,
    block: int = BLOCK,
) -> DataFrame:
    """Split sightings ``(mac, time)`` into visits ``(mac, in_time, out_time, stay_time)``.

    Rows with a null mac or time are dropped; repeats and row order do not
    matter. With ``keep_last=False`` each device's last visit (the one
    holding its latest sighting) is left out, so a device with one visit
    gives nothing. With ``keep_last=True`` every visit is kept, except that a
    device seen at only one instant still gives nothing. ``split_s`` only
    sets how the work is spread (one window partition per device and
    ``split_s`` seconds) and ``block`` the size of the fold's blocks;
    neither changes the result.
    """
    visits = visits_with_last(probes, poll_s, backoff_s, split_s, block)
    if not keep_last:
        visits = visits.where(~F.col("is_last"))
    return visits.select(*VISIT_COLUMNS)
