"""Compaction, checks, corrections and pseudonyms of the visits archive."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.visits import VISIT_COLUMNS


def clean_visits(visits: DataFrame) -> DataFrame:
    """Distinct visit rows among those with a start time.

    Exact repeats (a file read twice) collapse; nulls count as equal. Values
    are kept as they are: no trimming, case folding or recomputed stays.
    """
    return visits.select(*VISIT_COLUMNS).where(F.col("in_time").isNotNull()).distinct()


def visits_quarantine(visits: DataFrame) -> DataFrame:
    """Visit rows that the metrics cannot use or that contradict themselves.

    A row is flagged when a time or the stay is null, or when the stay is not
    ``out_time - in_time``. Zero or negative stays that agree with their
    times are not flagged. Repeats are kept.
    """
    stay, span = F.col("stay_time"), F.try_subtract("out_time", "in_time")
    bad = (
        F.col("in_time").isNull()
        | F.col("out_time").isNull()
        | stay.isNull()
        | ~stay.eqNullSafe(span)  # no stay is as long as a span that needs more than 64 bits
    )
    return visits.select(*VISIT_COLUMNS).where(bad)


def visit_corrections(before: DataFrame, after: DataFrame) -> DataFrame:
    """What turns the visits known before into those known now: ``mac, in_time, change, old_stay_time, new_stay_time``.

    A visit is known by its mac and start, which are unique in both tables and never null.
    ``change`` is ``added``, ``removed`` or ``changed`` (another stay); equal visits give no row.
    """
    old = before.select("mac", "in_time", F.col("stay_time").alias("old_stay_time"), F.lit(True).alias("was"))
    new = after.select("mac", "in_time", F.col("stay_time").alias("new_stay_time"), F.lit(True).alias("is"))
    both = old.join(new, ["mac", "in_time"], "full")
    change = F.when(F.col("was").isNull(), "added").when(F.col("is").isNull(), "removed")
    change = change.when(~F.col("old_stay_time").eqNullSafe(F.col("new_stay_time")), "changed")
    return both.select("mac", "in_time", change.alias("change"), "old_stay_time", "new_stay_time").where("change is not null")


def pseudonymised(visits: DataFrame, key: str) -> DataFrame:
    """Visits with ``device``, a pseudonym, in place of ``mac``.

    The pseudonym is the HMAC-SHA-256 of the mac's bytes under the secret ``key``: the same key
    gives each mac the same device in every run, and without the key nobody can find
    the mac by trying out all addresses. A null mac stays null.
    """
    secret = key.encode()
    secret = (sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in secret)) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(inner, F.col("mac").cast("binary")), 256)
    device = F.sha2(F.concat(outer, F.unhex(digest)), 256)
    return visits.select(device.alias("device"), "in_time", "out_time", "stay_time")
