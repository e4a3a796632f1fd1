"""Tables that change by whole days: each write has a folder of its own, with a folder for each day in it.

The newest finished write that holds a day has its current rows. Readers never
meet a write in progress, and one that is repeated replaces only itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.session import folder_names


def current_days(spark: SparkSession, path: str, before: str | None = None) -> dict[str, str]:
    """The folder with the current rows of each day, after the writes whose names sort before ``before``."""
    found = {}
    for write in folder_names(spark, path):  # oldest first
        names = folder_names(spark, f"{path}/{write}") if before is None or write < before else []
        if "_SUCCESS" in names:
            found |= {n: f"{path}/{write}/{n}" for n in names if n.startswith("day=")}
    return found


def write_days(rows: DataFrame, path: str, *order: str, mode: str = "error") -> None:
    """Write rows by their ``day``, sorted so that readers of a few keys can skip the rest of a file.

    Small days get one file each, large ones several.
    """
    rows = rows.hint("rebalance", F.col("day")).sortWithinPartitions("day", *order)
    rows.write.mode(mode).partitionBy("day").parquet(path)
