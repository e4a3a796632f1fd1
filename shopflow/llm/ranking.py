"""Places of rows within ordered groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.workspace import Workspace

ROW_BITS = 33  # monotonically_increasing_id: the partition stands above these bits, the row in it below


def with_places(rows: DataFrame, group: str, order: list[str], space: Workspace, name: str) -> DataFrame:
    """Add ``place``, the row's number from 0 within its ``group`` by ``order``, and ``size``, the group's rows.

    Nulls come first, and null is a group of its own. Rows that are equal in
    ``order`` are numbered in any order. Rows are dealt out by ranges of both keys,
    so a large group is spread over many tasks; only one row per range and group
    meets in the windows that carry the numbers on from range to range.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    dealt = rows.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys)
    dealt = space.save(dealt.withColumn("_id", F.monotonically_increasing_id()), name)
    part, number = F.shiftright("_id", ROW_BITS), F.col("_id").bitwiseAND((1 << ROW_BITS) - 1)
    pieces = dealt.groupBy(part.alias("_part"), F.col(group).alias("_group")).agg(
        F.min(number).alias("first"), F.count("*").alias("rows")
    )
    whole = Window.partitionBy("_group")
    before = F.sum("rows").over(whole.orderBy("_part")) - F.col("rows") - F.col("first")
    pieces = pieces.select("_part", "_group", before.alias("_before"), F.sum("rows").over(whole).alias("size"))
    found = dealt.join(pieces, (part == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group")))
    return found.select(*rows.columns, (number + F.col("_before")).alias("place"), "size")
