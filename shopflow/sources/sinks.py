"""Output formats and writers.

Results are written by the executors as a folder of part files; nothing is
gathered on the Spark driver. ``mode("overwrite")`` replaces what an earlier
run of the same job wrote at that location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false"}


def json_line(*cols: Column | str) -> Column:
    """One JSON object per row, keys in the given order, nulls written as null.

    Strings are escaped by Spark's JSON writer (quotes, tabs, control
    characters), so any value survives a round trip and no line break can
    appear inside a line.
    """
    return F.to_json(F.struct(*cols), JSON_OPTIONS)


def two_decimals(c: Column | str) -> Column:
    """A rate rendered with exactly two decimals (``0.10``) in JSON output."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("decimal(20,2)")


def visits_json_lines(visits: DataFrame) -> DataFrame:
    """Visits as JSON Lines text: ``{"mac":..,"in_time":..,"out_time":..,"stay_time":..}``."""
    return visits.select(json_line("mac", "in_time", "out_time", "stay_time").alias("line"))


def summary_json_lines(summary: DataFrame) -> DataFrame:
    """A daily (or hourly) summary as JSON Lines text, rates with two decimals."""
    return summary.select(
        json_line(
            "time",
            two_decimals("jump_out_rate").alias("jump_out_rate"),
            two_decimals("deep_in_rate").alias("deep_in_rate"),
            "avg_stay_time",
            "new_num",
            "old_num",
            "customer_num",
        ).alias("line")
    )


def rate_json_lines(report: DataFrame, rate_cols: tuple[str, ...]) -> DataFrame:
    """Any report as JSON Lines, with the named rate columns to two decimals."""
    cols = [two_decimals(c).alias(c) if c in rate_cols else F.col(c) for c in report.columns]
    return report.select(json_line(*cols).alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column ``line`` DataFrame as text files, replacing earlier output."""
    lines.select("line").write.mode("overwrite").text(path)


def write_json_lines(
    df: DataFrame, path: str, rate_cols: tuple[str, ...] = (), order_by: tuple[str, ...] = ("time",)
) -> None:
    """Write rows as JSON Lines (column order kept, nulls kept), replacing earlier output.

    Reports are written in ``order_by`` order (by bucket ``time`` by default):
    a report has one row per bucket, so the range-partitioned sort is small.
    Pass ``order_by=()`` to write in any order.
    """
    if order_by and all(c in df.columns for c in order_by):
        df = df.orderBy(*order_by)
    write_lines(rate_json_lines(df, rate_cols), path)


def write_report(df: DataFrame, path: str, rate_cols: tuple[str, ...] = (), order_by: tuple[str, ...] = ("time",)) -> DataFrame:
    """Write a report as JSON Lines and return it as read from there, so it is computed once."""
    write_json_lines(df, path, rate_cols, order_by)
    return df.sparkSession.read.schema(df.schema).json(path)


def write_report_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write a one-column ``line`` DataFrame as text and return it as read from there."""
    write_lines(lines, path)
    return lines.sparkSession.read.text(path).withColumnRenamed("value", "line")


def write_visits_json_lines(visits: DataFrame, path: str) -> None:
    """Write visits as JSON Lines, each file holding its devices' visits in
    ``in_time`` order (a sort within partitions: no global ordering shuffle)."""
    ordered = visits.sortWithinPartitions("mac", "in_time")
    write_lines(visits_json_lines(ordered), path)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write rows as a Parquet table, replacing earlier contents."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
