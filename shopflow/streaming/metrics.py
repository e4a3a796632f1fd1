"""Bucket metrics kept current while visits arrive as a stream.

The bucket grid starts at the earliest arrival, so a late visit can move every
bucket. The stream therefore keeps its totals per arrival second, which do not
depend on the grid, and for the daily summary also the distinct ``(mac, in_time)``
pairs of customer visits, the least state from which distinct customers can be
counted for any grid.

Both are kept by UTC day. A micro-batch adds its rows to the days that they fall on,
writes these days anew under its own number, and then the report over all days.
A replayed micro-batch starts from the same earlier days and replaces what it wrote,
so nothing is lost or counted twice. Readers take the newest finished report
(:func:`read_result`). What later micro-batches replaced is deleted by the run that
wrote it; after a restart, the last few folders of the run before stay.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions.columns import floor_div, is_bounce, is_customer, is_deep, rounded_rate
from shopflow.operators.buckets import assign_buckets, first_bucket, time_bounds
from shopflow.operators.metrics import entry_rate_from
from shopflow.session import folder_names, path_exists, remove_own_folder, work_path
from shopflow.sources.days import current_days, write_days
from shopflow.sources.tables import VISITS_SCHEMA, load, stream_path

DAY = 86_400
SCHEMAS = {
    "seconds": "in_time bigint, n bigint, bounces bigint, deep bigint, stay_sum bigint, stay_n bigint",
    "customers": "mac string, in_time bigint",
}


Report = Callable[[DataFrame, DataFrame], DataFrame]
COUNTS = ("n", "bounces", "deep", "stay_sum", "stay_n")


def _second_counts(visits: DataFrame) -> DataFrame:
    return visits.select(
        "in_time",
        F.lit(1).cast("bigint").alias("n"),
        is_bounce("stay_time").cast("bigint").alias("bounces"),
        is_deep("stay_time").cast("bigint").alias("deep"),
        F.col("stay_time").alias("stay_sum"),
        F.col("stay_time").isNotNull().cast("bigint").alias("stay_n"),
    )


def _add_to_days(rows: DataFrame, root: str, table: str, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge rows into the days on which they fall, as they were before this micro-batch."""
    rows = rows.withColumn("day", floor_div("in_time", DAY))
    before = current_days(rows.sparkSession, f"{root}/{table}", _name(batch_id))
    touched = {f"day={r.day}" for r in rows.select("day").distinct().collect()}
    old = _read_days(rows.sparkSession, [path for day, path in before.items() if day in touched], SCHEMAS[table])
    merged = merge(old.withColumn("day", floor_div("in_time", DAY)).unionByName(rows))
    write_days(merged, f"{root}/{table}/{_name(batch_id)}", "in_time", mode="overwrite")


def _name(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _sum_seconds(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day", "in_time").agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS))


def _write_batch(root: str, report: Report | None, with_customers: bool):
    made: list[str] = []  # names of this run's micro-batches that still have a folder

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        visits = batch.where(F.col("in_time").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
        _add_to_days(_second_counts(visits), root, "seconds", batch_id, _sum_seconds)
        if with_customers:
            own = visits.where(is_customer("stay_time") & F.col("mac").isNotNull()).select("mac", "in_time")
            _add_to_days(own, root, "customers", batch_id, DataFrame.distinct)
        visits.unpersist()
        if report is not None:
            now = report(read_seconds(spark, root), read_customer_pairs(spark, root))
            now.write.mode("overwrite").parquet(f"{root}/result/{_name(batch_id)}")
        _drop_replaced(spark, root, batch_id, made)
        made.append(_name(batch_id))

    return write


def _drop_replaced(spark: SparkSession, root: str, batch_id: int, made: list[str]) -> None:
    """Delete folders of this run's earlier micro-batches that no reader and no replay of this one needs."""
    used = {"/result/" + name for name in made[-1:]}
    for table in SCHEMAS:
        for before in (None, _name(batch_id)):
            used |= {f"/{table}/{path.split('/')[-2]}" for path in current_days(spark, f"{root}/{table}", before).values()}
    for name in list(made):
        folders = [f"/{table}/{name}" for table in (*SCHEMAS, "result")]
        for folder in folders:
            if folder not in used:
                remove_own_folder(spark, root + folder)
        if used.isdisjoint(folders):
            made.remove(name)


def run_per_second_stream(
    spark: SparkSession,
    visits_path: str,
    root: str,
    files_per_batch: int = 1000,
    every: str | None = None,
    report: Report | None = None,
    with_customers: bool = True,
) -> StreamingQuery | None:
    """Stream visits into totals per arrival second, and customer pairs, under ``root``.

    ``report`` makes a table of the two; it is written after each
    micro-batch, for :func:`read_result`. With ``every=None`` the available input is processed and the
    stream stops; otherwise it keeps running with a micro-batch every ``every``
    and the running query is returned.
    """
    reader = spark.readStream.schema(VISITS_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    handle = _write_batch(root, report, with_customers)
    writer = reader.parquet(visits_path).writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint")
    if every is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.trigger(processingTime=every).start()


def _read_days(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Counts per arrival second over all micro-batches so far."""
    return _read_days(spark, list(current_days(spark, f"{root}/seconds").values()), SCHEMAS["seconds"])


def read_customer_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ``(mac, in_time)`` pairs of customer visits seen so far."""
    return _read_days(spark, list(current_days(spark, f"{root}/customers").values()), SCHEMAS["customers"])


def read_result(spark: SparkSession, root: str) -> DataFrame:
    """The report after the last finished micro-batch; there is none before the first."""
    done = [n for n in folder_names(spark, f"{root}/result") if path_exists(spark, f"{root}/result/{n}/_SUCCESS")]
    return spark.read.parquet(f"{root}/result/{done[-1]}")


def arrivals_from_seconds(seconds: DataFrame, width_s: int = 60) -> DataFrame:
    rows = assign_buckets(seconds, width_s, "in_time", keep=["n"])
    return rows.groupBy("time").agg(F.sum("n").cast("bigint").alias("num"))


def bounce_rate_from_seconds(seconds: DataFrame, width_s: int = 300) -> DataFrame:
    rows = assign_buckets(seconds, width_s, "in_time", keep=["n", "bounces"])
    counts = rows.groupBy("time").agg(
        F.sum("bounces").cast("bigint").alias("jump_num"), F.sum("n").cast("bigint").alias("visit_num")
    )
    return counts.select(
        "time", rounded_rate("jump_num", "visit_num").alias("jump_rate"), "jump_num", "visit_num"
    )


def summary_from_seconds(seconds: DataFrame, customers: DataFrame, width_s: int = DAY) -> DataFrame:
    """The daily summary from per-second counts and customer pairs."""
    b = time_bounds(seconds)
    rows = assign_buckets(seconds, width_s, "in_time", b, keep=["n", "bounces", "deep", "stay_sum", "stay_n"])
    stats = rows.groupBy("time").agg(
        F.sum("n").cast("bigint").alias("customer_num"),
        F.sum("bounces").alias("jump_num"),
        F.sum("deep").alias("deep_num"),
        F.try_divide(F.sum("stay_sum").cast("double"), F.sum("stay_n")).alias("avg_stay_time"),
    )
    active = (
        assign_buckets(customers, width_s, "in_time", b, keep=["mac"])
        .groupBy("time")
        .agg(F.count_distinct("mac").alias("active"))
    )
    firsts = customers.groupBy("mac").agg(F.min("in_time").alias("f"))
    new = (
        first_bucket(firsts, width_s, "f", b.select("t0").scalar())
        .groupBy(F.col("first_time").alias("time"))
        .agg(F.count(F.lit(1)).alias("new_num"))
    )
    joined = stats.join(active, "time", "left").join(new, "time", "left")
    new_num = F.coalesce(F.col("new_num"), F.lit(0).cast("bigint"))
    return joined.select(
        "time",
        rounded_rate("jump_num", "customer_num").alias("jump_out_rate"),
        rounded_rate("deep_num", "customer_num").alias("deep_in_rate"),
        "avg_stay_time",
        new_num.alias("new_num"),
        (F.coalesce(F.col("active"), F.lit(0).cast("bigint")) - new_num).alias("old_num"),
        "customer_num",
    )


def _stream_report(spark: SparkSession, folder: str, name: str, report: Report, with_customers: bool = False) -> DataFrame:
    """The report after the visits table has been read as a stream, from its start."""
    root = work_path(spark, "streams", name, uuid.uuid4().hex)
    run_per_second_stream(spark, stream_path(folder, "visits"), root, report=report, with_customers=with_customers)
    return read_result(spark, root)


def streaming_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals per closed minute, kept current from the visits stream."""
    return _stream_report(spark, folder, "arrivals", lambda seconds, _: arrivals_from_seconds(seconds))


def streaming_bounce_rate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bounce rate per closed five minutes, kept current from the visits stream."""
    return _stream_report(spark, folder, "bounce_rate", lambda seconds, _: bounce_rate_from_seconds(seconds))


def streaming_entry_rate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Entry rate per closed minute against the footfall table, from the visits stream."""
    footfall = load(spark, folder, "footfall")
    return _stream_report(spark, folder, "entry_rate", lambda seconds, _: entry_rate_from(arrivals_from_seconds(seconds), footfall))


def streaming_daily_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """The daily summary, kept current from the visits stream."""
    return _stream_report(spark, folder, "daily_summary", summary_from_seconds, with_customers=True)
