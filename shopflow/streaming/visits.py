"""Visit extraction from sightings or raw log lines arriving as a stream.

Both streams use Structured Streaming with a file source and a fixed schema,
and hand each micro-batch to :class:`shopflow.operators.merge.VisitStore`
through ``foreachBatch``. The stream's checkpoint records which input has
been processed and the store holds the device state (sightings and visits)
on shared storage. A micro-batch that is replayed after a restart merges the
same sightings again, which leaves the store unchanged: no row is lost and
no visit is emitted twice. Late sightings, even days late, rewrite the
visits of their device.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.operators.merge import VisitStore, visits_late_merge
from shopflow.session import work_path
from shopflow.sources.probe_log import with_parsed_line
from shopflow.sources.tables import PROBE_LOG_SCHEMA, PROBES_SCHEMA, load, stream_path

FILES = 1000  # files that one micro-batch takes in at most
LATE_MERGE_CUT = 1742169600  # 2025-03-17 00:00:00 UTC


def _run(writer, every: str | None) -> StreamingQuery | None:
    """Drain the available input and stop (``every=None``), or keep running
    with a micro-batch every ``every`` (such as ``"1 minute"``) and return the
    query."""
    if every is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.trigger(processingTime=every).start()


def stream_probes_into(
    spark: SparkSession,
    probes_path: str,
    store: VisitStore,
    checkpoint: str,
    files_per_batch: int = FILES,
    every: str | None = None,
    fmt: str = "parquet",
) -> StreamingQuery | None:
    """Run the sightings stream (files in a folder or glob) into the store.

    With ``fmt="json"`` each line is one sighting; lines that are not valid ones are skipped.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "json":
        stream = with_parsed_line(reader.text(probes_path), "value").where("is_valid").select("mac", "time")
    else:
        stream = reader.schema(PROBES_SCHEMA).parquet(probes_path)
    writer = stream.writeStream.foreachBatch(lambda df, _batch_id: store.merge(df)).option(
        "checkpointLocation", checkpoint
    )
    return _run(writer, every)


def stream_log_into(
    spark: SparkSession,
    log_path: str,
    store: VisitStore,
    rejected_path: str,
    checkpoint: str,
    files_per_batch: int = FILES,
    every: str | None = None,
    fmt: str = "parquet",
) -> StreamingQuery | None:
    """Run the raw log stream: invalid lines go to ``rejected_path`` (one folder
    per micro-batch, replaced if the batch is replayed), valid ones into the store.
    With ``fmt="json"`` the files hold the lines themselves, without numbers."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = with_parsed_line(batch.select("line_id", "line")).persist()
        try:
            bad = parsed.where(~F.col("is_valid")).select("line_id", "line")
            bad.write.mode("overwrite").parquet(f"{rejected_path}/batch={batch_id}")
            store.merge(parsed.where("is_valid").select("mac", "time"))
        finally:
            parsed.unpersist()

    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "json":
        stream = reader.text(log_path).select(F.lit(None).cast("bigint").alias("line_id"), F.col("value").alias("line"))
    else:
        stream = reader.schema(PROBE_LOG_SCHEMA).parquet(log_path)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _run(writer, every)


def visit_extraction_stream_report(spark: SparkSession, folder: str) -> DataFrame:
    """Visits kept current from the sightings table read as a stream."""
    root = work_path(spark, "streams", "visit_extraction", _run_id())
    store = VisitStore(spark, f"{root}/store")
    stream_probes_into(spark, stream_path(folder, "probes"), store, f"{root}/checkpoint")
    return store.visits()


def probe_log_stream_extraction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Visits kept current from the raw log read as a stream, bad lines set aside."""
    root = work_path(spark, "streams", "probe_log_extraction", _run_id())
    store = VisitStore(spark, f"{root}/store")
    stream_log_into(
        spark, stream_path(folder, "probe_log"), store, f"{root}/rejected", f"{root}/checkpoint"
    )
    return store.visits()


def visits_late_merge_report(spark: SparkSession, folder: str) -> DataFrame:
    """Visits built from sightings before 2025-03-17 UTC, then merged with the rest."""
    probes = load(spark, folder, "probes")
    first = probes.where(F.col("time") < LATE_MERGE_CUT)
    second = probes.where(~(F.col("time") < LATE_MERGE_CUT) | F.col("time").isNull())
    root = work_path(spark, "merges", "visits_late_merge", _run_id())
    return visits_late_merge(VisitStore(spark, root), first, second)


def _run_id() -> str:
    return uuid.uuid4().hex[:12]
