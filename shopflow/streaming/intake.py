"""Text logs taken in as they arrive, with an account of every line of every log.

Each micro-batch writes its lines, with the log they come from and what was read from
them, to a folder of its own, and then merges the sightings into a visit store. A
micro-batch that is repeated after a restart replaces its folder, so no line is lost or
counted twice. The account is an ordinary report over these folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.operators.merge import VisitStore
from shopflow.sources.probe_log import with_parsed_line

LINES = "log string, line string, mac string, time bigint, is_valid boolean"


def stream_text_logs(
    spark: SparkSession, logs: str, root: str, store: VisitStore, files_per_batch: int = 1000, every: str | None = None
) -> StreamingQuery | None:
    """Take in the JSON Lines files of the folder or glob ``logs``.

    A line's log is the path of its file. Rejected lines are kept with their text under
    ``root``, next to the stream's checkpoint. With ``every=None`` the files at hand are
    read and the stream stops; otherwise it keeps running and is returned.
    """

    def take_in(batch: DataFrame, batch_id: int) -> None:
        path = f"{root}/lines/batch={batch_id}"
        parsed = with_parsed_line(batch.select("log", "line"))
        text = F.when(~F.col("is_valid"), F.col("line")).alias("line")
        parsed.select("log", text, "mac", "time", "is_valid").write.mode("overwrite").parquet(path)
        store.merge(spark.read.schema(LINES).parquet(path).where("is_valid").select("mac", "time"))

    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch).option("lineSep", "\n")
    lines = reader.text(logs).select(F.col("_metadata.file_path").alias("log"), F.col("value").alias("line"))
    writer = lines.writeStream.foreachBatch(take_in).option("checkpointLocation", f"{root}/checkpoint")
    if every is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.trigger(processingTime=every).start()


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines that are not valid sightings: ``log, line``."""
    return spark.read.schema(LINES).parquet(f"{root}/lines").where("not is_valid").select("log", "line")


def log_account(spark: SparkSession, root: str) -> DataFrame:
    """Per log its ``lines``, ``sightings`` and ``rejected`` lines, distinct ``devices``, and first and last time."""
    return spark.read.schema(LINES).parquet(f"{root}/lines").groupBy("log").agg(
        F.count("*").alias("lines"),
        F.count_if("is_valid").alias("sightings"),
        F.count_if(~F.col("is_valid")).alias("rejected"),
        F.count_distinct("mac").alias("devices"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
