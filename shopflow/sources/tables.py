"""Readers for the four raw inputs, with fixed schemas.

Tables may come as Parquet (the archive format) or as JSON Lines (the format
the sensors and the older jobs write). JSON numbers are read as text and then
``try_cast``, so a quoted ``"1001"`` still becomes 1001 and a corrupt value
becomes null instead of failing the job. Every reader accepts a single file,
a folder or a glob, and any Hadoop file system URI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROBES_SCHEMA = T.StructType(
    [T.StructField("mac", T.StringType()), T.StructField("time", T.LongType())]
)
VISITS_SCHEMA = T.StructType(
    [
        T.StructField("mac", T.StringType()),
        T.StructField("in_time", T.LongType()),
        T.StructField("out_time", T.LongType()),
        T.StructField("stay_time", T.LongType()),
    ]
)
FOOTFALL_SCHEMA = T.StructType(
    [T.StructField("time", T.LongType()), T.StructField("num", T.LongType())]
)
PROBE_LOG_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())]
)

SCHEMAS = {
    "probes": PROBES_SCHEMA,
    "visits": VISITS_SCHEMA,
    "footfall": FOOTFALL_SCHEMA,
    "probe_log": PROBE_LOG_SCHEMA,
}


def _as_text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(
        *[
            (F.col(f.name) if f.dataType == T.StringType() else F.col(f.name).try_cast(f.dataType)).alias(
                f.name
            )
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one of the raw inputs by name (``probes``, ``visits``, ``footfall``,
    ``probe_log``) from ``path`` in ``fmt`` (``parquet`` or ``json``).

    Only the schema's columns are read, so Parquet scans prune the rest, and
    no job is run to infer a schema from the files.
    """
    schema = SCHEMAS[name]
    if fmt == "json":
        raw = spark.read.schema(_as_text_schema(schema)).option("mode", "PERMISSIVE").json(path)
        return _conform(raw, schema)
    return spark.read.schema(schema).parquet(path)


def read_probes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Sightings: ``mac string, time bigint``."""
    return read_table(spark, path, "probes", fmt)


def read_visits(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Visits: ``mac string, in_time, out_time, stay_time bigint``."""
    return read_table(spark, path, "visits", fmt)


def read_footfall(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Passers-by per minute: ``time bigint, num bigint``."""
    return read_table(spark, path, "footfall", fmt)


def read_probe_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw log lines: ``line_id bigint, line string``.

    ``parquet`` is a table of these two columns; another layout is an error.
    ``json`` is a file of sightings as the sensor writes them, one JSON object a
    line; its lines are numbered in no particular order.
    """
    if fmt == "json":
        return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))
    missing = {"line_id", "line"} - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} is not a log table: it has no column {', '.join(sorted(missing))}")
    return read_table(spark, path, "probe_log")


def table_path(folder: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """A glob matching exactly the named Parquet table in a folder.

    The streaming file source reads folders and globs, not single files; the
    character class makes the table's own path a glob without widening it.
    """
    return f"{folder.rstrip('/')}/{name}[.]parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named raw input from a folder holding ``<name>.parquet`` files."""
    return read_table(spark, table_path(folder, name), name)


def register_views(spark: SparkSession, global_: bool = False, **tables: DataFrame) -> None:
    """Expose DataFrames to ``spark.sql`` under the given names."""
    for name, df in tables.items():
        if global_:
            df.createOrReplaceGlobalTempView(name)
        else:
            df.createOrReplaceTempView(name)
