"""Intermediate tables of a job, written to the cluster's shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shopflow.session import remove_own_folder, work_path


class Workspace:
    """Writes intermediate tables as Parquet and reads them back.

    A written table cuts the lineage: when an executor is lost, only the work
    since the last written table is repeated. Each workspace has a folder of
    its own, so concurrent runs never meet.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = work_path(spark, f"{job}-{uuid.uuid4().hex}")

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` under ``name`` and return it as a table read from there."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this workspace wrote and nothing reads any more."""
        for name in names:
            remove_own_folder(self.spark, f"{self.folder}/{name}")
