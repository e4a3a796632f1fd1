"""Turn raw documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes a session, the documents that the
step before kept, and the folder with the other tables; each but the last returns
documents with the same columns. ``run`` applies them all, writing each step's
result to the shared work folder, so a lost executor never costs more than one step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import line_dedup, mixing, near_copies, packing, quality
from shopflow.llm.workspace import Workspace


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality classifier gives the best grade."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality.good_documents(docs, labels).select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that an earlier document has too; a document without any other line stays, empty."""
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    groups = near_copies.near_copies(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample the target mix of sources, languages and topics."""
    return mixing.sample_mixture(docs).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokenized documents in training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).drop("ids")


STAGES = [
    ("quality", keep_good),
    ("line dedup", drop_lines),
    ("near copies", keep_one_copy),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    space = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = space.save(stage(spark, docs, folder), f"stage-{number}")
        if number:
            space.drop(f"stage-{number - 1}")
    return docs
