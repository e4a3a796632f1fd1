"""Corpus jobs over the tables of a folder.

Each function takes a session and the folder that holds the tables as Parquet
and returns the job's report over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import byte_dedup, line_dedup, merkle, mixing, near_copies, packing, pii, quality, search, substring_dedup, warc
from shopflow.llm.workspace import Workspace


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and the size of its shingle set."""
    return near_copies.near_copies(_table(spark, folder, "documents"))


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that the quality classifier selects, with their expected grade and best-grade probability."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return quality.good_documents(docs, labels).select("doc_id", "expected_grade", "best_probability")


def repeated_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its lines, those dropped as repeats of other documents, and a digest of the rest."""
    kept = line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(_table(spark, folder, "documents"), path).drop("ids")


def repeated_passage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its words, those removed as passages that occur elsewhere too, and a digest of the rest."""
    kept = substring_dedup.remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_byte_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its bytes, those removed as long strings that occur elsewhere too, and a digest of the rest."""
    kept = byte_dedup.remove_repeated_bytes(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mixture_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The documents sampled for the target mix of sources, languages and topics, with their probabilities."""
    return mixing.sample_mixture(_table(spark, folder, "documents")).select("doc.doc_id", *mixing.KEYS, "tokens", "probability")


def fingerprint_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, and how alike they are."""
    return merkle.edit_likeness(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read these back, and report each page's record."""
    files = warc.write_archives(_table(spark, folder, "pages"), Workspace(spark, "archives"))
    found = warc.read_archives(files, with_payload=False).where("record_type <> 'gap'")
    number = (F.regexp_extract(c, r"urn:page:(-?\d+)", 1) for c in ("record_id", "refers_to"))
    page, other = (F.when(n != "", n).cast("long") for n in number)
    return found.select(page.alias("page_id"), "payload_bytes", "payload_digest", "record_type", other.alias("refers_to"))


def related_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth document, the ten others that match the words of its text best."""
    docs, space = _table(spark, folder, "documents").select("doc_id", "text", "lang"), Workspace(spark, "search")
    index = search.build_index(docs, space)
    asked = search.telling_terms(index, docs.where("doc_id % 20 = 0"))
    return search.search(index, asked, space)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in all documents: counts and a digest of the rules' finds, and all spans."""
    docs = _table(spark, folder, "documents")
    found = pii.find_personal_data(docs, pii.fit_from_rules(docs))
    counts = [f"n_{kind}" for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2("rule_spans", 256).alias("base_sha256"), "spans")
