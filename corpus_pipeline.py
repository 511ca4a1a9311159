"""From raw documents to training sequences.

Each stage takes the documents that the stage before it kept, written as a table, and
returns documents with the same columns; the last returns the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import exact_dedup, near_dedup, packing, quality, secret_scan
from marquee.sources.snapshots import materialize
from marquee.sources.tables import read_table


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that do not read like trusted text of their language."""
    return quality.keep_prose(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of each group of texts that share 80 % of their runs of five words."""
    return near_dedup.drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials inside the texts."""
    return secret_scan.redact_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the tokens of all documents in sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    return packing.pack_documents(docs, vocabulary)


STAGES = [
    ("quality classifier", keep_prose),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("secret scans", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
