"""From raw documents to training sequences: filter, remove near copies, pack.

Each stage takes the documents that the one before it kept. All but the last
return documents with their own columns; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxlake.llm import near_duplicates, packing, quality_model, quality_rules
from fxlake.llm.jobs import table, tokenizer
from fxlake.llm.texts import stored


def classify(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones takes for poor text."""
    return quality_model.keep_good(docs, table(spark, source_dir, "labels"))


def apply_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that fail the current policy of quality rules."""
    return quality_rules.keep_good(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.keep_one(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encode the documents and place their pieces in sequences of 1024 tokens."""
    return packing.pack(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", classify),
    ("quality rules", apply_rules),
    ("near-duplicate removal", remove_near_copies),
    ("sequence packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every stage starts from the stored rows of the one before."""
    docs = table(spark, source_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir))
    return STAGES[-1][1](spark, docs, source_dir)
