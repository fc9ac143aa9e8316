"""Jobs that apply the text, page and vector operators to the stored tables.

Each takes a session and the folder that holds the tables and returns one row
per document, page or query without collecting anything.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm import (
    bpe, combination_packing, language_id, language_model, license_scan, near_duplicates, packing, quality_model, quality_rules,
    token_alignment, vector_search, web_archive,
)
from fxlake.llm.texts import fold
from fxlake.sources.store import checkpoint_root


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is to be labelled as good text, learned from four fifths of the labels."""
    docs = table(spark, source_dir, "documents")
    model = quality_model.train(docs, table(spark, source_dir, "labels"))
    return docs.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), quality_model.quality(model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def apply_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for each document."""
    docs = quality_rules.ledger(table(spark, source_dir, "documents").select("doc_id", "text"))
    entry = F.col("ledger")
    base_failed = quality_rules.rejected(entry.failed, "base")
    return docs.select(
        "doc_id", *[entry[m].alias(m) for m in quality_rules.MEASURES[:5]], base_failed.alias("base_failed"),
        (~base_failed & ~quality_rules.rejected(entry.failed)).alias("kept"), entry.failed.alias("failed_rules"),
    )


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of the token ids and of the text decoded from them, for each document."""
    return bpe.encode(table(spark, source_dir, "documents"), tokenizer("word_bpe_49k.json"), keep_text=False)


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most likely language of each document, learned from three quarters of those with a known one."""
    docs = table(spark, source_dir, "documents")
    model = language_id.train(docs.filter(fold("doc_id", 4) != 2))
    return language_id.identify(docs, model).withColumn("held_out", fold("doc_id", 4) == 2)


def pack_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 1024 tokens."""
    return packing.pack(table(spark, source_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def score_language_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is under a word model of six sevenths of the corpus, and under plain word counts."""
    docs = table(spark, source_dir, "documents")
    model = language_model.train(docs.filter(fold("doc_id", 7) != 2))
    return language_model.score(docs, model).withColumn("held_out", fold("doc_id", 7) == 2)


def scan_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and notices in each document: how many, where, and which licenses."""
    spans, exact = F.col("spans"), F.filter("spans", lambda s: s["exact"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda s: s["label"]))), ",")
    return license_scan.scan(table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda s: s["first_word"])).alias("first_word"),
        F.array_max(F.transform(exact, lambda s: s["first_word"])).alias("last_word"),
        labels(exact).alias("base_labels"), labels(spans).alias("labels"),
        F.coalesce(F.array_max(F.transform(spans, lambda s: s["covered"])), F.lit(0.0)).alias("score"),
    )


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = vector_search.whole_numbers(table(spark, source_dir, "embeddings"), "embedding")
    return vector_search.search(vectors.filter(F.col("vec_id") % 50 == 0), vectors)


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to web archives, read those back and tell how each page was stored."""
    pages = table(spark, source_dir, "pages")
    folder = f"{checkpoint_root(spark)}/fxlake-archives/{uuid.uuid4().hex}"
    web_archive.write(pages, folder)
    response = F.col("response")
    key = pages.schema["page_id"].dataType
    records = web_archive.read(spark, folder, keep_blocks=False).drop("url")
    return web_archive.captures(records).select(
        web_archive.page_of(F.col("capture")).cast(key).alias("page_id"), response.payload_bytes.alias("payload_bytes"),
        F.coalesce(response.stored_digest, F.split(response.digest, ":")[1]).alias("payload_digest"),
        response.record_type.alias("record_type"), web_archive.page_of(response.refers_to).cast(key).alias("refers_to"),
    )


def find_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies each document belongs to, and the one document of it to keep."""
    return near_duplicates.groups(table(spark, source_dir, "documents"), percent=85)


def align_tokenizers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies meet in each document, and how well their ids match in the corpus."""
    docs = table(spark, source_dir, "documents")
    return token_alignment.align(docs, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))


def pack_without_padding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 1024 tokens that need no padding."""
    return combination_packing.pack(table(spark, source_dir, "documents"), tokenizer("byte_bpe_50k.json"))
