"""The corpus jobs over stored tables, each a function of the session and the tables' folder.

Models learn from a fixed part of the documents, chosen by a checksum of
doc_id; ``held_out`` marks the others, on which a model can be judged.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import (exact_copies, language, mixture, near_copies, near_vectors, ngram_model, packing, phrases,
                            quality, toxicity, warc)
from reviewlens.session import scratch_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _fold(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every page in WARC archives that can be read record by record, and report what they hold."""
    written = scratch_path(spark, "warc-streams")
    warc.write_archives(_table(spark, tables_dir, "pages"), written)
    records = warc.read_records(warc.normalise(spark, written, scratch_path(spark, "warc-archives")))
    number = lambda column: F.regexp_extract(column, r"(-?\d+)>$", 1).try_cast("long")
    stored = F.col("record_type") == "response"
    return records.select(
        number("record_id").alias("page_id"), "payload_bytes",
        F.when(stored, F.sha1("payload")).otherwise(F.substring_index("payload_digest", ":", -1)).alias(
            "payload_digest"), "record_type", number("refers_to").alias("refers_to"), "archive", "offset")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix to target weights takes from each document."""
    mixed = mixture.mixture(_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their five-word shingles, directly or over others."""
    return near_copies.near_copies(_table(spark, tables_dir, "documents"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs, held = _table(spark, tables_dir, "documents"), _fold(3) == 1
    model = language.language_model(docs.where(~held), language.default_vocabulary())
    return language.identify(docs, model).select("doc_id", held.alias("held_out"), "lang_pred", "score")


def group_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with the same text but for white space."""
    return exact_copies.exact_copies(_table(spark, tables_dir, "documents"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return packing.pack(_table(spark, tables_dir, "documents"), _tokenizer())


def _scored(docs: DataFrame, held: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each document is toxic, learned from confirmed examples in three quarters of the labels."""
    docs, held = _table(spark, tables_dir, "documents"), _fold(4) == 2
    model = toxicity.toxicity_model(docs, _table(spark, tables_dir, "labels").where(~held))
    return _scored(docs, held, toxicity.toxicity_score(model))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each document is of good quality, learned from four fifths of the labels."""
    docs, held = _table(spark, tables_dir, "documents"), _fold(5) == 0
    model = quality.quality_model(docs, _table(spark, tables_dir, "labels").where(~held))
    return _scored(docs, held, quality.quality_score(model))


def score_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document under a language model of six sevenths of them."""
    docs, held = _table(spark, tables_dir, "documents"), _fold(7) == 2
    scored = ngram_model.score(docs, ngram_model.fit(docs.where(~held)))
    return scored.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of two and three words in each language whose words belong together most."""
    return phrases.phrases(_table(spark, tables_dir, "documents"))


def group_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings with the same label and a cosine of 0.93 or more."""
    return near_vectors.near_vectors(_table(spark, tables_dir, "embeddings"))
