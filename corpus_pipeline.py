"""From raw documents to packed training sequences, in stages that build on each other.

Every stage reads what the one before has written, so a lost executor or a
restart repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reviewlens.llm.exact_copies import drop_exact_copies
from reviewlens.llm.mixture import mix
from reviewlens.llm.near_copies import drop_near_copies
from reviewlens.llm.packing import pack
from reviewlens.llm.quality import drop_low_quality
from reviewlens.session import stage_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that a classifier fitted on the labels table rejects."""
    return drop_low_quality(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet"))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of texts that share 80% of their shingles."""
    return drop_near_copies(docs, percent=80)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents, some repeatedly, so that sources have their target weights."""
    return mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokens of all documents in training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", keep_distinct_texts),
    ("near copies", keep_one_of_near_copies),
    ("mixture", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stage_table(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, tables_dir)
