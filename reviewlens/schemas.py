"""Declared schemas of every stored table and every hand-off between steps.

Reading with a declared schema (never inference) keeps types stable across
files and lets the Parquet reader prune columns from the start.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DateType, DecimalType, DoubleType,
                               IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Store records as landed, one row per landed record.
REVIEW_FEED = _schema(
    ("ingest_id", LongType()), ("review_key", StringType()), ("app_id", StringType()),
    ("lang", StringType()), ("country", StringType()), ("user_name", StringType()),
    ("content", StringType()), ("score", IntegerType()), ("thumbs_up", IntegerType()),
    ("app_version", StringType()), ("posted_at", TimestampNTZType()),
    ("fetched_at", TimestampNTZType()), ("reply_content", StringType()),
    ("replied_at", TimestampNTZType()))

# Enriched file handed to the loader, every field as raw text.
REVIEW_HANDOFF = _schema(
    ("line_no", LongType()), ("review", StringType()), ("bank", StringType()),
    ("rating", StringType()), ("date", StringType()), ("sentiment_label", StringType()),
    ("sentiment_score", StringType()), ("identified_themes", StringType()))

# Warehouse fact table.
REVIEW_FACTS = _schema(
    ("review_id", LongType()), ("bank_id", IntegerType()), ("review_text", StringType()),
    ("rating", IntegerType()), ("review_date", DateType()),
    ("sentiment_label", StringType()), ("sentiment_score", DecimalType(5, 4)),
    ("identified_themes", StringType()), ("source", StringType()))

# Warehouse dimension table.
BANK_DIRECTORY = _schema(
    ("bank_id", LongType()), ("bank_name", StringType()), ("app_name", StringType()))

# App registry: the apps whose feeds are collected and their bank codes.
BANK_APPS = _schema(("app_id", StringType()), ("bank", StringType()), ("app_title", StringType()))

# Abbreviations and other names of banks.
BANK_ALIASES = _schema(("alias", StringType()), ("bank_name", StringType()))

# Ordered keyword rules for theme tagging.
THEME_RULES = _schema(
    ("position", LongType()), ("theme", StringType()), ("keywords", ArrayType(StringType())))

STOP_WORDS = _schema(("word", StringType()))

LEMMA_FORMS = _schema(("form", StringType()), ("lemma", StringType()))

# Sentences annotated word by word, for fitting a tagger.
ANNOTATED_SENTENCES = _schema(
    ("sentence_id", LongType()), ("words", ArrayType(StringType())),
    ("lemmas", ArrayType(StringType())), ("tags", ArrayType(StringType())))

TABLES: dict[str, StructType] = {
    "review_feed": REVIEW_FEED,
    "review_handoff": REVIEW_HANDOFF,
    "review_facts": REVIEW_FACTS,
    "bank_directory": BANK_DIRECTORY,
    "bank_apps": BANK_APPS,
    "bank_aliases": BANK_ALIASES,
    "theme_rules": THEME_RULES,
    "stop_words": STOP_WORDS,
    "lemma_forms": LEMMA_FORMS,
    "annotated_sentences": ANNOTATED_SENTENCES,
}

# Stage schemas.
CLEAN_REVIEWS = _schema(
    ("review", StringType()), ("rating", IntegerType()), ("date", StringType()),
    ("bank", StringType()), ("source", StringType()))

ENRICHED_REVIEWS = _schema(
    ("review", StringType()), ("bank", StringType()), ("rating", IntegerType()),
    ("date", StringType()), ("sentiment_label", StringType()),
    ("sentiment_score", DoubleType()), ("identified_themes", StringType()))

# Header of the enriched CSV file; the theme column keeps its historical name.
ENRICHED_CSV_HEADER = ["review", "bank", "rating", "date", "sentiment_label",
                       "sentiment_score", "identified_theme(s)"]
