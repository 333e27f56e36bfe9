"""Shared inputs of the jobs: tables, cleaning dictionary, theme rules, clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.functions.rules import ThemeRules
from reviewlens.functions.text import CleaningDictionary
from reviewlens.operators import feed as feed_ops
from reviewlens.operators import insights, themes
from reviewlens.sources.tables import Tables


def tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def dictionary(spark: SparkSession, root: str) -> CleaningDictionary:
    t = tables(spark, root)
    return CleaningDictionary.from_tables(t.stop_words, t.lemma_forms)


def rules(spark: SparkSession, root: str) -> ThemeRules:
    return ThemeRules.from_table(tables(spark, root).theme_rules)


def clean_table(spark: SparkSession, root: str) -> DataFrame:
    """The clean review table derived from the landed feed."""
    t = tables(spark, root)
    return feed_ops.clean_reviews(t.review_feed, t.bank_apps)


def view(spark: SparkSession, root: str) -> DataFrame:
    """Stored facts joined to bank names."""
    t = tables(spark, root)
    return insights.review_view(t.review_facts, t.bank_directory)


def exploded(spark: SparkSession, root: str) -> DataFrame:
    return themes.explode_themes(view(spark, root))
