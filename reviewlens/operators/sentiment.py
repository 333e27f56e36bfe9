"""Sentiment operators: batch scoring, label coverage and mean score reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.parse import DECIMAL_PATTERN, coerce_rating
from reviewlens.functions.sentiment import (FAILED, NEGATIVE, NEUTRAL_SCORE, POSITIVE, LexiconBackend, ModelBackend,
                                            sentiment_columns)
from reviewlens.functions.strings import is_blank_or_null, strip_ws

COVERAGE_TARGET = 0.90
# Exact decimal used to average score text without floating-point drift.
SCORE_DECIMAL = "decimal(38,18)"


def score_texts(df: DataFrame, text_col: str, backend: LexiconBackend | ModelBackend,
                placeholders: bool = False) -> DataFrame:
    """Add sentiment_label and sentiment_score for ``text_col``."""
    label, score = sentiment_columns(F.col(text_col), backend, placeholders)
    return df.withColumn("sentiment_label", label).withColumn("sentiment_score", score)


def score_feed(feed: DataFrame, backend: LexiconBackend | ModelBackend,
               placeholders: bool = False) -> DataFrame:
    """One scored row per distinct ingest_id of the landed feed."""
    records = feed.select("ingest_id", "content").dropDuplicates(["ingest_id"])
    scored = score_texts(records, "content", backend, placeholders)
    return scored.select("ingest_id", "sentiment_label", "sentiment_score")


def sentiment_coverage(df: DataFrame, label_col: str = "sentiment_label",
                       target: float = COVERAGE_TARGET) -> DataFrame:
    """Share of rows with a label other than FAILED, against a target (one row)."""
    label = F.col(label_col)
    counts = df.agg(F.count(F.lit(1)).cast("bigint").alias("total"),
                    F.count_if(label.isNotNull() & (label != F.lit(FAILED))).cast("bigint")
                    .alias("scored"))
    coverage = F.try_divide(F.col("scored").cast("double"), F.col("total").cast("double"))
    return counts.select("total", "scored", coverage.alias("coverage"),
                         ((F.col("total") > 0) & (coverage >= F.lit(target))).alias("target_met"))


def mean_sentiment_by_bank_rating(df: DataFrame, bank_col: str = "bank",
                                  rating_col: str = "rating",
                                  score_col: str = "sentiment_score",
                                  rating_fill: int = 0) -> DataFrame:
    """Exact mean of counted scores per bank and coerced rating, half-even to 4 places.

    Score text is read as an exact decimal; NaN, missing and exactly 0.5
    scores are left out. The bank is grouped exactly as written.
    """
    text = strip_ws(F.col(score_col))
    score = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(SCORE_DECIMAL))
    rows = df.select(F.col(bank_col).alias("bank"),
                     coerce_rating(F.col(rating_col), rating_fill).alias("rating"),
                     score.alias("_score"))
    counted = rows.where(F.col("_score").isNotNull() & (F.col("_score") != F.lit(NEUTRAL_SCORE)))
    means = counted.groupBy("bank", "rating").agg(
        (F.sum("_score") / F.count(F.lit(1))).alias("_mean"))
    return means.select("bank", F.col("rating").cast("int"),
                        F.bround(F.col("_mean"), 4).cast("double").alias("mean_sentiment_score"))


def agreement(facts: DataFrame, backends: dict[str, LexiconBackend | ModelBackend]) -> DataFrame:
    """Reviews whose label fits their high or low rating, for the stored labels and each backend.

    All backends label the reviews in one pass. Middle ratings and blank texts
    take no part; a missing label disagrees.
    """
    high = F.col("rating") >= 4
    rows = facts.where((high | (F.col("rating") <= 2)) & ~is_blank_or_null(F.col("review_text")))
    labels = {"stored": F.col("sentiment_label")} | {
        name: sentiment_columns(F.col("review_text"), backend)[0] for name, backend in backends.items()}
    wanted = F.when(high, POSITIVE).otherwise(NEGATIVE)
    counts = rows.select(wanted.alias("_wanted"), *(c.alias(f"_{n}") for n, c in labels.items())).agg(
        F.count(F.lit(1)).alias("reviews"), *(
            F.count_if(F.coalesce(F.col(f"_{n}") == F.col("_wanted"), F.lit(False))).alias(n) for n in labels))
    each = F.explode(F.array(*(F.struct(F.lit(n).alias("backend"), F.col(n).alias("agreeing")) for n in labels)))
    return counts.select("reviews", each.alias("b")).select(
        "b.backend", "reviews", "b.agreeing",
        F.when(F.col("reviews") > 0, F.col("b.agreeing") / F.col("reviews")).alias("agreement"))
