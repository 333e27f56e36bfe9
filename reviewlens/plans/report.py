"""Insight and chart tables over the stored warehouse facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import clean_text
from reviewlens.operators import insights, ratings, terms, themes
from reviewlens.plans.common import dictionary, exploded, tables, view
from reviewlens.session import scratch_path


def review_analysis_view(spark: SparkSession, root: str) -> DataFrame:
    return view(spark, root)


def reviews_by_date(spark: SparkSession, root: str) -> DataFrame:
    return insights.reviews_by_date(view(spark, root))


def explode_review_themes(spark: SparkSession, root: str) -> DataFrame:
    return exploded(spark, root).select("review_id", "piece", "bank_name", "rating", "theme",
                                        "theme_type")


def fair_bank_ranking(spark: SparkSession, root: str) -> DataFrame:
    return ratings.fair_bank_ranking(view(spark, root))


def rating_trend_breaks(spark: SparkSession, root: str) -> DataFrame:
    return ratings.rating_trend_breaks(view(spark, root))


def banks_with_reviews(spark: SparkSession, root: str) -> DataFrame:
    return insights.banks_with_reviews(view(spark, root))


def theme_mentions_by_bank(spark: SparkSession, root: str) -> DataFrame:
    return insights.theme_mentions_by_bank(exploded(spark, root))


def avg_rating_by_bank(spark: SparkSession, root: str) -> DataFrame:
    return insights.avg_rating_by_bank(view(spark, root))


def best_worst_bank(spark: SparkSession, root: str) -> DataFrame:
    return insights.best_worst_bank(view(spark, root))


def sentiment_counts(spark: SparkSession, root: str) -> DataFrame:
    return insights.sentiment_counts(view(spark, root))


def sentiment_share(spark: SparkSession, root: str) -> DataFrame:
    return insights.sentiment_share(view(spark, root))


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    return insights.rating_distribution(view(spark, root))


def theme_impact(spark: SparkSession, root: str) -> DataFrame:
    return insights.theme_impact(exploded(spark, root))


def top_impact_themes(spark: SparkSession, root: str) -> DataFrame:
    return insights.top_impact_themes(exploded(spark, root))


def monthly_rating_trend(spark: SparkSession, root: str) -> DataFrame:
    return insights.monthly_rating_trend(view(spark, root))


def rating_axis_range(spark: SparkSession, root: str) -> DataFrame:
    return insights.rating_axis_range(view(spark, root))


def top_drivers(spark: SparkSession, root: str) -> DataFrame:
    return insights.top_themes(exploded(spark, root), themes.DRIVER)


def top_pain_points(spark: SparkSession, root: str) -> DataFrame:
    return insights.top_themes(exploded(spark, root), themes.PAIN_POINT)


def monthly_rating_trend_by_bank(spark: SparkSession, root: str) -> DataFrame:
    return insights.monthly_rating_trend_by_bank(view(spark, root))


def bank_monthly_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return insights.bank_monthly_scorecard(view(spark, root))


def monthly_theme_mentions(spark: SparkSession, root: str) -> DataFrame:
    return insights.monthly_theme_mentions(exploded(spark, root))


def theme_sentiment_profile(spark: SparkSession, root: str) -> DataFrame:
    return insights.theme_sentiment_profile(exploded(spark, root))


def rating_sentiment_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return insights.rating_sentiment_mismatch(view(spark, root))


def approx_sentiment_quartiles_by_bank(spark: SparkSession, root: str) -> DataFrame:
    return insights.approx_sentiment_quartiles(view(spark, root))


def top_terms_by_rating_class(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    facts = tables(spark, root).review_facts
    docs = facts.select(themes.rating_class(F.col("rating")).alias("theme_type"),
                        clean_text(F.col("review_text"), dictionary(spark, root)).alias("clean"))
    return terms.top_terms_by_class(docs, "theme_type", k)


def bank_insights_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-bank insights; also writes the chart tables next to the result."""
    return run_report_job(spark, root, scratch_path(spark, "report"))["insights"]


class EmptyReviewView(RuntimeError):
    """The joined review table holds no rows, so there is nothing to report."""


def run_report_job(spark: SparkSession, root: str, out_dir: str) -> dict:
    """Write the chart tables and the per-bank insights under ``out_dir``.

    The joined view and its exploded themes are written once and every
    chart reads them back, so the facts are scanned and joined once.
    """
    joined_path = f"{out_dir}/_view"
    view(spark, root).drop("review_text").write.mode("errorifexists").parquet(joined_path)
    joined = spark.read.parquet(joined_path)
    if joined.isEmpty():
        raise EmptyReviewView("no stored review joins a known bank")
    exploded_path = f"{out_dir}/_exploded"
    themes.explode_themes(joined).write.mode("errorifexists").parquet(exploded_path)
    pieces = spark.read.parquet(exploded_path)
    charts = {
        "sentiment_counts": insights.sentiment_counts(joined),
        "sentiment_share": insights.sentiment_share(joined),
        "rating_distribution": insights.rating_distribution(joined),
        "top_impact_themes": insights.top_impact_themes(pieces),
        "monthly_rating_trend": insights.monthly_rating_trend(joined),
        "rating_axis_range": insights.rating_axis_range(joined),
    }
    for name, chart in charts.items():
        chart.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    insights.best_worst_bank(joined).write.parquet(f"{out_dir}/best_worst_bank")
    best_worst = spark.read.parquet(f"{out_dir}/best_worst_bank").first().asDict()
    insights_path = f"{out_dir}/bank_insights"
    insights.bank_insights(joined, pieces).write.mode("errorifexists").parquet(insights_path)
    return {"insights": spark.read.parquet(insights_path), "best_worst": best_worst,
            "charts": {name: f"{out_dir}/{name}" for name in charts}}
