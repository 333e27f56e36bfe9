"""Collection and cleaning: landed store records -> the clean review table,
with its quality measures and CSV hand-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens import schemas
from reviewlens.operators import feed as feed_ops
from reviewlens.operators import engagement, quality, ratings, versions
from reviewlens.plans.common import clean_table, tables
from reviewlens.session import scratch_path
from reviewlens.sources.csv import read_csv, write_csv
from reviewlens.sources.published import make_current, new_version

NEWEST_PER_APP = 500


def clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Run the cleaning job; returns the deduplicated, complete, five-column table it wrote."""
    return run_clean_job(spark, root, scratch_path(spark, "clean"))["clean"]


def dedupe_feed_reviews(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return feed_ops.dedupe_feed_records(t.review_feed, t.bank_apps)


def feed_missing_cells(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return quality.feed_missing_cells(t.review_feed, t.bank_apps)


def feed_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return quality.stage_counts(t.review_feed, t.bank_apps)


def unregistered_feed_apps(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return quality.unregistered_apps(t.review_feed, t.bank_apps)


def feed_quality_by_app(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return quality.quality_by_app(t.review_feed, t.bank_apps)


def reviews_per_bank_target(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return quality.reviews_per_bank(clean_table(spark, root), t.bank_apps)


def approx_clean_reviews_by_bank(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return quality.approx_reviews_by_bank(t.review_feed, t.bank_apps)


def newest_reviews_per_app(spark: SparkSession, root: str, n: int = NEWEST_PER_APP) -> DataFrame:
    t = tables(spark, root)
    return feed_ops.newest_per_app(t.review_feed, t.bank_apps, n)


def clean_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean table as header CSV and read it back with its declared types."""
    path = scratch_path(spark, "clean-csv")
    write_csv(clean_table(spark, root), path)
    return read_csv(spark, path, schemas.CLEAN_REVIEWS)


def run_clean_job(spark: SparkSession, root: str, out_dir: str) -> dict:
    """The cleaning job: write the clean table, its header CSV and the missing-cell report.

    A second run on the same ``out_dir`` replaces all three: they go to a new
    version folder, which then becomes the current one.
    """
    version = new_version(out_dir)
    t = tables(spark, root)
    quality.feed_missing_cells(t.review_feed, t.bank_apps).write.parquet(f"{version}/missing_cells")
    clean_table(spark, root).write.parquet(f"{version}/clean")
    stored = spark.read.schema(schemas.CLEAN_REVIEWS).parquet(f"{version}/clean")
    write_csv(stored, f"{version}/csv")
    make_current(spark, out_dir, version)
    return {"missing": spark.read.parquet(f"{version}/missing_cells").first().asDict(), "clean": stored,
            "csv": f"{version}/csv"}


def app_rating_history(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return versions.app_rating_history(t.review_feed, t.bank_apps)


def rating_change_after_reply(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return versions.rating_change_after_reply(t.review_feed, t.bank_apps)


def reply_rate_by_bank(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return engagement.reply_rate_by_bank(t.review_feed, t.bank_apps)


def rating_by_app_version(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return engagement.rating_by_app_version(t.review_feed, t.bank_apps)


def most_helpful_reviews(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    t = tables(spark, root)
    return engagement.most_helpful_reviews(t.review_feed, t.bank_apps, k)


def restated_monthly_ratings(spark: SparkSession, root: str) -> DataFrame:
    """How each bank's monthly mean rating changed as more of the month's reviews landed."""
    t = tables(spark, root)
    return ratings.restated_monthly_ratings(feed_ops.attach_bank(feed_ops.filter_locale(t.review_feed), t.bank_apps))
