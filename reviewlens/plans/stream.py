"""Streaming jobs run to completion over the landed feed, returning their sink contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens import schemas
from reviewlens.plans.common import dictionary, rules, tables
from reviewlens.session import scratch_path
from reviewlens.sources.tables import table_path
from reviewlens.streaming import feed as streams


def _feed_path(root: str) -> str:
    """The feed table as a pattern: a stream refuses the plain path of a table that is a single file."""
    path = table_path(root, "review_feed")
    return f"{path[:-1]}[{path[-1]}]"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_path(spark, "stream-clean")
    sink = f"{work}/clean"
    _run(streams.start_clean(spark, _feed_path(root), tables(spark, root).bank_apps,
                             sink, f"{work}/checkpoint"))
    return spark.read.schema(schemas.CLEAN_REVIEWS).parquet(sink)


def stream_monthly_rating_by_bank(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_path(spark, "stream-monthly")
    result = f"{work}/monthly"
    _run(streams.start_monthly_rating(spark, _feed_path(root),
                                      tables(spark, root).bank_apps, result,
                                      f"{work}/checkpoint"))
    return streams.read_monthly_rating(spark, result).select("bank", "month", "reviews",
                                                             "avg_rating")


def stream_theme_tagging(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_path(spark, "stream-themes")
    sink = f"{work}/themes"
    _run(streams.start_theme_tagging(spark, _feed_path(root), rules(spark, root),
                                     dictionary(spark, root), sink, f"{work}/checkpoint"))
    return spark.read.parquet(sink).select("ingest_id", "themes", "identified_themes")
