"""Engagement measures from the landed store fields the cleaning job drops:
developer replies, helpful votes and app versions.

Each counts a review of any language and country once, at its latest version
(re-fetched and edited reviews repeat their review_key), and is one aggregation with map-side combining, or a per-group top-k window that Spark
limits before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.strings import is_blank_or_null
from reviewlens.operators import feed as feed_ops

SECONDS_PER_HOUR = 3600.0


def registered_records(feed: DataFrame, apps: DataFrame, *columns: str) -> DataFrame:
    """Reviews of registered apps: the latest posted, then latest landed record of each review_key."""
    records = feed_ops.attach_bank(feed, apps)
    latest = F.max_by(F.struct("ingest_id", *columns), F.struct("posted_at", "ingest_id")).alias("latest")
    return records.groupBy("app_id", "bank", "review_key").agg(latest).select("app_id", "bank", "latest.*")


def reply_rate_by_bank(feed: DataFrame, apps: DataFrame) -> DataFrame:
    """Per bank code: reviews, developer replies, reply share and mean reply delay (hours).

    The delay runs from the latest version to its reply; replies older than
    that version answered an earlier one and count as replies without a delay.
    """
    records = registered_records(feed, apps, "reply_content", "posted_at", "replied_at")
    replied = ~is_blank_or_null(F.col("reply_content"))
    delay = F.when(replied & (F.col("replied_at") >= F.col("posted_at")),
                   F.timestamp_diff("SECOND", F.col("posted_at"), F.col("replied_at")))
    per_bank = records.groupBy("bank").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.count_if(replied).cast("bigint").alias("replied"),
        (F.avg(delay) / F.lit(SECONDS_PER_HOUR)).cast("double").alias("mean_reply_hours"))
    return per_bank.select("bank", "reviews", "replied",
                           (F.col("replied") / F.col("reviews")).cast("double").alias("reply_rate"),
                           "mean_reply_hours")


def rating_by_app_version(feed: DataFrame, apps: DataFrame) -> DataFrame:
    """Per app and reported app version: rated reviews and their mean score."""
    records = registered_records(feed, apps, "app_version", "score")
    rated = records.where(F.col("app_version").isNotNull() & F.col("score").isNotNull())
    return rated.groupBy("app_id", "app_version").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.avg("score").cast("double").alias("avg_score"))


def most_helpful_reviews(feed: DataFrame, apps: DataFrame, k: int = 5) -> DataFrame:
    """Per bank code, the ``k`` reviews with the most helpful votes (ties by ingest_id)."""
    records = registered_records(feed, apps, "content", "score", "thumbs_up").where(
        ~is_blank_or_null(F.col("content")))
    order = Window.partitionBy("bank").orderBy(F.col("thumbs_up").desc(), F.col("ingest_id"))
    ranked = records.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("bank", F.col("rank").cast("int"), "ingest_id", "app_id", "content",
                         "score", "thumbs_up")
