"""Reviews over time: versions of edited reviews, store averages by day, and edits after replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators import feed as feed_ops

REVIEW = ["app_id", "review_key"]


def review_versions(feed: DataFrame, apps: DataFrame) -> DataFrame:
    """One row per review of a registered app and time of posting, as last landed."""
    landed = feed_ops.attach_bank(feed.where(F.col("posted_at").isNotNull()), apps)
    return landed.groupBy(*REVIEW, "bank", "posted_at").agg(
        F.max_by(F.struct("score", "replied_at"), "ingest_id").alias("v")).select(
        *REVIEW, "bank", "posted_at", "v.score", "v.replied_at")


def app_rating_history(feed: DataFrame, apps: DataFrame) -> DataFrame:
    """Each app's reviews and mean stars at the end of every day on which one was posted or edited.

    A review adds its latest score and takes back the one before, so a day's
    average is a running sum over daily changes, not over reviews.
    """
    days = review_versions(feed, apps).groupBy(*REVIEW, F.to_date("posted_at").alias("day")).agg(
        F.max_by(F.struct("score"), "posted_at")["score"].alias("score"))
    before = F.lag("score").over(Window.partitionBy(*REVIEW).orderBy("day"))
    changes = days.withColumn("before", before).groupBy("app_id", "day").agg(
        F.sum(F.col("score").isNotNull().cast("int") - F.col("before").isNotNull().cast("int")).alias("n"),
        F.sum(F.coalesce("score", F.lit(0)) - F.coalesce("before", F.lit(0))).alias("stars"))
    so_far = Window.partitionBy("app_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.select("app_id", "day", F.sum("n").over(so_far).alias("reviews"),
                            F.sum("stars").over(so_far).alias("stars"))
    return totals.select("app_id", "day", "reviews",
                         F.when(F.col("reviews") > 0, F.col("stars") / F.col("reviews")).alias("avg_rating"))


def rating_change_after_reply(feed: DataFrame, apps: DataFrame) -> DataFrame:
    """Per bank, how edits change the stars with and without a developer's reply before them."""
    order = Window.partitionBy(*REVIEW).orderBy("posted_at")
    later = review_versions(feed, apps).withColumns({"next": F.lead("score").over(order),
                                                     "next_at": F.lead("posted_at").over(order)})
    change = F.col("next") - F.col("score")
    replied = F.coalesce(F.col("replied_at") <= F.col("next_at"), F.lit(False))
    return later.where(change.isNotNull()).groupBy("bank", replied.alias("replied")).agg(
        F.count(F.lit(1)).alias("edits"), F.count_if(change > 0).alias("raised"),
        F.count_if(change < 0).alias("lowered"), F.avg(change).alias("mean_change"))
