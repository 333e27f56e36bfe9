"""Cleaning operators: from landed store records to the clean review table.

The clean table has five columns: review, rating, date ('yyyy-MM-dd' text),
bank (the app's bank code) and source. Deduplication runs on the full
timestamp, before the time of day is cut, so identical reviews written at
different times of one day both survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.dims import bounded_broadcast

DEFAULT_LANG = "en"
DEFAULT_COUNTRY = "et"
DEFAULT_SOURCE = "Google Play"
DEDUPE_KEYS = ["review", "rating", "date", "bank"]
CLEAN_COLUMNS = ["review", "rating", "date", "bank", "source"]


def filter_locale(feed: DataFrame, lang: str | None = DEFAULT_LANG,
                  country: str | None = DEFAULT_COUNTRY,
                  score: int | None = None) -> DataFrame:
    """Keep records of one request locale and, optionally, one star rating.

    These are the store request's options, applied to landed records; the
    predicates push down to the Parquet scan.
    """
    cond = F.lit(True)
    if lang is not None:
        cond = cond & (F.col("lang") == lang)
    if country is not None:
        cond = cond & (F.col("country") == country)
    if score is not None:
        cond = cond & (F.col("score") == score)
    return feed.where(cond)


def attach_bank(feed: DataFrame, apps: DataFrame) -> DataFrame:
    """Label records with their app's bank code; records of unregistered apps drop out."""
    registry = bounded_broadcast(apps.select("app_id", "bank"))
    return feed.join(registry, "app_id", "inner")


def tag_reviews(feed: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Rename the store fields to review, rating, date and add bank and source."""
    return feed.select(
        F.col("content").alias("review"),
        F.col("score").alias("rating"),
        F.col("posted_at").alias("date"),
        F.col("bank"),
        F.lit(source).alias("source"))


def dedupe_reviews(tagged: DataFrame, keys: list[str] = DEDUPE_KEYS) -> DataFrame:
    """One row per review, rating, full timestamp and bank; nulls equal nulls."""
    return tagged.dropDuplicates(keys)


def drop_incomplete(df: DataFrame, columns: list[str] = ("review", "rating", "date")) -> DataFrame:
    """Drop rows with a null in any of ``columns``; empty or blank text stays."""
    return df.dropna(subset=list(columns))


def normalize_dates(df: DataFrame, column: str = "date") -> DataFrame:
    """Cut the timestamp to 'yyyy-MM-dd' text and fix the clean column order."""
    return (df.withColumn(column, F.date_format(F.col(column), "yyyy-MM-dd"))
              .select(*CLEAN_COLUMNS))


def tagged_feed(feed: DataFrame, apps: DataFrame, lang: str = DEFAULT_LANG,
                country: str = DEFAULT_COUNTRY, source: str = DEFAULT_SOURCE) -> DataFrame:
    """In-locale records of registered apps, tagged with the clean column names."""
    return tag_reviews(attach_bank(filter_locale(feed, lang, country), apps), source)


def deduped_feed(feed: DataFrame, apps: DataFrame, **options) -> DataFrame:
    """The tagged feed after deduplication, before incomplete rows are dropped."""
    return dedupe_reviews(tagged_feed(feed, apps, **options))


def clean_reviews(feed: DataFrame, apps: DataFrame, **options) -> DataFrame:
    """Landed records -> the deduplicated, complete, five-column clean table."""
    return normalize_dates(drop_incomplete(deduped_feed(feed, apps, **options)))


def dedupe_feed_records(feed: DataFrame, apps: DataFrame, lang: str = DEFAULT_LANG,
                        country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Collapse repeated records to one per (content, score, posted_at, bank).

    Keeps the lowest ingest_id and its app, and counts the distinct ingest_ids
    sharing the key. Replays (rows with one ingest_id) collapse first, so a
    replay is never a copy. Both steps aggregate with map-side combining, so
    a very frequent key does not gather its rows in one task.
    """
    keys = ["content", "score", "posted_at", "bank"]
    records = (attach_bank(filter_locale(feed, lang, country), apps)
               .select(*keys, "ingest_id", "app_id")
               .dropDuplicates(keys + ["ingest_id"]))
    grouped = records.groupBy(*keys).agg(
        F.min(F.struct("ingest_id", "app_id")).alias("first"),
        F.count(F.lit(1)).alias("copies"))
    return grouped.select(
        F.col("first.ingest_id").alias("ingest_id"), F.col("first.app_id").alias("app_id"),
        "bank", "content", "score", "posted_at", "copies")


# Parts into which each app is split while its newest records are sought.
APP_PARTS = 64


def newest_per_app(feed: DataFrame, apps: DataFrame, n: int = 500,
                   lang: str = DEFAULT_LANG, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The newest ``n`` records of each registered app, before any cleaning.

    Ranks by posted_at (latest first, undated last), then lower ingest_id. A
    replayed ingest_id counts once. Only keys are ranked: first within parts of
    each app, so an app with a large share of all rows is spread over many
    tasks, then among the best ``n`` of each part. Texts join the few winners.
    """
    records = attach_bank(filter_locale(feed, lang, country), apps)
    keys = records.select("app_id", "ingest_id", "posted_at").dropDuplicates(["app_id", "ingest_id"])
    order = [F.col("posted_at").desc_nulls_last(), F.col("ingest_id").asc()]
    part = F.pmod(F.xxhash64("ingest_id"), F.lit(APP_PARTS))
    best = keys.withColumn("_part", part).withColumn("rank", F.row_number().over(
        Window.partitionBy("app_id", "_part").orderBy(*order))).where(F.col("rank") <= n)
    newest = best.select("app_id", "ingest_id", F.row_number().over(
        Window.partitionBy("app_id").orderBy(*order)).alias("rank")).where(F.col("rank") <= n)
    rows = records.select("app_id", "ingest_id", "content", "score", "posted_at")
    return rows.join(bounded_broadcast(newest), ["app_id", "ingest_id"]).dropDuplicates(["app_id", "rank"]).select(
        "app_id", F.col("rank").cast("int").alias("rank"), "ingest_id", "content", "score", "posted_at")


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Concatenate per-app feeds, keeping duplicates."""
    result = feeds[0]
    for other in feeds[1:]:
        result = result.unionByName(other)
    return result
