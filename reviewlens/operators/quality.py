"""Data-quality measures of the cleaning job: stage counts, missing cells,
per-app survival, unregistered apps and per-bank volume targets.

Each measure is one or two aggregations over the feed; none collects rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.strings import is_blank
from reviewlens.operators import feed as feed_ops
from reviewlens.operators.dims import bounded_broadcast

MISSING_TARGET_PCT = 5.0
REVIEWS_PER_BANK_TARGET = 400
# Relative standard deviation of the distinct-count sketches.
SKETCH_RSD = 0.01


def _stack(df: DataFrame, entries: list[tuple[int, str, str]], value: str) -> DataFrame:
    """Turn one wide row into (step, stage, value) rows."""
    args = ", ".join(f"{step}, '{stage}', {column}" for step, stage, column in entries)
    return df.selectExpr(f"stack({len(entries)}, {args}) as (step, stage, {value})")


def stage_counts(feed: DataFrame, apps: DataFrame, lang: str = feed_ops.DEFAULT_LANG,
                 country: str = feed_ops.DEFAULT_COUNTRY) -> DataFrame:
    """Rows at each stage: landed, in locale, registered, deduplicated, complete, blank."""
    registry = bounded_broadcast(apps.select("app_id", F.lit(True).alias("registered")))
    in_locale = (F.col("lang") == lang) & (F.col("country") == country)
    first = (feed.select("app_id", "lang", "country")
             .join(registry, "app_id", "left")
             .agg(F.count(F.lit(1)).alias("landed"),
                  F.count_if(in_locale).alias("locale"),
                  F.count_if(in_locale & F.col("registered").isNotNull()).alias("registered")))
    deduped = feed_ops.deduped_feed(feed, apps, lang=lang, country=country)
    complete = F.col("review").isNotNull() & F.col("rating").isNotNull() & F.col("date").isNotNull()
    second = deduped.agg(
        F.count(F.lit(1)).alias("deduplicated"),
        F.count_if(complete).alias("complete"),
        F.count_if(complete & is_blank(F.col("review"))).alias("blank"))
    rows = _stack(first, [(1, "landed", "landed"), (2, "locale", "locale"),
                          (3, "registered", "registered")], "rows").unionByName(
        _stack(second, [(4, "deduplicated", "deduplicated"), (5, "complete", "complete"),
                        (6, "blank", "blank")], "rows"))
    return rows.select(F.col("step").cast("int"), "stage", F.col("rows").cast("bigint"))


def missing_cells(df: DataFrame, columns: list[str],
                  target_pct: float = MISSING_TARGET_PCT) -> DataFrame:
    """Share of null cells over ``columns``, against a target (one row)."""
    nulls = [F.count_if(F.col(c).isNull()) for c in columns]
    missing = nulls[0]
    for n in nulls[1:]:
        missing = missing + n
    width = len(columns)
    agg = df.agg(F.count(F.lit(1)).alias("rows"), missing.alias("missing_cells"))
    pct = F.try_divide(F.col("missing_cells") * F.lit(100.0), F.col("total_cells"))
    return (agg.withColumn("total_cells", F.col("rows") * F.lit(width))
               .withColumn("missing_pct", pct.cast("double"))
               .withColumn("target_met", F.when(F.col("missing_pct").isNotNull(),
                                                F.col("missing_pct") < F.lit(target_pct)))
               .select(F.col("rows").cast("bigint"), F.col("missing_cells").cast("bigint"),
                       F.col("total_cells").cast("bigint"), "missing_pct", "target_met"))


def feed_missing_cells(feed: DataFrame, apps: DataFrame, **options) -> DataFrame:
    """Missing-cell share of the deduplicated, tagged feed (before the null drop)."""
    return missing_cells(feed_ops.deduped_feed(feed, apps, **options), feed_ops.CLEAN_COLUMNS)


def unregistered_apps(feed: DataFrame, apps: DataFrame) -> DataFrame:
    """Apps landing in the feed but absent from the registry, with volume and time range."""
    registry = bounded_broadcast(apps.select("app_id"))
    records = feed.select("app_id", "ingest_id", "posted_at").join(registry, "app_id", "left_anti")
    per_id = records.groupBy("app_id", "ingest_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("posted_at").alias("lo"), F.max("posted_at").alias("hi"))
    return per_id.groupBy("app_id").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("reviews"),
        F.min("lo").alias("first_posted"),
        F.max("hi").alias("last_posted"))


def quality_by_app(feed: DataFrame, apps: DataFrame, lang: str = feed_ops.DEFAULT_LANG,
                   country: str = feed_ops.DEFAULT_COUNTRY) -> DataFrame:
    """How many records of each registered app survive each cleaning stage.

    Three aggregation levels, each combining map-side: replays collapse per
    ingest_id, ingest_ids collapse per review key (within the app), then
    everything sums per app.
    """
    registry = bounded_broadcast(apps.select("app_id", "bank"))
    records = feed.select("app_id", "ingest_id", "lang", "country", "content", "score",
                          "posted_at").join(registry, "app_id", "inner")
    in_locale = (F.col("lang") == lang) & (F.col("country") == country)
    per_id = (records.withColumn("in_locale", F.coalesce(in_locale, F.lit(False)))
              .groupBy("app_id", "bank", "ingest_id", "in_locale", "content", "score", "posted_at")
              .agg(F.count(F.lit(1)).alias("n")))
    per_key = per_id.groupBy("app_id", "bank", "in_locale", "content", "score", "posted_at").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("ids"))
    incomplete = F.col("content").isNull() | F.col("score").isNull() | F.col("posted_at").isNull()
    loc = F.col("in_locale")
    summary = per_key.groupBy("app_id", "bank").agg(
        F.sum("n").alias("landed"),
        F.sum("ids").alias("ids"),
        F.sum(F.when(~loc, F.col("ids")).otherwise(0)).alias("off_locale"),
        F.sum(F.when(loc, F.col("ids")).otherwise(0)).alias("locale_ids"),
        F.count_if(loc).alias("keys"),
        F.count_if(loc & incomplete).alias("incomplete"),
        F.count_if(loc & ~incomplete & is_blank(F.col("content"))).alias("blank"))
    return summary.select(
        "app_id", "bank",
        F.col("landed").cast("bigint"),
        (F.col("landed") - F.col("ids")).cast("bigint").alias("replays"),
        F.col("off_locale").cast("bigint"),
        (F.col("locale_ids") - F.col("keys")).cast("bigint").alias("duplicates"),
        F.col("incomplete").cast("bigint"),
        (F.col("keys") - F.col("incomplete")).cast("bigint").alias("kept"),
        F.col("blank").cast("bigint"))


def reviews_per_bank(clean: DataFrame, apps: DataFrame,
                     target: int = REVIEWS_PER_BANK_TARGET) -> DataFrame:
    """Clean reviews per registered bank code, against a minimum per bank."""
    banks = bounded_broadcast(apps.select("bank").distinct())
    counts = clean.groupBy("bank").agg(F.count(F.lit(1)).alias("reviews"))
    return (banks.join(counts, "bank", "left")
            .select("bank", F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"))
            .withColumn("target_met", F.col("reviews") >= F.lit(target)))


def approx_reviews_by_bank(feed: DataFrame, apps: DataFrame, rsd: float = SKETCH_RSD,
                           **options) -> DataFrame:
    """Estimated distinct clean reviews per bank from HyperLogLog++ sketches.

    No deduplication shuffle: each task folds its rows into one small sketch
    per bank, and only the sketches move.
    """
    tagged = feed_ops.drop_incomplete(feed_ops.tagged_feed(feed, apps, **options))
    return tagged.groupBy("bank").agg(
        F.approx_count_distinct(F.struct("review", "rating", "date"), rsd)
        .cast("double").alias("reviews_estimate"))
