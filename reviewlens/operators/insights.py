"""Report operators over the joined review view: per-bank ratings, theme
drivers and pain points, sentiment shares, chart tables and trends.

Every report is one aggregation (partial aggregation map-side) over the
view or its exploded themes; rankings are windows partitioned by bank over
already aggregated rows, so no window runs over raw review rows unpartitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.dims import bounded_broadcast
from reviewlens.operators.ordering import global_rank, ordered_positions
from reviewlens.operators.themes import DRIVER, NEUTRAL, PAIN_POINT

UNSCORED = "UNSCORED"
TOP_THEMES = 3
TOP_IMPACT = 10
NEUTRAL_SCORE = 0.5
UNDATED_KEY = 1 << 62
# Stored scores have four decimal places; sums of them stay exact in this type.
SCORE_SUM_TYPE = "decimal(20,4)"


def review_view(facts: DataFrame, directory: DataFrame) -> DataFrame:
    """Facts inner-joined to bank names; the dimension side is broadcast when small."""
    banks = bounded_broadcast(directory.select(F.col("bank_id").cast("int").alias("bank_id"),
                                               "bank_name"))
    joined = facts.join(banks, "bank_id", "inner")
    return joined.select("review_id", "bank_name", "rating", "review_text", "sentiment_label",
                         F.col("sentiment_score").cast("double").alias("sentiment_score"),
                         "identified_themes", "review_date")


def month_of(date_col: str = "review_date"):
    return F.date_format(F.col(date_col), "yyyy-MM")


def reviews_by_date(view: DataFrame) -> DataFrame:
    """Position of each review in ascending date order, undated reviews last.

    Within a date, reviews take positions in review_id order. Positions come
    from range counts rather than a global sort (see ``ordered_positions``).
    """
    # Day number of the date; undated rows get a key after every real date.
    day = F.coalesce(F.unix_date(F.col("review_date")).cast("bigint"), F.lit(UNDATED_KEY))
    positioned = ordered_positions(view, day, "review_id")
    return positioned.select("position", "review_id", "bank_name", "review_date", "rating")


def fetch_by_date(view: DataFrame) -> DataFrame:
    """The joined reviews sorted by date, undated last, for readers that want rows in order.

    A distributed range-partitioned sort; aggregate reports never need it.
    """
    return view.orderBy(F.col("review_date").asc_nulls_last(), F.col("review_id"))


def banks_with_reviews(view: DataFrame) -> DataFrame:
    return view.select("bank_name").distinct()


def theme_mentions_by_bank(exploded: DataFrame) -> DataFrame:
    return (exploded.groupBy("bank_name", "theme_type", "theme")
            .agg(F.count(F.lit(1)).cast("bigint").alias("mentions")))


def avg_rating_by_bank(view: DataFrame) -> DataFrame:
    """Mean rating per bank ranked highest first (ties by name).

    The ranking window sees one row per bank, a dimension-sized table.
    """
    per_bank = view.groupBy("bank_name").agg(F.count(F.lit(1)).cast("bigint").alias("reviews"),
                                             F.avg("rating").cast("double").alias("avg_rating"))
    order = Window.orderBy(F.col("avg_rating").desc(), F.col("bank_name").asc())
    return per_bank.withColumn("rank", F.row_number().over(order).cast("int"))


def best_worst_bank(view: DataFrame) -> DataFrame:
    """Highest and lowest mean rating; ties by name, the worst being the last name."""
    per_bank = view.groupBy("bank_name").agg(F.avg("rating").alias("avg_rating"))
    return per_bank.agg(
        F.min(F.struct(-F.col("avg_rating"), F.col("bank_name"))).alias("best"),
        F.max(F.struct(-F.col("avg_rating"), F.col("bank_name"))).alias("worst")).select(
        F.col("best.bank_name").alias("best_bank"), F.col("worst.bank_name").alias("worst_bank"))


def _label_groups(view: DataFrame) -> DataFrame:
    label = F.coalesce(F.col("sentiment_label"), F.lit(UNSCORED)).alias("sentiment_label")
    return view.groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("reviews"))


def sentiment_counts(view: DataFrame) -> DataFrame:
    """Reviews per label, largest first, ties by label.

    Labels are free text in stored data, so the label table is ranked with a
    range-partitioned numbering rather than one window over all labels.
    """
    order = [F.col("reviews").desc(), F.col("sentiment_label").asc()]
    return global_rank(_label_groups(view), order).select("sentiment_label", "reviews", F.col("rank").cast("int"))


def sentiment_share(view: DataFrame) -> DataFrame:
    """Percentage of reviews per label, half-even to 2 places; null labels are UNSCORED."""
    groups = _label_groups(view)
    total = groups.agg(F.sum("reviews").alias("_total")).withColumn("_all", F.lit(0))
    # The one-row total joins every label group on a constant key.
    joined = groups.withColumn("_all", F.lit(0)).join(total, "_all", "inner")
    pct = F.bround(F.col("reviews") * F.lit(100.0) / F.col("_total"), 2)
    return joined.select("sentiment_label", pct.alias("pct"))


def rating_distribution(view: DataFrame) -> DataFrame:
    return view.groupBy("rating", "bank_name").agg(F.count(F.lit(1)).cast("bigint").alias("reviews"))


def theme_impact(exploded: DataFrame) -> DataFrame:
    typed = F.col("theme_type")
    counts = exploded.groupBy("theme").agg(
        F.count_if(typed == DRIVER).cast("bigint").alias("driver"),
        F.count_if(typed == PAIN_POINT).cast("bigint").alias("pain_point"),
        F.count_if(typed == NEUTRAL).cast("bigint").alias("neutral"))
    return counts.withColumn("total_impact", (F.col("driver") + F.col("pain_point")).cast("bigint"))


def top_impact_themes(exploded: DataFrame, k: int = TOP_IMPACT) -> DataFrame:
    """The ``k`` themes with the most driver plus pain-point mentions, ranked.

    A distributed top-k (each partition keeps its best ``k``) picks the rows
    first, so only ``k`` rows reach the ranking window, however many distinct
    themes the stored text holds.
    """
    keys = [F.col("total_impact").desc(), F.col("theme").asc()]
    best = theme_impact(exploded).orderBy(*keys).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*keys)))
    return ranked.select(F.col("rank").cast("int"), "theme", "driver", "pain_point",
                         "total_impact")


def monthly_rating_trend(view: DataFrame) -> DataFrame:
    dated = view.where(F.col("review_date").isNotNull())
    return dated.groupBy(month_of().alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.avg("rating").cast("double").alias("avg_rating"))


def monthly_rating_trend_by_bank(view: DataFrame) -> DataFrame:
    dated = view.where(F.col("review_date").isNotNull())
    return dated.groupBy("bank_name", month_of().alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.avg("rating").cast("double").alias("avg_rating"))


def rating_axis_range(view: DataFrame) -> DataFrame:
    return view.agg((F.min("rating") - F.lit(0.5)).cast("double").alias("y_min"),
                    (F.max("rating") + F.lit(0.5)).cast("double").alias("y_max"))


def top_themes(exploded: DataFrame, theme_type: str, k: int = TOP_THEMES,
               group: str = "bank_name") -> DataFrame:
    """Per ``group``, the ``k`` most mentioned themes of one rating class."""
    counts = (exploded.where(F.col("theme_type") == theme_type).groupBy(group, "theme")
              .agg(F.count(F.lit(1)).cast("bigint").alias("mentions")))
    order = Window.partitionBy(group).orderBy(F.col("mentions").desc(), F.col("theme").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(group, F.col("rank").cast("int"), "theme", "mentions")


def exact_mean_score(counted: Column) -> Column:
    """Mean of the counted four-place scores: exact decimal sum, one final division.

    Scores are stored with four decimal places, so the double-to-decimal cast
    is exact and the sum does not depend on row order.
    """
    score = F.when(counted, F.col("sentiment_score").cast(SCORE_SUM_TYPE))
    return F.try_divide(F.sum(score).cast("double"), F.count(score).cast("double"))


def top_themes_by_class(rows: DataFrame, group: str, k: int = TOP_THEMES,
                        classes: tuple[str, ...] = (DRIVER, PAIN_POINT)) -> DataFrame:
    """Per ``group`` and rating class, the ``k`` most mentioned themes.

    One aggregation counts every class at once and one window ranks within
    (group, class), so the input is read once for all classes.
    """
    counts = (rows.where(F.col("theme_type").isin(list(classes)))
              .groupBy(group, "theme_type", "theme")
              .agg(F.count(F.lit(1)).cast("bigint").alias("mentions")))
    order = Window.partitionBy(group, "theme_type").orderBy(F.col("mentions").desc(),
                                                            F.col("theme").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(group, "theme_type", F.col("rank").cast("int"), "theme", "mentions")


def bank_monthly_scorecard(view: DataFrame) -> DataFrame:
    dated = view.where(F.col("review_date").isNotNull())
    score = F.col("sentiment_score")
    counted = score.isNotNull() & (score != F.lit(NEUTRAL_SCORE))
    return dated.groupBy("bank_name", month_of().alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.avg("rating").cast("double").alias("avg_rating"),
        (F.count_if(F.col("rating") <= 2) / F.count(F.lit(1))).cast("double")
        .alias("pain_point_share"),
        F.count_if(counted).cast("bigint").alias("scored"),
        exact_mean_score(counted).alias("mean_sentiment"))


def monthly_theme_mentions(exploded: DataFrame) -> DataFrame:
    dated = exploded.where(F.col("review_date").isNotNull())
    return dated.groupBy(month_of().alias("month"), "theme", "theme_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("mentions"))


def theme_sentiment_profile(exploded: DataFrame) -> DataFrame:
    score = F.col("sentiment_score")
    counted = score.isNotNull() & (score != F.lit(NEUTRAL_SCORE))
    label = F.col("sentiment_label")
    return exploded.groupBy("theme").agg(
        F.count(F.lit(1)).cast("bigint").alias("mentions"),
        F.avg("rating").cast("double").alias("avg_rating"),
        F.count_if(counted).cast("bigint").alias("scored"),
        exact_mean_score(counted).alias("mean_sentiment"),
        F.count_if(label == "POSITIVE").cast("bigint").alias("positive"),
        F.count_if(label == "NEGATIVE").cast("bigint").alias("negative"))


def rating_sentiment_mismatch(view: DataFrame) -> DataFrame:
    label = F.col("sentiment_label")
    per_bank = view.groupBy("bank_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.count_if((F.col("rating") >= 4) & (label == "NEGATIVE")).cast("bigint")
        .alias("high_negative"),
        F.count_if((F.col("rating") <= 2) & (label == "POSITIVE")).cast("bigint")
        .alias("low_positive"))
    return per_bank.withColumn(
        "mismatch_share",
        ((F.col("high_negative") + F.col("low_positive")) / F.col("reviews")).cast("double"))


def approx_sentiment_quartiles(view: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per-bank quartiles from Greenwald-Khanna sketches (rank error about n / accuracy)."""
    scored = view.where(F.col("sentiment_score").isNotNull())
    q = F.percentile_approx("sentiment_score", [0.25, 0.5, 0.75], accuracy)
    per_bank = scored.groupBy("bank_name").agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                               q.alias("q"))
    return per_bank.select("bank_name", "n", F.col("q")[0].cast("double").alias("q1"),
                           F.col("q")[1].cast("double").alias("median"),
                           F.col("q")[2].cast("double").alias("q3"))


def bank_insights(view: DataFrame, exploded: DataFrame, k: int = TOP_THEMES) -> DataFrame:
    """Per bank: ranked driver and pain-point theme lists and the mean rating."""
    ratings = view.groupBy("bank_name").agg(F.avg("rating").cast("double").alias("avg_rating"))

    def ranked_list(theme_type: str, name: str) -> DataFrame:
        top = top_themes(exploded, theme_type, k)
        return top.groupBy("bank_name").agg(
            F.transform(F.sort_array(F.collect_list(F.struct("rank", "theme"))),
                        lambda entry: entry["theme"]).alias(name))

    empty = F.array().cast("array<string>")
    return (ratings.join(ranked_list(DRIVER, "drivers"), "bank_name", "left")
            .join(ranked_list(PAIN_POINT, "pain_points"), "bank_name", "left")
            .select("bank_name", F.coalesce("drivers", empty).alias("drivers"),
                    F.coalesce("pain_points", empty).alias("pain_points"), "avg_rating"))
