"""Theme operators: tagging text by ordered keyword rules, splitting stored
theme lists into one row per piece, and classing rows by their rating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.binding import bind
from reviewlens.functions.rules import ThemeRules, join_themes
from reviewlens.functions.strings import strip_ws
from reviewlens.functions.text import CleaningDictionary, clean_text

DRIVER = "Driver"
PAIN_POINT = "Pain Point"
NEUTRAL = "Neutral"
HIGH_RATING = 4
LOW_RATING = 2


def rating_class(rating: Column, high: int = HIGH_RATING, low: int = LOW_RATING) -> Column:
    """Driver for rating >= high, Pain Point for rating <= low, Neutral otherwise."""
    return (F.when(rating >= high, F.lit(DRIVER))
             .when(rating <= low, F.lit(PAIN_POINT))
             .otherwise(F.lit(NEUTRAL)))


def theme_columns(clean: Column, rules: ThemeRules) -> tuple[Column, Column]:
    """(themes array, ', '-joined text) of already cleaned text."""
    themes = bind(clean, lambda c: F.when(c == "", F.array(F.lit(rules.fallback)))
                  .otherwise(rules.themes(c)))
    return themes, join_themes(themes)


def assign_themes(df: DataFrame, text_col: str, rules: ThemeRules,
                  dictionary: CleaningDictionary, keep: list[str],
                  clean_col: str | None = None) -> DataFrame:
    """Clean ``text_col`` and tag it: adds ``themes`` and ``identified_themes``.

    With ``clean_col`` the cleaned text is kept too, for later steps (such as
    the vocabulary) that would otherwise clean the same text again.
    """
    clean = clean_text(F.col(text_col), dictionary)
    cleaned = df.select(*keep, clean.alias("_clean"))
    themes, joined = theme_columns(F.col("_clean"), rules)
    extra = [F.col("_clean").alias(clean_col)] if clean_col else []
    return cleaned.select(*keep, themes.alias("themes"), joined.alias("identified_themes"),
                          *extra)


def split_theme_text(themes: Column) -> Column:
    """Stored ', '-joined themes -> trimmed pieces, empty pieces and repeats kept."""
    return F.transform(F.split(strip_ws(themes), ","), lambda piece: strip_ws(piece))


def explode_themes(view: DataFrame) -> DataFrame:
    """One row per review and theme piece, classed by rating.

    Rows whose themes are null or the text 'nan' (after trimming) take no
    part. ``posexplode`` keeps each piece's place, so a review with a repeated
    theme yields two rows with distinct keys.
    """
    themed = view.where(F.col("identified_themes").isNotNull()
                        & (strip_ws(F.col("identified_themes")) != F.lit("nan")))
    exploded = themed.select(
        "review_id", "bank_name", "rating", "review_date", "sentiment_label", "sentiment_score",
        F.posexplode(split_theme_text(F.col("identified_themes"))).alias("pos", "theme"))
    return exploded.select(
        "review_id", (F.col("pos") + 1).cast("int").alias("piece"), "bank_name", "rating",
        "theme", rating_class(F.col("rating")).alias("theme_type"),
        "review_date", "sentiment_label", "sentiment_score")


def keyword_hits(clean_docs: DataFrame, rules: ThemeRules, clean_col: str = "clean") -> DataFrame:
    """Documents whose clean text contains each rule keyword.

    One aggregation pass computes a ``count_if`` per (rule, keyword); the
    wide result row is then unpivoted. Partial aggregation runs map-side, so
    only one small row per task is shuffled.
    """
    entries = [(rule.position, rule.theme, keyword)
               for rule in rules.rules for keyword in dict.fromkeys(rule.keywords)]
    schema = "position bigint, theme string, keyword string, reviews bigint"
    if not entries:
        return clean_docs.sparkSession.createDataFrame([], schema)
    clean = F.col(clean_col)
    counts = clean_docs.agg(*[F.count_if(clean.contains(keyword)).alias(f"k{i}")
                              for i, (_, _, keyword) in enumerate(entries)])
    rows = F.array(*[F.struct(F.lit(position).cast("bigint").alias("position"),
                              F.lit(theme).alias("theme"), F.lit(keyword).alias("keyword"),
                              F.col(f"k{i}").cast("bigint").alias("reviews"))
                     for i, (position, theme, keyword) in enumerate(entries)])
    return counts.select(F.inline(rows))
