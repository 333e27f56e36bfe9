"""Enrichment: sentiment scoring, text cleaning, n-gram vocabularies and theme tagging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from reviewlens import schemas
from reviewlens.functions import star_classifier
from reviewlens.functions.context_lemmas import context_clean_text
from reviewlens.functions.sentiment import LexiconBackend, ModelBackend
from reviewlens.functions.tagger import fit_tagger, tagged_clean_text
from reviewlens.operators import effects, feed, insights, sentiment, terms, themes, topics
from reviewlens.plans.common import clean_table, dictionary, rules, tables
from reviewlens.session import scratch_path, stage_table
from reviewlens.sources.csv import read_csv, write_csv, write_renamed_csv

# Themes of every row when the text-cleaning tables cannot be read and placeholders are on.
THEMES_FAILED = "NLP_FAILED"
# Column of the staged enriched rows that keeps the cleaned review text.
CLEANED = "cleaned_review"
# Word forms that cleaning looks up inside the plan; larger dictionaries are joined.
MAX_FORMS_IN_PLAN = 5_000


def score_sentiment(spark: SparkSession, root: str,
                    backend: LexiconBackend | ModelBackend | None = None,
                    placeholders: bool = False) -> DataFrame:
    """Label every landed review, by default with the classifier fitted on the star-rated ones."""
    return sentiment.score_feed(tables(spark, root).review_feed, backend or star_backend(spark, root),
                                placeholders)


def star_backend(spark: SparkSession, root: str) -> ModelBackend:
    """Fit the star classifier on all rated reviews, save it in the shared folder and load it."""
    path = scratch_path(spark, "star-classifier")
    counts = star_classifier.count_examples(star_classifier.examples(tables(spark, root).review_feed))
    star_classifier.save(spark, star_classifier.weights(counts.sum(axis=0)), path)
    return star_classifier.load(spark, path)


def train_sentiment_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fit, save and test the star classifier; returns labels of reviews it had not seen.

    The share of reviews whose label agrees between the saved classifier and
    the held-out ones is written beside the model.
    """
    rows = stage_table(star_classifier.examples(tables(spark, root).review_feed), "star-examples")
    counts = star_classifier.count_examples(rows)
    path = scratch_path(spark, "star-classifier")
    star_classifier.save(spark, star_classifier.weights(counts.sum(axis=0)), f"{path}/model")
    tested = stage_table(star_classifier.held_out_labels(rows, counts), "star-labels")
    again = sentiment.score_texts(rows.select("ingest_id", "content"), "content",
                                  star_classifier.load(spark, f"{path}/model"))
    again.select("ingest_id", F.col("sentiment_label").alias("saved")).join(tested, "ingest_id").agg(
        F.avg((F.col("saved") == F.col("sentiment_label")).cast("int")).alias("agreement"),
        F.avg((F.col("stars_label") == F.col("sentiment_label")).cast("int")).alias("accuracy")) \
        .write.parquet(f"{path}/report")
    return tested


def score_sentiment_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Share of stored reviews whose label fits their stars: as stored, by word lists, and by the classifier."""
    return sentiment.agreement(tables(spark, root).review_facts,
                               {"lexicon": LexiconBackend(), "trained": star_backend(spark, root)})


def sentiment_coverage(spark: SparkSession, root: str) -> DataFrame:
    return sentiment.sentiment_coverage(tables(spark, root).review_handoff)


def mean_sentiment_by_bank_rating(spark: SparkSession, root: str) -> DataFrame:
    return sentiment.mean_sentiment_by_bank_rating(tables(spark, root).review_handoff)


def clean_review_text(spark: SparkSession, root: str, max_forms: int = MAX_FORMS_IN_PLAN) -> DataFrame:
    """Cleaned text of each distinct landed record; a dictionary of over ``max_forms`` forms is joined."""
    t = tables(spark, root)
    if t.lemma_forms.limit(max_forms + 1).count() > max_forms:
        return terms.clean_text_by_join(terms.distinct_records(t.review_feed, "content"), "content",
                                        t.stop_words, t.lemma_forms)
    return terms.clean_review_text(t.review_feed, dictionary(spark, root))


def lemmatize_by_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned text of each distinct landed record, base forms chosen by the words beside each word."""
    records = terms.distinct_records(tables(spark, root).review_feed, "content")
    return records.select("ingest_id", context_clean_text(F.col("content"), dictionary(spark, root))
                          .alias("clean_review"))


def lemmatize_in_context(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned text of each distinct landed record, base forms chosen by a tagger fitted on annotated sentences."""
    t = tables(spark, root)
    clean = tagged_clean_text(F.col("content"), dictionary(spark, root), fit_tagger(t.annotated_sentences))
    return terms.distinct_records(t.review_feed, "content").select("ingest_id", clean.alias("clean_review"))


def review_ngrams(spark: SparkSession, root: str) -> DataFrame:
    return terms.review_ngrams(clean_review_text(spark, root))


def clean_documents(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of the clean table with cleaned text, empty clean texts left out."""
    return terms.documents(clean_table(spark, root), dictionary(spark, root), "review", keep)


def tfidf_vocabulary(spark: SparkSession, root: str, min_df: int = terms.DEFAULT_MIN_DF) -> DataFrame:
    return terms.tfidf_vocabulary(clean_documents(spark, root), min_df)


def vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    return terms.vocabulary_size(clean_documents(spark, root))


def tfidf_vocabulary_by_bank(spark: SparkSession, root: str) -> DataFrame:
    return terms.tfidf_vocabulary_by_group(clean_documents(spark, root, ("bank",)), "bank")


def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    return terms.approx_vocabulary_size(clean_documents(spark, root))


def approx_frequent_terms(spark: SparkSession, root: str) -> DataFrame:
    return terms.frequent_terms(clean_documents(spark, root))


def assign_review_themes(spark: SparkSession, root: str) -> DataFrame:
    records = terms.distinct_records(tables(spark, root).review_feed, "content")
    return themes.assign_themes(records, "content", rules(spark, root),
                                dictionary(spark, root), ["ingest_id"])


def theme_rating_effects(spark: SparkSession, root: str) -> DataFrame:
    """Stars that each theme adds or costs in the clean reviews, other themes accounted for."""
    theme_rules = rules(spark, root)
    tagged = themes.assign_themes(clean_table(spark, root), "review", theme_rules, dictionary(spark, root), ["rating"])
    return effects.theme_rating_effects(tagged, theme_rules.fallback)


def discover_review_topics(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Topics among the clean reviews that no theme rule catches, to find themes the rules lack.

    Each topic's size and heaviest terms are written beside the working tables.
    """
    t, theme_rules = tables(spark, root), rules(spark, root)
    complete = feed.drop_incomplete(feed.dedupe_feed_records(t.review_feed, t.bank_apps),
                                    ["content", "score", "posted_at"])
    tagged = stage_table(themes.assign_themes(complete, "content", theme_rules, dictionary(spark, root),
                                              ["ingest_id"], "clean"), "topic-texts")
    untagged = tagged.where(F.col("identified_themes") == theme_rules.fallback)
    vectors = topics.review_vectors(terms.review_ngrams(untagged, clean_col="clean"), terms.tfidf_vocabulary(tagged))
    reviews, found = topics.discover_topics(vectors, k)
    found.write.parquet(scratch_path(spark, "review-topics"))
    return reviews


def theme_keyword_hits(spark: SparkSession, root: str) -> DataFrame:
    from reviewlens.functions.text import clean_text
    docs = clean_table(spark, root).select(
        clean_text(F.col("review"), dictionary(spark, root)).alias("clean"))
    return themes.keyword_hits(docs, rules(spark, root))


def feed_drivers_pain_points(spark: SparkSession, root: str,
                             k: int = insights.TOP_THEMES) -> DataFrame:
    """Each bank's top driver and pain-point themes, straight from the landed feed."""
    tagged = themes.assign_themes(clean_table(spark, root), "review", rules(spark, root),
                                  dictionary(spark, root), ["bank", "rating"])
    rows = tagged.select("bank", F.explode_outer("themes").alias("theme"),
                         themes.rating_class(F.col("rating")).alias("theme_type"))
    return insights.top_themes_by_class(rows, "bank", k)


def enriched_reviews(spark: SparkSession, clean: DataFrame, root: str,
                     backend: LexiconBackend | ModelBackend | None = None,
                     placeholders: bool = False, clean_col: str | None = None) -> DataFrame:
    """Clean rows (as read back from CSV) with sentiment and themes; source dropped.

    ``clean_col`` also keeps the cleaned review text under that name.

    If the cleaning dictionary or theme rules cannot be read, the job fails,
    unless placeholders are requested: then every row's themes are
    NLP_FAILED, as the sentiment placeholders are FAILED.
    """
    scored = sentiment.score_texts(clean, "review", backend or star_backend(spark, root), placeholders)
    keep = ["review", "bank", "rating", "date", "sentiment_label", "sentiment_score"]
    try:
        theme_rules, cleaning = rules(spark, root), dictionary(spark, root)
    except (AnalysisException, ValueError):
        if not placeholders:
            raise
        return scored.select(*keep, F.lit(THEMES_FAILED).alias("identified_themes"))
    tagged = themes.assign_themes(scored, "review", theme_rules, cleaning, keep, clean_col)
    extra = [clean_col] if clean_col else []
    return tagged.select("review", "bank", "rating", "date", "sentiment_label",
                         "sentiment_score", "identified_themes", *extra)


def enrich_reviews(spark: SparkSession, root: str,
                   backend: LexiconBackend | ModelBackend | None = None,
                   placeholders: bool = False) -> DataFrame:
    """The enrichment job; returns the enriched table as written to CSV and read back."""
    out = run_enrich_job(spark, root, scratch_path(spark, "enrich"), backend, placeholders)
    return read_csv(spark, out["enriched_path"], schemas.ENRICHED_REVIEWS)


def run_enrich_job(spark: SparkSession, root: str, work_dir: str,
                   backend: LexiconBackend | ModelBackend | None = None,
                   placeholders: bool = False) -> dict:
    """Clean CSV -> enriched CSV, with coverage, mean sentiment and vocabulary reports.

    The scored rows are written once, as Parquet, before the reports read
    them, so the classifier runs once per row however many reports follow.
    """
    clean_csv = f"{work_dir}/clean_csv"
    write_csv(clean_table(spark, root), clean_csv)
    clean = read_csv(spark, clean_csv, schemas.CLEAN_REVIEWS)
    enriched_parquet = f"{work_dir}/enriched_parquet"
    enriched_reviews(spark, clean, root, backend, placeholders, clean_col=CLEANED) \
        .write.mode("errorifexists").parquet(enriched_parquet)
    enriched = spark.read.schema(schemas.ENRICHED_REVIEWS).parquet(enriched_parquet)
    enriched_path = f"{work_dir}/enriched_csv"
    write_renamed_csv(enriched, enriched_path, schemas.ENRICHED_CSV_HEADER)
    coverage = sentiment.sentiment_coverage(enriched).first().asDict()
    means = sentiment.mean_sentiment_by_bank_rating(
        enriched.withColumn("rating", F.col("rating").cast("string"))
        .withColumn("sentiment_score", F.col("sentiment_score").cast("string")))
    means_path = f"{work_dir}/mean_sentiment"
    means.write.mode("errorifexists").parquet(means_path)
    stored = spark.read.parquet(enriched_parquet)
    size = None
    if CLEANED in stored.columns:
        # The vocabulary reuses the text cleaned for the themes.
        docs = stored.select(F.col(CLEANED).alias("clean")).where(F.col("clean") != "")
        size = terms.vocabulary_size(docs).first().asDict()
    for name, report in (("coverage", coverage), ("vocabulary", size)):
        if report:
            spark.createDataFrame([report]).coalesce(1).write.parquet(f"{work_dir}/{name}")
    return {"enriched_path": enriched_path, "coverage": coverage, "mean_sentiment_path": means_path,
            "vocabulary": size}
