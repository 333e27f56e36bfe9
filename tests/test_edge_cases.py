"""Hand-worked edge cases for cleaning, TF-IDF, loading and insights.

All rows here are made up for the tests.
"""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reviewlens import schemas
from reviewlens.functions.text import CleaningDictionary
from reviewlens.operators import feed as feed_ops
from reviewlens.operators import insights, quality, terms, themes

T = datetime.datetime
APPS = [("app.one", "ONE", "One"), ("app.two", "TWO", "Two"), ("app.three", "THR", "Three")]
FEED = [  # ingest_id, app, content, score, posted_at
    (1, "app.one", "Great app", 5, T(2024, 1, 5, 9)),
    (2, "app.one", "Great app", 5, T(2024, 1, 5, 9)),
    (3, "app.one", "Great app", 5, T(2024, 1, 5, 18)),
    (4, "app.two", "Great app", 5, T(2024, 1, 5, 9)),
    (5, "app.two", None, 1, T(2024, 2, 1, 8)),
    (6, "app.two", None, 1, T(2024, 2, 1, 8)),
    (7, "app.three", "Slow", None, T(2024, 2, 2, 8)),
    (8, "app.three", "Slow", 2, None),
    (9, "app.three", "  ", 3, T(2024, 4, 1, 10)),
    (10, "app.three", 'Bad "UI",\nslow', 1, T(2024, 4, 2, 10)),
]


@pytest.fixture()
def feed(spark):
    rows = [(i, f"k{i}", app, "en", "et", None, text, score, 0, None, ts, ts, None, None)
            for i, app, text, score, ts in FEED]
    return spark.createDataFrame(rows, schemas.REVIEW_FEED)


@pytest.fixture()
def apps(spark):
    return spark.createDataFrame(APPS, schemas.BANK_APPS)


def test_cleaning_dedupes_on_full_time_then_drops_incomplete(feed, apps):
    deduped = feed_ops.deduped_feed(feed, apps)
    assert deduped.count() == 8
    missing = quality.feed_missing_cells(feed, apps).first()
    assert (missing.missing_cells, missing.total_cells) == (3, 40)
    assert missing.missing_pct == pytest.approx(7.5) and missing.target_met is False
    clean = feed_ops.clean_reviews(feed, apps)
    assert clean.count() == 5
    assert clean.where(F.col("review") == "  ").count() == 1


def test_tfidf_on_worked_example(spark):
    texts = ["slow transfer"] * 5 + ["slow app", ""]
    docs = terms.documents(spark.createDataFrame([(t,) for t in texts], "review string"),
                           CleaningDictionary())
    vocab = {r.term: (r.doc_freq, r.idf) for r in terms.tfidf_vocabulary(docs).collect()}
    assert set(vocab) == {"slow", "transfer", "slow transfer"}
    assert vocab["slow"] == (6, pytest.approx(1.0))
    assert vocab["transfer"][0] == 5 and vocab["transfer"][1] == pytest.approx(1.1542, abs=1e-4)
    size = terms.vocabulary_size(docs).first()
    assert (size.documents, size.terms) == (6, 3)


def test_insights_on_worked_example(spark):
    rows = [(1, "A", 5, "UI, Support"), (2, "A", 4, "UI"), (3, "A", 1, "Bugs"),
            (4, "A", 3, "General/Other"), (5, "B", 2, "Bugs, Support"), (6, "B", 0, "Bugs")]
    view = spark.createDataFrame(
        [(i, b, r, "text", None, None, t, None) for i, b, r, t in rows],
        "review_id bigint, bank_name string, rating int, review_text string, "
        "sentiment_label string, sentiment_score double, identified_themes string, "
        "review_date date")
    pieces = themes.explode_themes(view)
    assert pieces.count() == 8
    report = {r.bank_name: (r.drivers, r.pain_points, r.avg_rating)
              for r in insights.bank_insights(view, pieces).collect()}
    assert report == {"A": (["UI", "Support"], ["Bugs"], 3.25),
                      "B": ([], ["Bugs", "Support"], 1.0)}
    best = insights.best_worst_bank(view).first()
    assert (best.best_bank, best.worst_bank) == ("A", "B")
    order = [(r.theme, r.total_impact) for r in
             insights.top_impact_themes(pieces).orderBy("rank").collect()]
    assert order == [("Bugs", 3), ("Support", 2), ("UI", 2), ("General/Other", 0)]
