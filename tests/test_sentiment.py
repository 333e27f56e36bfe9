"""Sentiment scoring: backends, fallbacks and laws."""

import pytest
from pyspark.sql import functions as F

from reviewlens.functions.sentiment import (FAILED, NEGATIVE, POSITIVE, UNCERTAIN, LexiconBackend,
                                            ModelBackend, ModelLoadError)
from reviewlens.operators import sentiment
from reviewlens.plans import enrich


def stub_loader():
    """A made-up classifier: POSITIVE when the text holds 'good', fails on 'boom'."""
    def classify(texts):
        out = []
        for t in texts:
            if "boom" in t:
                raise RuntimeError("row failure")
            out.append((POSITIVE, 0.9) if "good" in t else (NEGATIVE, 0.8))
        return out
    return classify


def broken_loader():
    raise OSError("weights missing")


TEXTS = ["good app", "bad app", "boom", None, "   ", "", "good but boom"]


def _scores(spark, backend, placeholders=False, partitions=2):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, text string")
    scored = sentiment.score_texts(df.repartition(partitions), "text", backend, placeholders)
    return {r.id: (r.sentiment_label, r.sentiment_score) for r in scored.collect()}


def test_model_backend_fallbacks(spark):
    got = _scores(spark, ModelBackend(stub_loader, batch_size=3))
    assert got[0] == (POSITIVE, pytest.approx(0.9))
    assert got[1] == (NEGATIVE, pytest.approx(0.2))
    assert got[2] == (UNCERTAIN, 0.5)
    assert got[6] == (UNCERTAIN, 0.5)
    for blank in (3, 4, 5):
        assert got[blank] == (None, None)


def test_result_does_not_depend_on_batching(spark):
    a = _scores(spark, ModelBackend(stub_loader, batch_size=1), partitions=1)
    b = _scores(spark, ModelBackend(stub_loader, batch_size=64), partitions=4)
    assert a == b


def test_load_failure_raises_or_gives_placeholders(spark):
    with pytest.raises(ModelLoadError):
        _scores(spark, ModelBackend(broken_loader))
    got = _scores(spark, ModelBackend(broken_loader), placeholders=True)
    assert set(got.values()) == {(FAILED, 0.5)}


def test_lexicon_laws_on_feed(spark, small):
    scored = enrich.score_sentiment(spark, small, LexiconBackend())
    feed = spark.read.parquet(f"{small}/review_feed.parquet")
    assert scored.count() == feed.select("ingest_id").distinct().count()
    joined = scored.join(feed.dropDuplicates(["ingest_id"]), "ingest_id")
    blank = F.col("content").isNull() | F.col("content").rlike(r"(?U)^\s*$")
    assert joined.where(blank != F.col("sentiment_label").isNull()).count() == 0
    assert joined.where((F.col("sentiment_label") == POSITIVE)
                        & (F.col("sentiment_score") < 0.5)).count() == 0
    assert joined.where((F.col("sentiment_label") == NEGATIVE)
                        & (F.col("sentiment_score") > 0.5)).count() == 0


def test_enrich_job_reports(spark, small, tmp_path):
    out = enrich.run_enrich_job(spark, small, str(tmp_path / "enrich"))
    assert out["coverage"]["total"] > 0
    assert out["vocabulary"]["documents"] > 0
    header = spark.read.option("header", "true").csv(out["enriched_path"]).columns
    assert header == ["review", "bank", "rating", "date", "sentiment_label", "sentiment_score",
                      "identified_theme(s)"]


def test_missing_text_tables_give_theme_placeholders(spark, small, tmp_path):
    import shutil

    from reviewlens import schemas
    from reviewlens.plans import enrich as enrich_plans

    # A copy of the tables folder without the theme rules, made for this test.
    root = tmp_path / "tables"
    root.mkdir()
    for name in ("review_feed", "bank_apps", "stop_words", "lemma_forms"):
        shutil.copy(f"{small}/{name}.parquet", root / f"{name}.parquet")
    clean = spark.createDataFrame([("good app", 5, "2024-01-01", "B", "Google Play")],
                                  schemas.CLEAN_REVIEWS)
    with pytest.raises(Exception):
        enrich_plans.enriched_reviews(spark, clean, str(root)).collect()
    rows = enrich_plans.enriched_reviews(spark, clean, str(root), placeholders=True).collect()
    assert [r.identified_themes for r in rows] == ["NLP_FAILED"]


def test_model_loads_once_per_worker_process(spark, tmp_path):
    import os

    marker = tmp_path / "loads"
    marker.mkdir()

    def counting_loader():
        # Records each load in a file named after the worker process.
        (marker / f"{os.getpid()}-{len(list(marker.iterdir()))}").touch()
        return stub_loader()

    backend = ModelBackend(counting_loader, name="counting")
    df = spark.createDataFrame([(i, "good app") for i in range(400)], "id int, text string")
    sentiment.score_texts(df.repartition(16), "text", backend).collect()
    pids = [p.name.split("-")[0] for p in marker.iterdir()]
    assert len(pids) == len(set(pids))


def _constant(label):
    return lambda: lambda texts: [(label, 0.9)] * len(texts)


def test_two_models_of_one_factory_keep_their_labels(spark):
    df = spark.createDataFrame([("good app",)], "text string")
    labels = [sentiment.score_texts(df, "text", ModelBackend(_constant(x))).first().sentiment_label
              for x in (POSITIVE, NEGATIVE, POSITIVE)]
    assert labels == [POSITIVE, NEGATIVE, POSITIVE]


def test_star_classifier_on_unseen_reviews(spark, medium):
    tested = enrich.train_sentiment_classifier(spark, medium)
    rows = tested.collect()
    assert {r.sentiment_label for r in rows} <= {POSITIVE, NEGATIVE}
    assert all((r.sentiment_score >= 0.5) == (r.sentiment_label == POSITIVE) for r in rows)
    assert sum(r.sentiment_label == r.stars_label for r in rows) >= 0.8 * len(rows)
    shares = {r.backend: r for r in enrich.score_sentiment_agreement(spark, medium).collect()}
    assert set(shares) == {"stored", "lexicon", "trained"} and shares["trained"].agreement >= 0.8
    scored = enrich.score_sentiment(spark, medium)
    assert scored.where("sentiment_label = 'UNCERTAIN'").count() == 0
