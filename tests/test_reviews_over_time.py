"""Edited, re-fetched and foreign-language reviews, on rows made up for these tests."""

import datetime as dt

import pytest

from reviewlens.operators import engagement, versions

DAY = lambda d, h=0: dt.datetime(2024, 1, d, h)


@pytest.fixture(scope="module")
def tables(spark):
    rows = [  # ingest_id, review_key, app_id, lang, score, thumbs_up, posted, replied
        (1, "a", "x", "en", 1, 5, DAY(1), DAY(2)),
        (2, "a", "x", "en", 1, 5, DAY(1), DAY(2)),   # fetched again
        (3, "a", "x", "en", 4, 7, DAY(3), None),     # edited after the reply
        (4, "b", "x", "fr", 2, 9, DAY(3), None),
        (5, "b", "x", "fr", None, 9, DAY(4), None),  # edited, without stars
        (6, "c", "x", "en", 5, 1, DAY(4), DAY(4, 6)),
        (7, "c", "x", "en", 3, 1, DAY(4, 2), DAY(4, 6)),  # edited before the reply
        (8, "d", "unknown", "en", 5, 1, DAY(4), None)]
    feed = spark.createDataFrame(
        [(i, k, a, g, "et", f"text {k}", s, t, "1.0", p, None if r is None else "thanks", r)
         for i, k, a, g, s, t, p, r in rows],
        "ingest_id bigint, review_key string, app_id string, lang string, country string, content string, "
        "score int, thumbs_up int, app_version string, posted_at timestamp_ntz, reply_content string, "
        "replied_at timestamp_ntz")
    return feed, spark.createDataFrame([("x", "B", "X")], "app_id string, bank string, app_title string")


def test_rating_history_counts_latest_versions(tables):
    got = [(r.day.day, r.reviews, r.avg_rating) for r in versions.app_rating_history(*tables).orderBy("day").collect()]
    assert got == [(1, 1, 1.0), (3, 2, 3.0), (4, 2, 3.5)]


def test_edits_after_and_without_reply(tables):
    got = {r.replied: (r.edits, r.raised, r.lowered, r.mean_change)
           for r in versions.rating_change_after_reply(*tables).collect()}
    assert got == {True: (1, 1, 0, 3.0), False: (1, 0, 1, -2.0)}


def test_engagement_counts_each_review_once(tables):
    rate = engagement.reply_rate_by_bank(*tables).first()
    assert (rate.reviews, rate.replied, rate.mean_reply_hours) == (3, 1, 4.0)
    helpful = engagement.most_helpful_reviews(*tables).orderBy("rank").collect()
    assert [(r.ingest_id, r.thumbs_up) for r in helpful] == [(5, 9), (3, 7), (7, 1)]
    assert [(r.reviews, r.avg_score) for r in engagement.rating_by_app_version(*tables).collect()] == [(2, 3.5)]
