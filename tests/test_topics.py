"""Topics: settled, numbered by size, none empty, on small vectors and on whole tables."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from reviewlens.operators.topics import discover_topics, review_vectors
from reviewlens.plans import enrich

ENTRY = "ingest_id long, vector array<struct<term:string, weight:double>>"


def _check(vectors, reviews, k):
    """Compare the topics with centres and cosines worked out in plain Python."""
    vectors = {r.ingest_id: {e.term: e.weight for e in r.vector} for r in vectors}
    assert sorted(r.ingest_id for r in reviews) == sorted(vectors)
    sizes = Counter(r.topic for r in reviews)
    distinct = len({tuple(sorted(v.items())) for v in vectors.values()})
    assert sorted(sizes) == list(range(1, min(k, distinct) + 1))
    assert [sizes[t] for t in sorted(sizes)] == sorted(sizes.values(), reverse=True)
    centres = defaultdict(lambda: defaultdict(float))
    for r in reviews:
        for term, weight in vectors[r.ingest_id].items():
            centres[r.topic][term] += weight
    length = {t: math.hypot(*c.values()) for t, c in centres.items()}
    settled = 0
    for r in reviews:
        alike = {t: sum(w * c.get(term, 0) for term, w in vectors[r.ingest_id].items()) / length[t]
                 for t, c in centres.items()}
        assert math.isclose(alike[r.topic], r.similarity, abs_tol=1e-6)
        settled += alike[r.topic] >= max(alike.values()) - 1e-9
    assert settled >= 0.99 * len(reviews)


def test_topics_of_stored_reviews(spark, small):
    reviews = enrich.discover_review_topics(spark, small, k=4).collect()
    cleaned = enrich.review_ngrams(spark, small).where(F.col("ingest_id").isin([r.ingest_id for r in reviews]))
    _check(review_vectors(cleaned, enrich.tfidf_vocabulary(spark, small)).collect(), reviews, 4)


def test_repeated_and_few_vectors(spark):
    one, other = [("a", 1.0)], [("b", 0.6), ("c", 0.8)]
    vectors = spark.createDataFrame([(i, one if i % 3 else other) for i in range(30)], ENTRY)
    reviews, topics = discover_topics(vectors, 5)
    _check(vectors.collect(), reviews.collect(), 5)
    assert [tuple(r) for r in topics.orderBy("topic").collect()] == [(1, 20, ["a"]), (2, 10, ["c", "b"])]


def test_no_reviews(spark):
    reviews, topics = discover_topics(spark.createDataFrame([], ENTRY), 3)
    assert reviews.columns == ["ingest_id", "topic", "similarity"]
    assert reviews.count() == topics.count() == 0


def test_scaled_copies_have_one_vector(spark):
    terms = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, "a", 3), (2, "b", 6), (3, "new", 1)],
                                  "ingest_id long, term string, occurrences int")
    vocabulary = spark.createDataFrame([("a", 1.7), ("b", 1.1)], "term string, idf double")
    rows = review_vectors(terms, vocabulary).collect()
    assert len(rows) == 2 and rows[0].vector == rows[1].vector
