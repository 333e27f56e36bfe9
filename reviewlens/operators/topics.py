"""Topics of reviews by their wording: spherical k-means over weighted terms.

Vectors stay rows of terms and centres stay a table with one row per term, so
neither the vocabulary nor the reviews have to fit into one task. Reviews with
the same vector are grouped as one weighted point, which keeps copied texts
from adding work. Each pass is one join on the term and two aggregations.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.session import stage_table

#: Distinct vectors among which the first centres are chosen.
SEED_SAMPLE = 1_000
#: Share of reviews that must be nearest to their own topic's centre.
SETTLED = 0.99


def review_vectors(terms: DataFrame, vocabulary: DataFrame, key: str = "ingest_id") -> DataFrame:
    """(key, vector): occurrences times IDF of each known term, scaled to length 1.

    ``terms`` has one row per review and term, with ``occurrences``. Reviews
    without a term of the vocabulary have no row.
    """
    weighted = terms.join(vocabulary.select("term", "idf"), "term").select(
        key, F.struct("term", (F.col("occurrences") * F.col("idf")).alias("weight")).alias("entry"))
    gathered = weighted.groupBy(key).agg(F.sort_array(F.collect_list("entry")).alias("vector"),
                                         F.sqrt(F.sum(F.col("entry.weight") ** 2)).alias("length"))
    # Rounding makes vectors equal that differ only by their scale.
    return gathered.select(key, F.transform("vector", lambda e: F.struct(
        e["term"].alias("term"), F.round(e["weight"] / F.col("length"), 12).alias("weight"))).alias("vector"))


def _seeds(points: DataFrame, k: int) -> list[dict[str, float]]:
    """Up to ``k`` distinct vectors, likelier the less they resemble those already chosen."""
    sample = [({e.term: e.weight for e in r.vector}, r.reviews)
              for r in points.orderBy("wording").limit(SEED_SAMPLE).collect()]
    draw, seeds, free = random.Random(1), [], [1.0] * len(sample)
    while len(seeds) < min(k, len(sample)):
        at = draw.choices(range(len(sample)), [f * n for f, (_, n) in zip(free, sample, strict=True)])[0]
        seed = sample[at][0]
        seeds.append(seed)
        for i, (vector, _) in enumerate(sample):
            alike = sum(weight * seed.get(term, 0.0) for term, weight in vector.items())
            free[i] = 0.0 if i == at else min(free[i], max(1 - alike, 1e-9))  # never twice, others always possible
    return seeds


def _similarities(points: DataFrame, centres: DataFrame, lengths: list[float]) -> DataFrame:
    """Points with ``alike``, their cosine to every centre, and ``nearest``, the most similar one's number."""
    entries = points.select("wording", F.inline("vector")).join(centres, "term", "left")
    cosine = [F.coalesce(F.sum(F.col("weight") * F.col("centre")[i]), F.lit(0.0)) / F.lit(length or 1.0)
              for i, length in enumerate(lengths)]
    alike = entries.groupBy("wording").agg(F.array(*cosine).alias("alike"))
    nearest = F.array_position("alike", F.array_max("alike")).cast("int") - 1
    return points.join(alike, "wording").withColumn("nearest", nearest)


def _centres(points: DataFrame, k: int) -> DataFrame:
    """(term, centre): the summed weights of each topic's reviews."""
    weight = F.col("weight") * F.col("reviews")
    return points.select("topic", "reviews", F.inline("vector")).groupBy("term").agg(
        F.array(*[F.sum(F.when(F.col("topic") == i, weight).otherwise(0.0)) for i in range(k)]).alias("centre"))


def _per_topic(k: int, value) -> list[Column]:
    return [F.coalesce(F.sum(value(i)), F.lit(0)).alias(f"t{i}") for i in range(k)]


def discover_topics(vectors: DataFrame, k: int = 10, key: str = "ingest_id",
                    top_terms: int = 10) -> tuple[DataFrame, DataFrame]:
    """Group all ``vectors`` into ``k`` topics; returns the reviews and the topics.

    Reviews: (key, topic, similarity to the topic's centre). Topics: (topic,
    reviews, terms), the heaviest terms of the centre first. Topics are
    numbered from 1 by falling number of reviews and none is empty; there are
    fewer than ``k`` only with fewer distinct vectors. Passes repeat until
    at least 99% of the reviews are nearest to their own topic's centre.
    """
    spark = vectors.sparkSession
    members = stage_table(vectors.withColumn("wording", F.sha2(F.to_json("vector"), 256)), "topic-members")
    points = stage_table(members.groupBy("wording").agg(F.any_value("vector").alias("vector"),
                                                        F.count(F.lit(1)).alias("reviews")), "topic-points")
    seeds = _seeds(points, k)
    k = len(seeds)
    if not k:
        none = members.select(key, F.lit(None).cast("int").alias("topic"),
                              F.lit(None).cast("double").alias("similarity"))
        return none, spark.createDataFrame([], "topic int, reviews long, terms array<string>")
    first = {term: [seed.get(term, 0.0) for seed in seeds] for seed in seeds for term in seed}
    centres = spark.createDataFrame(list(first.items()), "term string, centre array<double>")
    labelled = stage_table(_similarities(points, centres, [1.0] * k).select(
        *points.columns, F.col("nearest").alias("topic")), "topic-labels")
    while True:
        centres = stage_table(_centres(labelled, k), "topic-centres")
        lengths = [x ** 0.5 for x in centres.agg(*_per_topic(k, lambda i: F.col("centre")[i] ** 2)).first()]
        compared = stage_table(_similarities(labelled, centres, lengths).withColumn(
            "similarity", F.col("alike")[F.col("topic")]), "topic-labels")
        moves = F.col("alike")[F.col("nearest")] > F.col("similarity") + 1e-12
        moved, reviews = compared.agg(F.sum(F.when(moves, F.col("reviews")).otherwise(0)), F.sum("reviews")).first()
        empty = [i for i, length in enumerate(lengths) if length == 0]
        if not empty and moved <= (1 - SETTLED) * reviews:
            break
        topic = F.when(moves, F.col("nearest")).otherwise(F.col("topic"))
        if empty:  # an empty topic starts again from a review that fits its own badly
            odd = compared.orderBy("similarity", "wording").limit(len(empty)).select("wording").collect()
            for i, row in zip(empty, odd, strict=True):
                topic = F.when(F.col("wording") == row.wording, F.lit(i)).otherwise(topic)
        labelled = compared.select(*points.columns, topic.cast("int").alias("topic"))
    sizes = compared.agg(*_per_topic(k, lambda i: F.when(F.col("topic") == i, F.col("reviews")))).first()
    order = sorted(range(k), key=lambda i: (-sizes[i], i))
    number = F.array(*[F.lit(order.index(i) + 1) for i in range(k)])
    rows = []
    for place, i in enumerate(order, 1):
        heaviest = centres.where(F.col("centre")[i] > 0).orderBy(F.col("centre")[i].desc(), "term").limit(top_terms)
        rows.append((place, sizes[i], [r.term for r in heaviest.select("term").collect()]))
    topics = spark.createDataFrame(rows, "topic int, reviews long, terms array<string>")
    found = compared.select("wording", number[F.col("topic")].alias("topic"),
                            F.least("similarity", F.lit(1.0)).alias("similarity"))
    return members.select(key, "wording").join(found, "wording").drop("wording"), topics
