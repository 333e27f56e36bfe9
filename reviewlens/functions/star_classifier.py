"""A two-class sentiment classifier learned from star ratings.

Words and pairs of words fall into a fixed number of buckets by hash. A
bucket's weight is the log ratio of its frequency in high- and low-rated
reviews, so fitting is one distributed count over all reviews, and the model
has the same small size whatever their number.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.sentiment import NEGATIVE, POSITIVE, Classifier, ModelBackend
from reviewlens.functions.strings import is_blank_or_null

BUCKETS, FOLDS = 1 << 16, 5
_WORD = re.compile(r"[^\W\d_]+")


def buckets(text: str) -> list[int]:
    """Distinct buckets of a text's words and pairs of neighbouring words."""
    words = _WORD.findall(text.lower())
    terms = {*words, *map(" ".join, zip(words, words[1:]))}
    return list({zlib.crc32(t.encode()) % BUCKETS for t in terms})


def examples(feed: DataFrame) -> DataFrame:
    """Star-rated reviews with text, one row per ingest_id; equal texts share a fold."""
    rated = feed.where(((F.col("score") >= 4) | (F.col("score") <= 2)) & ~is_blank_or_null(F.col("content")))
    return rated.select("ingest_id", "content", (F.col("score") >= 4).alias("high")).dropDuplicates(
        ["ingest_id"]).withColumn("fold", F.pmod(F.xxhash64("content"), F.lit(FOLDS)).cast("int"))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((FOLDS, 2, BUCKETS + 1), np.int64)  # the last place counts reviews
    for batch in batches:
        for text, high, fold in zip(*(batch.column(c).to_pylist() for c in ("content", "high", "fold")), strict=True):
            counts[fold, int(high), [*buckets(text), BUCKETS]] += 1
    fold, high, bucket = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (fold, high, bucket, counts[fold, high, bucket])],
                                     ["fold", "high", "bucket", "n"])


def count_examples(rows: DataFrame) -> np.ndarray:
    """Reviews per fold, class and bucket: a table of fixed size, summed in Spark."""
    summed = rows.select("content", "high", "fold").mapInArrow(_count, "fold long, high long, bucket long, n long") \
        .groupBy("fold", "high", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((FOLDS, 2, BUCKETS + 1))
    counts[summed["fold"], summed["high"], summed["bucket"]] = summed["n"]
    return counts


def weights(counts: np.ndarray) -> np.ndarray:
    """Log ratio per bucket, and of the classes in the last place."""
    low, high = counts + 1
    ratio = np.log(high / high[-1]) - np.log(low / low[-1])
    ratio[-1] = np.log(high[-1] / low[-1])
    return ratio


def score(model: np.ndarray, text: str) -> float:
    """From 0 (negative) to 1 (positive)."""
    return float(1 / (1 + np.exp(-np.clip(model[buckets(text)].sum() + model[-1], -30, 30))))


def _load(model: bytes) -> Classifier:
    values = np.frombuffer(model)

    def classify(texts: Sequence[str]) -> list[tuple[str, float]]:
        scores = [score(values, t) for t in texts]
        return [(POSITIVE, s) if s >= 0.5 else (NEGATIVE, 1 - s) for s in scores]
    return classify


def save(spark: SparkSession, model: np.ndarray, path: str) -> None:
    """Write the weights as a table in the new folder ``path``."""
    rows = [(i, float(w)) for i, w in enumerate(model)]
    spark.createDataFrame(rows, "bucket int, weight double").coalesce(1).write.parquet(path)


def load(spark: SparkSession, path: str) -> ModelBackend:
    """The saved classifier as a scoring backend; its weights travel with the tasks."""
    stored = spark.read.parquet(path).toPandas().sort_values("bucket")
    return ModelBackend(functools.partial(_load, stored["weight"].to_numpy().tobytes()), name="stars")


def held_out_labels(rows: DataFrame, counts: np.ndarray) -> DataFrame:
    """Label every example by a classifier fitted without its fold, and so without its text."""
    models = [weights(counts.sum(axis=0) - own) for own in counts]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score(models[f], t) for f, t in zip(batch.column("fold").to_pylist(),
                                                         batch.column("content").to_pylist(), strict=True)]
            stars = [POSITIVE if high else NEGATIVE for high in batch.column("high").to_pylist()]
            labels = [POSITIVE if s >= 0.5 else NEGATIVE for s in scores]
            yield pa.RecordBatch.from_arrays(
                [batch.column("ingest_id"), pa.array(stars, pa.string()), pa.array(labels, pa.string()),
                 pa.array(scores, pa.float64())],
                ["ingest_id", "stars_label", "sentiment_label", "sentiment_score"])
    return rows.mapInArrow(label, "ingest_id long, stars_label string, sentiment_label string, sentiment_score double")
