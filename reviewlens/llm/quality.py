"""Score text quality with a factorisation machine.

Features are the telling words of a text, by hash, and levels of its structure
statistics. Besides a weight, each feature has a short vector; the products of
the vectors of all pairs of features add to the score. The sum over all pairs
equals half the difference between the square of the summed vectors and the sum
of their squares, so a text is scored in time linear in its features.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.features import (LEVELS, STRUCTURE, Sample, TextFeatures, fit_in_one_task, fixed_sample,
                                     telling_words)
from reviewlens.llm.words import portions

#: Labelled texts that the model is fitted on at most, and the size of its vectors.
SAMPLE, RANK = 20_000, 8
STEPS, BATCH = 2_000, 128


def machine(text: np.ndarray, feature: np.ndarray, n: int, model: dict) -> tuple[np.ndarray, ...]:
    """Raw scores of n texts from their (text, feature) pairs, sorted by text and one or more each.

    Also returns the value of each pair and the summed vectors, which training needs.
    """
    value = np.full(len(text), 1 / np.sqrt(len(STRUCTURE)))
    at = np.searchsorted(text, np.arange(n))
    vectors = model["vectors"][feature] * value[:, None]
    summed = np.add.reduceat(vectors, at)
    squares = np.add.reduceat((vectors ** 2).sum(axis=1), at)
    linear = np.add.reduceat(model["weights"][feature] * value, at)
    return model["bias"] + linear + ((summed ** 2).sum(axis=1) - squares) / 2, value, summed


def fit_machine(features: Sample, labels: np.ndarray, steps: int = STEPS) -> dict:
    """Fit by logistic loss with Adagrad over small batches; the same rows give the same model."""
    random = np.random.default_rng(3)
    words = telling_words(features, labels)
    size = len(STRUCTURE) * LEVELS + len(words)
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = {"words": words, "bias": float(np.log(share / (1 - share))), "weights": np.zeros(size),
             "vectors": random.normal(0, 0.05, (size, RANK))}
    rows = []
    for part in features:
        text, feature = part.ids(words)
        rows += np.split(feature, np.flatnonzero(np.diff(text)) + 1)
    seen = {"weights": np.full(size, 1e-2), "vectors": np.full((size, RANK), 1e-2)}
    epochs = -(-steps * BATCH // max(1, len(rows))) if 0 < labels.sum() < len(labels) else 0
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for chosen in np.array_split(order, -(-len(order) // BATCH)):
            text = np.repeat(np.arange(len(chosen)), [len(rows[i]) for i in chosen])
            feature = np.concatenate([rows[i] for i in chosen])
            raw, value, summed = machine(text, feature, len(chosen), model)
            error = (1 / (1 + np.exp(-raw)) - labels[chosen])[text] * value
            model["bias"] -= 0.05 * float((1 / (1 + np.exp(-raw)) - labels[chosen]).mean())
            used, place = np.unique(feature, return_inverse=True)
            slope = np.bincount(place, error)
            own = model["vectors"][feature]
            pull = error[:, None] * (summed[text] - own * value[:, None])
            bend = np.stack([np.bincount(place, pull[:, k]) for k in range(RANK)], axis=1)
            for name, change in (("weights", slope), ("vectors", bend)):
                change = change / len(chosen) + 1e-5 * model[name][used]
                seen[name][used] += change ** 2
                model[name][used] -= 0.2 * change / np.sqrt(seen[name][used])
    return model


def quality_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> bytes:
    """Fit on at most ``sample`` labelled documents: ``labels`` has doc_id and quality (0 or 1).

    Rows without a label are left out. Without both classes, every text scores
    the share of good ones among the labels (one half if there is none).
    """
    chosen = fixed_sample(labels.where("quality in (0, 1) and doc_id is not null").select(
        F.col("doc_id").alias("_id"), F.col("quality").cast("double").alias("label")), sample, "_id")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    return fit_in_one_task(rows, lambda features, columns: pickle.dumps(
        fit_machine(features, columns["label"])), ["_id", "label"])


def quality_score(model: bytes, text: Column | str = "text") -> Column:
    """Chance from 0 to 1 that a text is good; null counts as empty."""
    fitted = None

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        nonlocal fitted
        fitted = fitted or pickle.loads(model)
        for column in batches:
            out = [np.empty(0)]
            for part in portions([pa.RecordBatch.from_arrays([column], ["text"])]):
                texts, feature = TextFeatures(part.column(0)).ids(fitted["words"])
                raw = machine(texts, feature, part.num_rows, fitted)[0]
                out.append(1 / (1 + np.exp(-np.clip(raw, -30, 30))))
            yield pa.array(np.concatenate(out))
    return score(text)


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more; all columns as they are."""
    score = quality_score(quality_model(docs, labels))
    return docs.where(score >= least)
