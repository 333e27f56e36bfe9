"""Find toxic text by learning from confirmed toxic examples and unlabelled text.

Only toxic examples are confirmed; the rest of the corpus holds toxic texts
nobody marked. The classifier minimises the non-negative positive-unlabelled
risk: the loss of calling unlabelled text toxic, less the part that toxic texts
among it account for by the class prior. Where that difference turns negative
the model has begun to learn the unlabelled rows by heart, and the step is
taken back.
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

#: Toxic and unlabelled texts that the model is fitted on at most.
TOXIC, UNLABELLED = 5_000, 20_000
STEPS, BATCH = 2_000, 256


def raw_scores(text: np.ndarray, feature: np.ndarray, n: int, model: dict) -> np.ndarray:
    return model["bias"] + np.bincount(text, model["weights"][feature], minlength=n)


def fit_scores(features: Sample, toxic: np.ndarray, prior: float, steps: int = STEPS) -> dict:
    """Linear model over word presence, by logistic loss; ``toxic`` is 1 for confirmed examples, else 0."""
    words = telling_words(features, toxic, 16)
    skipped = len(STRUCTURE) * LEVELS  # structure says nothing about tone
    model = {"words": words, "bias": float(np.log(prior / (1 - prior))),
             "weights": np.zeros(skipped + len(words))}
    rows = []
    for part in features:
        text, feature = part.ids(words)
        rows += np.split(feature, np.flatnonzero(np.diff(text)) + 1)
    rows = [r[r >= skipped] for r in rows]
    positive, other = np.flatnonzero(toxic == 1), np.flatnonzero(toxic == 0)
    random = np.random.default_rng(5)
    seen = np.full(len(model["weights"]), 1e-4)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    batches = -(-len(other) // BATCH)
    for _ in range(-(-steps // batches) if len(positive) and len(other) else 0):
        order = random.permutation(other)
        drawn = np.resize(random.permutation(positive), max(len(positive), 64 * batches))
        for step in range(batches):
            a, b = drawn[step::batches], order[step::batches]
            chosen = np.concatenate([a, b])
            text = np.repeat(np.arange(len(chosen)), [len(rows[i]) for i in chosen])
            feature = np.concatenate([rows[i] for i in chosen])
            raw = raw_scores(text, feature, len(chosen), model)
            p, u = raw[:len(a)], raw[len(a):]
            excess = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
            as_other = np.concatenate([-prior * sigmoid(p) / len(a), sigmoid(u) / len(b)])
            if excess >= 0:
                pull = as_other
                pull[:len(a)] -= prior * sigmoid(-p) / len(a)
            else:
                pull = -as_other
            used, place = np.unique(feature, return_inverse=True)
            change = np.bincount(place, pull[text], minlength=len(used)) + 1e-5 * model["weights"][used]
            seen[used] += change ** 2
            model["weights"][used] -= 0.3 * change / np.sqrt(seen[used])
            model["bias"] -= 0.1 * float(pull.sum())
    return model


def toxicity_model(docs: DataFrame, labels: DataFrame, toxic: int = TOXIC, unlabelled: int = UNLABELLED) -> bytes:
    """Fit on at most ``toxic`` confirmed examples and ``unlabelled`` other documents.

    ``labels`` has doc_id and toxic; 1 confirms an example. The class prior is
    the share of toxic documents among those with a label. Without examples
    every text scores near 0.
    """
    marked = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    found, known = marked.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    prior = min(0.5, max(1e-3, (found or 0) / max(1, known)))
    examples = fixed_sample(marked.where("toxic = 1"), toxic).select(F.col("doc_id").alias("_id"))
    others = fixed_sample(docs.where("doc_id is not null").select("doc_id"), unlabelled)
    chosen = others.select(F.col("doc_id").alias("_id"), F.lit(0).alias("label")).union(
        examples.select("_id", F.lit(1)))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    return fit_in_one_task(rows, lambda features, columns: pickle.dumps(
        fit_scores(features, columns["label"], prior)), ["_id", "label"])


def toxicity_score(model: bytes, text: Column | str = "text") -> Column:
    """Chance from 0 to 1 that a text is toxic; null counts as empty."""
    fitted = None

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        nonlocal fitted
        fitted = fitted or pickle.loads(model)
        for column in batches:
            out = [np.empty(0)]
            for part in portions([pa.RecordBatch.from_arrays([column], ["text"])]):
                texts, feature = TextFeatures(part.column(0)).ids(fitted["words"])
                raw = raw_scores(texts, feature, part.num_rows, fitted)
                out.append(1 / (1 + np.exp(-np.clip(raw, -30, 30))))
            yield pa.array(np.concatenate(out))
    return score(text)
