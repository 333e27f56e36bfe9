"""Sentiment backends: each maps review text to (label, confidence).

* ``LexiconBackend`` (offline default): counts positive and negative lexicon
  words in the lower-cased text with native expressions, so it runs inside
  generated code with no Python. It is a simple, checkable baseline and does
  not reproduce a neural classifier's scores.
* ``ModelBackend``: wraps a user-supplied loader returning a batch classifier
  (by default the one fitted on star ratings). Scoring runs in an iterator
  Pandas UDF over Arrow batches; the model is loaded once per Python worker and reused across
  batches and tasks.

Both feed the same normalisation: score = confidence for POSITIVE and
1 - confidence for NEGATIVE; blank text gives null and null; a row the
classifier fails on gives UNCERTAIN and 0.5; a model that cannot load fails
the job unless placeholders (FAILED, 0.5) are requested.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.strings import is_blank_or_null

POSITIVE = "POSITIVE"
NEGATIVE = "NEGATIVE"
UNCERTAIN = "UNCERTAIN"
FAILED = "FAILED"
NEUTRAL_SCORE = 0.5

# Default lexicon: common English praise and complaint words in app reviews.
POSITIVE_WORDS = (
    "good", "great", "excellent", "love", "like", "nice", "best", "amazing", "awesome",
    "perfect", "wonderful", "fantastic", "easy", "fast", "smooth", "simple", "reliable",
    "helpful", "useful", "convenient", "happy", "satisfied", "recommend", "thanks",
    "thank", "super", "cool", "works", "working", "fine")
NEGATIVE_WORDS = (
    "bad", "worst", "poor", "terrible", "awful", "horrible", "hate", "useless", "slow",
    "crash", "crashes", "crashed", "error", "errors", "bug", "bugs", "fail", "fails",
    "failed", "failure", "broken", "stuck", "freeze", "frozen", "problem", "problems",
    "issue", "issues", "annoying", "disappointed", "waste", "not", "never", "cannot")

Classifier = Callable[[Sequence[str]], Sequence[tuple[str, float]]]


class ModelLoadError(RuntimeError):
    """The sentiment model could not be loaded."""


@dataclass(frozen=True)
class LexiconBackend:
    positive: tuple[str, ...] = POSITIVE_WORDS
    negative: tuple[str, ...] = NEGATIVE_WORDS

    def label_and_confidence(self, text: Column) -> tuple[Column, Column]:
        words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}']+"), 0)
        pos = F.size(F.filter(words, lambda w: w.isin(list(self.positive))))
        neg = F.size(F.filter(words, lambda w: w.isin(list(self.negative))))
        confidence = (F.greatest(pos, neg) + F.lit(1.0)) / (pos + neg + F.lit(2.0))
        label = (F.when(pos > neg, F.lit(POSITIVE)).when(neg > pos, F.lit(NEGATIVE))
                  .otherwise(F.lit(UNCERTAIN)))
        return label, F.when(pos == neg, F.lit(NEUTRAL_SCORE)).otherwise(confidence)


@dataclass(frozen=True)
class ModelBackend:
    """A batch classifier built by ``loader`` once per worker process."""

    loader: Callable[[], Classifier]
    batch_size: int = 64
    name: str = field(default="model")


_WORKER_MODELS: dict[str, Classifier] = {}


def _loader_key(backend: ModelBackend) -> str:
    """A key for the worker's cache that differs between loaders of different models.

    It covers what the loader carries, such as a model's path or weights, so
    two models made by one factory never answer for each other.
    """
    return f"{backend.name}:{hashlib.sha256(cloudpickle.dumps(backend.loader)).hexdigest()}"


def _worker_model(key: str, loader: Callable[[], Classifier]) -> Classifier:
    model = _WORKER_MODELS.get(key)
    if model is None:
        model = loader()
        _WORKER_MODELS[key] = model
    return model


def _classify_batch(model: Classifier, texts: list[str]) -> list[tuple[str, float]]:
    """Classify texts; on a batch error retry row by row, failing rows -> UNCERTAIN."""
    try:
        results = list(model(texts))
        if len(results) == len(texts):
            return results
    except Exception:
        pass
    out = []
    for text in texts:
        try:
            out.append(tuple(model([text])[0]))
        except Exception:
            out.append((UNCERTAIN, NEUTRAL_SCORE))
    return out


def model_udf(backend: ModelBackend):
    """Iterator Pandas UDF: text -> struct(label, confidence) via the backend's model."""
    loader = backend.loader
    batch_size = backend.batch_size
    key = _loader_key(backend)

    @F.pandas_udf("label string, confidence double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = _worker_model(key, loader)
        for texts in batches:
            labels: list[str | None] = []
            confidences: list[float | None] = []
            values = texts.tolist()
            for start in range(0, len(values), batch_size):
                chunk = values[start:start + batch_size]
                present = [i for i, t in enumerate(chunk) if t is not None and t.strip()]
                results = _classify_batch(model, [chunk[i] for i in present])
                by_row = dict(zip(present, results))
                for i in range(len(chunk)):
                    label, confidence = by_row.get(i, (None, None))
                    labels.append(label)
                    confidences.append(None if confidence is None else float(confidence))
            yield pd.DataFrame({"label": labels, "confidence": confidences})

    return classify


def normalized_score(label: Column, confidence: Column) -> Column:
    """Confidence for POSITIVE, 1 - confidence for NEGATIVE, 0.5 otherwise."""
    return (F.when(label == POSITIVE, confidence)
             .when(label == NEGATIVE, F.lit(1.0) - confidence)
             .otherwise(F.lit(NEUTRAL_SCORE)))


def probe_model(backend: ModelBackend) -> None:
    """Load the model once on the driver so a broken model fails before any task."""
    try:
        model = backend.loader()
        list(model(["probe"]))
    except Exception as error:
        raise ModelLoadError(f"sentiment model '{backend.name}' failed to load: {error}") from error


def sentiment_columns(text: Column, backend: LexiconBackend | ModelBackend,
                      placeholders: bool = False) -> tuple[Column, Column]:
    """(sentiment_label, sentiment_score) of ``text`` with the fallbacks applied."""
    if isinstance(backend, ModelBackend):
        try:
            probe_model(backend)
        except ModelLoadError:
            if not placeholders:
                raise
            return F.lit(FAILED), F.lit(NEUTRAL_SCORE)
        result = model_udf(backend)(text)
        label, confidence = result["label"], result["confidence"]
    else:
        label, confidence = backend.label_and_confidence(text)
    label = F.coalesce(label, F.lit(UNCERTAIN))
    blank = is_blank_or_null(text)
    score = normalized_score(label, confidence)
    return (F.when(blank, F.lit(None).cast("string")).otherwise(label),
            F.when(blank, F.lit(None).cast("double")).otherwise(score.cast("double")))
