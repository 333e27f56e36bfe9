"""Features of whole texts for the text classifiers: telling hashed words and structure statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.words import SYMBOLS, Words, mix, portions, text_buffer

#: Names of the structure statistics, each between 0 and 1.
STRUCTURE = ("words", "word_length", "symbols", "digits", "capitals", "line_length", "repeated_lines",
             "repeated_words", "symbol_ends", "short_lines")
LEVELS = 8


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _first_per_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Places of the distinct hashes of each text."""
    return np.unique(mix(hashes ^ mix(text.astype(np.uint64) + np.uint64(1))), return_index=True)[1]


class TextFeatures:
    """Hashed words and word beginnings of each text of a column, and its structure statistics as levels."""

    def __init__(self, column: pa.Array):
        words = Words(column, separators=SYMBOLS)
        data, offsets = text_buffer(column)
        n = len(offsets) - 1
        self.hashes, self.text = words.hashes, np.repeat(np.arange(n), words.counts)
        size = np.diff(offsets)
        total = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
        again = np.zeros(len(self.text), bool)
        again[1:] = (self.hashes[1:] == self.hashes[:-1]) & (self.text[1:] == self.text[:-1])
        symbol = SYMBOLS[data] & (data > 32)
        ends = symbol & np.append(data[1:] <= 32, True)[:len(data)]
        lines = Words(column, lower=False, separators=np.arange(256) == 10)
        line_text = np.repeat(np.arange(n), lines.counts)
        distinct = np.bincount(line_text[_first_per_text(lines.hashes, line_text)], minlength=n)
        short = np.bincount(line_text[(lines.ends - lines.starts) < 30], minlength=n)
        stats = [np.log1p(words.counts) / 12, _share(total(~SYMBOLS[data]), words.counts) / 16,
                 4 * _share(total(symbol), size), 8 * _share(total((data >= 48) & (data < 58)), size),
                 _share(total((data >= 65) & (data < 91)), size), np.log1p(_share(size, lines.counts)) / 12,
                 _share(lines.counts - distinct, lines.counts),
                 _share(np.bincount(self.text[again], minlength=n), words.counts),
                 _share(total(ends), words.counts), _share(short, lines.counts)]
        levels = np.minimum((np.clip(np.stack(stats, axis=1), 0, 1) * LEVELS).astype(np.int64), LEVELS - 1)
        #: One level per statistic and text, as ids from 0 to len(STRUCTURE) * LEVELS - 1.
        self.levels = levels + np.arange(len(STRUCTURE)) * LEVELS
        # Beginnings join the forms of an inflected word.
        longer, beginnings = words.beginnings()
        self.hashes = np.concatenate([self.hashes, beginnings])
        self.text = np.concatenate([self.text, self.text[longer]])

    def ids(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(text, feature) pairs in order: levels, then the words of the sorted ``vocabulary``."""
        at = np.searchsorted(vocabulary, self.hashes)
        known = at < len(vocabulary)
        known[known] = vocabulary[at[known]] == self.hashes[known]
        n, width = self.levels.shape
        size = width * LEVELS + len(vocabulary)
        pairs = np.unique(np.concatenate([
            (np.arange(n)[:, None] * size + self.levels).ravel(),
            self.text[known] * size + at[known] + width * LEVELS]))
        return pairs // size, pairs % size


class Sample:
    """Texts of a bounded sample, whose features are computed anew on each pass to spare memory."""

    def __init__(self, columns: list[pa.Array]):
        self.columns = columns

    def __iter__(self) -> Iterator[TextFeatures]:
        return map(TextFeatures, self.columns)


def telling_words(features: Sample, labels: np.ndarray, least: float = 25.0) -> np.ndarray:
    """Sorted hashes of the words whose presence depends on the label.

    ``least`` is the limit for the log-likelihood ratio of the counts of texts
    with the word under either label; chance passes 25 for about one word in a
    million.
    """
    words, counts, low = np.empty(0, np.uint64), np.empty((0, 2), np.int64), 0
    for part in features:
        first = _first_per_text(part.hashes, part.text)
        ones = labels[low + part.text[first]] == 1
        low += len(part.levels)
        words = np.concatenate([words, part.hashes[first]])
        counts = np.concatenate([counts, np.stack([ones, ~ones], axis=1)])
        order = np.argsort(words, kind="stable")
        words = words[order]
        at = np.flatnonzero(np.append(True, words[1:] != words[:-1])[:len(words)])
        words, counts = words[at], np.add.reduceat(counts[order], at) if len(at) else counts
    (a, b), share = counts.T, (labels == 1).mean() if len(labels) else 0.5
    total = a + b
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * (np.where(a > 0, a * np.log(a / (total * share)), 0)
                     + np.where(b > 0, b * np.log(b / (total * (1 - share))), 0))
    return words[ratio >= least]


def fixed_sample(rows: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """At most ``size`` rows, those with the smallest hash of ``key``: the same on every run."""
    return rows.orderBy(F.xxhash64(key), key).limit(size)


def fit_in_one_task(sample: DataFrame, fit, columns: list[str]) -> bytes:
    """Run ``fit`` on the features and columns of a bounded ``sample``; returns its pickled model."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, rows = [], {c: [] for c in columns}
        for batch in portions(batches):
            texts.append(batch.column("text"))
            for c in columns:
                rows[c].append(batch.column(c).to_numpy(zero_copy_only=False))
        model = fit(Sample(texts), {c: np.concatenate(v) if v else np.empty(0) for c, v in rows.items()})
        yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], ["model"])

    ordered = sample.repartition(1).sortWithinPartitions(*columns, F.xxhash64("text"))
    row = ordered.select("text", *columns).mapInArrow(run, "model binary").first()
    return bytes(row[0]) if row else fit(Sample([]), {c: np.empty(0) for c in columns})  # Spark skips tasks without rows
