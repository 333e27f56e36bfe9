"""An interpolated Kneser-Ney language model over words, counted in Spark.

The model predicts each word from the ``order - 1`` before it (two by default).
A first pass numbers all words. Then tasks count the windows of ``order`` words
of their own texts as sorted word numbers, which pack tightly, and windows that
start with the same words meet in one shard. It is written as sorted arrays of
64-bit hashes and passes its windows on without their first word. Scoring tasks
map those files into memory and look up the windows of a whole batch at once,
so the model may be larger than a worker's memory.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.shared_files import as_uri, read_array, write_file
from reviewlens.llm.words import Words, mix, portions
from reviewlens.session import scratch_path

#: Hash of the mark after the last word of a text.
END = np.uint64(0x27D4EB2F165667C5)
#: Numbers of words that the model does not know and of the mark before a text; known words follow.
UNKNOWN, BEGIN, FIRST = 0, 1, 2
#: Tokens that a counting task holds before it passes its counts on.
HELD = 1_500_000


@dataclass(frozen=True)
class Lexicon:
    """Where the words of a model lie, in 2**bits shards of their hashes.

    A word's number joins its rank by frequency in its shard with the shard, so
    frequent words have small numbers everywhere, which pack well.
    """

    root: str
    bits: int


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's hash and place in its text, an end token after every text, and the tokens per text."""
    words = Words(column)
    word, counts = np.insert(words.hashes, words.bounds[1:], END), words.counts + 1
    return word, np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts), counts


def windows(values: np.ndarray, place: np.ndarray, order: int) -> list[np.ndarray]:
    """Columns of each token's window: the ``order - 1`` words before it in its text, and its own."""
    return [np.where(place >= k, np.roll(values, k), BEGIN) for k in range(order - 1, 0, -1)] + [values]


def _key(columns: list[np.ndarray]) -> np.ndarray:
    """One hash for each window of word numbers."""
    key = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        key = mix(key * np.uint64(0xD1342543DE82EF95) + mix(column.astype(np.uint64)))
    return key


def _small(values: np.ndarray) -> np.ndarray:
    """Counts in the narrowest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max()) if values.size else 0))


def _cuts(ordered: np.ndarray, bits: int) -> np.ndarray:
    """Where each of the 2**bits shards starts in ascending hashes."""
    starts = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.concatenate([[0], np.searchsorted(ordered, starts), [len(ordered)]])


def _packed(columns: list[np.ndarray]) -> bytes:
    """Rows of non-negative integers in sorted order, byte by byte, compressed."""
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    columns[0] = np.diff(columns[0], prepend=0)
    columns = [_small(c) for c in columns]
    body = b"".join(c.view(np.uint8).reshape(-1, c.itemsize).T.tobytes() for c in columns)
    return pickle.dumps((len(order), [c.itemsize for c in columns], pa.compress(body, "zstd", asbytes=True)), 5)


def _unpacked(packed: bytes) -> list[np.ndarray]:
    rows, sizes, body = pickle.loads(packed)
    body, columns, at = np.frombuffer(pa.decompress(body, rows * sum(sizes), "zstd", asbytes=True), np.uint8), [], 0
    for size in sizes:
        part = np.ascontiguousarray(body[at:at + rows * size].reshape(size, rows).T)
        columns.append(part.view(f"u{size}").reshape(rows).astype(np.int64))
        at += rows * size
    columns[0] = np.cumsum(columns[0])
    return columns


def _dealt(columns: list[np.ndarray], n: np.ndarray, bits: int) -> list[bytes]:
    """Windows and their counts, packed by the shard of their context."""
    by = _key(columns[:-1] or columns)
    order = np.argsort(by)
    cuts = _cuts(by[order], bits)
    return [_packed([c[order[low:high]] for c in (*columns, n)]) for low, high in zip(cuts[:-1], cuts[1:], strict=True)]


def _by_part(dealt, bits: int):
    """Apply ``dealt`` (tokens and their places to one binary per shard) to some texts at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def passed_on():
            binaries = dealt(*(np.concatenate(x) for x in zip(*held, strict=True)))
            return pa.RecordBatch.from_arrays([pa.array(range(1 << bits), pa.int64()), pa.array(binaries, pa.binary())],
                                              ["shard", "counts"])

        for batch in portions(batches):
            word, place, _ = tokens(batch.column("text"))
            held.append((word, place))
            size += len(word)
            if size >= HELD:
                yield passed_on()
                held, size = [], 0
        if held:
            yield passed_on()
    return run


def _count_words(bits: int):
    def dealt(word: np.ndarray, place: np.ndarray) -> list[bytes]:
        names, n = np.unique(word, return_counts=True)
        cuts = _cuts(names, bits)
        return [pickle.dumps((names[a:b], _small(n[a:b])), 5) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return _by_part(dealt, bits)


def _write_words(root: str):
    def write(rows: pd.DataFrame) -> pd.DataFrame:
        shard, parts = int(rows["shard"].iloc[0]), [pickle.loads(x) for x in rows["counts"]]
        names, back = np.unique(np.concatenate([x for x, _ in parts]), return_inverse=True)
        times = np.zeros(len(names), np.int64)
        np.add.at(times, back, np.concatenate([n for _, n in parts]).astype(np.int64))
        write_file(f"{root}/words-{shard}", [names.tobytes()])
        write_file(f"{root}/word-counts-{shard}", [_small(times).tobytes()])
        rank = np.empty(len(names), np.int64)
        rank[np.argsort(-times, kind="stable")] = np.arange(1, len(names) + 1)
        write_file(f"{root}/word-ranks-{shard}", [_small(rank).tobytes()])
        return pd.DataFrame({"words": [len(names)], "tokens": [int(times.sum())]})
    return write


def _count_windows(lexicon: Lexicon, order: int):
    def dealt(word: np.ndarray, place: np.ndarray) -> list[bytes]:
        names, ids = np.unique(word, return_inverse=True)
        columns = windows(_Arrays.of(lexicon).numbers(names)[ids], place, order)
        _, first, n = np.unique(_key(columns), return_index=True, return_counts=True)
        return _dealt([c[first] for c in columns], n, lexicon.bits)
    return _by_part(dealt, lexicon.bits)


def _summed(columns: list[np.ndarray], n: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Distinct windows by ascending hash: their hashes, columns and summed counts."""
    key = _key(columns)
    order = np.argsort(key)
    key = key[order]
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    at = np.flatnonzero(new)
    return key[at], [c[order[at]] for c in columns], np.add.reduceat(n[order], at)


def _kinds(n: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Per group starting ``at``: the sum of ``n``, and how many are 1, 2 and more."""
    return np.stack([np.add.reduceat(x.astype(np.int64), at) for x in (n, n == 1, n == 2, n > 2)], axis=1)


def _write_level(lexicon: Lexicon, level: int, order: int):
    """Write a shard's windows of ``level`` words; pass them on without their first word.

    A window counts as often as it occurs at the top level, and below it once
    for each different word that comes before it. The rows of shard 0 carry the
    sums of all levels so far: how many windows count 1 to 4, and all counts.
    """
    def write(rows: pd.DataFrame) -> pd.DataFrame:
        shard = int(rows["shard"].iloc[0])
        *columns, n = (np.concatenate(x) for x in zip(*map(_unpacked, rows["counts"]), strict=True))
        key, columns, n = _summed(columns, n)
        kinds = np.zeros((order, 5), np.int64)
        for above in rows["kinds"].dropna():
            kinds += np.reshape(above, kinds.shape)
        kinds[level - 1] = [*((n == k).sum() for k in (1, 2, 3, 4)), n.sum()]
        kinds = kinds.ravel().tolist()

        def store(name: str, data: np.ndarray) -> None:
            write_file(f"{lexicon.root}/{level}-{name}-{shard}", [data.tobytes()])

        store("once", key[n == 1])
        store("often", key[n > 1])
        store("often-counts", _small(n[n > 1]))
        if level == 1:
            return pd.DataFrame({"shard": [shard], "counts": [None], "kinds": [kinds]})
        context = _key(columns[:-1])
        by = np.argsort(context)
        context, at = np.unique(context[by], return_index=True)
        found = _kinds(n[by], at)
        # Contexts followed once are known from the level below, except the mark before a text.
        kept = (found[:, 0] > 1) | (columns[-2][by[at]] == BEGIN)
        for name, chosen in (("rare", found[:, 0] < 256), ("frequent", found[:, 0] >= 256)):
            store(f"{name}-contexts", context[kept & chosen])
            store(f"{name}-context-counts", _small(found[kept & chosen]))
        _, columns, n = _summed(columns[1:], np.ones(len(n), np.int64))
        return pd.DataFrame({"shard": range(1 << lexicon.bits), "counts": _dealt(columns, n, lexicon.bits),
                             "kinds": [kinds] + [None] * ((1 << lexicon.bits) - 1)})
    return write


def discounts(kinds: list[int]) -> tuple[float, float, float]:
    """What to take off counts of 1, 2 and more, from how many entries have counts 1 to 4."""
    n1, n2, n3, n4 = (max(1, k) for k in kinds)
    share = n1 / (n1 + 2 * n2)
    raw = (1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3)
    return tuple(min(k - 0.05, max(0.1, d)) for k, d in zip((1, 2, 3), raw, strict=True))


@dataclass(frozen=True)
class NgramModel:
    """A fitted model: its words, its totals, and what it takes off small counts."""

    lexicon: Lexicon
    order: int
    tokens: int
    words: int
    followed: int  # different pairs of a word and the one before it
    discounts: tuple[tuple[float, float, float], ...]  # of single words first
    spare: float  # what the discounts of single words leave to unseen ones


def fit(docs: DataFrame, order: int = 3) -> NgramModel:
    """Count all of ``docs`` (column text; null counts as empty) and write the model to the shared folder.

    ``order`` is the length of the longest windows, 2 or more.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    spark, texts = docs.sparkSession, docs.select("text")
    bits = max(2, (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())
    root, counts = as_uri(scratch_path(spark, "ngram-model")), "shard long, counts binary"
    written = texts.mapInArrow(_count_words(bits), counts).groupBy("shard").applyInPandas(
        _write_words(root), "words long, tokens long").collect()  # a row per shard
    words, lexicon = sum(r.words for r in written), Lexicon(root, bits)
    counted = texts.mapInArrow(_count_windows(lexicon, order), counts).withColumn(
        "kinds", F.lit(None).cast("array<long>"))
    for level in range(order, 0, -1):
        counted = counted.groupBy("shard").applyInPandas(_write_level(lexicon, level, order),
                                                         f"{counts}, kinds array<long>")
    kinds = sum((np.reshape(r.kinds, (order, 5)) for r in counted.select("kinds").collect()),  # a row per shard
                np.zeros((order, 5), np.int64)).tolist()
    one, two, _, _, followed = kinds[0]
    off = tuple(discounts(k[:4]) for k in kinds)
    taken = off[0][0] * one + off[0][1] * two + off[0][2] * (words - one - two)
    return NgramModel(lexicon, order, sum(r.tokens for r in written), words, followed, off,
                      taken / followed if followed else 1.0)


class _Arrays:
    """The model's files as a worker sees them, opened when first needed."""

    _known: dict[str, _Arrays] = {}

    def __init__(self, lexicon: Lexicon):
        self.lexicon, self.open = lexicon, {}

    @classmethod
    def of(cls, lexicon: Lexicon) -> _Arrays:
        return cls._known.get(lexicon.root) or cls._known.setdefault(lexicon.root, cls(lexicon))

    def _get(self, name: str, shard: int, dtype=np.uint64) -> np.ndarray:
        if (name, shard) not in self.open:
            try:
                self.open[name, shard] = read_array(f"{self.lexicon.root}/{name}-{shard}", dtype)
            except FileNotFoundError:  # nothing fell into this shard
                self.open[name, shard] = np.empty(0, dtype)
        return self.open[name, shard]

    def find(self, name: str, values: str | None, by: np.ndarray, keys: np.ndarray, width: int = 1) -> np.ndarray:
        """Values stored for ``keys`` (1 without ``values``), 0 where absent; ``by`` are hashes in order of shards."""
        out = np.zeros((len(keys), width), np.int64)
        cuts = _cuts(by, self.lexicon.bits)
        for shard in np.flatnonzero(np.diff(cuts)).tolist():
            low, high = cuts[shard], cuts[shard + 1]
            stored = self._get(name, shard)
            if not len(stored):
                continue
            at = np.minimum(np.searchsorted(stored, keys[low:high]), len(stored) - 1)
            hit = np.flatnonzero(stored[at] == keys[low:high])
            if values:
                data = self._get(values, shard, np.uint8)
                out[low + hit] = data.view(f"u{len(data) // (len(stored) * width)}").reshape(-1, width)[at[hit]]
            else:
                out[low + hit] = 1
        return out

    def numbers(self, names: np.ndarray) -> np.ndarray:
        """Numbers of words given by ascending hashes."""
        bits, rank = self.lexicon.bits, self.find("words", "word-ranks", names, names)[:, 0]
        shard = (names >> np.uint64(64 - bits)).astype(np.int64)
        return np.where(rank > 0, FIRST + ((rank - 1) << bits) + shard, UNKNOWN)

    def contexts(self, columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """What follows contexts in all, and how many followers count 1, 2 and more; and the row of each context.

        Contexts that are followed once have zeros, like unknown ones.
        """
        key, back = np.unique(_key(columns), return_inverse=True)
        level = len(columns) + 1
        return sum(self.find(f"{level}-{name}-contexts", f"{level}-{name}-context-counts", key, key, 4)
                   for name in ("rare", "frequent")), back

    def counts(self, columns: list[np.ndarray]) -> np.ndarray:
        """Counts of windows of word numbers."""
        level = len(columns)
        key, first, back = np.unique(_key(columns), return_index=True, return_inverse=True)
        by = _key([c[first] for c in columns[:-1] or columns])
        order = np.argsort(by >> np.uint64(64 - self.lexicon.bits), kind="stable")
        by, key, out = by[order], key[order], np.empty(len(key), np.int64)
        out[order] = (self.find(f"{level}-once", None, by, key)
                      + self.find(f"{level}-often", f"{level}-often-counts", by, key))[:, 0]
        return out[back]


def _score(model: NgramModel):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = _Arrays.of(model.lexicon)
        less = np.array([(0.0, *d) for d in model.discounts])
        for batch in portions(batches):
            word, place, counts = tokens(batch.column("text"))
            names, ids = np.unique(word, return_inverse=True)
            numbers = arrays.numbers(names)
            times, followed = arrays.find("words", "word-counts", names, names)[:, 0], arrays.counts([numbers])
            chance = ((followed - less[0][np.minimum(followed, 3)]) / max(1, model.followed)
                      + model.spare / (model.words + 1))[ids]
            columns, n = windows(numbers[ids], place, model.order), followed[ids]
            for level in range(2, model.order + 1):
                # A token's context is the shorter window that ends one token earlier.
                known = (place > 0) & (np.roll(n, 1) > 0)
                off, n = less[level - 1], arrays.counts(columns[-level:])
                kinds, back = arrays.contexts(columns[-level:-1])
                total = np.maximum(kinds[:, 0], 1)
                spare = np.where(kinds[:, 0] > 0, kinds[:, 1:] @ off[1:] / total, 1.0)[back]
                spare[known & (kinds[:, 0] == 0)[back]] = off[1]  # followed once
                chance = (n - off[np.minimum(n, 3)]) / total[back] + spare * chance
            count = times[ids]
            base = np.log10(count + 1) - math.log10(model.tokens + model.words + 1)
            at = np.cumsum(counts) - counts
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array(np.add.reduceat((count > 0).astype(np.int64), at)),
                 pa.array(np.add.reduceat(base, at)), pa.array(np.add.reduceat(np.log10(chance), at))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"])
    return score


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Log10 probability of every text, one row per row of ``docs``.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that the
    model has counted), train_tokens, base_score (single words, counts plus
    one) and score (the model's). Null texts are empty: one end token. A model
    fitted on nothing gives every token the same chance. The perplexity of a
    text is 10 ** (-score / n_tokens).
    """
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _score(model), "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")
