"""Pack tokenised documents into training sequences by cutting-stock patterns.

Documents are cut every 4,096 tokens; what remains of each, rounded up to a
size class, is an item to pack. Only the histogram of classes matters for the
plan: a linear program over patterns (how many items of each class fill a
sequence) finds the fewest sequences, and a knapsack prices new patterns until
none helps. Items, ranked within their class, then take the places that the
rounded patterns offer.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.words import Words, WordTable, portions
from reviewlens.session import stage_table

LENGTH, UNIT, END_OF_TEXT = 4096, 16, 2


class Encoder:
    """Token ids of whole texts; each distinct word is tokenised once per worker.

    Holds for tokenizers that never join characters across white space.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.table = WordTable(self._add, self._clear, limit=3_000_000)
        self._clear()

    def _clear(self) -> None:
        self.ids, self.used = np.empty(1 << 16, np.uint32), 0
        self.spans = np.empty((0, 2), np.int64)

    def _add(self, words: list[bytes]) -> np.ndarray:
        coded = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        ids = [x.ids for x in coded]
        sizes = np.array([len(x) for x in ids], np.int64)
        flat = np.fromiter((i for x in ids for i in x), np.uint32, int(sizes.sum()))
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ids[self.used:self.used + len(flat)] = flat
        spans = np.stack([self.used + np.cumsum(sizes) - sizes, sizes], axis=1)
        self.used += len(flat)
        self.spans = np.concatenate([self.spans, spans])
        return np.arange(len(self.spans) - len(spans), len(self.spans))

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        """Ids of each text, without an end token."""
        words = Words(column, lower=False)
        rows = self.table.rows_of(words)  # adds the spans of new words
        start, size = self.spans[rows].T
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        flat = self.ids[np.repeat(start - ends + size, size) + np.arange(total)]
        cuts = np.concatenate([[0], ends])[words.bounds]
        return [flat[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]


_ENCODERS: dict[str, Encoder] = {}


def _cut(tokenizer: str, length: int, unit: int):
    """Pieces of every document, ranked within their size class and task."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.get(tokenizer) or _ENCODERS.setdefault(tokenizer, Encoder(tokenizer))
        task, ranks = TaskContext.get().partitionId(), Counter()
        for batch in portions(batches):
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text")),
                                strict=True):
                ids = np.append(ids, np.uint32(END_OF_TEXT)).astype("<u4")
                for start in range(0, len(ids), length):
                    piece = ids[start:start + length]
                    kind = -(-len(piece) // unit)
                    rows.append((doc, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), kind, task,
                                 ranks[kind]))
                    ranks[kind] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                              "kind", "task", "rank"])
    return cut


def _best_pattern(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack by dynamic programming: the most valuable items that fit."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    order = np.argsort(sizes)
    small, worth = sizes[order], values[order]
    for room in range(1, capacity + 1):
        n = np.searchsorted(small, room, "right")
        best[room] = best[room - 1]
        if n:
            sums = worth[:n] + best[room - small[:n]]
            k = int(sums.argmax())
            if sums[k] > best[room] + 1e-12:
                best[room], last[room] = sums[k], order[k]
    counts, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            counts[last[room]] += 1
            room -= sizes[last[room]]
    return float(best[capacity]), counts


def patterns(demand: dict[int, int], capacity: int, gap: float = 5e-4) -> list[tuple[int, dict[int, int]]]:
    """Patterns that hold ``demand`` (items by size), each with its number of sequences.

    Column generation on the linear program, ended when the best new pattern
    saves less than ``gap`` of a sequence; its solution is then within that
    share of the optimum. Whole parts of the solution are kept, and the few
    items beyond them are packed first-fit, the largest first.
    """
    sizes = np.array(sorted(demand), np.int64)
    need = np.array([demand[s] for s in sizes.tolist()], float)
    columns = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / columns.diagonal()) if len(sizes) else columns
    steps = 0
    while len(sizes):
        worth, column = _best_pattern(sizes, inverse.sum(axis=0), capacity)
        if worth <= 1 + gap:
            break
        level, change = inverse @ need, inverse @ column
        ratio = np.where(change > 1e-9, level / np.maximum(change, 1e-9), np.inf)
        out = int(ratio.argmin())
        columns[:, out] = column
        steps += 1
        if steps % 64:
            row = inverse[out] / change[out]
            inverse -= np.outer(change, row)
            inverse[out] = row
        else:
            inverse = np.linalg.inv(columns)
    plan, left = [], need.astype(np.int64)
    if len(sizes):
        for times, column in zip(np.floor(inverse @ need + 1e-6).astype(int), columns.T, strict=True):
            counts = column.astype(np.int64)
            used = np.flatnonzero(counts)
            times = min(int(times), int((left[used] // counts[used]).min()))
            if times > 0:
                plan.append((times, {int(sizes[i]): int(counts[i]) for i in used}))
                left -= times * counts
    bins: list[list] = []
    for size, count in zip(sizes[::-1].tolist(), left[::-1].tolist(), strict=True):
        for room_and_items in bins:
            fits = min(count, room_and_items[0] // size)
            if fits:
                room_and_items[0] -= fits * size
                room_and_items[1][size] += fits
                count -= fits
        while count:
            fits = min(count, capacity // size)
            bins.append([capacity - fits * size, Counter({size: fits})])
            count -= fits
    return plan + [(1, dict(items)) for _, items in bins]


def _place(plan: list[tuple[int, dict[int, int]]]):
    """Turn ranks within a class into a sequence and a slot there."""
    rows, sequence, used = [], 0, Counter()
    for times, items in plan:
        slot = 0
        for kind, count in sorted(items.items(), reverse=True):
            rows.append((kind, used[kind], sequence, count, slot))
            used[kind] += times * count
            slot += count
        sequence += times
    layout = np.array(sorted(rows), np.int64).reshape(-1, 5)
    base = np.int64(1) << 48
    keys = layout[:, 0] * base + layout[:, 1]

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            rank = rows["rank"].to_numpy()
            entry = layout[np.searchsorted(keys, rows["kind"].to_numpy() * base + rank, "right") - 1]
            within = rank - entry[:, 1]
            yield rows.drop(columns=["kind", "rank"]).assign(
                sequence_id=entry[:, 2] + within // entry[:, 3], slot=entry[:, 4] + within % entry[:, 3])
    return place


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, unit: int = UNIT) -> DataFrame:
    """Assign all tokens of ``docs`` to sequences of at most ``length`` tokens.

    A document is its text's ids (null text: none) and the end token 2. Returns
    one row per piece: doc_id, start, length, ids_crc32 (of the piece's ids as
    little-endian 32-bit numbers), doc_tokens, sequence_id and offset in the
    sequence. Repeated rows are packed as often as they occur. ``tokenizer`` is
    a tokenizers JSON file that workers can read.
    """
    pieces = stage_table(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _cut(tokenizer, length, unit), "doc_id long, start long, length long, ids_crc32 long, "
        "doc_tokens long, kind long, task long, rank long"), "token-pieces")
    counts = stage_table(pieces.groupBy("kind", "task").agg(F.count(F.lit(1)).alias("n")), "token-classes")
    demand = {kind: n for kind, n in counts.groupBy("kind").agg(F.sum("n")).collect()}  # one row per class
    before = Window.partitionBy("kind").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("kind", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    ranked = pieces.join(offsets, ["kind", "task"]).withColumn("rank", F.col("rank") + F.col("first"))
    placed = ranked.drop("task", "first").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "kind", "rank").mapInPandas(
        _place(patterns(demand, length // unit)), "doc_id long, start long, length long, ids_crc32 long, "
        "doc_tokens long, sequence_id long, slot long")
    inside = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0))).drop("slot")
