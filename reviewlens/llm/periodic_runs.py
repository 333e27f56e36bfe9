"""Stretches of a text that repeat with a period, such as a menu or a line pasted over and over.

A run is a stretch of words that equals itself shifted by a period, at least
twice as long as its smallest period, and that neither neighbour continues.

Periods come from a dictionary of basic factors: for each power of two, every
stretch of that many words has a number, equal for equal stretches of a text.
Occurrences of one number lie in progressions of constant steps. A run with a
period of L to 2L words shows itself as two occurrences of a stretch of L words
that far apart, at most three progressions from each other, and can be shifted
until one of them ends its progression; so comparing all members with the ends
of the nearest progressions finds every run. The numbers of longer stretches
then carry each find to its full length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.words import Words, portions

#: A factor table: places in ascending order, and the number of the stretch that starts at each.
Factors = tuple[np.ndarray, np.ndarray]


def _numbered(places: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places with a key that occurs twice or more, by key and place, and a number for each key."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.ones(len(keys) + 1, bool)
    new[1:-1] = keys[1:] != keys[:-1]
    repeated = ~(new[:-1] & new[1:])
    return places[order][repeated], np.cumsum(new[:-1])[repeated]


def _proposals(places: np.ndarray, numbers: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) of stretches of ``size`` words that return after ``size`` to twice as many words."""
    if not len(places):
        return places, places
    new = np.ones(len(places), bool)
    new[1:] = (numbers[1:] != numbers[:-1]) | (2 * np.diff(places) > size)
    progression = np.cumsum(new) - 1
    last = np.append(np.flatnonzero(new)[1:], len(places)) - 1
    found, periods = [], []
    for away in (1, 2, 3):
        for step in (away, -away):
            other = progression + step
            inside = (other >= 0) & (other < len(last))
            end = last[np.where(inside, other, 0)]
            period = np.abs(places[end] - places)
            good = inside & (numbers[end] == numbers) & (period >= size) & (period < 2 * size)
            found.append(np.minimum(places[end], places)[good])
            periods.append(period[good])
    at, period = np.concatenate(found), np.concatenate(periods)
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    fresh = np.ones(len(at), bool)  # finds that overlap belong to the same run
    fresh[1:] = (np.diff(period) != 0) | (np.diff(at) > size)
    return at[fresh], period[fresh]


def _equal(factors: Factors, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether equal stretches start at two places each."""
    places, numbers = factors
    a, b = (np.minimum(np.searchsorted(places, x), len(places) - 1) for x in (one, other))
    return (places[a] == one) & (places[b] == other) & (numbers[a] == numbers[b])


def find_runs(words: np.ndarray, bounds: np.ndarray, least: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of all runs of ``least`` words or more, by start and period.

    ``words`` holds the words of many texts as numbers, ``bounds`` where each
    text starts and the last one ends. No run crosses texts. Time grows with
    the words times the logarithm of the longest repeated stretch.
    """
    ends = np.repeat(bounds[1:], np.diff(bounds))
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((words, text))
    changes = np.ones(len(words), bool)
    changes[1:] = (np.diff(text[order]) != 0) | (words[order][1:] != words[order][:-1])
    keys = np.empty(len(words), np.int64)
    keys[order] = np.cumsum(changes)
    places, tables, proposed, size = np.arange(len(words)), [], [], 1
    while True:
        places, numbers = _numbered(places, keys)
        if not len(places):
            break
        proposed.append(_proposals(places, numbers, size))
        order = np.argsort(places)
        places, numbers = places[order], numbers[order]
        tables.append((places, numbers))
        after = np.minimum(np.searchsorted(places, places + size), len(places) - 1)
        whole = (places[after] == places + size) & (places + 2 * size <= ends[places])
        keys = numbers[whole] * (len(words) + 1) + numbers[after[whole]]
        places, size = places[whole], 2 * size
    if not proposed:
        return (np.empty(0, np.int64),) * 3
    start, period = (np.concatenate(x) for x in zip(*proposed, strict=True))
    end = start.copy()
    for level in reversed(range(len(tables))):
        size = 1 << level
        end += size * _equal(tables[level], end, end + period)
        start -= size * _equal(tables[level], start - size, start + period - size)
    end += period
    long = end - start >= np.maximum(least, 2 * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    first = np.ones(len(start), bool)  # multiples of a period give the same stretch
    first[1:] = (np.diff(start) != 0) | (np.diff(end) != 0)
    start, end, period = start[first], end[first], period[first]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _describe(least: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            words = Words(batch.column("text"), lower=False)
            start, end, period = find_runs(words.hashes, words.bounds, least)
            covered = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(covered, start + period, 1)
            np.add.at(covered, end, -1)
            kept = np.cumsum(covered)[:-1] == 0
            offsets = np.searchsorted(start, words.bounds)
            texts = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                parts = (text or "").encode().split()
                if offsets[i] < offsets[i + 1]:
                    parts = compress(parts, kept[words.bounds[i]:words.bounds[i + 1]].tolist())
                texts.append(b" ".join(parts).decode())
            first = np.repeat(words.bounds[:-1], np.diff(offsets))
            runs = pa.StructArray.from_arrays([pa.array(start - first), pa.array(end - start), pa.array(period)],
                                              ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs),
                 pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])
    return describe


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """All runs of ``least`` words or more of every text, and the text with each run cut to its first period.

    Words are what white space separates, compared as they are. Returns
    doc_id, runs (start as a word number from 0, length and smallest period in
    words, by start and period) and collapsed (the words left, joined by one
    space), one row per row of ``docs``. A word is left out if any run holds it
    after its first period. Only doc_id and text are read. Null, empty and
    blank texts have no runs and an empty collapsed text; repeated rows give
    repeated results. Texts are handled whole, each within one task, and
    nothing is shuffled.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _describe(least), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                          "runs array<struct<start: long, length: long, period: long>>, collapsed string")


def longest_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """How many runs each text has, its longest run, and checksums of all runs and of the collapsed text.

    Of equally long runs, the first start counts, then the smallest period.
    exponent_milli tells how often the period fits, in thousandths. Texts
    without runs have nulls for the run, and the checksum of an empty list.
    """
    found = periodic_runs(docs, least)
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select("doc_id", "runs", "collapsed", longest.alias("longest")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
