"""Phrases that occur together more often than their parts suggest, per language.

Only the longest windows are counted: each word with the words after it, filled
up with blanks at the end of a piece of text. Counts of shorter phrases are sums
over the windows that start with them, which a ROLLUP over the window's words
gives, down to the number of all words.

Most long windows occur once. Before the ROLLUP, windows that are too rare to
matter are cut by their last word, level by level, and added up again; sums over
shorter prefixes stay exact. Words travel as 64-bit hashes, and as columns of
whole batches rather than row by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.words import SPACES, Words, mix, portions
from reviewlens.session import stage_table

#: Characters that end a piece of text; no phrase crosses them.
ENDS = np.isin(np.arange(256), [*b".,;:!?\n\x0b\x0c\r"])
#: Windows that a counting task holds before it passes their counts on.
HELD = 2_000_000
#: Parts in which a counting task adds up the windows it holds.
PARTS = 8
#: Places that a word's hash can fall on when spellings are looked up, a power of two.
PLACES = 1 << 20
#: Bytes of text whose windows are added up in one task.
SHARE = 6 << 20


def _windows(batch: pa.RecordBatch, longest: int) -> np.ndarray:
    """One column per word: language, the word and those after it (0 past the end of its piece), and 1."""
    words = Words(batch.column("text"), separators=SPACES | ENDS)
    out = np.zeros((longest + 2, len(words.hashes)), np.uint64)
    if len(words.hashes):
        text = np.repeat(np.arange(batch.num_rows), words.counts)
        piece = np.cumsum(ENDS[words.data], dtype=np.int32)[words.starts] + text
        out[0] = batch.column("lang").to_numpy(zero_copy_only=False).view(np.uint64)[text]
        out[1] = words.hashes
        for k in range(1, longest):
            same = piece[k:] == piece[:-k]
            out[k + 1, :len(same)] = np.where(same, words.hashes[k:], np.uint64(0))
        out[-1] = 1
    return out


def _hashes(rows: np.ndarray) -> np.ndarray:
    """One hash per column."""
    out = np.zeros(rows.shape[1], np.uint64)
    for row in rows:
        out = mix(out * np.uint64(0xD1342543DE82EF95) + row)
    return out


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each key starts in it."""
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = np.diff(keys[order]) != 0
    return order, np.flatnonzero(new)


def _added_up(windows: np.ndarray) -> np.ndarray:
    """Distinct windows with the sums of their counts."""
    order, at = _groups(_hashes(windows[:-1]))
    counts = np.add.reduceat(windows[-1][order], at) if len(at) else windows[-1]
    windows = windows[:, order[at]]
    windows[-1] = counts
    return windows


def _dealt(windows: np.ndarray, width: int, shares: int) -> pa.RecordBatch:
    """Windows by shares, so that those with the same language and first ``width`` words meet.

    Each row lists its words once, and windows as 16-bit places in that list.
    """
    share = (_hashes(windows[:width + 1]) % np.uint64(shares)).astype(np.int64)
    order = np.argsort(share, kind="stable")
    share, rows, most = share[order], [], (1 << 16) // (len(windows) - 1)
    cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), len(share)]
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        for first in range(low, high, most):
            part = windows[:, order[first:min(high, first + most)]]
            words, places = np.unique(part[:-1], return_inverse=True)
            places = places.reshape(len(windows) - 1, -1).astype(np.uint16)
            alike = np.lexsort((places[1], places[0]))  # compresses better
            rows.append((int(share[low]), words.tobytes(), places[:, alike].tobytes(), part[-1][alike].tobytes()))
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
        zip(*rows, strict=True), (pa.int64(), *[pa.binary()] * 3), strict=True)], ["share", "words", "places", "counts"])


def _gathered(share: pa.Table, longest: int) -> np.ndarray:
    counts = [np.frombuffer(x.as_buffer(), np.uint64) for x in share.column("counts")]
    out, low = np.empty((longest + 2, sum(map(len, counts))), np.uint64), 0
    for words, places, n in zip(share.column("words"), share.column("places"), counts, strict=True):
        places = np.frombuffer(places.as_buffer(), np.uint16).reshape(longest + 1, -1)
        out[:-1, low:low + len(n)] = np.frombuffer(words.as_buffer(), np.uint64)[places]
        out[-1, low:low + len(n)] = n
        low += len(n)
    return out


def _passed_on(held: list[np.ndarray], longest: int, shares: int) -> Iterator[pa.RecordBatch]:
    """Add up held windows and deal them, a few shares at a time, so that only a small part is copied at once."""
    parts = [(_hashes(windows[:-1]) % np.uint64(shares) % np.uint64(PARTS)).astype(np.uint8) for windows in held]
    for k in range(min(PARTS, shares)):
        windows = np.concatenate([x[:, part == k] for x, part in zip(held, parts, strict=True)], axis=1)
        if windows.shape[1]:
            yield _dealt(_added_up(windows), longest, shares)


def _count(longest: int, shares: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in portions(batches):
            held.append(_added_up(_windows(batch, longest)))
            size += held[-1].shape[1]
            if size >= HELD:
                yield from _passed_on(held, longest, shares)
                held, size = [], 0
        if size:
            yield from _passed_on(held, longest, shares)
    return count


def _shorten(longest: int, width: int, least: int, shares: int):
    """Cut the word at ``width`` off windows whose beginning up to it occurs fewer than ``least`` times."""
    def shorten(share: pa.Table) -> pa.Table:
        windows = _gathered(share, longest)
        order, at = _groups(_hashes(windows[:width + 1]))
        total = np.add.reduceat(windows[-1][order], at)
        windows[width:-1, order[np.repeat(total < least, np.diff(np.append(at, len(order))))]] = 0
        windows = _added_up(windows)
        if width > 1:
            return pa.Table.from_batches([_dealt(windows, width - 1, max(1, shares // 2))])
        return pa.table([pa.array(row.view(np.int64)) for row in windows],
                        ["lang", *(f"word{k}" for k in range(1, longest + 1)), "n"])
    return shorten


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """How often each phrase of up to ``longest`` words occurs in each language, if ``least`` times or more.

    ``docs`` has text and lang, a hash of the language. Returns lang, words (a
    list of word hashes) and n. The empty list stands for all words.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = max(1, size // SHARE)
    packed, columns = "share long, words binary, places binary, counts binary", [f"word{k}" for k in range(1, longest + 1)]
    windows = docs.mapInArrow(_count(longest, shares), packed)
    for width in range(longest, 0, -1):
        after = packed if width > 1 else f"lang long, {' long, '.join(columns)} long, n long"
        windows = windows.groupBy("share").applyInArrow(_shorten(longest, width, least, shares), after)
        shares = max(1, shares // 2)  # shorter windows are fewer
    sums = windows.rollup("lang", *columns).agg(F.sum("n").alias("n"))
    phrase = F.array_compact(F.array(*columns))
    return stage_table(sums.where("lang is not null").select("lang", phrase.alias("words"), "n").where(
        ~F.array_contains("words", 0) & ((F.size("words") == 0) | (F.col("n") >= least))), "phrase-counts")


def _spellings(wanted: np.ndarray):
    """Hash and spelling of the words whose hash falls on a place in ``wanted``."""
    def spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            words = Words(batch.column("text"), separators=SPACES | ENDS)
            some = np.flatnonzero(wanted[(words.hashes % np.uint64(PLACES)).astype(np.int64)])
            hashes, first = np.unique(words.hashes[some], return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)),
                 pa.array([words.word(i).lower().decode() for i in some[first]], pa.string())], ["word", "spelling"])
    return spellings


#: Counts have up to 15 digits, so the products stay within 38.
_SCORE = """cast(1000000 as decimal(7,0)) * (cast(a as decimal(15,0)) * cast(a as decimal(15,0)))
    div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))"""
_INNER = """flatten(transform(sequence(2, size(words) - 1),
    width -> transform(sequence(1, size(words) - width + 1), start -> slice(words, start, width))))"""


def _spelt(best: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``phrase``, the words of each row as text."""
    each = best.select("lang", "words", F.posexplode("words").alias("place", "word"))
    words = each.select("word").distinct()
    wanted = np.zeros(PLACES, bool)  # few other words pass, and the join drops those
    wanted[[row[0] for row in words.select(F.col("word").bitwiseAND(PLACES - 1)).distinct().collect()]] = True
    wanted = docs.sparkSession.sparkContext.broadcast(wanted)
    spellings = docs.select("text").mapInArrow(
        lambda batches: _spellings(wanted.value)(batches), "word long, spelling string").join(words, "word").groupBy("word").agg(F.min("spelling").alias("spelling"))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "spelling"))),
                                    lambda word: word["spelling"]), " ")
    return best.join(each.join(spellings, "word").groupBy("lang", "words").agg(text.alias("phrase")), ["lang", "words"])


def phrases(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, inside: int = 50) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words, those that belong together most first.

    Texts are lower-cased (A to Z), split into pieces at punctuation marks and
    line ends, and into words at spaces and tabs. A phrase occurs ``a`` times,
    ``least`` or more. It is cut in two where ``a * a / (l * r)`` is smallest,
    ``l`` and ``r`` being how often the parts occur; the score is that value in
    millionths, rounded down. Left out are phrases inside a longer one that
    makes up ``inside`` percent of their occurrences or more.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and
    score. Ties go to the more frequent phrase, then by the phrase's bytes.
    Null languages count as ``und``, null texts as empty; repeated rows count
    each time. Languages without such a phrase, and empty tables, have no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("name"), "text").withColumn("lang", F.xxhash64("name"))
    counts = phrase_counts(docs.select("lang", "text"), longest, least)
    found = counts.where(F.size("words") > 1)
    part = lambda side, count: counts.select("lang", F.col("words").alias(side), F.col("n").alias(count))
    cut = found.select("lang", "words", F.col("n").alias("a"), F.explode(
        F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).withColumns({
            "first": F.slice("words", F.lit(1), F.col("k")), "rest": F.slice("words", F.col("k") + 1, F.size("words"))})
    scored = cut.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).groupBy(
        "lang", "words").agg(F.min(F.struct(F.expr(_SCORE).alias("score"), "k", "a", "l", "r")).alias("cut"))
    around = found.where(F.size("words") > 2).select("lang", F.col("n").alias("longer"), F.explode(
        F.expr(_INNER)).alias("words")).groupBy("lang", "words").agg(F.max("longer").alias("longer"))
    free = scored.select("lang", "words", "cut.*").join(around, ["lang", "words"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("a")))
    first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = stage_table(free.withColumn("place", F.rank().over(first)).where(F.col("place") <= top).select(
        "lang", "words", "a", "l", "r", "score"), "phrases-best")
    first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = _spelt(best, docs).withColumn("rank", F.row_number().over(first).cast("long")).where(F.col("rank") <= top)
    names = docs.select("lang", "name").distinct()
    return ranked.join(part("words", "n").where(F.size("words") == 0).drop("words"), "lang").join(names, "lang").select(
        F.col("name").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score")
