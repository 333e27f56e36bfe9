"""Mix sources to target weights with the cube method.

A source's target fixes how often each of its documents is taken on average:
some whole copies for all, and one more for a part of them. That part is a
balanced sample. Inclusion probabilities start equal and move only within the
null space of two constraints, the source's number of words and of documents,
until nearly every document is in or out; the few left over are settled last.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import stage_table

WEIGHTS, MOST_COPIES = (5, 2, 1), 3
#: Documents of a source whose probabilities one task moves at a time.
BLOCK = 20_000
#: Documents of a source that are settled together at the end, besides those left over.
LANDING = 10
_UNIT = "source string, doc_id long, size long, share double, block long, taken boolean"


def word_count(text: Column | str = "text") -> Column:
    """Number of words (runs of anything but white space) of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(units: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most: int = MOST_COPIES) -> DataFrame:
    """Words that the mix takes from each source: source, source_size, target.

    ``weights`` repeat over the sources in order of their names, null last.
    Targets share the size of all sources; one that would pass ``most`` times
    its source's size stops there, and the rest is shared anew. Only sums reach
    the driver.
    """
    sizes = units.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights)) + 1)
    sizes = stage_table(sizes.withColumn("weight", weight), "source-sizes")
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        capped = F.col("source_size") * most <= F.col("weight") * F.lit(level)
        stopped, weight = sizes.agg(F.sum(F.when(capped, F.col("source_size") * most).otherwise(0)),
                                    F.sum(F.when(capped, 0).otherwise(F.col("weight")))).first()
        now = (total - stopped) / weight if weight else level
        if now <= level:
            break
        level = now
    target = F.least(F.col("source_size") * float(most), F.col("weight") * F.lit(float(level)))
    return sizes.select("source", "source_size", target.alias("target"))


def balance(sizes: np.ndarray, shares: np.ndarray, coins: np.ndarray) -> np.ndarray:
    """Move ``shares`` to 0 or 1, keeping their sum and their sum weighted by ``sizes``.

    At most about three shares stay between 0 and 1. Each move lies in the
    null space of both sums and is drawn so that every share keeps its value
    on average. Among the documents in hand, the largest moves most, so those
    left over are small.
    """
    shares = shares.astype(float).copy()
    order = iter(np.argsort(-sizes, kind="stable").tolist())
    size, share, coin = sizes.tolist(), shares.tolist(), coins.tolist()
    hand: list[int] = []
    while True:
        hand = [i for i in hand if 0 < share[i] < 1]
        hand.extend(itertools.islice(order, 8 - len(hand)))
        hand = [i for i in hand if 0 < share[i] < 1]
        n = len(hand)
        if n < 2:
            rest = next(order, None)
            if rest is None:
                break
            hand.append(rest)
            continue
        mean = sum(size[i] for i in hand) / n
        apart = [size[i] - mean for i in hand]
        spread = sum(x * x for x in apart)
        # Project the axis of one document on the null space, the largest that can move.
        for k in range(n):
            slope = apart[k] / spread if spread > 1e-9 else 0.0
            move = [-1 / n - slope * x for x in apart]
            move[k] += 1
            if move[k] > 1e-9:
                break
        else:
            nxt = next(order, None)
            if nxt is None:
                break
            hand.append(nxt)
            continue
        up = min(((1 - share[i]) if m > 0 else -share[i]) / m for i, m in zip(hand, move) if abs(m) > 1e-12)
        down = min((share[i] if m > 0 else share[i] - 1) / m for i, m in zip(hand, move) if abs(m) > 1e-12)
        step = up if coin[hand[0]] * (up + down) < down else -down
        for i, m in zip(hand, move):
            value = share[i] + step * m
            share[i] = 0.0 if value < 1e-9 else 1.0 if value > 1 - 1e-9 else value
    return np.array(share)


def _land(sizes: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """The choice for the last few documents that comes nearest to both sums."""
    choices = (np.arange(1 << len(sizes))[:, None] >> np.arange(len(sizes))) & 1
    words = np.abs(choices @ sizes - shares @ sizes)
    return choices[np.lexsort((np.abs(choices.sum(axis=1) - shares.sum()), words))[0]].astype(float)


def _settle(last: bool):
    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "coin", "doc_id"], ignore_index=True)
        size, share = rows["size"].to_numpy(), rows["share"].to_numpy()
        # The last step keeps a few documents of every size back, to make up for what is left over.
        free = np.ones(len(rows), bool)
        if last:
            free[np.linspace(0, len(rows) - 1, min(len(rows), LANDING)).astype(int)] = False
        share = share.copy()
        share[free] = balance(size[free], share[free], rows["coin"].to_numpy()[free])
        open_ = np.flatnonzero((share > 0) & (share < 1))
        if last and len(open_):
            share[open_] = _land(size[open_], share[open_])
        taken = pd.array(share == 1, "boolean")
        taken[(share > 0) & (share < 1)] = pd.NA
        return rows.assign(share=share, taken=taken)[["source", "doc_id", "size", "share", "block", "taken"]]
    return settle


def mixture(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES,
            block: int = BLOCK) -> DataFrame:
    """How often the mix takes each document.

    Returns source, doc_id, size (words), source_size, target (words of the
    source in the mix) and copies (0 to ``most``). Rows with equal source and
    doc_id are taken together and have one row here, with their common size;
    null values count as values. Documents without words get the same chance
    as others. Reruns over the same rows take the same documents.
    """
    sized = docs.select(F.col("source").cast("string").alias("source"),
                        F.col("doc_id").cast("long").alias("doc_id"), word_count().alias("size"))
    units = stage_table(sized.groupBy("source", "doc_id").agg(F.sum("size").alias("size")), "mix-units")
    targets = stage_table(source_targets(units, weights, most), "mix-targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    each = targets.select(F.col("source").alias("_source"), F.least(ratio, F.lit(float(most))).alias("_ratio"))
    parts = units.join(each, units.source.eqNullSafe(each._source)).drop("_source").withColumn(
        "share", F.col("_ratio") - F.floor("_ratio")).withColumn("block", F.lit(0).cast("long"))
    whole = parts.where("share < 1e-9 or share > 1 - 1e-9").select(
        "source", "doc_id", "size", "share", "block", (F.col("share") > 0.5).alias("taken"))
    open_ = parts.where("share >= 1e-9 and share <= 1 - 1e-9")
    blocks = -(-units.count() // block)
    settled = [whole]
    while True:
        coin = F.shiftrightunsigned(F.xxhash64("doc_id", "source", F.lit(blocks)), 11) / float(1 << 53)
        spread = open_.select("source", "doc_id", "size", "share", coin.alias("coin"), F.pmod(
            F.xxhash64("doc_id", "source"), F.lit(max(1, blocks))).alias("block"))
        moved = stage_table(spread.groupBy("source", "block").applyInPandas(_settle(blocks <= 1), _UNIT),
                            "mix-settled")
        settled.append(moved.where("taken is not null"))
        if blocks <= 1:
            break
        open_ = moved.where("taken is null")
        blocks = -(-blocks * 4 // block)
    out = settled[0]
    for part in settled[1:]:
        out = out.union(part)
    joined = out.drop("share", "block").join(targets.withColumnRenamed("source", "_source"),
                                             F.col("source").eqNullSafe(F.col("_source")))
    ratio = F.least(ratio, F.lit(float(most)))
    return joined.select("source", "doc_id", "size", "source_size", "target",
                         (F.floor(ratio) + F.col("taken").cast("long")).alias("copies"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``mixture`` takes it, all columns as they are."""
    taken = mixture(docs, weights, most).where("copies > 0").select(F.struct("source", "doc_id").alias("unit"), "copies")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.struct(
        F.col("source").cast("string").alias("source"), F.col("doc_id").cast("long").alias("doc_id")).alias("unit"))
    return rows.join(taken, "unit").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
