"""MinHash fingerprints of documents, and the similar documents they lead to.

A fingerprint holds eight bits of each of 128 minima over a text's five-word
shingles, in hexadecimal. The share of equal places estimates the Jaccard
similarity of two texts without reading them again.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from reviewlens.llm.components import components
from reviewlens.llm.minhash import PERMUTATIONS, minima
from reviewlens.llm.near_copies import BLOCK, loose_groups, runs
from reviewlens.llm.words import Words, mix, portions
from reviewlens.session import stage_table


def fingerprints(texts: pa.Array) -> np.ndarray:
    """Fingerprints as rows of bytes; null counts as empty, and all texts without words have the same."""
    out = []
    for part in portions([pa.RecordBatch.from_arrays([texts], ["text"])]):
        for shingles in Words(part.column(0)).shingles():
            low = mix(minima(shingles).astype(np.uint64))
            out.append((low & np.uint64(255)).astype(np.uint8))
    return np.array(out, np.uint8).reshape(-1, PERMUTATIONS)


def likenesses(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarities of fingerprints in the same rows, corrected for chance, from 0 to 1."""
    return np.clip(((one == other).mean(axis=1) - 1 / 256) / (1 - 1 / 256), 0, 1)


@F.arrow_udf(StringType())
def fingerprint(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Fingerprint of a text column, in hexadecimal."""
    for column in texts:
        yield pa.array([row.tobytes().hex() for row in fingerprints(column)], pa.string())


@F.arrow_udf(DoubleType())
def likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    """Estimated Jaccard similarity of two fingerprints, from 0 to 1; null if either is null."""
    known = pc.and_(one.is_valid(), other.is_valid()).to_numpy(zero_copy_only=False)
    codes = [np.frombuffer(bytes.fromhex("".join(x.filter(pa.array(known)).to_pylist())), np.uint8)
             .reshape(-1, PERMUTATIONS) for x in (one, other)]
    out = np.full(len(known), np.nan)
    out[known] = likenesses(*codes)
    return pa.array(out, mask=~known)


def _blocks(docs: DataFrame, groups: DataFrame, copies: DataFrame) -> DataFrame:
    """Texts of ``groups`` dealt to blocks so that any two texts of a group meet in exactly one.

    A large group is cut into sides of about half a block. Each side meets
    itself (side 0) and every other one (sides 1 and 2) in a block of their own.
    """
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size")).select(
        "component", F.when(F.col("size") <= BLOCK, 1).otherwise(F.ceil(2 * F.col("size") / BLOCK)).alias("sides"))
    own = F.col("own")
    meeting = lambda other: F.struct(
        F.xxhash64("component", F.least(own, other), F.greatest(own, other)).alias("part"),
        F.when(own == other, 0).when(own < other, 1).otherwise(2).alias("side"))
    dealt = groups.join(sizes, "component").join(copies.select(F.col("first").alias("id"), "copies"), "id").withColumn(
        "own", F.pmod(F.xxhash64("id"), "sides")).select("id", "copies", F.explode(F.transform(
            F.sequence(F.lit(0).cast("long"), F.col("sides") - 1), meeting)).alias("at"))
    dealt = stage_table(dealt, "similar-blocks")  # its size is then known, so that few groups leave most texts in place
    return docs.join(dealt, docs.doc_id == dealt.id).select("at.part", "at.side", "id", "copies", "text").repartition(
        "part").sortWithinPartitions("part", "id")


def _links(block: pa.Table, percent: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Every link of a block once: a row, the rows linked with it, and their similarities."""
    side = block.column("side").to_numpy()
    sets = Words(block.column("text")).shingles()
    sizes = np.array([len(x) for x in sets])
    order = np.lexsort((sizes, side))
    values, flat = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    flat, member = flat.astype(np.int32), np.zeros(len(values), np.int32)
    side, sizes = side[order], sizes[order]
    ends = np.cumsum(sizes)
    starts = ends - sizes
    second = int(np.searchsorted(side, 2))
    for i in range(second):
        first = i + 1 if side[i] == 0 else second
        # Only sets of about the same size can be similar.
        low, high = first + np.searchsorted(sizes[first:], [-(-percent * sizes[i] // 100), 100 * sizes[i] // percent + 1])
        if low == high:
            continue
        own = flat[starts[i]:ends[i]]
        member[own] = 1
        common = np.add.reduceat(member[flat[starts[low]:ends[high - 1]]], starts[low:high] - starts[low])
        member[own] = 0
        union = sizes[i] + sizes[low:high] - common
        found = np.flatnonzero(100 * common >= percent * union)
        if len(found):
            yield order[i], order[low + found], common[found] / union[found]


def _each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Blocks with one row per text."""
    for _, block in runs(batches, "part", sys.maxsize):
        yield block.take(np.unique(block.column("id").to_numpy(), return_index=True)[1])


def _pairs(percent: int):
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _each_block(batches):
            ids = block.column("id").to_numpy()
            for i, found, similarity in _links(block, percent):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.maximum(ids[i], ids[found])), pa.array(np.minimum(ids[i], ids[found])),
                     pa.array(similarity)], ["doc_id", "like_id", "similarity"])
    return pairs


def _counts(percent: int):
    """Per text of a block: the smallest one it is connected with there, and how many documents it is linked with."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _each_block(batches):
            ids, copies = block.column("id").to_numpy(), block.column("copies").to_numpy()
            low, n = ids.copy(), np.zeros(len(ids), np.int64)
            for i, found, _ in _links(block, percent):
                n[i] += copies[found].sum()
                n[found] += copies[i]
                if (low[found] != low[i]).any():
                    joined = np.append(low[found], low[i])
                    low[np.isin(low, joined)] = joined.min()
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(low), pa.array(n)], ["id", "low", "n"])
    return counts


def _compared(docs: DataFrame, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Signatures of all rows, each different text's first doc_id and number of documents, and blocks to compare."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed, _, _, groups = loose_groups(docs, percent)
    signed = signed.where("doc_id is not null").select("doc_id", "digest", "n_shingles")
    copies = stage_table(signed.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("first"), F.count_distinct("doc_id").alias("copies")), "similar-copies")
    return signed, copies, _blocks(docs, groups, copies)


def similar_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """All links between similar texts: (doc_id, like_id, similarity), like_id being the smaller.

    Two texts are linked if they share ``percent`` of their shingles or more.
    Similarity is exact, on full shingle sets. Of documents with equal shingles
    the first stands for all; the others are linked with it only. Rows without
    doc_id or words have no links; repeated rows count once. Pages of one large
    template can have very many links; :func:`count_similar` only counts them.
    """
    signed, copies, blocks = _compared(docs, percent)
    equal = signed.join(copies, ["digest", "n_shingles"]).where("doc_id <> first").select(
        "doc_id", F.col("first").alias("like_id"), F.lit(1.0).alias("similarity")).distinct()
    return blocks.mapInArrow(_pairs(percent), "doc_id long, like_id long, similarity double").union(equal)


def count_similar(docs: DataFrame, percent: int = 80) -> DataFrame:
    """How many others each document is similar to: (doc_id, similar_id, n_similar).

    ``n_similar`` counts every other document that shares ``percent`` of the
    shingles or more, copies included. ``similar_id`` is the smallest doc_id
    reachable over such links, the document itself included. Links are counted
    where they are found, so what is stored grows with the documents.
    """
    signed, copies, blocks = _compared(docs, percent)
    found = stage_table(blocks.mapInArrow(_counts(percent), "id long, low long, n long"), "similar-counts")
    linked = found.groupBy("id").agg(F.sum("n").alias("n")).join(components(found.select("id", "low")), "id", "left")
    texts = copies.join(linked.withColumnRenamed("id", "first"), "first", "left").select(
        "digest", "n_shingles", F.coalesce("component", "first").alias("similar_id"),
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_similar"))
    return signed.join(texts, ["digest", "n_shingles"], "left").select(
        "doc_id", F.coalesce("similar_id", "doc_id").alias("similar_id"),
        F.coalesce("n_similar", F.lit(0)).alias("n_similar"))
