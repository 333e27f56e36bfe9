"""Near-duplicate embeddings, found through the order of their nearest reference points.

Every vector is described by the pivots nearest to it. Vectors that point the
same way share most of these, so the index lists vectors by the pairs of pivots
that they have in common: two vectors meet in a list where their count of
shared pivots reaches two. Within a list, one matrix product gives all cosines
and another the shared pivots, by which a pair that meets in several lists is
counted in the first of them only.

Equal vectors count as one until the end. Long lists are compared in blocks, each
pair of blocks in a task of its own choosing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import components
from reviewlens.session import stage_table

#: Pivots that describe a vector. Pairs at a cosine of 0.93 share two of these in 99% of cases.
NEAREST = 7
#: Vectors that pivots are taken from, and the least and most pivots.
SAMPLE, FEWEST, MOST = 8192, 64, 4096
#: Vectors of a list that are compared with each other at once.
BLOCK = 1024


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of unit length in double precision, filled up with zeros; zeros for unusable ones."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    out = np.zeros((len(vectors), width))
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)  # null components become NaN
    row = np.repeat(np.arange(len(vectors)), lengths)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    largest = np.abs(out).max(axis=1, initial=0)
    usable = np.isfinite(largest) & (largest > 0)
    out[~usable] = 0
    out[usable] /= largest[usable, None]
    out[usable] /= np.linalg.norm(out[usable], axis=1)[:, None]
    return out


def choose_pivots(sample: np.ndarray, n: int) -> np.ndarray:
    """``n`` reference points: vectors of the sample that are not near each other, then fixed random directions."""
    sample = sample[(sample != 0).any(axis=1)]
    chosen = np.empty((0, sample.shape[1]))
    for low in range(0, len(sample), 1024):
        block = sample[low:low + 1024]
        block = block[(block @ chosen.T).max(axis=1, initial=-1) < 0.9]
        near = np.tril(block @ block.T >= 0.9, -1)
        taken = np.zeros(len(block), bool)
        for i in range(len(block)):
            taken[i] = not (near[i] & taken).any()
        chosen = np.concatenate([chosen, block[taken]])[:n]
        if len(chosen) == n:
            return chosen
    random = np.random.default_rng(17).normal(size=(n - len(chosen), sample.shape[1]))
    return np.concatenate([chosen, random / np.linalg.norm(random, axis=1, keepdims=True)])


def _describe(pivots: np.ndarray):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(low, BLOCK)
                vectors = _matrix(batch.column("embedding"), pivots.shape[1])
                usable = (vectors != 0).any(axis=1) & batch.column("label").is_valid().to_numpy(zero_copy_only=False)
                nearest = np.sort(np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :NEAREST], axis=1)
                sizes = batch.column("embedding").value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                codes = [hashlib.blake2b(row[:size].tobytes(), digest_size=16).digest() if ok else None
                         for row, size, ok in zip(vectors, sizes.tolist(), usable.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"), pa.array(sizes.astype(np.int32)),
                     pa.array(codes, pa.binary()), pa.array(list(nearest.astype(np.int32)), pa.list_(pa.int32())),
                     pa.array(list(vectors), pa.list_(pa.float64()))],
                    ["vec_id", "label", "size", "code", "pivots", "vector"])
    return describe


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one list at a time, from rows in the order of ``list``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        names = batch.column("list").to_numpy()
        cuts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), len(names)]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            if held and low < high and held[-1].column("list")[0].as_py() != names[low]:
                yield pa.Table.from_batches(held)
                held = []
            if low < high:
                held.append(batch.slice(low, high - low))
    if held:
        yield pa.Table.from_batches(held)


def _tree(linked: np.ndarray) -> np.ndarray:
    """For each item the item it was reached from, in trees that span what is linked; roots have themselves."""
    above = np.arange(len(linked))
    rest = np.ones(len(linked), bool)
    for root in range(len(linked)):
        reached = [root] if rest[root] else []
        rest[root] = False
        while reached:
            item = reached.pop()
            found = np.flatnonzero(linked[item] & rest)
            above[found] = item
            rest[found] = False
            reached.extend(found.tolist())
    return above


def _compare(least: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for rows in _lists(batches):
            ids, copies = rows.column("id").to_numpy(), rows.column("copies").to_numpy()
            vectors = rows.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            pivots = rows.column("pivots").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            linked = vectors @ vectors.T >= least
            # A pair's first list is that of its two smallest common pivots: one is common before this list's second.
            before = pivots < rows.column("second")[0].as_py()
            names, place = np.unique(pivots, return_inverse=True)
            has = np.zeros((len(ids), len(names)), np.float32)
            has[np.nonzero(before)[0], place.reshape(pivots.shape)[before]] = 1
            linked &= has @ has.T == 1
            block = rows.column("block").to_numpy()
            if rows.column("crossed")[0].as_py():
                linked &= block[:, None] != block
            np.fill_diagonal(linked, False)
            links = linked @ copies
            some = np.flatnonzero(links)
            if len(some):
                out.append((ids[some], ids[_tree(linked)[some]], links[some]))
                size += len(some)
            if size > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)],
                                                 ["a", "b", "links"])
                out, size = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)],
                                             ["a", "b", "links"])
    return compare


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of the same label whose cosine is ``least`` or more, and group what is linked.

    Reads vec_id, label and embedding. Returns vec_id, n_links (other vectors
    linked directly), component_id (the smallest vec_id reachable, itself
    included) and kept (vec_id = component_id), one row per row of ``vectors``.
    Cosines are in double precision, and no pair below ``least`` is linked. The
    index finds nearly all pairs, 99% of those right at 0.93; equal vectors are
    always linked.

    Vectors that are null, zero or hold null or non-finite components, and those
    without a label, are linked with nothing; so are vectors of different
    length. Rows without a vec_id have no links and a null component, and are
    kept. Repeated rows count as one vector.

    Pivots come from up to 8,192 vectors, whatever the table's size. Their number
    grows with the root of the table's, so that lists stay short.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                             F.col("embedding").cast("array<double>").alias("embedding"))
    rows, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    width = max(width or 1, 1)
    sample = vectors.orderBy(F.xxhash64("vec_id")).select("embedding").limit(SAMPLE).toArrow()
    pivots = spark.sparkContext.broadcast(choose_pivots(
        _matrix(sample.column("embedding"), width), int(np.clip((rows / 6) ** 0.5, FEWEST, MOST))))
    described = stage_table(vectors.mapInArrow(
        lambda batches: _describe(pivots.value)(batches),
        "vec_id long, label string, size int, code binary, pivots array<int>, vector array<double>"), "vectors")
    usable = described.where("code is not null and vec_id is not null")
    distinct = stage_table(usable.groupBy("label", "code").agg(
        F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies")), "vectors-distinct")
    first = described.join(distinct, ["label", "code"]).where("vec_id = id").dropDuplicates(["label", "code"])
    pairs = F.expr("""flatten(transform(sequence(0, size(pivots) - 2), i ->
        transform(slice(pivots, i + 2, size(pivots)), second -> struct(pivots[i] as first, second))))""")
    postings = first.select("id", F.explode(pairs).alias("pair"), "label", "size").select(
        "id", F.xxhash64("label", "size", "pair").alias("list"), "pair.second")
    blocks = postings.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"),
                                          F.count(F.lit(1)).alias("n")).where("n > 1")
    own = F.pmod(F.xxhash64("id"), "blocks")
    met = postings.join(blocks, "list").withColumn("block", own).select("id", "list", "second", "block", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")).select(
            "id", "second", "block", (F.col("block") != F.col("other")).alias("crossed"),
            F.xxhash64("list", F.least("block", "other"), F.greatest("block", "other")).alias("list"))
    met = met.join(first.select("id", "copies", "pivots", "vector"), "id")
    links = stage_table(met.repartition("list").sortWithinPartitions("list", "id").mapInArrow(
        _compare(least), "a long, b long, links long"), "vectors-links")
    near = links.groupBy("a").agg(F.sum("links").alias("links"))
    groups = components(links.select("a", "b"))
    found = distinct.join(near, distinct.id == near.a, "left").drop("a").join(
        groups.withColumnRenamed("id", "node"), F.col("id") == F.col("node"), "left").select(
            "label", "code", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return described.select("vec_id", "label", "code").join(found, ["label", "code"], "left").select(
        "vec_id", F.when(F.col("vec_id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias(
            "n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
