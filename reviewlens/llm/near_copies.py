"""Near-copy detection with b-bit MinHash.

Every text becomes the set of its distinct five-word shingles. 128 minima per
set give 24 band keys of five minima, or more keys of fewer minima for a limit
under 85%; texts that share a key are candidates.
Of each minimum only the low four bits are kept, packed into 64 bytes, and
equal nibbles, corrected for chance collisions, estimate the similarity of two
candidates. Links are then decided on the full shingle sets.

The work follows the input: texts with equal sets count as one from the start,
a bucket yields at most one link per member (a spanning tree of the pairs that
look alike), and full sets meet once per group of linked texts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import components
from reviewlens.llm.minhash import PERMUTATIONS, minima
from reviewlens.llm.words import Words, mix, portions
from reviewlens.session import stage_table

#: Minima that go into band keys, and the bits kept of each minimum.
KEYED, BITS = 120, 4
#: Largest bucket or group whose members are compared with each other in one task.
BLOCK = 4096
LINKS = "a long, b long"
#: Counters that shingles share when their frequency is estimated.
COUNTERS = 1 << 18

_RANDOM = np.random.default_rng(11)
_BAND_CODES = _RANDOM.integers(0, 1 << 63, KEYED, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def packed(low: np.ndarray) -> np.ndarray:
    """Low four bits of each minimum, two to a byte."""
    bits = (low & 15).astype(np.uint8)
    return bits[0::2] | (bits[1::2] << 4)


def likeness(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of packed signatures, corrected for chance collisions."""
    apart = one ^ many
    equal = ((apart & 15) == 0).sum(axis=1) + ((apart >> 4) == 0).sum(axis=1)
    chance = 1 / (1 << BITS)
    return (equal / PERMUTATIONS - chance) / (1 - chance)


def band_rows(percent: int) -> int:
    """Minima in a band key, so that texts at the limit share no key in fewer than one of a million cases."""
    return next((n for n in (5, 4, 3, 2) if (1 - (percent / 100) ** n) ** (KEYED // n) < 1e-6), 1)


def _sign(rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sets = Words(batch.column("text")).shingles()
            keys, bits, digests = [], [], []
            for shingles in sets:
                if not len(shingles):
                    keys.append(None), bits.append(None), digests.append(None)
                    continue
                low = minima(shingles)
                coded = low[:KEYED].astype(np.uint64) * _BAND_CODES
                keys.append(mix(coded.reshape(-1, rows).sum(axis=1)).view(np.int64))
                bits.append(packed(low).tobytes())
                place = mix(shingles + np.uint64(1))
                digests.append(np.array([shingles.sum(), place.sum()], np.uint64).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
                 pa.array(bits, pa.binary())],
                ["doc_id", "n_shingles", "digest", "keys", "bits"])
    return sign


def runs(batches: Iterator[pa.RecordBatch], key: str, limit: int) -> Iterator[tuple[bool, pa.Table]]:
    """Consecutive rows of equal ``key``, at most ``limit`` at a time; True where a run goes on."""
    held, last = [], None
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            goes_on = keys[low] == last and last is not None
            if held and not goes_on:
                yield size > limit, pa.Table.from_batches(held)
                held, size = [], 0
            last = keys[low]
            while low < high:
                room = limit - sum(x.num_rows for x in held)
                part = batch.slice(low, min(room, high - low))
                held.append(part)
                size += part.num_rows
                low += part.num_rows
                if low < high:
                    yield True, pa.Table.from_batches(held)
                    held = [held[0].slice(0, 1)]
    if held:
        yield size > limit, pa.Table.from_batches(held)


def _trees(near, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Spanning trees of n items: (item, those first reached from it); near(i, others) is a mask."""
    rest = np.arange(n)
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            item = reached.pop()
            found = near(item, rest)
            if found.any():
                yield item, rest[found]
                reached.extend(rest[found].tolist())
                rest = rest[~found]


def _candidates(least: float):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for long, run in runs(batches, "key", BLOCK):
            ids = run.column("doc_id").to_numpy()
            if long:  # the full sets decide alone
                a.append(np.full(len(ids), ids[0])), b.append(ids)
            elif len(ids) > 1:
                bits = np.frombuffer(b"".join(run.column("bits").to_pylist()), np.uint8)
                bits = bits.reshape(len(ids), -1)
                for i, found in _trees(lambda i, rest: likeness(bits[i], bits[rest]) >= least, len(ids)):
                    a.append(np.full(len(found), ids[i])), b.append(ids[found])
            if len(a) > 10_000:
                yield _links(a, b)
                a, b = [], []
        if a:
            yield _links(a, b)
    return links


def _links(a: list[np.ndarray], b: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (a, b)], ["a", "b"])


def _confirm(percent: int, limit: int):
    """Links of each group on full sets, where intersection * 100 >= union * percent."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, run in runs(batches, "part", limit):
            ids = run.column("doc_id").to_numpy()
            sets = Words(run.column("text")).shingles()
            sizes = np.array([len(s) for s in sets])
            values, flat = np.unique(np.concatenate(sets), return_inverse=True)
            ends = np.cumsum(sizes)
            member = np.zeros(len(values), bool)
            state = {"rest": None}

            def near(i, rest):
                # The items left only shrink, so their shingles are gathered anew when many are gone.
                if state["rest"] is None or len(rest) < 0.7 * len(state["rest"]):
                    state["rest"] = rest
                    state["flat"] = np.concatenate([flat[ends[k] - sizes[k]:ends[k]] for k in rest])
                    state["at"] = np.cumsum(sizes[rest]) - sizes[rest]
                own = flat[ends[i] - sizes[i]:ends[i]]
                member[own] = True
                common = np.add.reduceat(member[state["flat"]], state["at"], dtype=np.int64)
                member[own] = False
                common = common[np.searchsorted(state["rest"], rest)]
                return 100 * common >= percent * (sizes[i] + sizes[rest] - common)

            found = [(np.full(len(x), ids[i]), ids[x]) for i, x in _trees(near, len(ids))]
            if found:
                yield _links(*map(list, zip(*found, strict=True)))
    return links


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles fall on each counter."""
    counts = np.zeros(COUNTERS, np.int64)
    for batch in portions(batches):
        flat = np.concatenate(Words(batch.column("text")).shingles())
        counts += np.bincount((flat % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "n"])


def _rarest(percent: int, counts: np.ndarray):
    """The rarest shingles of each text, as many as it takes for similar texts to share one.

    Ordered alike, two sets that overlap enough share one of their first
    shingles. The smaller set needs fewer of them, marked ``few``.
    """
    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            values, few, sizes = [], [], []
            for shingles in Words(batch.column("text")).shingles():
                n = len(shingles)
                common = counts[(shingles % np.uint64(COUNTERS)).astype(np.int64)]
                first = np.argsort(common, kind="stable")[:n + 1 + -percent * n // 100]
                shared = common[first] > 1
                values.append(shingles[first][shared])
                few.append(np.flatnonzero(shared) < n + 1 + -2 * percent * n // (100 + percent))
                sizes.append(len(values[-1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column("doc_id").to_numpy(), sizes)),
                 pa.array(np.concatenate(values).view(np.int64)), pa.array(np.concatenate(few))],
                ["doc_id", "shingle", "few"])
    return rarest


def _links_between(docs: DataFrame, found: DataFrame, percent: int) -> DataFrame | None:
    """Links between the components ``found`` (id, component, label) within each large group, None if all are whole.

    Texts that share a rare shingle form parts. In each part, every text
    outside the largest component meets every other text in some block.
    """
    spark = docs.sparkSession
    open_ = found.groupBy("component").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    found = stage_table(found.join(open_, "component", "left_semi").select("id", "label"), "near-open")
    if not found.take(1):
        return None
    texts = stage_table(docs.join(found, docs.doc_id == found.id).select("doc_id", "text"), "near-open-texts")
    counts = np.zeros(COUNTERS, np.int64)
    for counter, n in texts.mapInArrow(_tally, "counter long, n long").groupBy("counter").agg(F.sum("n")).collect():
        counts[counter] = n
    shared = spark.sparkContext.broadcast(counts)
    rare = stage_table(texts.mapInArrow(lambda batches: _rarest(percent, shared.value)(batches),
                                        "doc_id long, shingle long, few boolean"), "near-rare")
    hubs = rare.groupBy("shingle").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last"),
                                       F.max("few").alias("few")).where("few and a < last").select("shingle", "a")
    parts = stage_table(components(rare.join(hubs, "shingle").select("a", F.col("doc_id").alias("b")))
                        .toDF("id", "part").join(found, "id"), "near-parts")
    sizes = parts.groupBy("part", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("part").agg(
        F.sum("n").alias("size"), F.max(F.struct("n", "label")).alias("main")).where("size > main.n")
    blocks = lambda n: F.ceil(4 * n / BLOCK)
    cell = lambda i, j: F.xxhash64("part", i, j)
    place = F.xxhash64("id")
    dealt = parts.join(sizes, "part").withColumns({
        "outer": blocks(F.col("size") - F.col("main.n")), "all": blocks(F.col("size"))}).select("id", F.explode(
            F.array_distinct(F.concat(
                F.transform(F.sequence(F.lit(0).cast("long"), F.col("outer") - 1),
                            lambda i: cell(i, F.pmod(place, F.col("all")))),
                F.when(F.col("label") != F.col("main.label"), F.transform(
                    F.sequence(F.lit(0).cast("long"), F.col("all") - 1),
                    lambda j: cell(F.pmod(place, F.col("outer")), j))).otherwise(
                        F.array().cast("array<bigint>"))))).alias("part"))
    met = texts.join(dealt, texts.doc_id == dealt.id).select("part", "doc_id", "text")
    return met.repartition("part").sortWithinPartitions("part", "doc_id").mapInArrow(
        _confirm(percent, sys.maxsize), LINKS)


def loose_groups(docs: DataFrame, percent: int) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Groups of texts that may be alike, as the signatures tell; no two similar texts are in different ones.

    Returns signatures of all rows, the first doc_id of each different text,
    the keys (doc_id, key) that these share, and the groups (id, component).
    """
    signed = stage_table(docs.mapInArrow(
        _sign(band_rows(percent)), "doc_id long, n_shingles long, digest binary, keys array<long>, bits binary"),
        "near-signatures")
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    first = stage_table(usable.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("doc_id")),
                        "near-distinct")
    distinct = usable.join(first, ["digest", "n_shingles", "doc_id"], "left_semi")
    keyed = distinct.select("doc_id", F.explode("keys").alias("key"))
    shared = stage_table(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                         .select("key"), "near-buckets")
    members = stage_table(keyed.join(shared, "key"), "near-members")
    error = (percent / 100 * (1 - percent / 100) * 1.14 / PERMUTATIONS) ** 0.5
    bucketed = members.join(distinct.select("doc_id", "bits"), "doc_id")
    loose = bucketed.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(
        _candidates(percent / 100 - 4.5 * error), LINKS)
    return signed, first, members, stage_table(components(loose), "near-groups")


def near_links(docs: DataFrame, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Signatures of all rows, the first doc_id of each different text, and links (a, b) between those.

    Links are confirmed on full sets and connect all similar texts, directly
    or over others.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed, first, members, groups = loose_groups(docs, percent)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    large = stage_table(sizes.where(F.col("size") > BLOCK).select("component"), "near-large")
    parts = groups.withColumn("part", F.col("component"))
    if large.take(1):
        split = groups.join(large, "component", "left_semi").join(
            members, F.col("id") == members.doc_id).select(
            "id", "component", F.xxhash64("component", "key").alias("part"))
        parts = parts.join(large, "component", "left_anti").select("id", "component", "part").union(split)
    texts = docs.join(parts, docs.doc_id == parts.id).select("part", "doc_id", "text")
    links = stage_table(texts.repartition("part").sortWithinPartitions("part", "doc_id").mapInArrow(
        _confirm(percent, BLOCK), LINKS), "near-links")
    if large.take(1):
        found = groups.join(large, "component", "left_semi").join(
            components(links).toDF("id", "label"), "id", "left").select("id", "component", F.coalesce("label", "id").alias("label"))
        between = _links_between(docs, found, percent)
        if between is not None:
            links = links.union(stage_table(between, "near-links"))
    return signed, first, links


def near_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links, itself included) and kept (doc_id = component_id), one row per
    row of ``docs``. Only doc_id and text are read. Null, empty and blank texts
    have no shingles and are linked with nothing; rows without a doc_id are
    kept, with a null component. Repeated rows share a component.

    Two sets at the limit share none of their keys in fewer than one of a
    million cases, for limits of 11% or more. The estimate sets candidates aside only 4.5 standard
    errors below the limit. Groups over 4,096 different texts are compared by
    bucket, so that no task holds a group of unbounded size; what is still
    apart then meets wherever texts share one of their rarest shingles.
    """
    signed, first, links = near_links(docs, percent)
    linked = components(links)
    labels = first.join(linked.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "digest", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    labels = stage_table(labels, "near-labels")
    out = signed.select("doc_id", "n_shingles", "digest").join(labels, ["digest", "n_shingles"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs`` without the near copies of another document; all columns stay as they are."""
    found = near_copies(docs, percent).where("not kept").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.alias("docs").join(found.alias("found"), F.col("docs.doc_id").cast("long") == F.col("found.copy_id"),
                                   "left_anti")
