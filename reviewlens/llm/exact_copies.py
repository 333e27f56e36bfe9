"""Exact deduplication through an extendible-hash index on shared files.

Every distinct text has one entry in the index. The directory maps ranges of
the 64-bit text hash to buckets: it starts with few ranges and doubles, which
splits every bucket that holds too many bytes. Each bucket belongs to one task,
which keeps the texts of a hash as a chain and compares their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.words import portions
from reviewlens.session import stage_table

#: Bytes of distinct text in a bucket before it splits.
CAPACITY = 16 << 20


def plain_text(text: Column | str = "text") -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")),
                            r"[\x20\x09-\x0D]+", " ")


def directory(keys: DataFrame, capacity: int = CAPACITY) -> np.ndarray:
    """First hash of every bucket, ascending, as unsigned 64-bit numbers.

    ``keys`` has the hash and the byte length of each text. Only sums per
    bucket reach the driver: 8 bytes for every half ``capacity`` of text.
    """
    texts = stage_table(keys.groupBy("hash").agg(F.max("bytes").alias("bytes")), "text-sizes")
    total = texts.agg(F.sum("bytes")).first()[0] or 0
    depth, starts, settled = max(0, (total // capacity).bit_length() - 1), [], set()
    while True:
        slot = F.shiftrightunsigned("hash", 64 - depth) if depth else F.lit(0).cast("long")
        rows = texts.groupBy(slot.alias("slot")).agg(
            (F.sum("bytes") > capacity).alias("full"), (F.min("hash") < F.max("hash")).alias("many"))
        full, parents, settled = False, settled, set()
        for slot, over, many in rows.collect():
            if slot >> 1 not in parents:
                if over and many and depth < 63:
                    full = True
                    continue
                starts.append(slot << (64 - depth))
            settled.add(slot)
        if not full:
            return np.array(sorted({0, *starts}), np.uint64)
        depth += 1


def _combined(starts: np.ndarray):
    """Copies within a batch become one row, so a text held by many rows stays cheap to move."""
    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, size=32 << 20):
            seen: dict = {}
            for key, text, doc in zip(*(batch.column(c).to_pylist() for c in ("hash", "text", "doc_id")),
                                      strict=True):
                entry = seen.get((key, text))
                if entry is None:
                    seen[key, text] = [doc, 1]
                else:
                    entry[1] += 1
                    if doc is not None and (entry[0] is None or doc < entry[0]):
                        entry[0] = doc
            keys = pa.array([k for k, _ in seen], pa.int64())
            bucket = np.searchsorted(starts, keys.to_numpy().view(np.uint64), "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket), keys, pa.array([t for _, t in seen], pa.string()),
                 pa.array([d for d, _ in seen.values()], pa.int64()),
                 pa.array([n for _, n in seen.values()], pa.int64())],
                ["bucket", "hash", "text", "doc_id", "n"])
    return combine


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries of a task's buckets, from rows in order of their hash."""
    import hashlib

    def entries(chains):
        rows = [(bucket, key, hashlib.sha256(text.encode()).hexdigest(), keep, n)
                for bucket, key, chain in chains for text, keep, n in chain]
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(
            zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()),
            strict=True)], ["bucket", "hash", "text_sha256", "keep_id", "group_size"])

    done, bucket, key, chain = [], None, None, []
    for batch in portions(batches):
        for at, hashed, text, doc, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if hashed != key:
                if chain:
                    done.append((bucket, key, chain))
                bucket, key, chain = at, hashed, []
            for entry in chain:
                if entry[0] == text:
                    entry[1] = min((x for x in (entry[1], doc) if x is not None), default=None)
                    entry[2] += n
                    break
            else:
                chain.append([text, doc, n])
        if done:
            yield entries(done)
            done = []
    if chain:
        yield entries([(bucket, key, chain)])


def build_index(docs: DataFrame, keys: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Write the index of all texts as a table in the shared folder and return it.

    One row per distinct text: bucket, hash, text_sha256, keep_id (smallest
    doc_id that has the text) and group_size.
    """
    starts = directory(keys, capacity)
    texts = docs.select("doc_id", plain_text().alias("text")).withColumn("hash", F.xxhash64("text"))
    owned = texts.mapInArrow(_combined(starts), "bucket long, hash long, text string, doc_id long, n long")
    owned = owned.repartition("bucket").sortWithinPartitions("bucket", "hash")
    return stage_table(owned.mapInArrow(
        _chains, "bucket long, hash long, text_sha256 string, keep_id long, group_size long"), "text-index")


def exact_copies(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Find the documents whose texts are equal up to runs of white space.

    Returns doc_id, keep_id (smallest doc_id with that text), group_size, kept
    (doc_id = keep_id) and text_sha256, one row per row of ``docs``. Null texts
    equal empty ones. A null doc_id is never the smallest; where a text has no
    other, keep_id is null and its rows are kept. Repeated rows have equal
    results and count in group_size.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    text = plain_text()
    keys = stage_table(docs.select(
        "doc_id", F.xxhash64(text).alias("hash"), F.sha2(text, 256).alias("text_sha256"),
        F.octet_length(text).cast("long").alias("bytes")), "text-keys")
    index = build_index(docs, keys, capacity).drop("hash", "bucket")
    return keys.join(index, "text_sha256").select(
        "doc_id", "keep_id", "group_size",
        F.when(F.col("keep_id").isNull(), True).otherwise(
            F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False))).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """One row of ``docs`` for each distinct text: that with the smallest doc_id, all columns as they are.

    Of repeated rows with that doc_id and text, any one stays.
    """
    found = stage_table(exact_copies(docs, capacity), "text-copies")
    lost = found.where("not kept").select("doc_id", "text_sha256").distinct()
    again = found.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1")
    key = F.struct(F.col("doc_id").cast("long").alias("i"), F.sha2(plain_text(), 256).alias("t"))
    keyed = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"))
    pair = F.struct(F.col("doc_id").alias("i"), F.col("text_sha256").alias("t")).alias("key")
    kept = keyed.join(lost.select(pair), "key", "left_anti")
    if again.take(1):
        again = again.select(pair)
        kept = kept.join(again, "key", "left_anti").unionByName(
            kept.join(again, "key", "left_semi").dropDuplicates(["key"]))
    return kept.select("row.*")
