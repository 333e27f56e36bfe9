"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import stage_table


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (two long columns a, b) with its component's smallest node.

    Returns (id, component), one row per linked node. Each pass hangs the
    neighbours of every node on the smallest of them, first towards larger,
    then towards smaller nodes, until only stars remain; the number of passes
    grows with the logarithm of the longest chain. Passes are written as
    tables in the shared folder, so a lost executor repeats one pass at most.
    """
    a, b = links.columns
    pairs = stage_table(links.where(f"{a} <> {b}").select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    before = _checksum(pairs)
    while before[0]:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = stage_table(both.groupBy("a").agg(F.min("b").alias("low")).select(
            "a", F.least("a", "low").alias("low")), "links-low")
        outward = both.join(low, "a").where("b > a").select(
            F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        outward = stage_table(outward, "links-outward")
        low = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(low, "a").where("b <> low").select(F.col("b").alias("a"),
                                                                 F.col("low").alias("b"))
        pairs = stage_table(inward.union(low).distinct(), "links")
        now = _checksum(pairs)
        if now == before:
            break
        before = now
    roots = pairs.select(F.col("b").alias("a"), "b").distinct()
    return pairs.union(roots).toDF("id", "component")


def _checksum(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
