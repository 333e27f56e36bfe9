"""Gap-free positions in a sort order, computed without a global window.

A plain ``row_number()`` over an unpartitioned window moves every row into
one task. Here rows are range-partitioned on the order, which Spark balances by
sampled row counts, numbered within their range, and offset by the sizes of the
ranges before. A date that holds a third of all rows is split like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import stage_table


def ordered_positions(df: DataFrame, group_order: Column, unique_col: str,
                      position_col: str = "position", offset: int = 0,
                      partitions: int | None = None) -> DataFrame:
    """Add ``position`` = offset + 1-based place in order (group_order, unique_col).

    ``group_order`` must be a non-null orderable expression (the leading sort
    key); ``unique_col`` a non-null column unique across ``df``.
    """
    ranked = global_rank(df.withColumn("_g", group_order), [F.col("_g"), F.col(unique_col)],
                         position_col, partitions)
    return ranked.withColumn(position_col, F.col(position_col) + offset).drop("_g")


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1-based place of each row in ``order`` (a total order).

    For tables whose order has no numeric unique key (for example groups
    ranked by count, then by name). Rows are range-partitioned on the order,
    numbered within their range, and the numbered rows are staged once, so
    the ranges cannot move between the numbering and the offsets; each range
    then gets the running total of the sizes of the ranges before it.
    """
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).withColumn("_p", F.spark_partition_id())
    within = F.row_number().over(Window.partitionBy("_p").orderBy(*order))
    numbered = stage_table(ranged.withColumn("_within", within), "global-rank")
    sizes = numbered.groupBy("_p").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_p", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    ranked = numbered.join(F.broadcast(starts), "_p", "inner")
    return ranked.withColumn(rank_col, (F.col("_start") + F.col("_within")).cast("bigint")).drop(
        "_p", "_within", "_start")
