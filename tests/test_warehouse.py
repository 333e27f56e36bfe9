"""Warehouse load: every hand-off row is loaded or rejected, keys are dense."""

from pyspark.sql import functions as F

from reviewlens.operators.ordering import ordered_positions


def test_positions_are_dense_with_small_blocks(spark):
    # Tiny blocks force many blocks per group, as a hot group would get at scale.
    df = spark.range(0, 5000).select((F.col("id") * 7).alias("key"),
                                     (F.col("id") % 3).alias("grp"))
    numbered = ordered_positions(df, F.col("grp"), "key", partitions=7)
    rows = sorted((r.grp, r.key, r.position) for r in numbered.collect())
    assert [r[2] for r in rows] == list(range(1, 5001))


def test_json_landing_reads_with_feed_schema(spark, small, tmp_path):
    from reviewlens.sources.tables import read_landed_feed, read_table
    feed = read_table(spark, small, "review_feed")
    feed.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(
        str(tmp_path / "landed"))
    back = read_landed_feed(spark, str(tmp_path / "landed"), "json")
    assert back.schema == feed.schema
    assert back.exceptAll(feed).count() == 0 and feed.exceptAll(back).count() == 0


def test_hot_group_is_split_into_blocks(spark):
    from pyspark.sql import functions as F

    from reviewlens.operators.ordering import ordered_positions
    # A third of the rows share one group key, as one date or bank might.
    df = spark.range(0, 3000).select(
        F.col("id").alias("key"), F.when(F.col("id") % 3 == 0, F.lit(0))
        .otherwise(F.col("id") % 50 + 1).alias("grp"))
    numbered = ordered_positions(df, F.col("grp"), "key", partitions=5)
    rows = sorted((r.grp, r.key, r.position) for r in numbered.collect())
    assert [r[2] for r in rows] == list(range(1, 3001))


def test_large_dimension_is_not_broadcast(spark):
    from reviewlens.operators.dims import bounded_broadcast
    small = spark.range(10)
    large = spark.range(1000)
    assert "broadcast" in str(bounded_broadcast(small, 100)._jdf.queryExecution().logical()).lower()
    assert "broadcast" not in str(bounded_broadcast(large, 100)._jdf.queryExecution()
                                  .logical()).lower()


def test_global_rank_matches_sorted_order(spark):
    from pyspark.sql import functions as F

    from reviewlens.operators.ordering import global_rank
    # Many groups with repeated counts, ranked by count (desc) then name.
    df = spark.range(0, 2000).select(F.format_string("g%04d", (F.col("id") * 37) % 2000)
                                     .alias("name"), (F.col("id") % 7).alias("n"))
    ranked = global_rank(df, [F.col("n").desc(), F.col("name").asc()], partitions=5)
    got = [(r.name, r.n) for r in ranked.orderBy("rank").collect()]
    want = sorted(((r.name, r.n) for r in df.collect()), key=lambda x: (-x[1], x[0]))
    assert got == want
    assert sorted(r.rank for r in ranked.collect()) == list(range(1, 2001))


def test_outlier_ids_do_not_fill_one_range(spark):
    from pyspark.sql import functions as F

    from reviewlens.operators.ordering import ordered_positions
    df = spark.range(5000).select(F.when(F.col("id") == 0, F.lit(10 ** 15)).otherwise(F.col("id")).alias("key"))
    numbered = ordered_positions(df, F.lit(0), "key", partitions=5)
    assert sorted((r.key, r.position) for r in numbered.collect())[-1] == (10 ** 15, 5000)
    sizes = df.repartitionByRange(5, "key").groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) < 2000
