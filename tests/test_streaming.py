"""Streaming jobs: batches of any order, late rows and restarts give the batch result."""

import time
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reviewlens.plans import collect, common, enrich
from reviewlens.streaming import feed as streams


def _split_feed(root, folder, parts=4):
    """Write the feed as several files, in reverse landing order, so rows arrive late."""
    table = pq.read_table(f"{root}/review_feed.parquet")
    order = sorted(range(table.num_rows), key=lambda i: -table.column("fetched_at")[i].value
                   if table.column("fetched_at")[i].value is not None else 0)
    table = table.take(order)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), f"{folder}/part-{i}.parquet")
    # A replay of the first file lands again under a new name.
    pq.write_table(table.slice(0, size), f"{folder}/part-replay.parquet")


def test_clean_stream_survives_restart(spark, small, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    _split_feed(small, landing)
    apps = common.tables(spark, small).bank_apps
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    first = streams.start_clean(spark, str(landing), apps, sink, checkpoint,
                                max_files_per_trigger=1, available_now=False)
    deadline = time.time() + 120
    while not first.recentProgress and time.time() < deadline:
        time.sleep(0.2)
    first.stop()
    second = streams.start_clean(spark, str(landing), apps, sink, checkpoint,
                                 max_files_per_trigger=2)
    second.awaitTermination()
    got = Counter(tuple(r) for r in spark.read.parquet(sink).collect())
    want = Counter(tuple(r) for r in collect.clean_reviews(spark, small).collect())
    assert got == want


def test_monthly_rating_stream_matches_batch(spark, small, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    _split_feed(small, landing)
    apps = common.tables(spark, small).bank_apps
    result = str(tmp_path / "result")
    streams.start_monthly_rating(spark, str(landing), apps, result, str(tmp_path / "cp"),
                                 max_files_per_trigger=1).awaitTermination()
    got = {(r.bank, r.month): (r.reviews, r.avg_rating)
           for r in streams.read_monthly_rating(spark, result).collect()}
    clean = collect.clean_reviews(spark, small)
    want = {(r.bank, r.month): (r.n, r.a) for r in clean.groupBy(
        "bank", F.substring("date", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("a")).collect()}
    assert got.keys() == want.keys()
    for key in want:
        assert got[key][0] == want[key][0]
        assert abs(got[key][1] - want[key][1]) < 1e-9


def test_theme_stream_skips_replays(spark, small, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    _split_feed(small, landing)
    sink = str(tmp_path / "themes")
    streams.start_theme_tagging(spark, str(landing), common.rules(spark, small),
                                common.dictionary(spark, small), sink, str(tmp_path / "cp"),
                                max_files_per_trigger=1).awaitTermination()
    got = Counter(tuple(r) for r in spark.read.parquet(sink)
                  .select("ingest_id", "identified_themes").collect())
    want = Counter(tuple(r) for r in enrich.assign_review_themes(spark, small)
                   .select("ingest_id", "identified_themes").collect())
    assert got == want


def test_streams_read_a_table_of_part_files(spark, small, tmp_path):
    import shutil

    from reviewlens.plans import stream
    for name in ("bank_apps", "theme_rules", "stop_words", "lemma_forms"):
        shutil.copy(f"{small}/{name}.parquet", tmp_path / f"{name}.parquet")
    spark.read.parquet(f"{small}/review_feed.parquet").repartition(3).write.parquet(
        str(tmp_path / "review_feed.parquet"))
    rows = lambda df: Counter(map(repr, df.collect()))
    root = str(tmp_path)
    assert rows(stream.stream_clean_reviews(spark, root)) == rows(common.clean_table(spark, small))
    tagged = stream.stream_theme_tagging(spark, root)
    assert rows(tagged) == rows(enrich.assign_review_themes(spark, small).select(*tagged.columns))
    assert stream.stream_monthly_rating_by_bank(spark, root).agg(F.sum("reviews")).first()[0] == \
        common.clean_table(spark, small).count()
