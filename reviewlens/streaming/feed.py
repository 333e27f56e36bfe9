"""Streaming jobs over landed review files.

There is no watermark: a late row (landed months after posting) must still
be deduplicated against everything seen before, so deduplication state is
kept for every key. The RocksDB state store keeps that state on local disk
with incremental checkpoints to shared storage instead of executor memory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens import schemas
from reviewlens.functions.rules import ThemeRules
from reviewlens.functions.text import CleaningDictionary
from reviewlens.operators import feed as feed_ops
from reviewlens.operators import themes
from reviewlens.operators.dims import bounded_broadcast

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
CLEAN_KEYS = ["review", "rating", "posted_at", "bank"]
# One row per published micro-batch result of the monthly rating job.
COMMITS_SCHEMA = "batch_id bigint, path string"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Choose the RocksDB state store unless the session names another provider."""
    current = spark.conf.get(STATE_STORE_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed feed table at ``path``, a file or a folder of part files, as a stream."""
    reader = spark.readStream.schema(schemas.REVIEW_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def clean_stream(feed: DataFrame, apps: DataFrame, lang: str = feed_ops.DEFAULT_LANG,
                 country: str = feed_ops.DEFAULT_COUNTRY,
                 source: str = feed_ops.DEFAULT_SOURCE) -> DataFrame:
    """Complete, deduplicated clean rows, deduplicated on the full timestamp.

    Incomplete rows are dropped before deduplication: the key holds review,
    rating and time, so a key with a null is incomplete in every copy, and
    dropping first keeps such keys out of the state.
    """
    registry = bounded_broadcast(apps.select("app_id", "bank"))
    rows = (feed.where((F.col("lang") == lang) & (F.col("country") == country))
            .join(registry, "app_id", "inner")
            .select(F.col("content").alias("review"), F.col("score").alias("rating"),
                    "posted_at", "bank")
            .where(F.col("review").isNotNull() & F.col("rating").isNotNull()
                   & F.col("posted_at").isNotNull()))
    unique = rows.dropDuplicates(CLEAN_KEYS)
    return unique.select("review", "rating",
                         F.date_format("posted_at", "yyyy-MM-dd").alias("date"), "bank",
                         F.lit(source).alias("source"))


def start_clean(spark: SparkSession, feed_path: str, apps: DataFrame, sink_path: str,
                checkpoint_path: str, max_files_per_trigger: int | None = None,
                available_now: bool = True) -> StreamingQuery:
    """Append each new clean row to Parquet files at ``sink_path`` exactly once."""
    use_rocksdb_state(spark)
    stream = clean_stream(read_feed_stream(spark, feed_path, max_files_per_trigger), apps)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path).option("path", sink_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def monthly_rating_stream(clean: DataFrame) -> DataFrame:
    """Per bank and posting month: clean row count and mean rating."""
    month = F.substring("date", 1, 7).alias("month")
    return clean.groupBy("bank", month).agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.avg("rating").cast("double").alias("avg_rating"))


def start_monthly_rating(spark: SparkSession, feed_path: str, apps: DataFrame, result_path: str,
                         checkpoint_path: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the bank-month table at ``result_path`` current.

    The aggregate state lives in the checkpoint. Each micro-batch writes the
    whole result (one row per bank and month, a small table) as a new folder
    and then records it in a commit table, so a late row updates its posting
    month whenever it arrives, a batch re-run after a restart only adds an
    equal copy, and nothing written earlier is removed. Read the current
    table with :func:`read_monthly_rating`.
    """
    use_rocksdb_state(spark)
    clean = clean_stream(read_feed_stream(spark, feed_path, max_files_per_trigger), apps)

    def publish(batch: DataFrame, batch_id: int) -> None:
        attempt = f"{result_path}/batches/{batch_id:012d}-{uuid.uuid4().hex}"
        batch.write.parquet(attempt)
        batch.sparkSession.createDataFrame([(batch_id, attempt)], COMMITS_SCHEMA) \
            .write.mode("append").parquet(f"{result_path}/commits")

    writer = (monthly_rating_stream(clean).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_path).foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_monthly_rating(spark: SparkSession, result_path: str) -> DataFrame:
    """The bank-month table of the latest committed micro-batch."""
    commits = spark.read.schema(COMMITS_SCHEMA).parquet(f"{result_path}/commits")
    latest = commits.orderBy(F.col("batch_id").desc()).first()
    if latest is None:
        return spark.createDataFrame([], "bank string, month string, reviews bigint, "
                                         "avg_rating double")
    return spark.read.parquet(latest.path)


def theme_stream(feed: DataFrame, rules: ThemeRules, dictionary: CleaningDictionary) -> DataFrame:
    """Theme tags of each newly landed ingest_id; replays of a seen id are skipped."""
    records = feed.select("ingest_id", "content").dropDuplicates(["ingest_id"])
    return themes.assign_themes(records, "content", rules, dictionary, ["ingest_id"])


def start_theme_tagging(spark: SparkSession, feed_path: str, rules: ThemeRules,
                        dictionary: CleaningDictionary, sink_path: str, checkpoint_path: str,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    use_rocksdb_state(spark)
    stream = theme_stream(read_feed_stream(spark, feed_path, max_files_per_trigger), rules,
                          dictionary)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path).option("path", sink_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
