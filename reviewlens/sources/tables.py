"""Read the landed and warehouse tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the tables stored under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def read_landed_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed store records in ``fmt`` ('parquet' or 'json' lines) with the feed schema."""
    reader = spark.read.schema(schemas.REVIEW_FEED)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    return reader.format(fmt).load(path)
