"""Outputs that a rerun replaces without deleting anything.

Every run writes a folder of its own and then records it as the current
version, so readers see the old output or the new one, never a mixture.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEMA = "number bigint, path string"


def new_version(root: str) -> str:
    """A new folder for the next version of the output at ``root``."""
    return f"{root.rstrip('/')}/version-{uuid.uuid4().hex}"


def _versions(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(f"{root.rstrip('/')}/versions")


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the current version, or None before the first."""
    try:
        latest = _versions(spark, root).orderBy(F.col("number").desc()).first()
    except AnalysisException:
        return None
    return latest.path if latest else None


def make_current(spark: SparkSession, root: str, path: str) -> None:
    """Record ``path`` as the current version."""
    number = _versions(spark, root).count() if current_version(spark, root) else 0
    spark.createDataFrame([(number + 1, path)], _SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{root.rstrip('/')}/versions")
