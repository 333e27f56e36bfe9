"""Header CSV files that carry review text exactly.

Quotes are doubled, every field is quoted, and no white space is trimmed, so
commas, quotes, CR/LF line breaks, tabs and padding survive a round trip.
A CSV file cannot tell an empty field from a missing one: empty text is
written as an empty field and comes back as null. Texts such as 'N/A',
'None' and 'nan' stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as header CSV files into the new folder ``path`` (or append with mode)."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read header CSV files written by :func:`write_csv` with a declared schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def write_renamed_csv(df: DataFrame, path: str, header: list[str],
                      mode: str = "errorifexists") -> None:
    """Write ``df`` with its columns renamed to ``header`` (which may hold any characters)."""
    write_csv(df.toDF(*header), path, mode)
