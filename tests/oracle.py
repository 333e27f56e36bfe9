"""Compare a Spark job with its reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["review_feed", "review_handoff", "review_facts", "bank_directory", "bank_apps",
          "bank_aliases", "theme_rules", "stop_words", "lemma_forms"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(df, root: str, sql: str) -> list[str]:
    """Differences between a Spark DataFrame and the SQL result ('' list when equal)."""
    columns, expected = duckdb_rows(root, sql)
    problems = []
    if list(df.columns) != columns:
        problems.append(f"columns {df.columns} != {columns}")
    got = normalised(tuple(r) for r in df.collect())
    want = normalised(expected)
    if got != want:
        extra = list((got - want).elements())[:3]
        missing = list((want - got).elements())[:3]
        problems.append(f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
                        f"unexpected {extra}; missing {missing}")
    return problems
