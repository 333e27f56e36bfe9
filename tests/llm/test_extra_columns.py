"""Operators that return documents leave all columns as they are, whatever their names."""

import pytest

from reviewlens.llm.exact_copies import drop_exact_copies
from reviewlens.llm.mixture import mix
from reviewlens.llm.near_copies import drop_near_copies

NAMES = ["copies", "unit", "row", "key", "copy_id", "_copy", "_unit", "_text_key", "_id", "component", "kept", "share",
         "digest", "part", "label", "found", "docs"]


@pytest.mark.parametrize("step", [drop_exact_copies, drop_near_copies, mix])
def test_columns_come_back_unchanged(spark, step):
    words = [f"w{i}" for i in range(80)]
    rows = [(i, " ".join(words[i:i + 40]) if i % 2 else "same text", f"s{i % 3}", *(f"{n}-{i}" for n in NAMES))
            for i in range(24)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *NAMES])
    out = step(docs)
    assert out.columns == docs.columns
    assert set(map(tuple, out.collect())) <= set(rows)
    assert out.count() > 0
