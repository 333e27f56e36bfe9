"""Cleaning with a joined dictionary equals cleaning with one compiled into the plan."""

import pytest
from pyspark.sql import functions as F

from reviewlens.operators.terms import clean_text_by_join
from reviewlens.plans import enrich


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_same_text_either_way(spark, request, folder):
    root = request.getfixturevalue(folder)
    joined = enrich.clean_review_text(spark, root, max_forms=0)
    compiled = enrich.clean_review_text(spark, root, max_forms=1_000_000)
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, compiled.collect()))


def test_half_a_million_forms(spark):
    letters = lambda n: F.translate(n.cast("string"), "0123456789", "abcdefghij")
    forms = spark.range(500_000).select(letters(F.col("id")).alias("form"),
                                       F.concat(F.lit("x"), letters(F.col("id"))).alias("lemma"))
    stops = spark.createDataFrame([("b",), ("the",), ("the",), (None,)], "word string")
    texts = ["The baaa, CAT jjjjj!", "b", "", None, "ejjjjj b4 fjjjjj ejjjjj"]
    records = spark.createDataFrame(list(enumerate(texts)), "ingest_id long, content string")
    got = dict(map(tuple, clean_text_by_join(records, "content", stops, forms).collect()))
    assert got == {0: "xbaaa cat xjjjjj", 1: "", 2: "", 3: "", 4: "xejjjjj fjjjjj xejjjjj"}
