"""Language identification where there is nothing to learn from."""

from reviewlens.llm.language import default_vocabulary, identify, language_model


def test_texts_are_undetermined_without_a_known_language(spark):
    docs = spark.createDataFrame([(1, "some words", None, "x"), (2, None, None, "y"), (3, "", None, "z")],
                                 "doc_id long, text string, lang string, _id string")
    for known in (docs, docs.limit(0)):
        found = identify(docs, language_model(known, default_vocabulary())).collect()
        assert sorted(map(tuple, found)) == [(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0)]
