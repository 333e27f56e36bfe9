"""The tagger's base forms, on sentences that it was not fitted on and on odd text."""

import zlib
from collections import defaultdict

from reviewlens.functions.tagger import tagged_clean_text, fit_tagger
from reviewlens.functions.text import CleaningDictionary
from reviewlens.sources.tables import read_table


def test_ambiguous_words_of_unseen_sentences(spark, small):
    sentences = read_table(spark, small, "annotated_sentences")
    rows = sentences.collect()
    unseen = lambda words: zlib.crc32(" ".join(words).encode()) % 4 == 0
    tagger = fit_tagger(spark.createDataFrame([r for r in rows if not unseen(r.words)], sentences.schema))
    lemmas = defaultdict(set)
    for r in rows:
        for word, lemma in zip(r.words, r.lemmas, strict=True):
            lemmas[word].add(lemma)
    right = [tagger.lemmas.get((word, tag), word) == lemma for r in rows if unseen(r.words)
             for word, tag, lemma in zip(r.words, tagger.tag(r.words), r.lemmas, strict=True) if len(lemmas[word]) > 1]
    assert len(right) > 100 and sum(right) / len(right) > 0.9


def test_cleaning_with_context(spark):
    # Made-up sentences: 'left' is a verb after a pronoun and an adjective after an article.
    tagger = fit_tagger(spark.createDataFrame(
        [(1, ["they", "left"], ["they", "leave"], ["PRON", "VERB"]),
         (2, ["the", "left", "button"], ["the", "left", "button"], ["DET", "ADJ", "NOUN"])] * 3,
        "sentence_id long, words array<string>, lemmas array<string>, tags array<string>"))
    dictionary = CleaningDictionary(stop_words=("the", "they"), lemmas=(("crashes", "crash"),))
    texts = ["They LEFT!", "the left button", "the left crashes 5star", "", "  ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(tagged_clean_text(df.t, dictionary, tagger)).collect()]
    assert got == ["leave", "left button", "left crash", "", "", ""]


def test_no_sentences(spark):
    empty = "sentence_id long, words array<string>, lemmas array<string>, tags array<string>"
    tagger = fit_tagger(spark.createDataFrame([], empty))
    df = spark.createDataFrame([("bugs here",)], "t string")
    clean = tagged_clean_text(df.t, CleaningDictionary(lemmas=(("bugs", "bug"),)), tagger)
    assert df.select(clean).first()[0] == "bug here"
