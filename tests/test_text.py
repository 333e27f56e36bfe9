"""Text cleaning, n-grams, vocabularies and theme rules against plain Python."""

from collections import Counter

import pytest

from brute import Cleaner, read, terms
from reviewlens.functions.text import CleaningDictionary, clean_text
from reviewlens.plans import enrich, report


@pytest.fixture(scope="module", params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_clean_review_text(spark, root):
    cleaner = Cleaner(root)
    expected = {r[0]: cleaner.clean(r[6]) for r in read(root, "review_feed")}
    got = {r.ingest_id: r.clean_review for r in enrich.clean_review_text(spark, root).collect()}
    assert got == expected


def test_cleaning_rules_on_made_up_text(spark):
    dictionary = CleaningDictionary(stop_words=("the", "is", "not"),
                                    lemmas=(("locked", "lock"), ("working", "work")))
    # Made-up review texts: digits inside words, apostrophes, emoji, decomposed accents.
    texts = ["The app is NOT working!!", "5star app, 100% locked", "don't 😀 café café",
             None, "   ", "ΟΔΟΣ İyi"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(clean_text(df.t, dictionary)).collect()]
    assert got == ["app work", "app lock", "don t café café", "", "", "οδος i̇yi"]


def test_review_ngrams(spark, root):
    cleaner = Cleaner(root)
    expected = Counter()
    for ingest_id, text in {r[0]: r[6] for r in read(root, "review_feed")}.items():
        for term, count in Counter(terms(cleaner.clean(text))).items():
            expected[(ingest_id, term, len(term.split(" ")), count)] += 1
    got = Counter(tuple(r) for r in enrich.review_ngrams(spark, root).collect())
    assert got == expected


def test_assign_review_themes(spark, root):
    cleaner = Cleaner(root)
    expected = {}
    for r in read(root, "review_feed"):
        themes = cleaner.themes(cleaner.clean(r[6]))
        expected[r[0]] = (themes, ", ".join(themes))
    got = {r.ingest_id: (r.themes, r.identified_themes)
           for r in enrich.assign_review_themes(spark, root).collect()}
    assert got == expected


def test_top_terms_by_rating_class(spark, root):
    cleaner = Cleaner(root)
    counts = {}
    for r in read(root, "review_facts"):
        kind = "Driver" if r[3] >= 4 else "Pain Point" if r[3] <= 2 else "Neutral"
        counts.setdefault(kind, Counter()).update(set(terms(cleaner.clean(r[2]))))
    expected = {(kind, i + 1, term, n)
                for kind, c in counts.items()
                for i, (term, n) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0].encode()))[:20])}
    got = {tuple(r) for r in report.top_terms_by_rating_class(spark, root).collect()}
    assert got == expected


def test_context_lemmas_depend_on_previous_word(spark):
    from reviewlens.functions.context_lemmas import context_clean_text
    dictionary = CleaningDictionary(stop_words=("the", "it", "keep", "is"),
                                    lemmas=(("updates", "update"), ("waiting", "wait"),
                                            ("updating", "update")))
    # Made-up review sentences.
    texts = ["the waiting is long", "keep waiting", "the updates", "it updates daily",
             "the updating 2x", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(context_clean_text(df.t, dictionary)).collect()]
    assert got == ["waiting long", "wait", "update", "update daily", "updating", ""]
