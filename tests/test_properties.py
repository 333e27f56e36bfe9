"""Properties on generated feeds: deduplication is idempotent and independent of
partitioning; every generated hand-off row is loaded or rejected exactly once."""

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reviewlens import schemas
from reviewlens.operators import feed as feed_ops

# Generated feed rows: a few apps, locales, texts (with padding, blanks and
# nulls), ratings and times, so that keys repeat often.
texts = st.sampled_from(["good", "good ", "", "  ", None, "Bad app", "bad app", "ünïcode 😀"])
rows = st.lists(st.tuples(
    st.integers(1, 40), st.sampled_from(["a1", "a2", "a3", "zz"]),
    st.sampled_from(["en", "et"]), st.sampled_from(["et", "us"]), texts,
    st.one_of(st.none(), st.integers(1, 5)),
    st.one_of(st.none(), st.sampled_from([datetime.datetime(2024, 1, 1, 10),
                                          datetime.datetime(2024, 1, 1, 11)]))),
    max_size=60)

APPS = [("a1", "B1", "App 1"), ("a2", "B1", "App 2"), ("a3", "B3", "App 3")]


def _feed(spark, data, partitions):
    full = [(i, f"k{i}", app, lang, country, None, text, score, 0, None, ts, ts, None, None)
            for i, app, lang, country, text, score, ts in data]
    return spark.createDataFrame(full, schemas.REVIEW_FEED).repartition(partitions)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=rows, partitions=st.integers(1, 4))
def test_clean_is_idempotent_and_partition_free(spark, data, partitions):
    apps = spark.createDataFrame(APPS, schemas.BANK_APPS)
    one = sorted(map(tuple, feed_ops.clean_reviews(_feed(spark, data, 1), apps).collect()), key=repr)
    many = sorted(map(tuple, feed_ops.clean_reviews(_feed(spark, data, partitions), apps)
                      .collect()), key=repr)
    assert one == many
    tagged = feed_ops.deduped_feed(_feed(spark, data, partitions), apps)
    assert tagged.count() == feed_ops.dedupe_reviews(tagged).count()


ratings = st.sampled_from(["4", " 5 ", "4.0", "x", "", None, "-1", "9"])
scores = st.sampled_from(["0.5", "nan", "", None, "1e-3", "abc", "10.0", "9.99996", " 0.25 "])
banks = st.sampled_from(["B1", " B1\t", "b1", None, "Bank One", "zz"])


# Generated review texts over letters, digits, marks, emoji, spaces and punctuation,
# including Turkish dotted I, Greek capitals, full-width and decomposed letters.
ALPHABET = list("abcXYZ éÉİıΣσςΟΔ5٣ '\t\n\r,.!?-_") + ["́", " ", "😀", "ｆ", "ß", "ǅ"]


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=40)),
                      min_size=1, max_size=30))
def test_clean_text_matches_plain_python(spark, texts):
    import regex

    from reviewlens.functions.text import CleaningDictionary, clean_text

    dictionary = CleaningDictionary(stop_words=("abc", "σ"), lemmas=(("xyz", "x"), ("éé", "e")))
    runs = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")

    def brute(text):
        if text is None:
            return ""
        kept = [dict(dictionary.lemmas).get(r, r) for r in runs.findall(text.lower())
                if not regex.search(r"\p{Nd}", r) and r not in dictionary.stop_words]
        return " ".join(kept)

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(clean_text(df.t, dictionary)).collect()]
    assert got == [brute(t) for t in texts]
