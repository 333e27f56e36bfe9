"""Corpus operators: per-review cleaned text, n-gram counts and TF-IDF vocabularies.

Term extraction runs as native array expressions. Document frequencies are
one ``explode`` of each document's distinct terms followed by a
``groupBy(term)``; partial aggregation combines frequent terms map-side, so a
term found in a third of all documents still moves one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.binding import bind
from reviewlens.functions.text import CleaningDictionary, clean_text, clean_tokens, ngram_terms, term_counts
from reviewlens.session import stage_table

DEFAULT_MIN_DF = 5
MAX_N = 3
# Marker counted once per document next to its terms; never a term itself,
# since every term holds at least one token of two or more characters.
DOCUMENTS = ""
# Relative standard deviation of the distinct-term sketch.
TERM_SKETCH_RSD = 0.01


def distinct_records(feed: DataFrame, *columns: str) -> DataFrame:
    """One row per ingest_id; replayed rows are identical copies."""
    return feed.select("ingest_id", *columns).dropDuplicates(["ingest_id"])


def clean_review_text(feed: DataFrame, dictionary: CleaningDictionary) -> DataFrame:
    """(ingest_id, clean_review) for every distinct landed record."""
    records = distinct_records(feed, "content")
    return records.select("ingest_id", clean_text(F.col("content"), dictionary).alias("clean_review"))


def clean_text_by_join(records: DataFrame, text_col: str, stop_words: DataFrame, lemma_forms: DataFrame,
                       key: str = "ingest_id") -> DataFrame:
    """(key, clean_review) as :func:`clean_text` gives it, for dictionaries of any size.

    Every word position meets the dictionary in a join, so the dictionary need
    not fit into the plan or a task; a frequent word is split by adaptive
    execution. ``key`` is unique in ``records``. Of several lemmas of a form
    the smallest counts; a null lemma leaves the word as it is.
    """
    stops = stop_words.select(F.col("word").alias("form"), F.lit(True).alias("stop"),
                              F.lit(None).cast("string").alias("lemma"))
    forms = lemma_forms.select("form", F.lit(False).alias("stop"), "lemma")
    entries = stops.unionByName(forms).where(F.col("form").isNotNull()).groupBy("form").agg(
        F.max("stop").alias("stop"),
        F.min_by("lemma", F.when(~F.col("stop"), F.coalesce("lemma", F.lit("")))).alias("lemma"))
    # The outer form keeps records without words.
    positions = records.select(key, F.posexplode_outer(clean_tokens(F.col(text_col), CleaningDictionary()))
                               .alias("place", "form"))
    kept = F.when(F.col("form").isNotNull() & ~F.coalesce("stop", F.lit(False)),
                  F.struct("place", F.coalesce("lemma", "form").alias("word")))
    return positions.join(entries, "form", "left").groupBy(key).agg(
        F.array_join(F.sort_array(F.collect_list(kept))["word"], " ").alias("clean_review"))


def review_ngrams(cleaned: DataFrame, max_n: int = MAX_N, key: str = "ingest_id",
                  clean_col: str = "clean_review") -> DataFrame:
    """(key, term, n, occurrences) for the 1- to ``max_n``-grams of each review.

    ``key`` is unique in ``cleaned``. Terms are counted within their review, so
    none of them is shuffled or held beyond it.
    """
    # The outer form keeps Spark from adding a filter that would clean the text a second time.
    counted = cleaned.select(key, F.explode_outer(term_counts(ngram_terms(F.col(clean_col), max_n))).alias("counted")).where(
        F.col("counted").isNotNull()).select(key, "counted.*")
    n = (F.size(F.split(F.col("term"), " "))).cast("int")
    return counted.select(key, "term", n.alias("n"), "occurrences")


def documents(texts: DataFrame, dictionary: CleaningDictionary, text_col: str = "review",
              keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned documents: (*keep, clean). Those with empty clean text count nowhere below.

    They are left out while terms are formed: a filter here would be pushed
    into the scan and clean every text a second time.
    """
    return texts.select(*keep, clean_text(F.col(text_col), dictionary).alias("clean"))


def _marked_terms(distinct: bool, max_n: int):
    """Terms of the column ``clean`` and one document marker; none for empty text."""
    def marked(clean):
        terms = ngram_terms(clean, max_n)
        return F.when(clean != "", F.concat(F.array_distinct(terms) if distinct else terms,
                                            F.array(F.lit(DOCUMENTS))))
    return F.explode_outer(bind(F.col("clean"), marked)).alias("term")


def document_terms(docs: DataFrame, max_n: int = MAX_N, keep: tuple[str, ...] = ()) -> DataFrame:
    """(*keep, term): each distinct term of each document once."""
    return docs.select(*keep, F.explode_outer(F.array_distinct(ngram_terms(F.col("clean"), max_n)))
                       .alias("term")).where(F.col("term").isNotNull())


def term_frequencies(docs: DataFrame, max_n: int = MAX_N, keep: tuple[str, ...] = ()) -> DataFrame:
    """(*keep, term, doc_freq), plus one row per ``keep`` group whose term is
    ``DOCUMENTS`` and whose doc_freq is the number of documents.

    Every document contributes the marker once besides its distinct terms, so
    the document count comes out of the same aggregation as the term counts
    and the documents are cleaned and tokenised once.
    """
    return (docs.select(*keep, _marked_terms(True, max_n)).where(F.col("term").isNotNull())
            .groupBy(*keep, "term").agg(F.count(F.lit(1)).alias("doc_freq")))


def _with_totals(freq: DataFrame, keep: tuple[str, ...], min_df: int = 1) -> DataFrame:
    """Term rows with doc_freq >= ``min_df`` joined to their group's document count.

    ``freq`` is written once to a table in the session's shared checkpoint
    folder, so the documents are scanned, deduplicated and tokenised once
    even though the totals and the term rows both read it.
    """
    is_total = F.col("term") == DOCUMENTS
    freq = stage_table(freq.where(is_total | (F.col("doc_freq") >= min_df)), "term-frequencies")
    totals = freq.groupBy(*keep).agg(F.max(F.when(is_total, F.col("doc_freq"))).alias("n_docs"))
    rows = freq.where(F.when(is_total, F.lit(False)).otherwise(F.col("doc_freq") >= min_df))
    if keep:
        return rows.join(totals, list(keep), "inner")
    return rows.crossJoin(F.broadcast(totals))  # a single row of totals


def _idf(n_docs: str = "n_docs", doc_freq: str = "doc_freq"):
    return (F.log((F.lit(1) + F.col(n_docs)) / (F.lit(1) + F.col(doc_freq))) + F.lit(1.0)
            ).cast("double")


def tfidf_vocabulary(docs: DataFrame, min_df: int = DEFAULT_MIN_DF,
                     max_n: int = MAX_N) -> DataFrame:
    """Terms in at least ``min_df`` documents, with doc_freq and smoothed IDF.

    idf = ln((1 + N) / (1 + doc_freq)) + 1, N the number of documents.
    """
    freq = term_frequencies(docs, max_n)
    kept = _with_totals(freq, (), min_df)
    return kept.select("term", F.col("doc_freq").cast("bigint"), _idf().alias("idf"))


def tfidf_vocabulary_by_group(docs: DataFrame, group: str, min_df: int = DEFAULT_MIN_DF,
                              max_n: int = MAX_N) -> DataFrame:
    """As :func:`tfidf_vocabulary`, computed separately within each ``group``."""
    freq = term_frequencies(docs, max_n, keep=(group,))
    kept = _with_totals(freq, (group,), min_df)
    return kept.select(group, "term", F.col("doc_freq").cast("bigint"), _idf().alias("idf"))


def vocabulary_size(docs: DataFrame, min_df: int = DEFAULT_MIN_DF, max_n: int = MAX_N) -> DataFrame:
    """One row: documents = N and terms = kept vocabulary size."""
    freq = term_frequencies(docs, max_n)
    is_total = F.col("term") == DOCUMENTS
    return freq.agg(
        F.coalesce(F.max(F.when(is_total, F.col("doc_freq"))), F.lit(0)).cast("bigint")
        .alias("documents"),
        F.count_if(~is_total & (F.col("doc_freq") >= min_df)).cast("bigint").alias("terms"))


def approx_vocabulary_size(docs: DataFrame, max_n: int = MAX_N,
                           rsd: float = TERM_SKETCH_RSD) -> DataFrame:
    """Exact document count and a HyperLogLog++ estimate of distinct terms.

    One pass: each task counts its documents and folds its terms into one
    sketch; no term-level shuffle happens.
    """
    terms = docs.select(_marked_terms(False, max_n)).where(F.col("term").isNotNull())
    is_total = F.col("term") == DOCUMENTS
    return terms.agg(
        F.count_if(is_total).cast("bigint").alias("documents"),
        F.approx_count_distinct(F.when(~is_total, F.col("term")), rsd).cast("double")
        .alias("distinct_terms_estimate"))


def frequent_terms(docs: DataFrame, min_share: float = 0.01, max_n: int = MAX_N) -> DataFrame:
    """Terms found in at least ``min_share`` of all documents, with their doc_freq.

    Counting combines map-side, so it stays one row per term and task however
    frequent a term is; the result is exact and hence within any tolerance.
    """
    freq = _with_totals(term_frequencies(docs, max_n), ())
    return (freq.where(F.col("doc_freq") >= F.lit(min_share) * F.col("n_docs"))
            .select("term", F.col("doc_freq").cast("double").alias("doc_freq_estimate")))


def top_terms_by_class(docs: DataFrame, class_col: str, k: int = 20, max_n: int = MAX_N) -> DataFrame:
    """Per class, the ``k`` terms found in the most documents, ties by term."""
    counts = (document_terms(docs, max_n, keep=(class_col,)).groupBy(class_col, "term")
              .agg(F.count(F.lit(1)).alias("reviews")))
    order = Window.partitionBy(class_col).orderBy(F.col("reviews").desc(), F.col("term").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(class_col, F.col("rank").cast("int"), "term",
                         F.col("reviews").cast("bigint"))
