"""Review-text cleaning and n-gram extraction as native Spark expressions.

Cleaning follows one rule set, used by theme tagging, n-gram features and the
vocabulary jobs alike:

1. lower-case with Unicode full case mapping (no other normalisation);
2. split into maximal runs of letters, combining marks and decimal digits;
   every other character separates runs;
3. drop runs that contain a digit ('5star' goes whole);
4. drop runs equal to a stop word;
5. replace a run equal to a known word form by its lemma;
6. join what remains by single spaces. Null or blank text gives ''.

The stop-word list and lemma dictionary are small reference tables. They are
fixed in size whatever the reviews, read once on the driver and compiled into the
expression, so cleaning runs inside whole-stage code generation with no join
and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.binding import bind

# A run of letters, combining marks and decimal digits.
RUN_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"
DIGIT_PATTERN = r"\p{Nd}"

@dataclass(frozen=True)
class CleaningDictionary:
    """Stop words and the form -> lemma table used by text cleaning."""

    stop_words: tuple[str, ...] = ()
    lemmas: tuple[tuple[str, str], ...] = ()

    @classmethod
    def from_tables(cls, stop_words: DataFrame, lemma_forms: DataFrame) -> "CleaningDictionary":
        words = stop_words.select("word").where(F.col("word").isNotNull()).collect()
        forms = lemma_forms.select("form", "lemma").where(F.col("form").isNotNull()).collect()
        lemma_map: dict[str, str] = {}
        for row in sorted(forms, key=lambda r: (r.form, r.lemma or "")):
            lemma_map.setdefault(row.form, row.lemma)
        return cls(tuple(sorted({r.word for r in words})), tuple(sorted(lemma_map.items())))


def clean_tokens(text: Column, dictionary: CleaningDictionary) -> Column:
    """Cleaned tokens of ``text`` as array<string>; empty for null or blank text."""
    runs = F.regexp_extract_all(F.lower(text), F.lit(RUN_PATTERN), 0)
    stops = list(dictionary.stop_words)

    def keep(token: Column) -> Column:
        cond = ~token.rlike(DIGIT_PATTERN)
        if stops:
            cond = cond & ~token.isin(stops)
        return cond

    kept = F.filter(runs, keep)
    if dictionary.lemmas:
        lemma_map = F.create_map(*[F.lit(v) for pair in dictionary.lemmas for v in pair])
        kept = F.transform(kept, lambda t: F.coalesce(F.try_element_at(lemma_map, t), t))
    return F.coalesce(kept, F.array().cast("array<string>"))


def clean_text(text: Column, dictionary: CleaningDictionary) -> Column:
    """Cleaned, lemmatised text: tokens joined by single spaces ('' when none)."""
    return F.array_join(clean_tokens(text, dictionary), " ")


def term_tokens(clean: Column, min_length: int = 2) -> Column:
    """Tokens of cleaned text eligible for n-grams: split on spaces, short ones dropped."""
    return F.filter(F.split(clean, " "), lambda t: F.length(t) >= min_length)


def ngrams(tokens: Column, n: int) -> Column:
    """All runs of ``n`` consecutive tokens, joined by one space."""
    grams = F.transform(F.sequence(F.lit(1), F.size(tokens) - n + 1),
                        lambda i: F.array_join(F.slice(tokens, i, n), " "))
    return F.when(F.size(tokens) >= n, grams).otherwise(F.array().cast("array<string>"))


def ngram_terms(clean: Column, max_n: int = 3, min_n: int = 1, min_length: int = 2) -> Column:
    """Word ``min_n``- to ``max_n``-grams of cleaned text, in order, with repeats.

    The k-grams are the (k-1)-grams zipped with the tokens shifted by k-1,
    so each gram is one string concatenation; each level is bound once.
    """

    def grams_from(tokens: Column) -> Column:
        size = F.size(tokens)

        def build(level: int, previous: Column, done: list[Column]) -> Column:
            if level > max_n:
                return F.concat(*done) if done else F.array().cast("array<string>")
            count = F.greatest(size - F.lit(level - 1), F.lit(0))
            current = F.zip_with(F.slice(previous, 1, count), F.slice(tokens, level, count),
                                 lambda a, b: F.concat(a, F.lit(" "), b))
            return bind(current, lambda grams: build(
                level + 1, grams, done + ([grams] if level >= min_n else [])))

        return build(2, tokens, [tokens] if min_n <= 1 else [])

    return bind(term_tokens(clean, min_length), grams_from)


def term_counts(terms: Column) -> Column:
    """Each distinct string of an array with its number of occurrences, as array<struct<term, occurrences>>.

    Equal strings lie together once sorted, so the places where they start tell how many there are.
    """

    def count(ordered: Column) -> Column:
        starts = F.array_compact(F.transform(
            ordered, lambda term, i: F.when((i == 0) | (term != F.get(ordered, i - 1)), i)))
        return bind(starts, lambda starts: F.transform(starts, lambda start, k: F.struct(
            F.get(ordered, start).alias("term"),
            (F.coalesce(F.get(starts, k + 1), F.size(ordered)) - start).alias("occurrences"))))

    return bind(F.sort_array(terms), count)
