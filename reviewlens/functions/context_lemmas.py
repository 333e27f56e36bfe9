"""Lemmatisation that looks at each word's left neighbour.

A word form such as 'updates' or 'waiting' is a verb in 'it updates' or
'keeps waiting' but a noun in 'the updates' or 'the waiting'. This cleaner
tags each word from the word before it, using a small closed list of
determiners, possessives and noun-modifying adjectives, and then picks the
base form by tag:

* after a noun marker, only plural forms (ending in 's') are reduced, so
  'the waiting' keeps 'waiting' while 'the updates' becomes 'update';
* elsewhere the word is read as a verb or other word and every known form
  is reduced ('keeps waiting' becomes 'keep wait').

Tagging is a deterministic heuristic, not a trained statistical tagger; it
runs as native array expressions with no Python per row. Digits, stop words
and separators are handled exactly as in ``functions.text``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.binding import bind
from reviewlens.functions.text import DIGIT_PATTERN, RUN_PATTERN, CleaningDictionary

# Left neighbours that mark the next word as a noun: articles, determiners,
# possessives and adjectives that commonly precede nouns in app reviews.
NOUN_MARKERS = (
    "a", "an", "the", "this", "that", "these", "those", "my", "your", "our", "their", "his",
    "her", "its", "every", "each", "some", "any", "many", "few", "no", "new", "old", "mobile",
    "online", "recent", "latest")


def context_clean_tokens(text: Column, dictionary: CleaningDictionary,
                         noun_markers: tuple[str, ...] = NOUN_MARKERS) -> Column:
    """Cleaned tokens with base forms chosen by the preceding word."""
    stops = list(dictionary.stop_words)
    markers = list(noun_markers)
    if dictionary.lemmas:
        lemma_map = F.create_map(*[F.lit(v) for pair in dictionary.lemmas for v in pair])
    else:
        lemma_map = F.create_map().cast("map<string,string>")

    def lemmatise(runs: Column) -> Column:
        def base_form(token: Column, index: Column) -> Column:
            previous = F.when(index > 0, F.element_at(runs, index))
            noun = F.coalesce(previous.isin(markers), F.lit(False))
            lemma = F.try_element_at(lemma_map, token)
            reduce = lemma.isNotNull() & (~noun | token.endswith("s"))
            keep = ~token.rlike(DIGIT_PATTERN)
            if stops:
                keep = keep & ~token.isin(stops)
            return F.when(keep, F.when(reduce, lemma).otherwise(token))

        return F.array_compact(F.transform(runs, base_form))

    runs = F.regexp_extract_all(F.lower(text), F.lit(RUN_PATTERN), 0)
    return F.coalesce(bind(runs, lemmatise), F.array().cast("array<string>"))


def context_clean_text(text: Column, dictionary: CleaningDictionary) -> Column:
    return F.array_join(context_clean_tokens(text, dictionary), " ")
