"""Lemmatisation by a statistical tagger fitted on annotated sentences.

'left' is the verb 'leave' in 'they left' and an adjective in 'the left
button'. A hidden Markov model tags each word from its own form and the tag
before it, over the whole review; the base form is then the one that the word
has most often under its tag. Words that the sentences lack are tagged by their
ending, and take their base form from the lemma table. Digits, stop words and
separators are handled as in ``functions.text``.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import RUN_PATTERN, CleaningDictionary

# Letters of an unknown word's ending that suggest its tag, and the weight of one unseen case.
ENDING, UNSEEN = 3, 0.1


class Tagger:
    """Tag and lemma statistics: ``counts`` has rows (word, lemma, tag, previous tag or None, n)."""

    def __init__(self, counts: Sequence[tuple[str, str, str, str | None, int]]):
        words, endings, lemmas = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
        self.tags = sorted({tag for _, _, tag, _, _ in counts})
        place = {tag: i for i, tag in enumerate(self.tags)}
        size = len(self.tags)
        steps = np.full((size + 1, size), UNSEEN)  # the last row starts a sentence
        for word, lemma, tag, previous, n in counts:
            words[word][tag] += n
            endings[word[-ENDING:]][tag] += n
            lemmas[word, tag][lemma] += n
            steps[place.get(previous, size), place[tag]] += n
        self.steps = np.log(steps / steps.sum(axis=1, keepdims=True)) if size else steps
        totals = steps.sum(axis=0)
        # The chance of a word under each tag, but for a factor that is the same for all tags.
        fit = lambda seen: np.log((np.array([seen[tag] for tag in self.tags]) + UNSEEN) / totals)
        self.words, self.endings = ({k: fit(v) for k, v in table.items()} for table in (words, endings))
        self.lemmas = {key: min(seen, key=lambda lemma: (-seen[lemma], lemma)) for key, seen in lemmas.items()}

    def tag(self, words: Sequence[str]) -> list[str]:
        """The likeliest tags of a sequence of words."""
        if not words or not self.tags:
            return [""] * len(words)
        level = np.zeros(len(self.tags))
        best, back = self.steps[-1], []
        for i, word in enumerate(words):
            if i:
                paths = best[:, None] + self.steps[:-1]
                back.append(paths.argmax(axis=0))
                best = paths.max(axis=0)
            best = best + self.words.get(word, self.endings.get(word[-ENDING:], level))
        at = [int(best.argmax())]
        for origin in reversed(back):
            at.append(int(origin[at[-1]]))
        return [self.tags[i] for i in reversed(at)]


def fit_tagger(sentences: DataFrame) -> Tagger:
    """Count words, lemmas and neighbouring tags in Spark; the counts grow with the vocabulary only."""
    each = sentences.select("tags", F.posexplode(F.arrays_zip("words", "lemmas", "tags")).alias("at", "token"))
    tokens = each.select("token.words", "token.lemmas", F.col("token.tags").alias("tag"),
                         F.get("tags", F.col("at") - 1).alias("previous")).dropna(subset=["words", "lemmas", "tag"])
    return Tagger([tuple(r) for r in tokens.groupBy("words", "lemmas", "tag", "previous").count().collect()])


def tagged_clean_text(text: Column, dictionary: CleaningDictionary, tagger: Tagger) -> Column:
    """Cleaned text with base forms chosen by context; '' for null or blank text."""
    stops, table = frozenset(dictionary.stop_words), dict(dictionary.lemmas)

    def clean(words: list[str] | None) -> str:
        words = words or []
        return " ".join(tagger.lemmas.get((word, tag)) or table.get(word) or word
                        for word, tag in zip(words, tagger.tag(words), strict=True)
                        if word not in stops and not any(c.isdecimal() for c in word))

    @F.arrow_udf("string")
    def lemmatise(runs: pa.Array) -> pa.Array:
        return pa.array(map(clean, runs.to_pylist()), pa.string())

    return lemmatise(F.regexp_extract_all(F.lower(text), F.lit(RUN_PATTERN), 0))
